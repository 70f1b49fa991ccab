"""Label encoding and one-hot encoding jobs for the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.labels import positive_indicator, strict_label
from coppice.operators import one_hot
from coppice.operators.splits import stratified_folds
from coppice.plans.datasets import load_distinct_prospects, load_labelled_census
from coppice.runtime import materialize, resolve_output_dir
from coppice.sources.files import write_table
from coppice.sources.tables import (
    NEGATIVE_TARGET,
    NUMBER_FEATURES,
    POSITIVE_TARGET,
    TEXT_FEATURES,
    read_table,
)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's target as a strict label (null if invalid) and as a positive-class indicator."""
    target = F.col("target")
    return read_table(spark, data_dir, "census").select(
        "row_id",
        target,
        strict_label(target, POSITIVE_TARGET, NEGATIVE_TARGET).alias("label"),
        positive_indicator(target, POSITIVE_TARGET).alias("is_positive"),
    )


def one_hot_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a stable index to each category of the categorical features, and save the vocabulary for reuse."""
    vocabulary = one_hot.fit_vocabulary(
        read_table(spark, data_dir, "census"), TEXT_FEATURES
    )
    return write_table(
        vocabulary,
        f"{resolve_output_dir(spark, output_dir, 'one_hot_vocabulary')}/vocabulary",
    )


def design_matrix(
    spark: SparkSession, data_dir: str, drop_numbers: bool = False
) -> DataFrame:
    """Encode the prospects in long format using the census vocabulary: one-hot features first, then numeric ones."""
    vocabulary = materialize(
        one_hot.fit_vocabulary(read_table(spark, data_dir, "census"), TEXT_FEATURES)
    )
    numeric_cols = () if drop_numbers else NUMBER_FEATURES
    return one_hot.design_matrix(
        load_distinct_prospects(spark, data_dir),
        "record_id",
        vocabulary,
        TEXT_FEATURES,
        numeric_cols,
    )


def fold_encoding(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Report the train-only vocabulary size and out-of-vocabulary test rows per fold and categorical feature."""
    folds = stratified_folds(load_labelled_census(spark, data_dir), {"fold": n_folds})
    return one_hot.fit_fold_vocabularies(folds, TEXT_FEATURES)
