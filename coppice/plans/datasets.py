"""Dataset loaders, feature specs and splits shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.columns import is_finite
from coppice.functions.labels import positive_indicator
from coppice.functions.trial_scores import with_overfit
from coppice.learning.design import Design
from coppice.learning.encoding import FeatureSpec
from coppice.operators.one_hot import MISSING_LEVEL
from coppice.operators.splits import (
    expand_kfold_splits,
    make_holdout_split,
    make_train_only_split,
)
from coppice.runtime import get_shuffle_partitions, ensure_min_partitions
from coppice.sources.run_store import RunStore, run_name
from coppice.sources.tables import (
    NEGATIVE_TARGET,
    NUMBER_FEATURES,
    POSITIVE_TARGET,
    TEXT_FEATURES,
    read_table,
)

# One-hot encoded categorical features with nulls imputed; numeric features are dropped.
TEXT_INPUTS = FeatureSpec(TEXT_FEATURES, fill=MISSING_LEVEL)

# Numeric and categorical features, with null treated as a separate category.
ALL_INPUTS = FeatureSpec(TEXT_FEATURES, NUMBER_FEATURES)


def load_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all census rows, with ``label`` 1 if the target exactly matches the positive class and 0 otherwise."""
    label = positive_indicator(F.col("target"), POSITIVE_TARGET)
    return read_table(spark, data_dir, "census").withColumn("label", label)


def load_labelled_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census rows that have a valid target, with their ``label``."""
    return load_census(spark, data_dir).filter(
        F.col("target").isin(POSITIVE_TARGET, NEGATIVE_TARGET)
    )


def select_model_columns(rows: DataFrame, inputs: FeatureSpec) -> DataFrame:
    return rows.select("row_id", "label", *inputs.text, *inputs.numbers)


def holdout_design(rows: DataFrame, inputs: FeatureSpec) -> Design:
    return Design(make_holdout_split(select_model_columns(rows, inputs)), inputs)


def kfold_design(rows: DataFrame, inputs: FeatureSpec, k: int) -> Design:
    return Design(expand_kfold_splits(select_model_columns(rows, inputs), k), inputs)


def full_design(rows: DataFrame, inputs: FeatureSpec) -> Design:
    return Design(
        make_train_only_split(
            ensure_min_partitions(select_model_columns(rows, inputs))
        ),
        inputs,
    )


def load_distinct_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prospects deduplicated by ``record_id``, repartitioned so that downstream scoring uses all cores."""
    records = read_table(spark, data_dir, "prospects").drop("recorded_at")
    return records.repartition(
        get_shuffle_partitions(spark), "record_id"
    ).dropDuplicates(["record_id"])


def load_finite_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points").filter(is_finite("x") & is_finite("y"))


def read_run_table(
    spark: SparkSession, data_dir: str, name: str, run: str | None = None
) -> DataFrame:
    """Read ``experiments``, ``search_spaces`` or ``trials`` for one or all runs, from a data directory or run store."""
    if (store := RunStore(spark, data_dir)).exists():
        return dict(zip(("experiments", "search_spaces", "trials"), store.load(run)))[
            name
        ]
    table = read_table(spark, data_dir, name)
    if run is None:
        return table
    run_experiments = read_table(spark, data_dir, "experiments").filter(
        run_name() == run
    )
    return table.join(run_experiments, "experiment_id", "semi").select(*table.columns)


def load_adaptive_trials(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    return with_overfit(read_run_table(spark, data_dir, "trials", run))


def load_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_overfit(read_table(spark, data_dir, "grid_results"))


def load_stored_models(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models").filter(F.col("task") == task)
