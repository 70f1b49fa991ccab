"""Validation and profiling jobs for the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import profile
from coppice.runtime import resolve_output_dir
from coppice.sources.files import write_tables
from coppice.sources.tables import (
    FEATURES,
    SCHEMAS,
    TEXT_FEATURES,
    read_validated_table,
    read_table,
    table_path,
)


def prepare_labeled_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the census table and save it unchanged for training, with reports on shape, classes and nulls."""
    census = read_validated_table(
        spark, table_path(data_dir, "census"), SCHEMAS["census"], key="row_id"
    )
    written_tables = write_tables(
        resolve_output_dir(spark, output_dir, "prepare_labeled_table"),
        labeled_table=census,
        shape=profile.table_shape(census, FEATURES),
        features=profile.null_counts(census, FEATURES),
        classes=census.dropna(subset="target").groupBy("target").count(),
    )
    return written_tables["labeled_table"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the number of features by role."""
    return profile.table_shape(read_table(spark, data_dir, "census"), FEATURES)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's role and missing value count, using a single cheap aggregation."""
    return profile.null_counts(read_table(spark, data_dir, "census"), FEATURES)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per feature: missing values, quartiles if numeric, and the mode if categorical."""
    return profile.profile(read_table(spark, data_dir, "census"), FEATURES)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature in a single pass, with approximate distinct counts and quartiles."""
    return profile.profile_approximately(
        read_table(spark, data_dir, "census"), FEATURES
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value of the target and of every categorical feature."""
    return profile.value_counts(
        read_table(spark, data_dir, "census"), ["target", *TEXT_FEATURES]
    )
