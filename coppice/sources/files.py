"""Parquet and CSV readers and writers for job output."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from coppice.runtime import run_concurrently
from coppice.sources import filesystem

log = logging.getLogger(__name__)

EXPERIMENT_BUCKETS = 16
_PREVIEW_ROWS = 15

# RFC 4180 quoting that preserves whitespace and line breaks inside fields.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it.

    If there is an ``experiment_id`` column, each file is sorted by it, so that queries filtering on one
    experiment can skip the row groups of the others.
    """
    if "experiment_id" in frame.columns:
        frame = frame.sortWithinPartitions("experiment_id")
    overwrite_writer(frame, path).parquet(path)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "wrote %s, which begins:\n%s",
            path,
            stored.limit(_PREVIEW_ROWS).toPandas().to_string(index=False),
        )
    return stored


def write_tables(output_dir: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``output_dir/<name>``, and return the stored tables by name."""
    spark = next(iter(frames.values())).sparkSession
    writes = [
        partial(write_table, frame, f"{output_dir}/{name}")
        for name, frame in frames.items()
    ]
    return dict(zip(frames, run_concurrently(spark, writes)))


def write_csv(frame: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite the CSV files at ``path``. Booleans are written as ``True``/``False`` and nulls as empty fields."""
    boolean_cols = {
        name: F.initcap(F.col(name).cast("string"))
        for name, dtype in frame.dtypes
        if dtype == "boolean"
    }
    overwrite_writer(frame.withColumns(boolean_cols), path).partitionBy(
        *partition_by
    ).csv(path, **_CSV_DIALECT)
    log.info("wrote %s", path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose headers match ``schema``. A malformed record fails the job."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )


def write_experiment_csv(frame: DataFrame, path: str) -> None:
    """Write CSV partitioned into a fixed number of buckets, with all rows of an experiment in the same bucket."""
    bucketed = frame.withColumn(
        "bucket", F.pmod("experiment_id", F.lit(EXPERIMENT_BUCKETS))
    )
    write_csv(bucketed.hint("rebalance", "bucket"), path, partition_by=("bucket",))


def read_experiment_csv(
    spark: SparkSession, path: str, schema: StructType, experiment_id: int
) -> DataFrame:
    """Read one experiment from a :func:`write_experiment_csv` export, scanning only its bucket's partition."""
    df = read_csv(
        spark, path, StructType([*schema.fields, StructField("bucket", IntegerType())])
    )
    bucket_df = df.filter(F.col("bucket") == experiment_id % EXPERIMENT_BUCKETS)
    return bucket_df.filter(F.col("experiment_id") == experiment_id).drop("bucket")


def overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise ``FileExistsError`` if ``path`` holds anything but table output."""
    names = filesystem.list_names(frame.sparkSession, path)
    if not all(
        name.startswith(("part-", "bucket=", "_SUCCESS", "_temporary"))
        for name in names
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier copy of this table"
        )
    return frame.write.mode("overwrite")
