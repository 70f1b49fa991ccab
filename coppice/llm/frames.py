"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from coppice.operators.skew import salt_hot_keys, group_by_task
from coppice.runtime import materialize, get_shuffle_partitions
from coppice.sources.tables import table_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_LANE_ROWS = 128


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def alias_passthrough_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Alias passthrough columns so that they cannot collide with intermediate columns.

    Only the first occurrence of each of ``required_cols`` keeps its name. Use ``toDF(*df.columns)`` to restore the
    original names.
    """
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise ValueError(f"the input lacks the columns {', '.join(missing_cols)}")
    names_by_index = {df.columns.index(name): name for name in required_cols}
    return df.toDF(
        *[
            names_by_index.get(index, f"carried_{index}")
            for index in range(len(df.columns))
        ]
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return alias_passthrough_columns(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    The files are no longer needed, and would otherwise fill the disks until the next garbage collection.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df.select("*"))


def checkpoint_by_key(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Repartition by ``key`` and checkpoint with :func:`checkpoint_frame`.

    A union of the resulting DataFrames can be grouped by ``key`` without a shuffle. Adaptive query execution is
    disabled because checkpointing an adaptive plan loses its output partitioning.
    """
    with _temporary_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint_frame(df.repartition(n_partitions, key))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def by_task(rows: DataFrame, n_tasks: int) -> GroupedData:
    """Group rows by ``task``, distributing tasks evenly over at most the configured number of shuffle partitions."""
    return group_by_task(rows, min(n_tasks, get_shuffle_partitions(rows.sparkSession)))


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting any join key that has more rows than an average partition.

    ``rows`` is scanned three times, so it should be cached or checkpointed.
    """
    rows_per_salt = max(
        _MIN_LANE_ROWS, rows.count() // get_shuffle_partitions(rows.sparkSession)
    )
    rows, lookup = salt_hot_keys(rows, lookup, keys, rows_per_salt)
    return rows.join(lookup, [*keys, "lane"], how).drop("lane")
