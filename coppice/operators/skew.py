"""Joins and cogroups for skewed data, where one key may account for a large share of all rows.

Hot keys are salted: their rows are spread over several salt values, stored in the ``lane`` column, and the
matching rows on the other side are replicated for each salt value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.runtime import (
    ExecutionLimits,
    broadcast_if_small,
    materialize,
    ship_package,
    get_shuffle_partitions,
)

_HOT_KEY_BYTES = 64
_PARTITIONS_PER_CORE = 8


def salt_hot_keys(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``lane`` to both sides, limiting ``rows`` to about ``rows_per_salt`` per key and salt.

    ``rows`` must be distinct, since a row's salt is a hash of all its columns.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    salt_counts = rows.groupBy(key_hash).agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_lanes")
    )
    # There are few hot keys, so write a single file instead of a nearly empty one per partition.
    hot_keys = materialize(salt_counts.filter("_lanes > 1").repartition(1))
    n_hot_keys = hot_keys.count()
    if n_hot_keys == 0:
        return _with_constant_salt(rows), _with_constant_salt(partners)

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", key_hash).join(
            broadcast_if_small(hot_keys, n_hot_keys * _HOT_KEY_BYTES), "_key", "left"
        )
        return joined.fillna(1, "_lanes")

    row_salt = F.pmod(F.xxhash64(*rows.columns), F.col("_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    return (
        with_salt_count(rows).select(*rows.columns, row_salt.alias("lane")),
        with_salt_count(partners).select(*partners.columns, all_salts.alias("lane")),
    )


def salted_join(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows to their group's aggregates, salting hot keys. Supports ``inner`` and ``left`` joins.

    Adaptive query execution (AQE) leaves such a join skewed when an aggregation on the same keys precedes or
    follows it.
    """
    rows_per_salt = ExecutionLimits.of(rows.sparkSession).slice_rows
    if rows.count() <= rows_per_salt:
        return rows.join(aggregates, list(keys), how)
    rows, aggregates = salt_hot_keys(rows, aggregates, keys, rows_per_salt)
    return rows.join(aggregates, [*keys, "lane"], how).drop("lane")


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys so that AQE can split skewed partitions.

    AQE requires both join sides to come directly from a shuffle, so the aggregate's partitioning is discarded.
    """
    return aggregates.hint("rebalance").hint("merge")


def group_by_task(
    rows: DataFrame, n_tasks: int, extra_keys: Sequence[str] = ()
) -> GroupedData:
    """Group rows for an expensive Python UDF by ``task``, the salt column ``lane`` if present, and ``extra_keys``.

    Tasks are assigned to partitions round-robin. Hash partitioning could put several of a few expensive tasks on
    one core, and AQE would coalesce partitions that are small in bytes.
    """
    n_partitions = max(
        1,
        min(n_tasks, _PARTITIONS_PER_CORE * get_shuffle_partitions(rows.sparkSession)),
    )
    keys = [name for name in ("task", "lane") if name in rows.columns]
    with_partition_id = rows.withColumn(
        "partition", F.pmod(sum(map(F.col, keys)), F.lit(n_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(n_partitions, "partition").groupBy(
        "partition", *keys, *extra_keys
    )


def bounded_cogroup(
    rows: DataFrame,
    partners: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_tasks: int,
    most_rows: int,
) -> DataFrame:
    """Cogroup by ``task`` and apply ``work(rows, partners)``, salting tasks whose ``rows`` exceed the row limit.

    The caller must bound the size of ``partners`` per task and pass ``most_rows``, an upper bound on ``rows`` per
    task. Skew detection only runs if that bound exceeds the limit.
    """
    ship_package(rows.sparkSession)
    row_limit = ExecutionLimits.of(rows.sparkSession).task_rows
    if most_rows > row_limit:
        rows, partners = salt_hot_keys(rows, partners, ["task"], row_limit)
        n_tasks += most_rows // row_limit
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            work(left, right).cast(result_schema)
            if left
            else result_schema.empty_table()
        )

    return (
        group_by_task(rows, n_tasks)
        .cogroup(group_by_task(partners, n_tasks))
        .applyInArrow(process_group, schema)
    )


def _with_constant_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.lit(0))
