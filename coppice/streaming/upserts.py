"""Read tables as streams and upsert streaming updates into keyed tables with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coppice.sources import filesystem
from coppice.sources.keyed_table import KeyedTable
from coppice.sources.tables import SCHEMAS, read_table, table_path

BATCH_BYTES_SETTING = "spark.coppice.batchBytes"

_DEFAULT_BATCH_BYTES = 64 << 30
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, job_dir: str, n_batches: int
) -> DataFrame:
    """Stream a table's files in about ``n_batches`` micro-batches, or in more to keep to ``spark.coppice.batchBytes``.

    A table that is a folder is read in place, so a later run picks up the files that have arrived since. A file
    source cannot divide a single file, so the rows of such a table first go to an inbox under ``folder``.
    """
    source_path = table_path(data_dir, name)
    if not filesystem.is_directory(spark, source_path):
        source_path = _stage_new_rows(spark, data_dir, name, job_dir, n_batches)
    n_bytes = filesystem.total_bytes(spark, source_path)
    n_files = max(
        1, len(spark.read.schema(SCHEMAS[name]).parquet(source_path).inputFiles())
    )
    # Allow half a file of headroom so that batches fill evenly when file sizes vary slightly.
    target_bytes = math.ceil(n_bytes * (math.ceil(n_files / n_batches) + 0.5) / n_files)
    batch_bytes = max(
        1,
        min(
            target_bytes,
            int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))),
        ),
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_path)
    )


def _stage_new_rows(
    spark: SparkSession, data_dir: str, name: str, job_dir: str, n_batches: int
) -> str:
    """Stage rows added to a single-file table since the last run. Deletions raise, as a stream cannot retract rows."""
    staging_dir = f"{job_dir}/inbox"
    marker_path = f"{job_dir}/ingested.txt"
    source_path = table_path(data_dir, name)
    fingerprint = filesystem.file_fingerprint(spark, source_path).encode()
    if (
        filesystem.exists(spark, marker_path)
        and filesystem.read_bytes(spark, marker_path) == fingerprint
    ):
        return staging_dir
    df = read_table(spark, data_dir, name)
    n_files = n_batches * max(1, df.rdd.getNumPartitions())
    if filesystem.exists(spark, staging_dir):
        staged_df = spark.read.schema(SCHEMAS[name]).parquet(staging_dir)
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{source_path} has lost rows that were streamed already; start anew in another output folder"
            )
        df = df.exceptAll(staged_df)
    df.repartition(n_files).write.mode("append").parquet(staging_dir)
    filesystem.write_bytes(spark, marker_path, fingerprint)
    return staging_dir


def upsert_available(
    updates: DataFrame,
    table: KeyedTable,
    transform_batch: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Process all available input, upsert the changed rows of each micro-batch, and return the table.

    State grows with the number of keys, so it is stored on disk in RocksDB unless the session configures another
    state store provider. State and offsets are checkpointed alongside the table. A batch replayed after a restart
    overwrites its own table version, so no data is lost or double-counted. If given, ``transform_batch`` maps a
    micro-batch and its batch id to the rows to upsert.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            transform_batch(batch_df, batch_id) if transform_batch else batch_df,
            version=batch_id,
        )

    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    conf = updates.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS)
    writer.foreachBatch(upsert_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    return table.read()
