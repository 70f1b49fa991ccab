"""Merge-on-read upserts on plain Parquet: append each batch of changes, and read the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.runtime import run_concurrently
from coppice.sources import filesystem


class KeyedTable:
    """A table with one current row per key, and optional detail tables that hold its child rows.

    Each upsert writes a versioned directory, so its cost scales with the change rather than the table. A version
    is committed once Spark writes the ``_SUCCESS`` marker for its parent rows, which are written after the
    details. An interrupted write is therefore invisible to readers. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def exists(self) -> bool:
        return self._last_complete("rows") is not None

    def upsert(
        self, rows: DataFrame, version: int | None = None, **details: DataFrame
    ) -> None:
        """Insert or replace ``rows`` and their details by key. Retrying the latest version is idempotent."""
        if version is None:
            last_version = self._last_complete("rows")
            version = 0 if last_version is None else last_version + 1

        def write_version(table_name: str, df: DataFrame) -> None:
            versioned = df.withColumn("_version", F.lit(version).cast("bigint"))
            versioned.write.mode("overwrite").parquet(self._folder(table_name, version))

        run_concurrently(
            self.spark,
            [partial(write_version, name, df) for name, df in details.items()],
        )
        write_version("rows", rows)
        if (
            version
            and version % self.snapshot_every == 0
            and self._last_complete("snapshots") != version
        ):
            self._current().write.mode("overwrite").parquet(
                self._folder("snapshots", version)
            )

    def read(self) -> DataFrame:
        return self._current().drop("_version")

    def read_details(self, name: str) -> DataFrame:
        """Read a detail table, keeping only the rows that match the current version of their key."""
        details = self.spark.read.parquet(*self._committed(name))
        current_details = details.join(
            self._current(), [*self.key, "_version"], "left_semi"
        )
        return current_details.select(*details.columns).drop("_version")

    def _current(self) -> DataFrame:
        snapshot_version = self._last_complete("snapshots")
        if snapshot_version is None:
            paths = self._committed("rows")
        else:
            paths = [
                self._folder("snapshots", snapshot_version),
                *self._committed("rows", after=snapshot_version),
            ]
        rows = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return rows
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _committed(self, table_name: str, after: int = -1) -> list[str]:
        last_version = self._last_complete("rows")
        if last_version is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return [
            self._folder(table_name, version)
            for version in self._versions(table_name)
            if after < version <= last_version
        ]

    def _last_complete(self, table_name: str) -> int | None:
        for version in reversed(self._versions(table_name)):
            if filesystem.exists(
                self.spark, f"{self._folder(table_name, version)}/_SUCCESS"
            ):
                return version
        return None

    def _versions(self, table_name: str) -> list[int]:
        names = filesystem.list_names(self.spark, f"{self.path}/{table_name}")
        return sorted(int(name) for name in names if name.isdigit())

    def _folder(self, table_name: str, version: int) -> str:
        return f"{self.path}/{table_name}/{version:08d}"
