"""Storage for search runs: configurations, search spaces and trials, keyed by run name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators.ordered import top_per_group
from coppice.operators.skew import salted_join
from coppice.runtime import materialize
from coppice.sources.keyed_table import KeyedTable


class RunTables(NamedTuple):
    """The tables of a run store, which share the join key ``run_name``."""

    configurations: DataFrame
    spaces: DataFrame
    trials: DataFrame


def run_name() -> Column:
    """Return ``experiment_name``, falling back to a name built from the start time at minute precision."""
    started_at = F.col("started_at")
    parts = (
        F.year(started_at),
        F.month(started_at),
        F.day(started_at),
        F.hour(started_at),
        F.minute(started_at),
    )
    return F.coalesce(
        "experiment_name",
        F.format_string("experiment_%04d-%02d-%02d_%02d-%02d", *parts),
    )


class RunStore:
    """A store of runs keyed by name. Names are column values and never part of a path, so any string is safe."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["run_name"])

    def exists(self) -> bool:
        return self._table.exists()

    def id_of(self, name: str) -> int | None:
        """Return the ``experiment_id`` of a saved run, or ``None`` if the run does not exist."""
        saved_run = (
            self._table.read().filter(F.col("run_name") == name).first()
            if self.exists()
            else None
        )
        return saved_run and saved_run.experiment_id

    def id_for(self, name: str) -> int:
        """Return the run's existing ``experiment_id``, or the next available ID for a new run."""
        if not self.exists():
            return 1
        existing_id = self.id_of(name)
        return (
            existing_id
            if existing_id is not None
            else 1 + (self._table.read().agg(F.max("experiment_id")).first()[0] or 0)
        )

    def save(
        self, experiments: DataFrame, spaces: DataFrame, trials: DataFrame
    ) -> None:
        """Upsert the latest experiment for each run name, leaving other runs unchanged."""
        named_experiments = experiments.withColumn("run_name", run_name())
        latest_first = [F.desc("started_at"), F.desc("experiment_id")]
        runs = materialize(
            top_per_group(named_experiments, ["run_name"], latest_first, 1).drop(
                "place"
            )
        )

        def join_to_runs(df: DataFrame) -> DataFrame:
            joined = salted_join(
                df, runs.select("experiment_id", "run_name"), ["experiment_id"]
            )
            return joined.sortWithinPartitions("run_name", "model")

        self._table.upsert(
            runs, spaces=join_to_runs(spaces), trials=join_to_runs(trials)
        )

    def load(self, name: str | None = None, model: str | None = None) -> RunTables:
        """Load runs, optionally filtered by name and model family. Both filters are pushed down to the scans."""
        table = self._table
        runs = RunTables(
            table.read(), table.read_details("spaces"), table.read_details("trials")
        )
        if name is not None:
            runs = RunTables(*(df.filter(F.col("run_name") == name) for df in runs))
        if model is not None:
            model_filter = F.col("model") == model
            runs = RunTables(
                runs.configurations,
                runs.spaces.filter(model_filter),
                runs.trials.filter(model_filter),
            )
        return runs
