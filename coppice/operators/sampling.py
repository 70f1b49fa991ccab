"""Shuffle-free row and feature sampling for ensemble members, and evenly spaced value grids."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.randomness import poisson, uniform

# With this many expected draws, the probability of an empty bootstrap sample is below 1e-17.
_NON_EMPTY_SAMPLE_THRESHOLD = 40


def bootstrap(
    rows: DataFrame, n_members: int, rate: float = 1.0, seed: int = 42
) -> DataFrame:
    """Sample with replacement for each one-based ``member``; ``draws`` is the number of times a row was drawn.

    Uses the Poisson bootstrap (Oza and Russell 2001), which avoids a full count of the table. If the table is so
    small that a member's sample comes out empty, that member falls back to the row with the highest random value.
    """
    random_value = F.col("_luck")
    members = rows.withColumn(
        "member", F.explode(F.sequence(F.lit(1), F.lit(n_members)))
    )
    sampled = members.withColumn(
        "_luck", uniform("bootstrap", seed, "member", "row_id")
    )
    sampled = sampled.withColumn("draws", poisson(random_value, rate))
    min_rows = int(_NON_EMPTY_SAMPLE_THRESHOLD / rate) + 1
    if rows.limit(min_rows).count() < min_rows:
        max_per_member = sampled.groupBy("member").agg(
            F.max(random_value).alias("_closest")
        )
        min_draws = (random_value == F.col("_closest")).cast("int")
        sampled = sampled.join(max_per_member, "member").withColumn(
            "draws", F.greatest("draws", min_draws)
        )
    return sampled.filter(F.col("draws") > 0).select("member", *rows.columns, "draws")


def subsample(
    rows: DataFrame,
    n_rounds: int,
    fraction: float,
    features: Sequence[str],
    n_features: int,
    seed: int = 42,
) -> DataFrame:
    """Sample rows without replacement for each one-based ``round_no``, along with a random subset of ``features``."""
    rng = random.Random(seed)
    feature_subsets = [
        sorted(rng.sample(features, n_features), key=features.index)
        for _ in range(n_rounds)
    ]
    rounds = rows.withColumn(
        "round_no", F.explode(F.sequence(F.lit(1), F.lit(n_rounds)))
    )
    sampled = rounds.filter(uniform("subsample", seed, "round_no", "row_id") < fraction)
    return sampled.select(
        "round_no",
        *rows.columns,
        F.lit(feature_subsets)[F.col("round_no") - 1].alias("features"),
    )


def probe_grid(rows: DataFrame, column: str, n_points: int = 100) -> DataFrame:
    """Return ``n_points`` evenly spaced values from a column's minimum to its maximum; no rows if it has no values."""
    bounds = rows.agg(F.min(column).alias("low"), F.max(column).alias("high")).dropna()
    grid = bounds.withColumn(
        "probe", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    value = F.col("low") + F.col("probe") * (F.col("high") - F.col("low")) / (
        n_points - 1
    )
    return grid.select("probe", value.alias(column))
