"""One-hot encoding with DataFrames. The vocabulary is itself a DataFrame, so it supports any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.operators.ordered import with_position
from coppice.operators.skew import salted_join
from coppice.runtime import ExecutionLimits, materialize

# Placeholder level for imputing null categorical values.
MISSING_LEVEL = "missing"

# Memory overhead of one vocabulary row in a join's hash table, excluding the level string.
LEVEL_OVERHEAD_BYTES = 64


def feature_as_level(feature: str, fill_value: str | None) -> Column:
    """Cast a feature to string, replacing nulls with ``fill_value``. If that is None, null is its own level."""
    level = F.col(feature).cast("string")
    return level if fill_value is None else F.coalesce(level, F.lit(fill_value))


def level_size_bytes() -> Column:
    return F.coalesce(F.octet_length("level"), F.lit(0)) + LEVEL_OVERHEAD_BYTES


def fit_vocabulary(
    rows: DataFrame, features: Sequence[str], fill_value: str | None = MISSING_LEVEL
) -> DataFrame:
    """Return the ``slot``, ``column_name`` and row count ``n`` for each ``feature`` and ``level``.

    Slots are zero-based indices, ordered by feature in the given order and then by level in code point order.
    """
    level_counts = materialize(
        _levels(rows, features, fill_value)
        .groupBy("feature_no", "level")
        .agg(F.count("*").alias("n"))
    )
    indexed = with_position(
        level_counts.withColumn("all", F.lit(0)),
        ["all"],
        ["feature_no", "level"],
        "slot",
    )
    feature = _feature_name(features)
    return indexed.select(
        feature.alias("feature"),
        "level",
        F.col("slot").cast("int"),
        F.concat_ws("_", feature, "level").alias("column_name"),
        "n",
    )


def design_matrix(
    rows: DataFrame,
    key: str,
    vocabulary: DataFrame,
    categoricals: Sequence[str],
    numbers: Sequence[str] = (),
    fill_value: str | None = MISSING_LEVEL,
) -> DataFrame:
    """Encode rows in long format: ``key``, ``slot``, ``feature``, ``cell`` and the matrix's ``width``.

    A known level produces a 1 in its slot, and an unseen level produces no row. The columns in ``numbers``
    are passed through after the indicators; leave it empty to drop them.
    """
    n_levels, size_bytes = vocabulary.agg(
        F.count("*"), F.coalesce(F.sum(level_size_bytes()), F.lit(0))
    ).first()
    slot_lookup = vocabulary.select(F.struct("feature", "level").alias("input"), "slot")
    join_key = F.struct(_feature_name(categoricals).alias("feature"), "level").alias(
        "input"
    )
    levels = _levels(rows, categoricals, fill_value, key).select(key, join_key)
    if size_bytes <= ExecutionLimits.of(rows.sparkSession).broadcast_bytes:
        matched = levels.join(F.broadcast(slot_lookup), "input")
    else:
        matched = salted_join(levels, slot_lookup, ["input"])
    indicators = matched.select(key, "slot", "input.feature", F.lit(1.0).alias("cell"))

    values = F.array(*[F.col(name).cast("double") for name in numbers]).cast(
        "array<double>"
    )
    passthrough = rows.select(key, F.posexplode(values).alias("feature_no", "cell"))
    passthrough = passthrough.select(
        key, F.col("feature_no") + n_levels, _feature_name(numbers), "cell"
    )
    return indicators.union(passthrough).withColumn(
        "width", F.lit(n_levels + len(numbers))
    )


def fit_fold_vocabularies(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Summarize the out-of-fold vocabulary and the unseen levels for each ``fold`` and ``feature``.

    A level is unseen in a fold exactly when no other fold contains it, so a single count by level and fold
    describes all the vocabularies without fitting any of them.
    """
    counts = (
        _levels(rows, features, None, "fold")
        .groupBy("feature_no", "level", "fold")
        .count()
    )
    level_window = Window.partitionBy("feature_no", "level")
    flagged = counts.withColumns(
        {
            "unseen": F.count("*").over(level_window) == 1,
            "first": F.col("fold") == F.min("fold").over(level_window),
        }
    )
    fold_stats = flagged.groupBy("fold", "feature_no").agg(
        F.count_if("first").alias("n_first"),
        F.sum("count").alias("n_held_out"),
        F.sum(F.when(F.col("unseen"), F.col("count")).otherwise(0)).alias(
            "n_unseen_rows"
        ),
        F.count_if("unseen").alias("n_unseen_levels"),
    )
    total_levels = F.sum("n_first").over(Window.partitionBy("feature_no"))
    cumulative_levels = F.sum("n_levels").over(
        Window.partitionBy("fold").orderBy("feature_no")
    )
    return fold_stats.withColumn(
        "n_levels", total_levels - F.col("n_unseen_levels")
    ).select(
        "fold",
        _feature_name(features).alias("feature"),
        "n_levels",
        (cumulative_levels - F.col("n_levels")).alias("first_slot"),
        "n_held_out",
        "n_unseen_rows",
        "n_unseen_levels",
    )


def _levels(
    rows: DataFrame, features: Sequence[str], fill_value: str | None, *id_cols: str
) -> DataFrame:
    levels = F.array(*[feature_as_level(name, fill_value) for name in features])
    return rows.select(*id_cols, F.posexplode(levels).alias("feature_no", "level"))


def _feature_name(features: Sequence[str]) -> Column:
    return F.lit(list(features))[F.col("feature_no")]
