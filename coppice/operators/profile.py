"""Data profiling: feature types, missing values, value counts and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from coppice.functions.columns import nan_to_null
from coppice.operators.ordered import OrderedGroups, row_count, total
from coppice.operators.statistics import (
    describe,
    melt,
    sketch_quartiles,
    sketched_quartiles,
)
from coppice.runtime import materialize, create_small_dataframe

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
DISTINCT_SKETCH_BITS = 14


def split_features_by_type(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``features`` into categorical and numeric columns by data type, preserving their order."""
    numbers = [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]
    return [name for name in features if name not in numbers], numbers


def table_shape(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_features``, ``n_categorical`` and ``n_numeric``."""
    categoricals, numbers = split_features_by_type(df, features)
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(features)).alias("n_features"),
        F.lit(len(categoricals)).alias("n_categorical"),
        F.lit(len(numbers)).alias("n_numeric"),
    )


def null_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``role``, non-null count ``n`` and ``n_missing`` for each ``feature``. NaN counts as missing."""
    categoricals, numbers = split_features_by_type(df, features)

    def count_nulls(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit("categorical" if name in categoricals else "numeric").alias("role"),
            F.count(name).alias("n"),
            F.count_if(F.col(name).isNull()).alias("n_missing"),
        )

    return (
        _select_typed_features(df, categoricals, numbers)
        .agg(F.array(*map(count_nulls, features)).alias("all"))
        .select(F.inline("all"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n``, proportion ``share`` and rank ``place`` per ``column_name`` and non-null ``level``."""
    level_counts = materialize(_level_counts(df, columns)).withColumnRenamed(
        "feature", "column_name"
    )
    ranked = OrderedGroups(
        level_counts, ["column_name"], [-F.col("n"), "level"]
    ).annotate(
        level_counts, before={"ahead": row_count()}, overall={"size": total("n")}
    )
    return ranked.select(
        *level_counts.columns,
        (F.col("n") / F.col("size")).alias("share"),
        (F.col("ahead") + 1).cast("int").alias("place"),
    )


def profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact statistics per feature: quartiles and moments if numeric, the mode if categorical."""
    categoricals, numbers = split_features_by_type(df, features)
    result = null_counts(df, features)
    if numbers:
        values = melt(_select_typed_features(df, [], numbers), [], numbers, "feature")
        result = result.join(describe(values, ["feature"]).drop("n"), "feature", "left")
    if categoricals:
        most_frequent = F.min(F.struct(-F.col("n"), "level"))
        level_stats = (
            _level_counts(df, categoricals)
            .groupBy("feature")
            .agg(
                F.count("*").alias("n_unique"),
                most_frequent["level"].alias("top"),
                F.max("n").alias("freq"),
            )
        )
        n_unique = F.when(
            F.col("role") == "categorical", F.coalesce("n_unique", F.lit(0))
        )
        result = result.join(level_stats, "feature", "left").withColumn(
            "n_unique", n_unique
        )
    return result


def profile_approximately(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact counts, min and max, plus approximate distinct counts and quartiles. Only sketches are shuffled."""
    categoricals, numbers = split_features_by_type(df, features)

    def to_feature_struct(name: str) -> Column:
        value_hash = F.when(F.col(f"typed.{name}").isNotNull(), F.xxhash64(name))
        numeric_value = (
            F.col(f"typed.{name}") if name in numbers else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(name).alias("feature"),
            value_hash.alias("identity"),
            numeric_value.alias("number"),
        )

    typed = df.withColumn(
        "typed", F.struct(*_cast_feature_columns(categoricals, numbers))
    )
    unpivoted = typed.select(F.inline(F.array(*map(to_feature_struct, features))))
    sketches = unpivoted.groupBy("feature").agg(
        F.count("identity").alias("n"),
        F.count_if(F.col("identity").isNull()).alias("n_missing"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        F.hll_sketch_estimate(F.hll_sketch_agg("identity", DISTINCT_SKETCH_BITS)).alias(
            "approx_unique"
        ),
        sketch_quartiles("number").alias("sketch"),
    )
    feature_names = create_small_dataframe(
        df.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    result = feature_names.join(sketches, "feature", "left").fillna(
        0, ["n", "n_missing", "approx_unique"]
    )
    return result.select(*sketches.columns, *sketched_quartiles("sketch")).drop(
        "sketch"
    )


def _cast_feature_columns(
    categoricals: Sequence[str], numbers: Sequence[str]
) -> list[Column]:
    return [
        *[F.col(name).cast("string").alias(name) for name in categoricals],
        *[nan_to_null(F.col(name).cast("double")).alias(name) for name in numbers],
    ]


def _select_typed_features(
    df: DataFrame, categoricals: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    return df.select(*_cast_feature_columns(categoricals, numbers))


def _level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    levels = melt(_select_typed_features(df, columns, []), [], columns, "feature")
    return levels.groupBy("feature", F.col("value").alias("level")).agg(
        F.count("*").alias("n")
    )
