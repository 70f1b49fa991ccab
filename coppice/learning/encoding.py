"""Encode features as small integer codes, fitted separately on each fold's training data.

A categorical feature's code is the index of its level, or 0 for a level not seen in training. This is a sparse
one-hot encoding that stores only which indicator is set. A numeric feature's code is its bin, or 0 for null and NaN.
A value frequent enough to fill a bin gets its own, and the other values are split into the remaining bins by quantile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import nested_literal, is_finite
from coppice.learning.arrays import matrix_to_list_array
from coppice.learning.trees.histograms import HistogramLayout
from coppice.operators.one_hot import level_size_bytes, feature_as_level
from coppice.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    row_count,
    top_per_group,
    total,
)
from coppice.operators.profile import split_features_by_type
from coppice.runtime import ExecutionLimits, materialize, ship_package

# A level is frequent if it covers more than this fraction of a fold's rows, so a feature has at most
# 1 / fraction frequent levels per fold.
_FREQUENT_LEVEL_FRACTION = 2.0**-12

_FEATURE_KEYS = ["fold", "feature_no"]
_RESERVED_NAMES = {"row_id", "label", "fold", "side", "codes", "scores", "neighbors"}


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns and their encoding options.

    Attributes:
        text: categorical columns.
        numbers: numeric columns; columns that are in neither list are dropped.
        fill: fill value for null categorical values; if unset, null is a separate level.
        max_bins: bins per numeric feature. A quantile bin that contains a frequent value is split in two, and the
            extra bin does not count towards this limit.
    """

    text: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    fill: str | None = None
    max_bins: int = 255

    def __post_init__(self) -> None:
        if not self.text and not self.numbers:
            raise ValueError("a model needs at least one input column")
        if self.max_bins < 2:
            raise ValueError("a number needs at least two bins")
        if reserved := _RESERVED_NAMES.intersection((*self.text, *self.numbers)):
            raise ValueError(
                f"these names cannot be inputs: {', '.join(sorted(reserved))}"
            )

    @classmethod
    def by_type(
        cls, rows: DataFrame, features: Sequence[str], **options
    ) -> FeatureSpec:
        categorical_cols, numeric_cols = split_features_by_type(rows, features)
        return cls(tuple(categorical_cols), tuple(numeric_cols), **options)

    def coordinates(self) -> Column:
        """Return the unbinned numeric features for distance-based or linear learners. Missing values become 0."""
        numeric_cols = [F.col(name).cast("double") for name in self.numbers]
        return F.array(
            *[F.when(is_finite(c), c).otherwise(0.0) for c in numeric_cols]
        ).cast("array<double>")


@dataclass(frozen=True)
class Encoding:
    """The fitted encodings of all folds.

    Attributes:
        vocabulary: the ``code`` of each ``fold``, ``feature_no`` and ``level``, and whether the level is
            ``frequent``. It is kept as a DataFrame because the number of levels is unbounded.
        vocabulary_bytes: per categorical feature, the size of all its levels and of its frequent levels.
        n_levels: per fold, the cardinality of each categorical feature.
        edges: per fold, the bin edges of each numeric feature.
    """

    inputs: FeatureSpec
    vocabulary: DataFrame
    vocabulary_bytes: list[list[int]]
    n_levels: dict[int, list[int]]
    edges: dict[int, list[list[float]]]

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: FeatureSpec) -> Encoding:
        """Fit every ``fold`` of ``train_df`` in one pass. Quantiles are exact, so the bins are deterministic."""
        bins_df = materialize(_compute_bins(train_df, inputs))
        summary_df = bins_df.groupBy("fold", "feature_no").agg(
            F.count("*").alias("size"),
            F.array(
                F.sum(level_size_bytes()),
                F.sum(level_size_bytes() * F.col("frequent").cast("int")),
            ).alias("bytes"),
            F.sort_array(F.collect_list("edge")).alias("edges"),
        )
        summary_rows = summary_df.collect()
        n_categorical = len(inputs.text)
        n_levels = {row.fold: [0] * n_categorical for row in summary_rows}
        edges = {row.fold: [[] for _ in inputs.numbers] for row in summary_rows}
        vocabulary_bytes = np.zeros((n_categorical, 2), int)
        for row in summary_rows:
            if row.feature_no < n_categorical:
                vocabulary_bytes[row.feature_no] += row.bytes
                n_levels[row.fold][row.feature_no] = row.size
            else:
                edges[row.fold][row.feature_no - n_categorical] = row.edges
        vocabulary = bins_df.filter(F.col("feature_no") < n_categorical).drop("edge")
        return cls(inputs, vocabulary, vocabulary_bytes.tolist(), n_levels, edges)

    def layout(self, fold: int) -> HistogramLayout:
        widths = [n + 1 for n in self.n_levels[fold]] + [
            len(edges) + 2 for edges in self.edges[fold]
        ]
        return HistogramLayout(tuple(widths), len(self.inputs.text))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``codes`` column using the encoding fitted for each row's ``fold``.

        Levels are looked up in a single size-checked broadcast table. If a feature is too large to broadcast in full,
        only its rare levels are resolved by a shuffle join; rows that already matched are salted to avoid skew.
        """
        full_features, frequent_only = self._broadcast_features()
        is_broadcast = F.col("feature_no").isin(full_features) | (
            F.col("feature_no").isin(frequent_only) & F.col("frequent")
        )
        lookup_cols = F.struct(*_FEATURE_KEYS, "level").alias("_key"), F.col("code")
        broadcast_df = F.broadcast(
            self.vocabulary.filter(is_broadcast).select(*lookup_cols)
        )
        encoded_df, codes = rows, []
        for i, name in enumerate(self.inputs.text):
            join_key = F.struct(
                "fold",
                F.lit(i).alias("feature_no"),
                feature_as_level(name, self.inputs.fill).alias("level"),
            )
            encoded_df = encoded_df.withColumn("_key", join_key).join(
                broadcast_df.toDF("_key", f"_code{i}"), "_key", "left"
            )
            code_cols = [f"_code{i}"]
            if i not in full_features:
                salt = F.when(F.isnull(f"_code{i}"), 0).otherwise(
                    F.spark_partition_id() + 1
                )
                shuffle_df = self.vocabulary.filter(F.col("feature_no") == i).select(
                    *lookup_cols
                )
                shuffle_df = shuffle_df.select(
                    F.struct("_key", F.lit(0).alias("salt")), "code"
                ).toDF("_key", f"_far{i}")
                encoded_df = encoded_df.withColumn(
                    "_key", F.struct("_key", salt.alias("salt"))
                )
                encoded_df = encoded_df.join(shuffle_df.hint("merge"), "_key", "left")
                code_cols.append(f"_far{i}")
            codes.append(F.coalesce(*code_cols, F.lit(0)))
        codes = F.array(*codes).cast("array<int>")
        if self.inputs.numbers:
            codes = F.concat(codes, self._bin_codes())
        return encoded_df.select(*rows.columns, codes.alias("codes"))

    def _broadcast_features(self) -> tuple[list[int], list[int]]:
        """Return the categorical features to broadcast in full, and those to broadcast with frequent levels only.

        The broadcast budget is allocated to the smallest features first.
        """
        remaining_bytes = ExecutionLimits.of(
            self.vocabulary.sparkSession
        ).broadcast_bytes
        full_features = []
        frequent_only = []
        for (total_bytes, frequent_bytes), i in sorted(
            zip(self.vocabulary_bytes, range(len(self.inputs.text)))
        ):
            if total_bytes <= remaining_bytes:
                full_features.append(i)
                remaining_bytes -= total_bytes
            elif frequent_bytes <= remaining_bytes:
                frequent_only.append(i)
                remaining_bytes -= frequent_bytes
        return full_features, frequent_only

    def _bin_codes(self) -> Column:
        """Bin the numeric features in a UDF; NumPy's binary search is several times faster than Spark expressions."""
        edges = self.edges

        def find_bins(fold: pa.Array, *numeric_cols: pa.Array) -> pa.Array:
            folds = fold.to_numpy()
            codes = np.zeros((len(fold), len(numeric_cols)), np.int32)
            for i, column in enumerate(numeric_cols):
                values = column.to_numpy(zero_copy_only=False)
                for fold_id in np.unique(folds).tolist():
                    rows = np.flatnonzero((folds == fold_id) & ~np.isnan(values))
                    codes[rows, i] = 1 + np.searchsorted(
                        edges[fold_id][i], values[rows]
                    )
            return matrix_to_list_array(codes)

        ship_package(self.vocabulary.sparkSession)
        return F.arrow_udf(find_bins, "array<int>")(
            "fold", *[F.col(n).cast("double") for n in self.inputs.numbers]
        )


def _compute_bins(train_df: DataFrame, inputs: FeatureSpec) -> DataFrame:
    """Return one row per fold, feature and ``code``, with its categorical ``level`` or lower bin ``edge``."""

    def to_value_struct(level: Column, number: Column) -> Column:
        return F.struct(
            level.cast("string").alias("level"), number.cast("double").alias("number")
        )

    value_structs = [
        to_value_struct(feature_as_level(name, inputs.fill), F.lit(None))
        for name in inputs.text
    ] + [
        to_value_struct(
            F.lit(None), F.when(is_finite(F.col(name).cast("double")), F.col(name))
        )
        for name in inputs.numbers
    ]
    values_df = train_df.select(
        "fold", F.posexplode(F.array(*value_structs)).alias("feature_no", "cell")
    )
    counts_df = materialize(
        values_df.groupBy(*_FEATURE_KEYS, "cell.level", "cell.number").count()
    )
    bin_rows = _rows_per_bin(counts_df, inputs.max_bins) if inputs.numbers else F.lit(1)
    has_own_bin = (F.isnull("number") | (F.col("count") >= F.col("bin_rows"))).cast(
        "int"
    )
    ranked_df = OrderedGroups(counts_df, _FEATURE_KEYS, ["level", "number"]).annotate(
        counts_df.withColumn("bin_rows", bin_rows),
        before={
            "rank": row_count(),
            "alone_below": total(has_own_bin),
            "shared_below": total(F.col("count") * (1 - has_own_bin)),
            "previous": max_aggregate("number"),
        },
        overall={"n_rows": total("count")},
    )
    numeric_bin = (
        2 * F.col("alone_below")
        + has_own_bin
        + F.floor(F.col("shared_below") / F.col("bin_rows"))
    )
    code = (
        (F.when(F.isnull("number"), F.col("rank")).otherwise(numeric_bin) + 1)
        .cast("int")
        .alias("code")
    )
    midpoint = F.col("previous") / 2 + F.col("number") / 2
    return ranked_df.groupBy(*_FEATURE_KEYS, "level", code).agg(
        F.min_by(midpoint, "rank").alias("edge"),
        F.max(F.col("count") > _FREQUENT_LEVEL_FRACTION * F.col("n_rows")).alias(
            "frequent"
        ),
    )


def _rows_per_bin(counts_df: DataFrame, max_bins: int) -> Column:
    """Return the target rows per bin, after each value with at least that many rows is assigned its own bin."""
    top_values_df = top_per_group(
        counts_df.dropna(subset="number"),
        _FEATURE_KEYS,
        [F.desc("count")],
        max_bins - 1,
    )
    top_counts_df = top_values_df.groupBy(*_FEATURE_KEYS).agg(
        F.sort_array(F.collect_list("count"), asc=False).alias("top")
    )
    totals_df = (
        counts_df.dropna(subset="number").groupBy(*_FEATURE_KEYS).agg(F.sum("count"))
    )
    bin_sizes = {}
    for fold, feature, top_counts, n_rows in top_counts_df.join(
        totals_df, _FEATURE_KEYS
    ).collect():
        remaining_rows = n_rows - np.cumsum([0, *top_counts])
        bin_sizes[f"{fold} {feature}"] = max(
            1.0, (remaining_rows / (max_bins - np.arange(len(remaining_rows)))).min()
        )
    return F.try_element_at(
        nested_literal(bin_sizes, "map<string, double>"),
        F.concat_ws(" ", *_FEATURE_KEYS),
    )
