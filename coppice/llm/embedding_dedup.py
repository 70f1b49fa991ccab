"""Find near-duplicate vectors by exact cosine similarity, prefiltered by int8 dot products with strict error bounds.

A unit vector is quantised as ``x = scale * code + e``. For two such vectors, the dot product of the scaled codes
differs from the cosine similarity by at most ``|e_x| + |e_y| + |e_x| |e_y|`` (Cauchy-Schwarz). Only candidate pairs
that could reach the threshold within that bound are recomputed in double precision, so the result matches an exact
all-pairs comparison.

Each label's distinct vectors are split into slices of bounded size, and each pair of slices (a tile) is one task. Tasks
return neighbor counts and local components, never pairs. The cost is quadratic in the distinct vectors per label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.columns import is_finite
from coppice.learning.arrays import (
    deserialize,
    serialize,
    matrix_to_list_array,
    to_matrix,
)
from coppice.llm.components import connected_components, union_links, with_component
from coppice.llm.frames import salted_join, checkpoint_frame, alias_passthrough_columns
from coppice.llm.linking import tile_bytes
from coppice.runtime import ship_package, get_shuffle_partitions

_CODE_RANGE = 127
# Covers rounding error in the few single-precision operations that scale a dot product and add the error bounds.
_ROUNDING_TOLERANCE = 1e-5
_MATMUL_BLOCK_SIZE = 512
_MAX_BATCH_CELLS = 1 << 21


class QuantisedVectors(NamedTuple):
    """Quantised unit vectors: the int8 code, scale factor and L2 norm of the quantisation error for each."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scaled = _rescale_vectors(vectors)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / _CODE_RANGE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def part(self, rows: slice) -> QuantisedVectors:
        return QuantisedVectors(*(column[rows] for column in self))

    def upper_bounds(self, other: QuantisedVectors) -> np.ndarray:
        """Return a matrix of upper bounds on the pairwise cosine similarities with ``other``."""
        # Compute the integer dot products with BLAS, using a float type wide enough to represent all sums exactly.
        dtype = (
            np.float32 if self.codes.shape[1] * _CODE_RANGE**2 < 1 << 24 else np.float64
        )
        bounds = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        bounds *= np.outer(self.scales.astype(dtype), other.scales.astype(dtype))
        bounds += np.outer(
            (1 + self.errors).astype(dtype), (1 + other.errors).astype(dtype)
        )
        bounds += _ROUNDING_TOLERANCE - 1
        return bounds


def find_cosine_duplicates(vectors_df: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Find near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Two rows are linked if they share a non-null ``label`` and their ``embedding`` values have the same dimension and a
    cosine similarity of at least ``threshold``. Vectors that are null, empty or all zeros, or that contain a null or
    non-finite value, are never linked. ``component_id`` is the smallest id in the connected component, and ``kept``
    flags the rows with that id. Duplicate rows are linked to each other and get the same result. ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1]")
    ship_package(vectors_df.sparkSession)
    is_valid = (
        F.forall("embedding", is_finite)
        & F.exists("embedding", lambda x: x != 0)
        & F.isnotnull("label")
    )
    flagged_df = alias_passthrough_columns(
        vectors_df, "vec_id", "label", "embedding"
    ).select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.coalesce(is_valid, F.lit(False)).alias("usable"),
    )
    valid_df = flagged_df.filter("usable")
    nodes_df = valid_df.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes_df = checkpoint_frame(
        nodes_df.withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("embedding")}
        )
    )

    matches_df = checkpoint_frame(_compare_tiles(nodes_df, threshold))
    components_df = connected_components(
        matches_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = checkpoint_frame(
        with_component(nodes_df, components_df)
        .join(degrees_df, "node", "left")
        .fillna(0, "links")
    )
    component_ids_df = nodes_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    linked_df = salted_join(
        valid_df,
        salted_join(nodes_df, component_ids_df, ["component"]),
        ["label", "embedding"],
    )
    linked_df = linked_df.select(
        "vec_id",
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    result_df = linked_df.union(
        flagged_df.filter("NOT usable").select("vec_id", F.lit(0), "vec_id")
    )
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _compare_tiles(nodes_df: DataFrame, threshold: float) -> DataFrame:
    group_keys = ["label", "length"]
    n_partitions = get_shuffle_partitions(nodes_df.sparkSession)
    slice_counts_df = nodes_df.groupBy(*group_keys).agg(
        F.ceil(F.sum("length") * 4 / tile_bytes(nodes_df)).alias("slices")
    )
    assigned_df = salted_join(nodes_df, slice_counts_df, group_keys).withColumn(
        "slice", F.pmod(F.xxhash64("node"), F.col("slices"))
    )
    slice_keys = [*group_keys, "slices", "slice"]

    def quantise_slice(members: pa.Table) -> pa.Table:
        codes, scales, errors = QuantisedVectors.of(to_matrix(members["embedding"]))
        passthrough = {name: members[name] for name in ("node", "copies", "embedding")}
        payload = serialize(
            pa.table(
                passthrough
                | {
                    "code": matrix_to_list_array(codes),
                    "scale": scales,
                    "error": errors,
                }
            )
        )
        return members.select(slice_keys)[:1].append_column(
            "members", pa.array([payload])
        )

    slices_df = assigned_df.groupBy(*slice_keys).applyInArrow(
        quantise_slice, assigned_df.select(*slice_keys).schema.add("members", "binary")
    )
    tiles_df = slices_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).select(
        *group_keys,
        F.least("slice", "partner").alias("row"),
        F.greatest("slice", "partner").alias("column"),
        "members",
    )
    grouped_tiles = tiles_df.repartition(
        n_partitions, *group_keys, "row", "column"
    ).groupBy(*group_keys, "row", "column")
    return grouped_tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold), "node long, root long, links long"
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare vectors within one slice or between two, returning each linked node's local root and link count."""
    if len(tile) == 1 and tile["row"][0] != tile["column"][0]:
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("node", "root", "links")}
        )
    slices = [deserialize(payload.as_py()) for payload in tile["members"]]
    members = pa.concat_tables(slices)
    nodes = members["node"].to_numpy()
    row_counts = members["copies"].to_numpy()
    vectors = _rescale_vectors(to_matrix(members["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    quantised = QuantisedVectors(
        to_matrix(members["code"]),
        members["scale"].to_numpy(),
        members["error"].to_numpy(),
    )

    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for i, j in _iter_candidate_pairs(quantised, len(slices[0]), threshold):
        is_match = (
            np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j])
            >= threshold
        )
        i, j = i[is_match], j[is_match]
        np.add.at(degrees, i, row_counts[j])
        np.add.at(degrees, j, row_counts[i])
        roots = union_links(roots, i, j)
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _iter_candidate_pairs(
    vectors: QuantisedVectors, n_left: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose similarity upper bound reaches ``threshold``.

    The first ``n_left`` vectors are compared with the remaining vectors, or with each other if none remain.
    """
    n_vectors, n_dimensions = vectors.codes.shape
    block_size = _MATMUL_BLOCK_SIZE
    batch_size = max(1, _MAX_BATCH_CELLS // n_dimensions)
    for row_start in range(0, n_left, block_size):
        row_block = vectors.part(slice(row_start, min(row_start + block_size, n_left)))
        for col_start in range(
            row_start if n_left == n_vectors else n_left, n_vectors, block_size
        ):
            i, j = np.nonzero(
                row_block.upper_bounds(
                    vectors.part(slice(col_start, col_start + block_size))
                )
                >= threshold
            )
            upper_triangle = np.flatnonzero(row_start + i < col_start + j)
            for start in range(0, len(upper_triangle), batch_size):
                batch_indices = upper_triangle[start : start + batch_size]
                yield row_start + i[batch_indices], col_start + j[batch_indices]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector exactly by a power of two to avoid overflow or underflow when squaring."""
    doubles = vectors.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])
