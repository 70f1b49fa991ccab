import math
from collections import Counter

import numpy as np
import pytest

from coppice.llm.embedding_dedup import QuantisedVectors, find_cosine_duplicates
from tests.llm.support import (
    row_multiset,
    brute_force_components,
    id_order,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, threshold):
    def has_edge(i, j):
        (_, x, label), (_, y, other_label) = rows[i], rows[j]
        if (
            i == j
            or label is None
            or label != other_label
            or not x
            or not y
            or len(x) != len(y)
        ):
            return False
        if (
            not all(value is not None and math.isfinite(value) for value in x + y)
            or not any(x)
            or not any(y)
        ):
            return False
        return np.divide(x, math.hypot(*x)) @ np.divide(y, math.hypot(*y)) >= threshold

    expected = Counter()
    for component in brute_force_components(len(rows), has_edge):
        component_id = min((rows[i][0] for i in component), key=id_order)
        for i in component:
            expected[
                rows[i][0],
                sum(has_edge(i, j) for j in range(len(rows))),
                component_id,
                rows[i][0] == component_id,
            ] += 1
    return expected


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantised_upper_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(0).standard_t(2, (200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(vectors)
    slack = quantised.upper_bounds(quantised) - unit_vectors @ unit_vectors.T
    assert quantised.codes.dtype == np.int8 and slack.min() > 0 and slack.mean() < 0.12


@pytest.mark.parametrize("tile_bytes", [1 << 20, 900])
def test_cosine_duplicates_match_brute_force(spark, limits, tile_bytes):
    rng = np.random.default_rng(1)
    # Clusters with cosine similarities near the threshold, plus a chain in which only adjacent vectors match.
    vectors = rng.normal(size=(6, 16))[rng.integers(0, 6, 200)] + rng.normal(
        0, 0.14, (200, 16)
    )
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    rows += [(300 - i, [math.cos(0.19 * i), math.sin(0.19 * i)], 0) for i in range(12)]
    rows += [(400 + i, rows[0][1], 0) for i in range(20)] + [
        rows[3],
        (None, rows[5][1], 1),
        (500, rows[0][1], None),
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1e300, 0.0],
        [1e-300, -0.0],
    ]
    rows += [(600 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    with limits(tileBytes=tile_bytes):
        result = find_cosine_duplicates(
            with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
        )
    assert row_multiset(result) == brute_force(rows, 0.98)


def test_counts_each_pair_once_across_multiple_matrix_products(spark):
    rows = [(i, [1.0, i * 1e-5], 0) for i in range(1100)]
    assert row_multiset(
        find_cosine_duplicates(spark.createDataFrame(rows, SCHEMA)),
        "n_links",
        "component_id",
    ) == {(1099, 0): 1100}


def test_empty_input_returns_no_rows(spark):
    assert find_cosine_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()
