import math
from collections import Counter

import numpy as np
import pytest

from coppice.learning.trees.draws import splitmix64
from coppice.llm import linking
from coppice.llm.weighted_minhash import (
    WeightedMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    row_multiset,
    documents,
    make_near_duplicate,
    brute_force_components,
    id_order,
    edge_case_rows,
    random_text,
    words_of,
)


def brute_force(rows):
    shingle_counts = []
    for _, text in rows:
        words = words_of(text and text.lower())
        shingle_counts.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        )
    doc_freq = Counter(
        shingle for doc_counts in shingle_counts for shingle in doc_counts
    )
    idf = {
        freq: round(256 * (1 - 0.5 * math.log(freq) / math.log(len(rows))))
        for freq in set(doc_freq.values())
    }
    weights = [
        {
            key: round((1 + math.log(n)) * idf[doc_freq[key]])
            for key, n in doc_counts.items()
        }
        for doc_counts in shingle_counts
    ]
    totals = [sum(doc_weights.values()) for doc_weights in weights]

    def is_linked(i, j):
        intersection = sum(
            min(weights[i][key], weights[j][key])
            for key in weights[i].keys() & weights[j].keys()
        )
        return intersection / (totals[i] + totals[j] - intersection) >= 0.8

    clusters = [
        sorted((rows[i][0] for i in component), key=id_order)
        for component in brute_force_components(len(rows), is_linked)
    ]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in clusters
        for rank, doc_id in enumerate(ids)
    )


def corpus():
    """Build a corpus of borderline near-duplicates, a chain of successive edits, and texts sharing only a passage."""
    base = random_text(200, "base")
    passage = random_text(120, "passage")
    texts = [random_text(150, "chain")]
    for step in range(25):
        texts.append(make_near_duplicate(texts[-1], 2, step))
    texts += [
        base,
        base.upper(),
        *[
            make_near_duplicate(base, 1 + i % 7, 100 + i)
            for i in range(90)
            for _ in range(1 + i % 2)
        ],
    ]
    texts += [f"{passage} {random_text(40, i)}" for i in range(30)]
    texts += [
        "two words",
        "Two  words",
        "two other words",
        "la " * 50,
        "la " * 52,
        "la " * 99,
    ]
    return [*zip(range(800, 0, -1), texts), *edge_case_rows()]


def test_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    minhash = WeightedMinHash(bands=100, band_samples=10)
    for size in (3, 40, 2000):
        shingles, (a, b) = (
            splitmix64(np.arange(size)),
            rng.uniform(1, 30, (2, size)).astype(np.float32) ** 2,
        )
        collision_rate = (
            minhash.samples(shingles, a) == minhash.samples(shingles, b)
        ).mean()
        assert collision_rate == pytest.approx(
            np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"chunkBytes": 20_000, "tileBytes": 40_000}], ids=["whole", "tiled"]
)
def test_clusters_match_brute_force(spark, limits, sizes):
    with limits(**sizes):
        assert row_multiset(
            cluster_near_duplicates(documents(spark, corpus()))
        ) == brute_force(corpus())


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs = documents(spark, edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and row_multiset(
        deduped_df
    ) <= row_multiset(docs)
    assert row_multiset(deduped_df, "doc_id") == Counter(
        (i,) for i in (900, None, 903, 904, 904, -5, 905)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert cluster_near_duplicates(documents(spark, rows)).collect() == [
        (1, 1, 1, True)
    ] * len(rows)


def test_duplicates_already_linked_via_hubs_need_no_extra_payload_batches(
    spark, monkeypatch
):
    base = random_text(2000, "base")
    original_deal_into_tiles = linking._deal_into_tiles
    batches = []
    monkeypatch.setattr(linking, "_WAVE_BYTES", 1 << 20)
    monkeypatch.setattr(
        linking,
        "_deal_into_tiles",
        lambda batch: batches.append(batch) or original_deal_into_tiles(batch),
    )
    clusters = cluster_near_duplicates(
        documents(spark, [(i, make_near_duplicate(base, 1, i)) for i in range(12)])
    )
    assert (
        row_multiset(clusters, "class_id", "class_size") == {(0, 12): 12}
        and len(batches) == 1
    )
