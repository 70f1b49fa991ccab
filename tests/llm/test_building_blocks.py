import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coppice.llm import key_sums
from coppice.llm.arrays import BinaryBuffer, distinct_hashes, sort_hashes
from coppice.llm.chunks import ChunkStore
from coppice.llm.components import connected_components
from coppice.llm.frames import salted_join, alias_passthrough_columns, select_texts
from coppice.llm.key_sums import pack_integers, unpack_integers
from coppice.llm.words import HashedWords
from tests.llm.support import documents, random_text, words_of


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-200, 200)))
def test_packed_integers_round_trip(values):
    packed = pack_integers(
        np.array(values, np.int64), np.array([0, len(values) // 2, len(values)])
    )
    assert unpack_integers(packed).tolist() == values


@given(st.lists(st.none() | st.text("ab\0é \t\n\x1c", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = HashedWords.of(
        BinaryBuffer.of(pa.array(["skipped", *texts], pa.string())[1:])
    )
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("fan_in", [1000, 3], ids=["direct", "through relays"])
def test_chunks_receive_global_counts_with_one_owner_per_key(
    spark, limits, monkeypatch, fan_in
):
    monkeypatch.setattr(key_sums, "FAN_IN", fan_in)
    rows = [(i, random_text(60, i)) for i in range(40)] + [(40, "")]

    def count_words(chunk):
        return np.unique(
            HashedWords.of(BinaryBuffer.of(chunk.rows["text"])).hashes,
            return_counts=True,
        )

    with limits(chunkBytes=900):
        chunks = ChunkStore.of(select_texts(documents(spark, rows))).with_sums(
            count_words
        )
    owned_counts = chunks.map(
        lambda chunk: pa.table({"n": chunk.sums[0].totals[chunk.sums[0].owns, 0]}),
        "n long",
    )
    expected = Counter(word for _, text in rows for word in words_of(text))
    assert chunks.count > 10
    assert sorted(row.n for row in owned_counts.collect()) == sorted(expected.values())


def test_map_does_not_shuffle_chunks_or_their_sums(spark, limits):
    def count_words(chunk):
        return np.unique(
            HashedWords.of(BinaryBuffer.of(chunk.rows["text"])).hashes,
            return_counts=True,
        )

    with limits(chunkBytes=900):
        chunks = ChunkStore.of(
            select_texts(documents(spark, [(i, random_text(60, i)) for i in range(20)]))
        ).with_sums(count_words)
    owned_counts = chunks.map(
        lambda chunk: pa.table({"n": chunk.sums[0].totals[chunk.sums[0].owns, 0]}),
        "n long",
    )
    assert sum(row.n for row in owned_counts.collect()) == 1200
    assert (
        "Exchange" not in owned_counts._jdf.queryExecution().executedPlan().toString()
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20)))
def test_distinguishes_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    np.testing.assert_equal(
        distinct_hashes(hashes), np.unique(hashes, return_inverse=True)
    )


def test_connected_components_of_chain_star_and_dense_graphs_across_batches(
    spark, limits
):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(1000, 1001 + i) for i in range(200)]
        + [(-1, -1), (-2, -3), (-3, -2)]
    )
    edges += [(2000 + rng.randrange(20), 2000 + rng.randrange(20)) for _ in range(200)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    try:
        with limits(taskRows=60):
            labels = connected_components(
                spark.createDataFrame(edges, "a long, b long").repartition(4)
            ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = defaultdict(list)
    for node, component in sorted(labels):
        groups[component].append(node)
    expected = [range(-3, -1), [-1], range(151), range(1000, 1201), range(2000, 2020)]
    assert list(groups.values()) == [list(group) for group in expected]
    assert all(component in nodes for component, nodes in groups.items())


def test_skewed_join_key_is_salted(spark):
    skewed_df = spark.range(8000).select(
        "id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    joined = salted_join(skewed_df, spark.range(-1, 100).toDF("key"), ["key"])
    assert joined.count() == joined.distinct().count() == 4050
    assert "explode(sequence" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="text"):
        alias_passthrough_columns(spark.range(1).toDF("doc_id"), "doc_id", "text")


@pytest.mark.parametrize("size", [0, 1, 255, 256, 70_000])
@pytest.mark.parametrize("bound", [1000, 2**64])
def test_sort_hashes_returns_sorted_values_and_stable_argsort(size, bound):
    hashes = np.random.default_rng(0).integers(0, bound, size, np.uint64)
    np.testing.assert_equal(
        sort_hashes(hashes), (np.sort(hashes), hashes.argsort(kind="stable"))
    )
    np.testing.assert_equal(
        distinct_hashes(hashes), np.unique(hashes, return_inverse=True)
    )
