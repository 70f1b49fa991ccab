import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coppice.llm.mixing import (
    MixtureConfig,
    cycling_weights,
    hypergeometric,
    mix_documents,
    mix_report,
    named_weights,
    split_quotas,
)
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    words_of,
)

MIXTURE = MixtureConfig(
    cycling_weights(3, 1, 2), budget=1.5, max_epochs=2, block_docs=3, min_shards=5
)
SOURCES = {"Web": 200, "books": 60, "code": 90, "news": 3, "é": 120, None: 40}
ROWS = [
    (1000 * k + i, random_text(5 + i % 17, i), name)
    for k, (name, n) in enumerate(SOURCES.items())
    for i in range(n)
]


def reference_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while True:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped := [
                name
                for name in weights
                if words_per_weight * weights[name] > 2 * source_sizes[name]
            ]
        ):
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


@pytest.mark.parametrize("sizes", [{}, {"sliceRows": 2}], ids=["whole", "sliced"])
def test_sources_are_sampled_to_target_sizes(spark, limits, sizes):
    rows = [*ROWS, (-1, None, "empty")]
    with limits(**sizes):
        report = {
            row.doc_id: row
            for row in mix_report(documents(spark, rows), MIXTURE).collect()
        }
    source_words, sampled_words = Counter(), Counter()
    for doc_id, text, source in rows:
        source_words[source] += len(words_of(text))
        sampled_words[source] += report[doc_id].taken
    targets = reference_targets(source_words)
    for doc_id, text, source in rows:
        size = len(words_of(text))
        assert report[doc_id][1:4] == pytest.approx(
            (size, source_words[source], targets[source])
        )
        assert report[doc_id].taken in (0, size, 2 * size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= 21 / 2
        for source in source_words
    )


def test_mix_matches_report_regardless_of_partitioning(spark):
    rows = ROWS + [(*row, "odd") for row in edge_case_rows()[:-2]]
    docs = documents(spark, rows)
    report = mix_report(documents(spark, rows[::-1], 7), MIXTURE)
    mixed = mix_documents(docs, MIXTURE)
    assert row_multiset(report, "doc_id") == row_multiset(docs, "doc_id")
    assert row_multiset(mixed, "doc_id") == row_multiset(
        report.select("doc_id", F.explode("shards")), "doc_id"
    )
    assert (
        mixed.columns == docs.columns
        and row_multiset(mixed).keys() <= row_multiset(docs).keys()
    )
    assert len({row.source for row in mixed.take(40)}) >= 4
    assert not any(
        keyword in mixed._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_excludes_unweighted_sources_and_enforces_max_epochs(spark):
    rows = [(*row, "wanted") for row in edge_case_rows()] + [
        (1, "not drawn", "other"),
        (2, "nor this", None),
    ]
    report = mix_report(
        documents(spark, rows),
        MixtureConfig(named_weights({"wanted": 1}), budget=9, max_epochs=3),
    )
    assert all(
        row.taken == (0 if row.doc_id in (1, 2) else 3 * row.size)
        for row in report.collect()
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (F.lit(n).cast("long") for n in (20, 7, 16))
    counts = row_multiset(
        spark.range(20_000).select(hypergeometric(population, successes, draws, "id"))
    )
    expected_pmf = {
        (k,): math.comb(7, k) * math.comb(13, 16 - k) / math.comb(20, 16)
        for k in range(3, 8)
    }
    assert {k: n / 20_000 for k, n in counts.items()} == pytest.approx(
        expected_pmf, abs=0.012
    )


def test_split_quotas_is_exact_and_matches_global_shuffle_variance(spark):
    quotas, n_shards = [30_000, 1, 9_000, 777], 150
    allocations = split_quotas(
        spark.createDataFrame(enumerate(quotas), "rank long, quota long"), n_shards, 0
    ).toPandas()
    for rank, group in allocations.sort_values("shard").groupby("rank"):
        assert [*group["first"], quotas[rank]] == [0, *group["count"].cumsum()]
    shard_sizes = allocations.groupby("shard")["count"].sum()
    assert len(shard_sizes) == n_shards and shard_sizes.max() - shard_sizes.min() <= 1
    fraction = quotas[0] / sum(quotas)
    assert allocations[allocations["rank"] == 0]["count"].var() == pytest.approx(
        shard_sizes.mean() * fraction * (1 - fraction), rel=0.35
    )


def test_empty_input_returns_empty_report(spark):
    assert mix_report(documents(spark, []), MIXTURE).isEmpty()
