import hashlib
import itertools
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from coppice.llm import exact_dedup
from coppice.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import row_multiset, documents, id_order, edge_case_rows

# All short strings over a two-letter alphabet, covering every way that blocks, pairs and unpaired tails can match.
SHORT_TEXTS = [
    "".join(letters) for n in range(8) for letters in itertools.product("ab", repeat=n)
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            i,
            min(ids, key=id_order),
            len(ids),
            i == min(ids, key=id_order),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for i in ids
    )


def test_identities_distinguish_all_texts_regardless_of_partitioning(spark):
    text_variants = [
        "a b",
        "a\t\r\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "a b",
        "A b",
        "a\0",
        "é é",
        "é  é",
    ]
    rows = [
        *enumerate(SHORT_TEXTS + SHORT_TEXTS[::3] + text_variants + ["abab"] * 200),
        (7, "bbbbbb"),
        (7, "bbbbbb"),
    ]
    result = find_exact_duplicates(documents(spark, rows), block_bytes=2)
    assert row_multiset(result.drop("identity")) == brute_force(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert row_multiset(
            find_exact_duplicates(documents(spark, rows[::-1], 5), block_bytes=2)
        ) == row_multiset(result)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_sort_prefix = exact_dedup._sort_prefix
    monkeypatch.setattr(
        exact_dedup,
        "_sort_prefix",
        lambda seed: original_sort_prefix(seed) if seed else F.length("key") * 0,
    )
    rows = list(enumerate(SHORT_TEXTS * 2))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert row_multiset(
            find_exact_duplicates(documents(spark, rows), block_bytes=4).drop(
                "identity"
            )
        ) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_handles_edge_cases_and_empty_input(spark):
    assert row_multiset(
        find_exact_duplicates(documents(spark, edge_case_rows())).drop("identity")
    ) == brute_force(edge_case_rows())
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
