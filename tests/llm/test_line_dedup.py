import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import line_dedup, linking
from coppice.llm.edit_distance import (
    edit_distance,
    within_edit_distance,
    within_edit_distances,
)
from coppice.llm.line_dedup import (
    FuzzyLineConfig,
    deduplicate_lines,
    drop_repeated_lines,
)
from tests.llm.support import (
    row_multiset,
    documents,
    make_near_duplicate,
    brute_force_components,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def levenshtein_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def fingerprints(lines):
    return FuzzyLineConfig().fingerprints(pa.array(lines))


def brute_force(rows):
    """Deduplicate lines by comparing all pairs on edit similarity alone."""
    entries = [
        (i, n, line)
        for i, text in sorted(rows)
        for n, line in enumerate(text.split("\n"))
    ]
    entries = [entry for entry in entries if re.search(r"\w", entry[-1])]
    lines = [" ".join(re.findall(r"\w+", line.lower())) for *_, line in entries]

    def is_linked(i, j):
        return 10 * edit_distance(lines[i], lines[j]) <= max(
            len(lines[i]), len(lines[j])
        )

    removed = {
        entries[i][:2]
        for group in brute_force_components(len(entries), is_linked)
        for i in sorted(group)[1:]
    }
    return Counter(
        (
            i,
            "\n".join(
                line for n, line in enumerate(text.split("\n")) if (i, n) not in removed
            ),
        )
        for i, text in rows
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("abé", max_size=4), st.text("abé", max_size=4), st.integers(0, 5)
        ),
        max_size=6,
    )
)
def test_edit_distance_and_threshold_check_match_reference(parts):
    a, b = (
        "".join(part[side] + random_text(part[2], 0) for part in parts)
        for side in (0, 1)
    )
    distance = levenshtein_distance(a, b)
    assert edit_distance(a, b) == distance
    assert within_edit_distance(a, b, distance) and not within_edit_distance(
        a, b, distance - 1
    )


def test_batched_edit_distance_check_is_exact_at_threshold():
    rng, pairs = random.Random(0), [
        ("", ""),
        ("", "a"),
        ("\0a", "a\0\0"),
        ("a" * 70, ""),
    ]
    for _ in range(400):
        a = b = "".join(rng.choices("abcdé😀", k=rng.choice([3, 40, 200, 700, 1100])))
        for _ in range(rng.randrange(8)):
            pos = rng.randint(0, len(b))
            b = (
                b[:pos]
                + "x" * rng.choice([0, 0, 1, 31, 32])
                + b[pos + rng.choice([0, 0, 1, 31, 32]) :]
            )
        pairs.append((a, b))
    line = random_text(100, 0)
    pairs += [
        ("#" * shift + line, line + "#" * (63 - shift + extra))
        for shift in range(64)
        for extra in (0, 1)
    ]
    distances = [edit_distance(a, b) for a, b in pairs]
    assert all(within_edit_distances(pairs, distances))
    assert not any(
        within_edit_distances(pairs, [distance - 1 for distance in distances])
    )
    assert within_edit_distances([], []) == []


def test_within_edit_distance_handles_very_long_lines():
    line = random_text(30_000, 1)
    assert within_edit_distance(
        line, make_near_duplicate(line, 900, 1), len(line) // 10
    )
    assert not within_edit_distance(line, random_text(30_000, 2), len(line) // 10)


def candidate_match_rate(left_lines, right_lines):
    a = fingerprints(left_lines)
    b = fingerprints(right_lines)
    return (
        (a == b)[:, FuzzyLineConfig().band_places].all(axis=2).any(axis=1)
        & FuzzyLineConfig().plausible(a, b)
    ).mean()


def with_typos(line, n_edits, seed):
    """Corrupt a line with synthetic typos: random character substitutions, insertions and deletions."""
    rng, chars = random.Random(seed), list(line)
    for pos in rng.sample(range(len(chars)), n_edits):
        chars[pos] = rng.choice(["q", chars[pos] + "x", ""])
    return "".join(chars)


@pytest.mark.parametrize("n_changed", [1, 10, 40, 120])
def test_fingerprint_hamming_distance_is_proportional_to_ngram_jaccard_distance(
    n_changed,
):
    lines = [
        "".join(chr(0x4E00 + 50 * line + i) for i in range(240)) for line in range(200)
    ]
    a = fingerprints([line[:120] for line in lines])
    b = fingerprints(
        [line[120 : 120 + n_changed] + line[n_changed:120] for line in lines]
    )
    n_shared = max(0, 117 - n_changed)
    assert np.bitwise_count(a ^ b).mean() / 8 == pytest.approx(
        (1 - n_shared / (242 - n_shared)) / 2, abs=0.02
    )


@pytest.mark.parametrize("n_words", [8, 15, 30, 300])
@pytest.mark.parametrize(("chars_per_edit", "floor"), [(20, 1.0), (10, 0.99)])
def test_candidate_recall_with_scattered_typos(n_words, chars_per_edit, floor):
    lines = [random_text(n_words, i) for i in range(1000)]
    near_duplicates = [
        with_typos(line, len(line) // chars_per_edit, i) for i, line in enumerate(lines)
    ]
    assert candidate_match_rate(lines, near_duplicates) >= floor


@pytest.mark.parametrize(
    "sizes", [{}, {"taskRows": 190}], ids=["whole lanes", "crowded lanes"]
)
def test_dedup_with_scattered_typos_matches_brute_force(spark, limits, sizes):
    lines, footer = [random_text(8 + i, i) for i in range(40)], random_text(
        40, "footer"
    )
    lines += [with_typos(line, len(line) // 12, i) for i, line in enumerate(lines)]
    rows = list(enumerate(lines + [with_typos(footer, 1, i) for i in range(190)]))
    with limits(**sizes):
        result = row_multiset(
            deduplicate_lines(documents(spark, rows)), "doc_id", "text"
        )
    assert result == brute_force(rows) and sum(bool(text) for _, text in result) == 41


@pytest.mark.parametrize(
    ("n_words", "floor"), [(8, 0.65), (15, 0.88), (30, 0.98), (300, 0.99)]
)
def test_line_with_edited_word_matches_original_but_not_unrelated_lines(n_words, floor):
    lines = [random_text(n_words, i) for i in range(1000)]
    assert (
        candidate_match_rate(
            lines, [make_near_duplicate(line, 1, i) for i, line in enumerate(lines)]
        )
        >= floor
    )
    assert candidate_match_rate(lines[1:], lines[:-1]) == 0


def test_fingerprints_are_independent_of_batching():
    lines = [
        random_text(size, i)
        for i, size in enumerate(
            [0, 1, 5, 5, 5, 700, 700, 1023, 1024, 5000, *[40] * 100]
        )
    ]
    assert np.array_equal(
        fingerprints(lines), np.concatenate([fingerprints([line]) for line in lines])
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"chunkBytes": 5_000, "tileBytes": 30_000}], ids=["whole", "tiled"]
)
def test_duplicate_groups_match_brute_force(spark, limits, sizes):
    footer = random_text(60, "footer")
    chain = [random_text(50, "chain")]
    for step in range(60):
        chain.append(make_near_duplicate(chain[-1], 1, step))
    # Rotations have nearly identical fingerprints, but only those with close offsets are within the edit threshold.
    words = random_text(60, "ring").split()
    rotated = [
        " ".join(words[offset:] + words[:offset])
        for offset in (0, 1, 2, 20, 21, 22, 23, 40, 41, 50) * 6
    ]
    rows = [
        (
            i,
            f"{random_text(20, i)}\n\n{make_near_duplicate(footer, i % 9, i)}\n---\n{chain[i]}\n{rotated[i]}",
        )
        for i in range(60)
    ]
    with limits(**sizes):
        result = deduplicate_lines(documents(spark, rows))
    assert row_multiset(result, "doc_id", "text") == brute_force(rows)
    assert sum(row.n_removed for row in result.collect()) > 120


def test_large_duplicate_cluster_is_not_replicated_per_band(spark, monkeypatch):
    footer = random_text(40, "footer")
    original_links_between = linking._links_between_groups
    member_counts = []

    def links_between_spy(members, *args):
        member_counts.append(members.count())
        return original_links_between(members, *args)

    monkeypatch.setattr(linking, "_links_between_groups", links_between_spy)
    result = deduplicate_lines(
        documents(spark, [(i, with_typos(footer, 2, i)) for i in range(400)])
    )
    assert [row.doc_id for row in result.collect() if row.text] == [0]
    assert sum(member_counts) < 400


def test_replication_of_lines_sharing_a_passage_is_bounded_by_leads_setting(
    spark, monkeypatch
):
    passage = random_text(14, "passage")
    original_links_between = linking._links_between_groups
    replica_counts = Counter()

    def links_between_spy(members, *args):
        replica_counts.update(row.node for row in members.collect())
        return original_links_between(members, *args)

    monkeypatch.setattr(linking, "_links_between_groups", links_between_spy)
    lines = [f"{passage} {random_text(8, i)}" for i in range(150)]
    rows = list(
        enumerate(lines + [with_typos(line, 5, i) for i, line in enumerate(lines[:30])])
    )
    assert row_multiset(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == brute_force(rows)
    assert 1 < max(replica_counts.values()) <= FuzzyLineConfig().leads


def test_prefilter_has_no_false_negatives_and_few_false_positives():
    config = FuzzyLineConfig()
    lines = [random_text(30, i) for i in range(200)]
    a = fingerprints(lines)
    b = fingerprints([with_typos(line, i // 4, i) for i, line in enumerate(lines)])
    passed = config.may_be_plausible(
        config.outlines(a)[:, :, None], config.outlines(b)[:, None, :]
    )
    plausible = (a[:, None] == b[None]).sum(axis=2) >= config.min_equal_bytes
    assert passed[plausible].all() and 100 < plausible.sum() <= passed.sum() < 250


def test_identical_lines_are_fingerprinted_once(monkeypatch):
    lines = [random_text(9, 0), "", random_text(9, 1)]
    original_features = line_dedup._features
    batch_sizes = []
    expected = np.tile(fingerprints(lines), (50, 1))
    monkeypatch.setattr(
        line_dedup,
        "_features",
        lambda batch: batch_sizes.append(len(batch)) or original_features(batch),
    )
    assert np.array_equal(fingerprints(lines * 50), expected) and batch_sizes == [3]


def test_fingerprints_are_shuffled_in_batches(spark, monkeypatch):
    original_by_task = linking.by_task
    shuffled_counts = []
    monkeypatch.setattr(
        linking,
        "by_task",
        lambda rows, n: shuffled_counts.append(rows.count())
        or original_by_task(rows, n),
    )
    lines = [random_text(20, i) for i in range(1000)]
    rows = list(
        enumerate(lines + [with_typos(line, 2, i) for i, line in enumerate(lines)])
    )
    result = deduplicate_lines(documents(spark, rows))
    assert sorted(row.doc_id for row in result.collect() if row.text) == list(
        range(1000)
    )
    assert 0 < sum(shuffled_counts) < len(rows)


@pytest.mark.parametrize(
    "sizes", [{}, {"taskRows": 2}], ids=["whole lanes", "crowded lanes"]
)
def test_lines_match_at_maximum_allowed_length_difference(spark, limits, sizes):
    lines = [random_text(200, i).replace(" ", "")[: 9 * i] for i in range(4, 24)]
    longer_lines = [
        line + "漢" * (len(line) // 9 + i % 2) for i, line in enumerate(lines)
    ]
    rows = list(enumerate([f"--- {line} ---" for line in lines] + longer_lines))
    with limits(**sizes):
        result = row_multiset(
            deduplicate_lines(documents(spark, rows), FuzzyLineConfig(leads=4)),
            "doc_id",
            "text",
        )
    assert result == brute_force(rows) and sum(bool(text) for _, text in result) == 30


@pytest.mark.parametrize("share_passive", [0, 0.5, 0.99])
def test_bucket_yields_exactly_the_length_compatible_pairs(share_passive):
    config = FuzzyLineConfig()
    rng = np.random.default_rng(0)
    text_ids = rng.integers(2, size=1500)
    is_passive = rng.random(1500) < share_passive
    sketches = fingerprints([random_text(30, 0), random_text(30, 1)])[text_ids]
    lengths = 50 + rng.geometric(0.03, 1500)
    _, buckets = next(linking._iter_shard_buckets(sketches, lengths, 0, config))
    pairs, is_remaining = linking._prefilter_pairs(
        config.outlines(sketches), buckets, is_passive[buckets.order], config
    )
    length_compatible = 10 * abs(lengths[:, None] - lengths) <= np.maximum(
        lengths[:, None], lengths
    )
    expected = np.argwhere(
        np.triu(
            length_compatible
            & (text_ids[:, None] == text_ids)
            & ~(is_passive[:, None] & is_passive),
            1,
        )
    )
    assert (
        sorted(np.sort(np.hstack(list(pairs)).T).tolist()) == expected.tolist()
        and not is_remaining.any()
    )


@pytest.mark.parametrize("n_edits", [100, 200, 400])
def test_batched_check_is_exact_on_long_lines_without_scalar_fallback(
    monkeypatch, n_edits
):
    lines = [random_text(n_edits + 7 * i, i) for i in range(20)]
    pairs = [(line, with_typos(line, n_edits, i)) for i, line in enumerate(lines)]
    pairs += [
        ("#" * shift + lines[0], lines[0] + "#" * (n_edits - shift))
        for shift in range(0, n_edits + 1, 10)
    ]
    distances = [edit_distance(a, b) for a, b in pairs]
    monkeypatch.delattr("coppice.llm.edit_distance.within_edit_distance")
    assert all(within_edit_distances(pairs, distances))
    assert not any(
        within_edit_distances(pairs, [distance - 1 for distance in distances])
    )


def test_dedup_ignores_case_punctuation_and_whitespace(spark):
    rows = [
        (2, "own line\nALL rights  reserved!\r\n"),
        (1, "All rights reserved.\n\nall-rights-reserved"),
    ]
    result = deduplicate_lines(documents(spark, rows))
    assert sorted(result.collect()) == [
        (1, "All rights reserved.\n", 2, 1),
        (2, "own line\n", 2, 1),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows()
    expected = [(i, "" if i == 906 else text) for i, text in rows]
    expected[expected.index(rows[5])] = (903, "")
    assert row_multiset(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(expected)
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_drop_repeated_lines_removes_emptied_documents_and_updates_lengths(spark):
    rows = [
        (1, "a b\nc", 5),
        (2, "c\nd é", 5),
        (3, "a b\n\nc", 6),
        (4, None, None),
        (5, "", 0),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert row_multiset(deduped_df, "doc_id", "text", "n_chars") == Counter(
        [rows[0], (2, "d é", 3), *rows[3:]]
    )
