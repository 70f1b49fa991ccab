import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coppice.llm.suffix_tree import SuffixTreeConfig, score_texts
from tests.llm.support import documents, id_order, edge_case_rows, random_text, words_of

TREE = SuffixTreeConfig(min_count=4, min_divergence=0.5)
HELD_OUT = "doc_id % 4 = 0"


def paths(text):
    """Yield each token with its context suffixes, shortest first. ``None`` marks both the start and end of the text."""
    tokens = [None, *(word.encode().lower() for word in words_of(text)), None]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - depth : pos])
            for depth in range(min(pos, TREE.max_depth) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.next = defaultdict(Counter)
        for token, contexts in (step for text in texts for step in paths(text)):
            for context in contexts:
                self.next[context][token] += 1
        self.total = Counter(
            {context: counts.total() for context, counts in self.next.items()}
        )
        candidates = [
            context
            for context in self.next
            if context and self.total[context] >= TREE.min_count
        ]
        self.retained = {
            context
            for context in candidates
            if self.divergence(context) >= TREE.min_divergence
        }

    def divergence(self, context):
        gain = 0
        for token, count in self.next[context].items():
            context_prob, suffix_prob = (
                (self.next[c][token] - 1) / (self.total[c] - 1)
                for c in (context, context[1:])
            )
            gain += (
                count
                * round(
                    256
                    * math.log(1 - TREE.skew + TREE.skew * context_prob / suffix_prob)
                )
                if suffix_prob
                else 0
            )
        return gain / 256

    def probability(self, token, context):
        counts = self.next[context]
        total = self.total[context]
        if not context:
            return (counts[token] + 1) / (total + len(counts) + 1)
        backoff_mass = (
            TREE.discount * len(counts) * self.probability(token, context[1:])
        )
        return (max(counts[token] - TREE.discount, 0) + backoff_mass) / total

    def scores(self, text):
        steps = [
            (token, max(self.retained.intersection(contexts), key=len, default=()))
            for token, contexts in paths(text)
        ]
        return (
            len(steps),
            sum(token in self.next[()] for token, _ in steps),
            self.total[()],
            sum(math.log10(self.probability(token, ())) for token, _ in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
            sum(len(context) for _, context in steps) / len(steps),
        )


def phrases(seed):
    """Generate synthetic text in which some words depend on up to three preceding words."""
    rng = random.Random(seed)
    choices = [
        "The cat sat on mats",
        "a dog sat on logs",
        "É sat down",
        "é the end",
        random_text(2, seed),
    ]
    return " ".join(rng.choices(choices, k=rng.randint(0, 9)))


@pytest.mark.parametrize("chunk_bytes", [1 << 22, 1500])
def test_scores_match_reference_implementation(spark, limits, chunk_bytes):
    rows = [(i, phrases(i)) for i in range(150)] + edge_case_rows()
    held_out_flags = [i is not None and i % 4 == 0 for i, _ in rows]
    tree = ReferenceSuffixTree(
        text for (_, text), held_out in zip(rows, held_out_flags) if not held_out
    )
    assert {len(context) for context in tree.retained} == {1, 2, 3}
    with limits(chunkBytes=chunk_bytes):
        scored = score_texts(documents(spark, rows), F.expr(HELD_OUT), TREE).collect()
    expected = [
        (i, held_out, *tree.scores(text))
        for (i, text), held_out in zip(rows, held_out_flags)
    ]
    for actual_row, expected_row in zip(
        *(
            sorted(results, key=lambda row: (id_order(row[0]), row[5]))
            for results in (scored, expected)
        )
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )
    assert len(scored) == len(rows)


def test_default_config_retains_divergent_context_seen_twice(spark):
    rows = [
        (1, "rare pair"),
        (2, "rare pair"),
        (3, " ".join(f"w{i}" for i in range(200))),
        (4, "rare pair"),
    ]
    scored = (
        score_texts(documents(spark, rows), F.expr(HELD_OUT)).filter("held_out").first()
    )
    assert scored.mean_depth == 1 and scored.score > scored.base_score + 3


def test_smoothed_probabilities_sum_to_one():
    tree = ReferenceSuffixTree(map(phrases, range(60)))
    for context in tree.retained:
        assert sum(
            tree.probability(token, context) for token in [*tree.next[()], "unknown"]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    assert score_texts(documents(spark, [(1, "a b")]), F.lit(True)).collect() == [
        (1, True, 3, 0, 0, 0.0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), F.lit(False)).isEmpty()
