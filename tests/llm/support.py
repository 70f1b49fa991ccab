"""Synthetic documents and brute-force helpers shared across test modules."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from coppice.llm.words import WORD_PATTERN

SYLLABLES = "ka lo mi ne su ta ri po den vel zor üm éa".split()
# Tokenizer edge cases: unusual whitespace, characters that compose or change length, and special tokens.
EDGE_CASE_TEXTS = [
    "It's  a\ttest,  isn't it?\r\n\r\n  We'll see. 'S 12,345.6",
    "é ́ Å ΟΔΟΣ. İstanbul ẞ ﬁ 각",
    "漢字、かな。\n　 カナ    x\u0085 y \x1c z\x00 ᠎ q",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>. <|ENDOFTEXT|> <|endof",
    "👩‍👩‍👧 🙂🙂 !!!!!!!! ....... aaaaaaaaaaaaaaaaa 0000000",
    "   ",
    "\n",
]
# Column names that operators use internally, or that differ from an input column only in case.
CLASHING_NAMES = """row node address chunk payload digest size content order shard epoch score kept n_lines n_removed
    n_tokens ids tie copies lane component usable held_out carried_5 TEXT a.b""".split()


def random_text(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(text, n_edits, seed):
    """Return a copy of ``text`` with ``n_edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def edge_case_rows():
    """Return rows with nulls, empty and very long texts, an exact duplicate, and different texts sharing an id."""
    long_text = random_text(40_000, "long")
    return [
        *[
            (900, None),
            (901, ""),
            (902, " \n\t"),
            (None, random_text(30, "unnamed")),
            (None, None),
        ],
        *[(903, random_text(40, "twice"))] * 2,
        *[(904, random_text(25, "one")), (904, random_text(25, "other")), (-5, "word")],
        *[(905, long_text), (906, long_text + " more")],
    ]


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding clashing columns."""
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(n_partitions))


def with_clashing_columns(df):
    return df.select(
        "*", *[F.lit(f"extra {name}").alias(name) for name in CLASHING_NAMES]
    )


def row_multiset(df, *columns):
    """Collect a DataFrame into a multiset of row tuples, converting list values to tuples."""
    indices = [df.columns.index(name) for name in columns or df.columns]
    rows = ([row[index] for index in indices] for row in df.collect())
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def words_of(text):
    return re.findall(WORD_PATTERN, text or "")


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def brute_force_components(n_nodes, has_edge):
    """Return the connected components of the nodes in ``range(n_nodes)`` by testing all pairs."""
    components = []
    for node in range(n_nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(other, node) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [sum(adjacent, []) + [node]]
    return components
