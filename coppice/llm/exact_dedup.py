"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. All blocks are sorted, and a block's name is its dense rank. Adjacent names are
then paired and ranked in the same way, level by level, until each text has a single name. Two texts get the same name
at the same level if and only if they are equal, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.columns import nested_literal
from coppice.llm.frames import salted_join, checkpoint_frame, select_texts
from coppice.runtime import ship_package

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_LEVEL_BITS = 6
# ``place`` is an item's index among its text's ``width`` items. ``digest`` only distinguishes texts that share an ID.
_ITEM_COLUMN_TYPES = {
    "doc_id": "long",
    "digest": "binary",
    "copies": "long",
    "width": "long",
    "place": "long",
}


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group documents with identical text and mark the ones to keep.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity``.

    Texts are compared after collapsing each run of ASCII whitespace to one space. Null texts are treated as empty.
    ``keep_id`` is the smallest ID in a group, or null if all its IDs are null. ``kept`` marks the rows with that ID, so
    duplicate rows get the same result, and each counts towards ``group_size``. ``identity`` identifies the text within
    this input only. Long texts are never truncated, and other columns are ignored.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    ship_package(docs.sparkSession)
    texts = checkpoint_frame(_assign_text_identities(select_texts(docs), block_bytes))
    groups = texts.groupBy("identity").agg(
        F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    rows = salted_join(texts, groups, ["identity"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "identity",
    )


def _assign_text_identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    normalised = texts.select(
        "doc_id",
        F.regexp_replace("text", _IRREGULAR_SPACE, " ").cast("binary").alias("bytes"),
    )
    with_metadata = normalised.withColumns(
        {
            "digest": F.unhex(F.sha2("bytes", 256)),
            "copies": F.lit(1).cast("long"),
            "width": F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)),
        }
    )
    block = F.substring(
        "bytes", (F.col("place") * block_bytes + 1).cast("int"), block_bytes
    )
    items = with_metadata.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    levels = [_assign_key_ranks(items.select(*_ITEM_COLUMN_TYPES, block.alias("key")))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_key_ranks(_pair_adjacent_items(levels[-1].filter("width > 1")))
        )
    identities_by_level = [
        ranked.filter("width = 1").withColumn(
            "identity", F.shiftleft("name", _LEVEL_BITS) + level
        )
        for level, ranked in enumerate(levels)
    ]
    return reduce(DataFrame.union, identities_by_level).select(
        "doc_id", "digest", "copies", "identity"
    )


def _pair_adjacent_items(ranked: DataFrame) -> DataFrame:
    """Pair adjacent items to build the next level. An odd trailing item stays unpaired; duplicate rows are merged."""
    is_left = F.col("place") % 2 == 0
    left = F.min(F.when(is_left, F.col("name")))
    right = F.min(F.when(~is_left, F.col("name")))
    parent_cols = [
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ]
    pairs = ranked.groupBy("doc_id", "digest", *parent_cols).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.concat_ws(" ", left, right).cast("binary").alias("key"),
    )
    return pairs.select(*_ITEM_COLUMN_TYPES, "key")


def _sort_prefix(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "key")


def _assign_key_ranks(items: DataFrame) -> DataFrame:
    """Replace each ``key`` with ``name``, its global dense rank when ordered by hash and then by bytes.

    The hash only keeps the sampled range boundaries small. Equal keys can span partitions, so a hot key is spread over
    many tasks. Each task ranks its keys locally and emits its first and last key, which determine the per-task rank
    offsets. If two keys have a hash collision at a partition boundary, the sort is retried with a new seed.
    """
    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in _ITEM_COLUMN_TYPES.items())
        + ", key binary, task long, rank long"
    )
    for seed in itertools.count():
        prefixed = items.withColumn("prefix", _sort_prefix(seed))
        ordered = prefixed.repartitionByRange(
            "prefix", "doc_id", "place"
        ).sortWithinPartitions("prefix", "key")
        ranked = checkpoint_frame(
            ordered.drop("prefix").mapInArrow(_rank_sorted_keys, schema)
        )

        hash_window = Window.partitionBy(_sort_prefix(seed))
        boundaries = ranked.dropna(subset="key").withColumns(
            {
                "continues": F.min("task").over(hash_window) < F.col("task"),
                "clashes": F.min("key").over(hash_window) != F.col("key"),
            }
        )
        task_stats = sorted(
            boundaries.groupBy("task")
            .agg(F.max("rank") + 1, F.max("continues"), F.max("clashes"))
            .collect()
        )
        if not any(has_collision for *_, has_collision in task_stats):
            break

    offsets = [0] * (task_stats[-1].task + 1 if task_stats else 0)
    n_ranks = 0
    for task, n_distinct, overlaps_previous, _ in task_stats:
        offsets[task] = n_ranks - overlaps_previous
        n_ranks = offsets[task] + n_distinct
    global_rank = F.get(
        nested_literal(offsets, "array<long>"), F.col("task").cast("int")
    ) + F.col("rank")
    return ranked.filter(F.isnull("key")).select(
        *_ITEM_COLUMN_TYPES, global_rank.alias("name")
    )


def _rank_sorted_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each item with its partition-local rank and a null key, plus the first and last items with their keys."""
    last_row = None
    for batch in batches:
        keys = batch["key"]
        is_new_key = np.empty(len(batch), bool)
        is_new_key[0] = last_row is not None and keys[0] != last_row["key"][0]
        is_new_key[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(
            zero_copy_only=False
        )
        ranks = np.cumsum(is_new_key) + (
            0 if last_row is None else last_row["rank"][0].as_py()
        )
        partition_ids = np.full(len(batch), TaskContext.get().partitionId())
        ranked = pa.record_batch(
            [*batch.columns, partition_ids, ranks],
            [*batch.column_names, "task", "rank"],
        )
        if last_row is None:
            yield ranked[:1]
        last_row = ranked.take([len(batch) - 1])
        yield ranked.set_column(
            len(_ITEM_COLUMN_TYPES), "key", pa.nulls(len(batch), keys.type)
        )
    if last_row is not None:
        yield last_row
