"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree grows one level per pass, extending only contexts that occur repeatedly. A context is then retained if its
next-word distribution diverges from that of its own suffix, and each word is predicted from the longest retained suffix
of its history. The full tree is never materialized: each corpus chunk fetches only the counts along its own paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.learning.trees.blocks import cache_sized_slices
from coppice.learning.trees.draws import splitmix64
from coppice.llm.arrays import (
    BinaryBuffer,
    distinct_hashes,
    from_byte_planes,
    sizes_to_offsets,
    enable_memory_reuse,
    segment_sums,
    to_byte_planes,
)
from coppice.llm.chunks import Chunk, ChunkStore
from coppice.llm.frames import alias_passthrough_columns
from coppice.llm.key_sums import KeyTotals
from coppice.llm.words import HashedWords

_END_TOKEN_HASH = splitmix64(np.array([1]))[0]
_ROOT_CONTEXT_HASH = np.zeros(1, np.uint64)
# Divergences are summed in fixed point (multiples of 1 / _UNITS_PER_NAT) so that totals do not depend on chunking.
_UNITS_PER_NAT = 256


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Parameters for growing, pruning and smoothing the tree.

    Attributes:
        max_depth: maximum number of words in a context.
        min_count: minimum training count for a candidate context. A context seen once cannot pass the divergence
            test, so at 2 pruning depends on that test alone.
        min_divergence: minimum log-likelihood gain of a candidate over its suffix, in nats, summed over all its
            occurrences. Estimates are leave-one-out, so a context gains nothing by memorizing words seen only once.
        skew: weight of the context when the test mixes it with its suffix. Mixing keeps the divergence finite.
        discount: amount subtracted from each observed word count and reassigned to the suffix's distribution
            (interpolated absolute discounting).
    """

    max_depth: int = 3
    min_count: int = 2
    min_divergence: float = 3.0
    skew: float = 0.25
    discount: float = 0.9

    def __post_init__(self) -> None:
        if (
            self.max_depth < 0
            or self.min_count < 2
            or not (0 < self.skew < 1 and 0 < self.discount <= 1)
        ):
            raise ValueError(
                "needs max_depth >= 0, min_count >= 2, skew in (0, 1) and discount in (0, 1]"
            )


def score_texts(
    docs: DataFrame, held_out: Column, tree: SuffixTreeConfig = SuffixTreeConfig()
) -> DataFrame:
    """Train on the rows of ``docs`` where ``held_out`` is false or null, and score all rows.

    Tokens are the ASCII-lowercased words plus one end token. Words and contexts are identified by 64-bit hashes.
    Returns one row per input row:

    - ``doc_id``, ``held_out`` and ``n_tokens``;
    - ``n_known``, the number of its tokens seen in training, and ``train_tokens``, the size of the training set;
    - ``base_score``, the log10 probability under the root alone: a unigram model with add-one smoothing and a
      single class for out-of-vocabulary words;
    - ``score``, the log10 probability under the tree, and ``mean_depth``, the mean length of the contexts used.

    A null or empty text yields only the end token, and long texts are not truncated. Duplicate rows are each trained
    on and scored. Without training rows, all scores are 0. Other columns are used only to evaluate ``held_out``.
    """
    flagged = docs.select(F.coalesce(held_out, F.lit(False)).alias("held_out"), "*")
    rows = alias_passthrough_columns(flagged, "doc_id", "text", "held_out").select(
        F.col("doc_id").cast("long"), "text", "held_out"
    )
    chunks = ChunkStore.of(rows, _ChunkTokens.pack)
    for _ in range(tree.max_depth + 1):
        chunks = chunks.with_sums(partial(_count_next_level, tree=tree))
    for depths in _context_depth_slices(tree):
        chunks = chunks.with_sums(
            partial(_context_statistics, tree=tree, depths=depths), width=2
        )
    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double, mean_depth double"""
    return chunks.map(partial(_score_chunk, tree=tree), schema)


class _ChunkTokens(NamedTuple):
    """The tokens of a chunk, dictionary-encoded as indices into its sorted ``vocabulary`` of hashes."""

    offsets: np.ndarray
    trains: np.ndarray
    vocabulary: np.ndarray
    numbers: np.ndarray

    @staticmethod
    def pack(rows: pa.RecordBatch) -> pa.Table:
        """Tokenize a batch of texts and serialize it into a single row that :meth:`of` can read back."""
        words = HashedWords.of(BinaryBuffer.of(pc.ascii_lower(rows["text"])))
        vocabulary, token_ids = distinct_hashes(
            np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH)
        )
        list_columns = {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": words.counts + 1,
        }
        plane_columns = {
            "gaps": np.diff(vocabulary, prepend=np.uint64(0)).astype("<u8"),
            "numbers": token_ids.astype("<u4"),
        }
        return pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(rows)], values)
                for name, values in list_columns.items()
            }
            | {name: [to_byte_planes(values)] for name, values in plane_columns.items()}
        )

    @classmethod
    def of(cls, chunk: Chunk) -> _ChunkTokens:
        enable_memory_reuse()
        held_out, n_tokens = (
            np.asarray(chunk.rows[name][0].values) for name in ("held_out", "n_tokens")
        )
        vocabulary = np.cumsum(
            from_byte_planes(chunk.rows["gaps"][0].as_buffer(), "<u8")
        )
        token_ids = from_byte_planes(
            chunk.rows["numbers"][0].as_buffer(), "<u4"
        ).astype(np.int64)
        return cls(
            sizes_to_offsets(n_tokens),
            np.repeat(~held_out, n_tokens),
            vocabulary,
            token_ids,
        )


class _ContextLevel(NamedTuple):
    """One tree level. ``at`` holds the token positions that have a candidate context of this length.

    An event is a (context, next token) pair. Each context is itself the previous token's event in the parent level:
    ``context_of`` indexes those parent events, and ``context_counts`` holds their training counts.
    """

    at: np.ndarray
    context_of: np.ndarray
    context_counts: np.ndarray
    events: np.ndarray
    event_of: np.ndarray


def _levels(
    chunk: Chunk, tokens: _ChunkTokens, tree: SuffixTreeConfig
) -> Iterator[_ContextLevel]:
    """Yield levels from the root down, as long as the chunk has the aggregated counts of the parent level.

    Each text's end token doubles as its start token, so it serves as the context of the text's first token.
    """
    positions = np.arange(len(tokens.numbers))
    ends = tokens.offsets[1:] - 1
    has_next = np.ones(len(positions), bool)
    has_next[ends] = False
    train_tokens = chunk.sums[0].totals[0] if chunk.sums else np.zeros(1, np.int64)
    level = _ContextLevel(
        positions,
        np.broadcast_to(0, positions.shape),
        train_tokens,
        tokens.vocabulary,
        tokens.numbers,
    )
    yield level
    for depth, sums in enumerate(chunk.sums[: tree.max_depth]):
        counts = sums.totals[1:, 0]
        is_frequent = (counts >= tree.min_count).take(level.event_of)
        frequent_idx = np.flatnonzero(
            is_frequent & has_next.take(level.at) if depth else is_frequent
        )
        context_ids = level.event_of.take(frequent_idx)
        positions = level.at.take(frequent_idx)
        positions += 1
        if depth == 0:
            positions[frequent_idx.searchsorted(ends[is_frequent[ends]])] = (
                tokens.offsets[:-1][is_frequent[ends]]
            )
        hashes = np.empty(len(positions), np.uint64)
        for block in cache_sized_slices(len(positions)):
            word_hashes = tokens.vocabulary.take(tokens.numbers.take(positions[block]))
            np.add(
                splitmix64(level.events.take(context_ids[block])),
                word_hashes,
                out=hashes[block],
            )
        level = _ContextLevel(positions, context_ids, counts, *distinct_hashes(hashes))
        yield level


def _count_next_level(
    chunk: Chunk, tree: SuffixTreeConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next level's event hashes and training counts, with the total prepended under the root key."""
    tokens = _ChunkTokens.of(chunk)
    level = next(islice(_levels(chunk, tokens, tree), len(chunk.sums), None))
    counts = np.bincount(
        level.event_of.compress(tokens.trains.take(level.at)),
        minlength=len(level.events),
    )
    return np.concatenate([_ROOT_CONTEXT_HASH, level.events]), np.insert(
        counts, 0, counts.sum()
    )


def _iter_level_counts(
    level: _ContextLevel, sums: KeyTotals
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a level's token positions, context ids, event counts and context counts in cache-sized blocks."""
    for block in cache_sized_slices(len(level.at)):
        context_ids = level.context_of[block]
        event_counts = sums.totals[1:, 0].take(level.event_of[block])
        yield level.at[block], context_ids, event_counts, level.context_counts.take(
            context_ids
        )


def _context_depth_slices(tree: SuffixTreeConfig) -> list[slice]:
    """Return the depths to aggregate in each pass: one at a time to bound shuffle size, with the root in the first."""
    return [
        slice(0, 2),
        *(slice(depth, depth + 1) for depth in range(2, tree.max_depth + 1)),
    ]


def _used_context_mask(level: _ContextLevel) -> np.ndarray:
    """Return the indices of the parent level's events that this level uses as contexts."""
    is_used = np.zeros(len(level.context_counts), bool)
    is_used[level.context_of] = True
    return np.flatnonzero(is_used)


def _leave_one_out_probabilities(
    event_counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Estimate each token's probability given its context, excluding the token's own occurrence."""
    return np.maximum(event_counts - 1, 0) / np.maximum(context_counts - 1, 1)


def _context_statistics(
    chunk: Chunk, tree: SuffixTreeConfig, depths: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Compute this chunk's partial sums of each context's distinct successor count and divergence from its suffix."""
    tokens = _ChunkTokens.of(chunk)
    levels = list(islice(_levels(chunk, tokens, tree), depths.stop))
    keys = []
    partial_sums = []
    if depths.start == 0:
        keys = [_ROOT_CONTEXT_HASH]
        partial_sums = [[[np.count_nonzero(chunk.sums[0].owns[1:]), 0]]]
    for depth in range(max(1, depths.start), len(levels)):
        parent = levels[depth - 1]
        level = levels[depth]
        sums = chunk.sums[depth]
        event_to_context = np.empty(
            len(level.events), np.min_scalar_type(len(parent.events))
        )
        event_to_context[level.event_of] = level.context_of.astype(
            event_to_context.dtype
        )
        n_successors = np.bincount(
            event_to_context.compress(sums.owns[1:]), minlength=len(parent.events)
        )

        divergences = np.zeros_like(n_successors)
        suffix_probs = np.zeros(len(tokens.numbers))
        for positions, _, *counts in _iter_level_counts(parent, chunk.sums[depth - 1]):
            suffix_probs[positions] = _leave_one_out_probabilities(*counts)
        for positions, context_ids, *counts in _iter_level_counts(level, sums):
            baseline = suffix_probs.take(positions)
            valid_idx = np.flatnonzero(tokens.trains.take(positions) & (baseline > 0))
            gains = np.log(
                1
                - tree.skew
                + tree.skew
                * _leave_one_out_probabilities(*counts).take(valid_idx)
                / baseline.take(valid_idx)
            )
            np.add.at(
                divergences,
                context_ids.take(valid_idx),
                np.rint(gains * _UNITS_PER_NAT).astype(np.int64),
            )
        used_contexts = _used_context_mask(level)
        keys.append(parent.events.take(used_contexts))
        partial_sums.append(
            np.column_stack(
                [n_successors.take(used_contexts), divergences.take(used_contexts)]
            )
        )
    return np.concatenate(keys), np.concatenate(partial_sums)


def _score_chunk(chunk: Chunk, tree: SuffixTreeConfig) -> pa.Table:
    tokens = _ChunkTokens.of(chunk)
    top_stats, *deeper_stats = (
        sums.totals for sums in chunk.sums[tree.max_depth + 1 :]
    )
    train_tokens = chunk.sums[0].totals[0, 0]
    word_counts = chunk.sums[0].totals[1:, 0]
    unigram_probs = (word_counts + 1) / (train_tokens + top_stats[0, 0] + 1)

    smoothed = unigram_probs.take(tokens.numbers)
    depths = np.zeros(len(tokens.numbers))
    predicted = smoothed.copy()
    levels = islice(_levels(chunk, tokens, tree), 1, None)
    for depth, (level, stats) in enumerate(
        zip(levels, [top_stats[1:], *deeper_stats]), 1
    ):
        context_to_row = np.empty(
            len(level.context_counts), np.min_scalar_type(len(stats))
        )
        context_to_row[_used_context_mask(level)] = np.arange(
            len(stats), dtype=context_to_row.dtype
        )
        for positions, context_ids, event_counts, context_counts in _iter_level_counts(
            level, chunk.sums[depth]
        ):
            n_successors, divergences = stats.take(
                context_to_row.take(context_ids), axis=0
            ).T
            discounted = np.maximum(event_counts - tree.discount, 0)
            smoothed[positions] = (
                discounted + tree.discount * n_successors * smoothed.take(positions)
            ) / context_counts
            retained = positions.compress(
                divergences >= tree.min_divergence * _UNITS_PER_NAT
            )
            predicted[retained], depths[retained] = smoothed.take(retained), depth

    n_tokens = np.diff(tokens.offsets)
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"][0].values,
            "held_out": chunk.rows["held_out"][0].values,
            "n_tokens": n_tokens,
            "n_known": segment_sums(
                (word_counts > 0).take(tokens.numbers), tokens.offsets, np.int64
            ),
            "train_tokens": np.full(len(n_tokens), train_tokens),
            "base_score": segment_sums(
                np.log10(unigram_probs).take(tokens.numbers), tokens.offsets
            ),
            "score": segment_sums(np.log10(predicted), tokens.offsets),
            "mean_depth": segment_sums(depths, tokens.offsets) / n_tokens,
        }
    )
