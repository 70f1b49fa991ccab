"""Remove exact and near-duplicate lines across a corpus.

Each normalised line gets a SimHash fingerprint (Charikar, 2002), whose bytes are permuted several times and split into
LSH bands (Manku et al., 2007). Lines that collide in a band are verified by edit similarity, and the first occurrence
in each connected component is kept.

Each bit is the sign of a sparse random projection of the line's character n-grams, so an edit changes the same small
number of features regardless of its position. The projections are heavy-tailed (Li et al., 2013) and share their
magnitudes within a byte, so an edit changes a few bytes and leaves the rest intact. With equally weighted votes, it
would flip bits across the whole fingerprint and almost no band would match.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coppice.learning.trees.draws import splitmix64
from coppice.llm.arrays import (
    BinaryBuffer,
    enumerate_ragged,
    sizes_to_offsets,
    batch_slices,
    enable_memory_reuse,
    run_offsets,
    segment_sums,
    text_batch_slices,
    to_binary,
    to_list_array,
)
from coppice.llm.chunks import Chunk, ChunkStore
from coppice.llm.edit_distance import within_edit_distances
from coppice.llm.frames import alias_passthrough_columns
from coppice.llm.linking import find_similar_groups_sharded
from coppice.llm.packed import PackedRows
from coppice.llm.words import HashedWords

# Matches words in a lower-cased line. Every non-alphanumeric ASCII character is a delimiter.
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
# Characters of three or more bytes mostly belong to scripts without spaces, so each is treated as a separate word.
_WIDE_LEAD_BYTE = 0xE0
# The ``k``-th largest vote weight for a byte is about ``k ** -(2 ** _TAIL_SQUARINGS)`` times the largest.
_TAIL_SQUARINGS = 4
# Features of short lines vote in several rounds, with decreasing weight, until each byte averages this many votes.
_VOTES_PER_BYTE = 4
# Batch sizes that keep temporary arrays within a core's cache.
_VOTES_AT_ONCE, _BYTES_AT_ONCE = 1 << 16, 1 << 17
# A single vote determines a byte if it exceeds half the total weight by this factor, a margin for rounding error.
_MAJORITY_FACTOR = 1 + 1e-6
# A feature is an n-gram plus its zone (coarse position in the line). Edits barely shift positions, and including the
# zone greatly reduces the features shared by unrelated lines.
_GRAM, _ZONES = 5, 6
_NGRAM_BASE = 0x110001
_FEATURE_BITS = 40
# Number of standard deviations by which the fraction of matching bytes may fall below its mean.
_NUM_STD_DEVS = 3
# Bits per byte used for prefiltering, enough to distinguish nearly all unrelated fingerprints.
_SIGNATURE_BITS = 4


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Configuration for near-duplicate line matching.

    Attributes:
        similarity: minimum ``1 - edit distance / longer length`` for two normalised lines to match.
        sketch_bytes: fingerprint size in bytes.
        bands, band_bytes: number and size of the LSH bands sampled from a fingerprint. More or narrower bands improve
            recall, but narrower bands put more unrelated lines in each bucket.
        leads: number of bytes used round-robin as the first byte of a band. Each fingerprint is shuffled once per lead.

    Identical normalised lines are always detected. Near-duplicate detection is probabilistic, and recall is lowest
    when a pair has the maximum allowed edits and no two edits affect the same n-gram. With the defaults, recall is
    about 99% even in that case.
    """

    similarity: float = 0.9
    sketch_bytes: int = 128
    bands: int = 224
    band_bytes: int = 3
    leads: int = 16
    pairs_at_once: ClassVar[int] = 4096

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must lie in (0, 1]")
        if min(self.bands, self.leads) < 1 or not 1 <= self.band_bytes <= 8:
            raise ValueError("needs at least one lead and one block, of 1 to 8 bytes")
        if self.sketch_bytes <= self.leads or self.sketch_bytes % 8:
            raise ValueError("sketch_bytes must be a multiple of 8 above leads")

    @cached_property
    def band_places(self) -> np.ndarray:
        n_non_lead = self.sketch_bytes - self.leads
        n_positions = self.bands * (self.band_bytes - 1)
        sort_keys = splitmix64(
            np.arange((n_positions // n_non_lead + 1) * n_non_lead)
        ).reshape(-1, n_non_lead)
        non_lead_idx = self.leads + sort_keys.argsort().ravel()[:n_positions].reshape(
            self.bands, self.band_bytes - 1
        )
        return np.column_stack([np.arange(self.bands) % self.leads, non_lead_idx])

    @cached_property
    def min_equal_bytes(self) -> float:
        """Minimum number of matching fingerprint bytes for a candidate pair.

        A byte matches with probability equal to the Jaccard similarity of the feature sets, and each edit changes
        ``_GRAM`` features.
        """
        changed_fraction = min(1.0, _GRAM * (1 - self.similarity))
        jaccard = (1 - changed_fraction) / (1 + changed_fraction)
        return self.sketch_bytes * jaccard - _NUM_STD_DEVS * math.sqrt(
            self.sketch_bytes * jaccard * (1 - jaccard)
        )

    def fingerprints(self, lines: pa.Array) -> np.ndarray:
        """Return the SimHash of each normalised line as a row of bytes."""
        return self.summaries(lines)[0]

    def summaries(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint and character length of each normalised line, hashing identical lines only once."""
        encoded = lines.dictionary_encode()
        lines = _normalise_lines(encoded.dictionary)
        dict_indices = encoded.indices.to_numpy()
        sizes = pc.binary_length(lines).to_numpy() // 4
        order = np.argsort(sizes)
        lines, sketches = lines.take(order), np.empty(
            (len(lines), self.sketch_bytes), np.uint8
        )
        for batch in batch_slices(
            sizes[order] + _VOTES_PER_BYTE * self.sketch_bytes, _VOTES_AT_ONCE
        ):
            sketches[order[batch]] = _simhash(
                *_features(lines[batch]), self.sketch_bytes
            )
        return (
            sketches.take(dict_indices, axis=0),
            np.maximum(sizes - 1, 0)[dict_indices],
        )

    def longest_partners(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum length of a matching line, given that each extra character costs one edit."""
        return (lengths + 1e-3) / self.similarity

    def plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count((a == b).view(np.uint64)).sum(axis=1)
            >= self.min_equal_bytes
        )

    def outlines(self, sketches: np.ndarray) -> np.ndarray:
        """Pack the low bits of every sketch byte into bit planes of 64-bit words, one plane per bit."""
        padded = (
            np.pad(sketches, ((0, 0), (0, -self.sketch_bytes % 64)))
            if self.sketch_bytes % 64
            else sketches
        )
        planes = [
            np.packbits(padded & 1 << bit).view(np.uint64)
            for bit in range(_SIGNATURE_BITS)
        ]
        return np.ascontiguousarray(
            np.concatenate([plane.reshape(len(sketches), -1).T for plane in planes])
        )

    def may_be_plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Prefilter candidate pairs by their bit planes, since bytes whose low bits differ cannot match."""
        diff_bits = a ^ b
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(diff_bits.reshape(_SIGNATURE_BITS, -1), axis=0)
        )
        n_mismatches = mismatches.reshape(
            len(diff_bits) // _SIGNATURE_BITS, *diff_bits.shape[1:]
        ).sum(axis=0, dtype=np.uint16)
        return n_mismatches <= int(self.sketch_bytes - self.min_equal_bytes)

    def similar(self, pairs: Sequence[tuple[bytes, bytes]]) -> list[bool]:
        decode = cache(bytes.decode)
        line_pairs = [(decode(a), decode(b)) for a, b in pairs]
        max_edits = [
            math.floor((1 - self.similarity) * max(len(a), len(b)) + 1e-9)
            for a, b in line_pairs
        ]
        return within_edit_distances(line_pairs, max_edits)


def deduplicate_lines(
    docs: DataFrame, method: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines`` (lines with words) and ``n_removed``.

    Lines are split on line feeds and compared ignoring case, ASCII punctuation and spacing. From each group of similar
    lines, the first one in the document with the smallest ``doc_id`` is kept. Null IDs sort last, and among duplicate
    rows only one keeps its lines. Lines without words are always kept, and null and empty texts are unchanged. Long
    lines are never truncated, and other columns are ignored.
    """
    return _rewrite_documents(
        alias_passthrough_columns(docs, "doc_id", "text").select("doc_id", "text"),
        method,
    )


def drop_repeated_lines(
    docs: DataFrame, method: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Deduplicate lines as in :func:`deduplicate_lines`, dropping documents that lose all their lines with words.

    Updates ``n_chars`` if the column exists. All other columns pass through unchanged.
    """
    rows = alias_passthrough_columns(
        docs, "doc_id", "text", *{"n_chars"}.intersection(docs.columns)
    )
    deduped = _rewrite_documents(rows, method).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    if "n_chars" in rows.columns:
        length = F.length("text").cast(rows.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")),
        )
    return deduped.select(*rows.columns).toDF(*docs.columns)


def tokenize_lines(lines: pa.Array) -> HashedWords:
    """Normalise each line and split it into hashed words."""
    lowered = BinaryBuffer.of(pc.utf8_lower(lines))
    return HashedWords.of(
        lowered, _is_word_byte(lowered.data), lowered.data >= _WIDE_LEAD_BYTE
    )


def _rewrite_documents(rows: DataFrame, method: FuzzyLineConfig) -> DataFrame:
    chunks = ChunkStore.of(rows)
    schema = (
        "digest long, sketch binary, length int, doc_id long, rank long, address long"
    )
    occurrences = chunks.map(partial(_extract_line_occurrences, method=method), schema)
    first = F.min(
        F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", "rank", "address", "length"
        )
    ).alias("first")
    lines = occurrences.groupBy("digest", "sketch").agg(
        first, F.count("*").alias("centrality")
    )
    lines = PackedRows.of(
        lines.select("sketch", "centrality", "first.*").withColumnRenamed(
            "address", "node"
        )
    )

    labels = find_similar_groups_sharded(
        lines,
        method,
        partial(chunks.map, _extract_payloads, "node long, payload binary"),
    )
    sort_keys = lines.select("unnamed", "doc_id", "rank", "node")
    representatives = (
        sort_keys.join(labels, "node")
        .groupBy("component")
        .agg(F.min(F.struct(*sort_keys.columns)).alias("first"))
    )
    nodes_to_keep = (
        lines.select("node")
        .join(labels, "node", "anti")
        .union(representatives.select("first.node"))
    )
    count_fields = StructType.fromDDL("n_lines long, n_removed long")
    return chunks.map(
        _keep_selected_lines, StructType([*rows.schema, *count_fields]), nodes_to_keep
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    lowered = data | 0x20
    return (
        (data >= 0x80)
        | ((lowered >= ord("a")) & (lowered <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def _lines(chunk: Chunk) -> tuple[pa.Array, np.ndarray]:
    """Return all lines in a chunk and the offsets that delimit each document."""
    split = pc.split_pattern(chunk.rows["text"].combine_chunks().fill_null(""), "\n")
    return split.values, split.offsets.to_numpy()


def _extract_line_occurrences(chunk: Chunk, method: FuzzyLineConfig) -> pa.Table:
    enable_memory_reuse()
    lines, offsets = _lines(chunk)
    doc_indices, line_numbers = enumerate_ragged(np.diff(offsets))
    digests = np.concatenate(
        [
            tokenize_lines(lines[batch]).digests()
            for batch in text_batch_slices(lines, _BYTES_AT_ONCE)
        ]
    )
    # Break ties between different texts with the same ID by text hash, so the result does not depend on row order.
    tie_breaks = (
        segment_sums(splitmix64(digests ^ splitmix64(line_numbers)), offsets)
        >> np.uint64(32)
    ).astype(np.int64)
    sketches, lengths = method.summaries(lines)
    columns = {
        "digest": digests.view(np.int64),
        "sketch": to_binary(sketches),
        "length": lengths,
        "doc_id": chunk.rows["doc_id"].take(doc_indices),
        "rank": line_numbers << 32 | tie_breaks[doc_indices],
        "address": chunk.base + np.arange(len(lines)),
    }
    return pa.table(columns).filter(lengths > 0)


def _extract_payloads(chunk: Chunk) -> pa.Table:
    selected_lines = (
        pc.utf8_lower(_lines(chunk)[0].take(chunk.picks)).cast(pa.binary()).to_pylist()
    )
    normalised = [b" ".join(_WORD_PATTERN.findall(line)) for line in selected_lines]
    return pa.table(
        {"node": chunk.base + chunk.picks, "payload": pa.array(normalised, pa.binary())}
    )


def _keep_selected_lines(chunk: Chunk) -> pa.Table:
    lines, offsets = _lines(chunk)
    content = BinaryBuffer.of(lines)
    has_words = segment_sums(_is_word_byte(content.data), content.offsets)
    keep_mask = ~has_words
    keep_mask[chunk.picks] = True
    joined = pc.binary_join(
        to_list_array(lines.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]),
        "\n",
    )
    texts = pc.if_else(chunk.rows["text"].is_valid(), joined, None)
    rows = chunk.rows.set_column(chunk.rows.column_names.index("text"), "text", texts)
    rows = rows.append_column(
        "n_lines", pa.array(segment_sums(has_words, offsets, np.int64))
    )
    return rows.append_column(
        "n_removed", pa.array(segment_sums(~keep_mask, offsets, np.int64))
    )


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table that maps each code point to lower case, or to 0 for word delimiters."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    lowered = pc.utf8_lower(
        str(codes * ((codes < 0xD800) | (codes > 0xDFFF)), "utf-32-le")
    ).as_py()
    codes = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
    return codes * _is_word_byte(codes)


def _normalise_lines(lines: pa.Array) -> pa.Array:
    """Encode each line as lower-cased UTF-32 words, each terminated by a 0."""
    parts = [pa.array([], pa.binary())]
    for batch in text_batch_slices(lines, _BYTES_AT_ONCE):
        terminated = pc.binary_join_element_wise(
            lines[batch].cast(pa.string()), " ", ""
        )
        codes = _case_fold_table().take(
            np.frombuffer(
                str(BinaryBuffer.of(terminated).data, "utf-8").encode("utf-32-le"),
                np.uint32,
            )
        )
        keep_mask = codes > 0
        keep_mask[1:] |= codes[:-1] > 0
        offsets = sizes_to_offsets(pc.utf8_length(terminated).to_numpy())
        parts.append(
            to_binary(
                codes[keep_mask],
                offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
            )
        )
    return pa.concat_arrays(parts)


def _encode_ngrams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode the n-gram ending at each character as an integer, with that character as the most significant digit."""
    padded = np.concatenate([np.zeros(_GRAM - 1, np.uint64), codes])
    ngrams = padded[_GRAM - 1 :].copy()
    for lag in range(1, _GRAM):
        ngrams *= np.uint64(_NGRAM_BASE)
        # The leading n-grams of a line must not include characters from the previous line.
        leading_idx = offsets[:-1, None] + np.arange(lag)
        leading_idx = leading_idx[leading_idx < len(ngrams)]
        leading_ngrams = ngrams[leading_idx]
        ngrams += padded[_GRAM - 1 - lag : -lag]
        ngrams[leading_idx] = leading_ngrams
    return ngrams


def _features(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of normalised lines and their count per line. Repeats become distinct features."""
    content = BinaryBuffer.of(lines)
    offsets = content.offsets // 4
    hashes = splitmix64(_encode_ngrams(content.data.view(np.uint32), offsets))
    sizes = np.diff(offsets)
    zones = np.arange(0.0, len(hashes) * _ZONES, _ZONES)
    zones -= (offsets[:-1] * float(_ZONES)).repeat(sizes)
    zones /= sizes.astype(float).repeat(sizes)
    # Jitter the zone boundaries per n-gram, so that a small shift moves only a few n-grams into another zone.
    zones += _hash_to_uniform(hashes)
    mask = np.uint64((1 << _FEATURE_BITS) - 1)
    hashes += zones.astype(np.int64).view(np.uint64)
    hashes &= mask
    hashes |= (
        np.arange(len(sizes), dtype=np.uint64) << np.uint64(_FEATURE_BITS)
    ).repeat(sizes)
    hashes.sort()
    duplicate_idx = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    duplicate_ranks = np.arange(1, len(duplicate_idx) + 1) - hashes[
        duplicate_idx
    ].searchsorted(hashes[duplicate_idx])
    hashes &= mask
    hashes[duplicate_idx] |= duplicate_ranks.view(np.uint64) << np.uint64(_FEATURE_BITS)
    return splitmix64(hashes), sizes


def _simhash(features: np.ndarray, sizes: np.ndarray, n_bytes: int) -> np.ndarray:
    """Compute a fingerprint per line, batching consecutive lines that need the same number of voting rounds."""
    n_rounds = -(-_VOTES_PER_BYTE * n_bytes // np.maximum(sizes, 1))
    offsets = sizes_to_offsets(sizes)
    runs = pairwise(run_offsets(n_rounds).tolist())
    return np.concatenate(
        [
            _compute_vote_signs(
                features[offsets[a] : offsets[b]], sizes[a:b], n_rounds[a], n_bytes
            )
            for a, b in runs
        ]
    )


def _compute_vote_signs(
    features: np.ndarray, sizes: np.ndarray, n_rounds: int, n_bytes: int
) -> np.ndarray:
    """Return the signs of the weighted vote sums. Each vote targets one byte, with a sign per bit and one weight."""
    rounds = np.arange(n_rounds, dtype=np.uint64)[:, None]
    votes = splitmix64(features + rounds)
    byte_idx = (votes.astype(np.uint32) >> 8 & 0xFFFF) * np.min_scalar_type(
        n_bytes << 16
    ).type(n_bytes) >> 16
    flat_idx = byte_idx.astype(np.int64)
    flat_idx += np.arange(0, len(sizes) * n_bytes, n_bytes).repeat(sizes)
    weights = _hash_to_uniform(votes)
    weights += rounds.astype(float)
    votes = votes.ravel()
    flat_idx = flat_idx.ravel()
    weights = np.divide(1, weights, out=weights).ravel()
    for _ in range(_TAIL_SQUARINGS):
        np.square(weights, out=weights)
    thresholds = np.zeros(len(sizes) * n_bytes)
    np.add.at(thresholds, flat_idx, weights)
    thresholds /= 2
    signs = np.zeros(len(thresholds), np.uint8)
    is_pending = thresholds > 0
    # Fast path: one vote nearly always outweighs all others for its byte. Only the other bytes are summed bit by bit.
    dominant_votes = np.flatnonzero(
        weights > (thresholds * _MAJORITY_FACTOR).take(flat_idx, mode="wrap")
    )
    resolved_bytes = flat_idx.take(dominant_votes)
    signs[resolved_bytes], is_pending[resolved_bytes] = (
        votes.take(dominant_votes).astype(np.uint8),
        False,
    )
    pending_votes = np.flatnonzero(is_pending.take(flat_idx, mode="wrap"))
    pending_bytes = np.flatnonzero(is_pending)
    bit_idx = pending_bytes.searchsorted(flat_idx[pending_votes])[
        :, None
    ] * 8 + np.arange(8)
    weighted_bits = np.unpackbits(votes[pending_votes].astype(np.uint8)) * weights[
        pending_votes
    ].repeat(8)
    signs[pending_bytes] = np.packbits(
        np.bincount(bit_idx.ravel(), weighted_bits, 8 * len(pending_bytes))
        > thresholds[pending_bytes].repeat(8)
    )
    return signs.reshape(-1, n_bytes)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map the upper 32 bits of each hash to a float in the open interval (0, 1)."""
    # Write them into the low mantissa bits of 2 ** 20, where each step is 2 ** -32. This is faster than a cast.
    bits = hashes >> np.uint64(32)
    bits |= np.float64(2**20).view(np.uint64)
    return np.subtract(bits.view(float), 2**20 - 2**-33, out=bits.view(float))
