"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF shingles.

Signatures come from improved consistent weighted sampling (Ioffe, 2010): the probability that two documents share a
sample equals their weighted Jaccard similarity. LSH banding generates candidate pairs, which are then verified against
their full weighted shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.learning.trees.draws import splitmix64
from coppice.llm.arrays import (
    BinaryBuffer,
    enumerate_ragged,
    sizes_to_offsets,
    run_offsets,
    segment_sums,
    to_binary,
)
from coppice.llm.chunks import Chunk, ChunkStore
from coppice.llm.components import with_component
from coppice.llm.frames import (
    salted_join,
    checkpoint_frame,
    alias_passthrough_columns,
    select_texts,
)
from coppice.llm.linking import find_similar_groups
from coppice.llm.words import HashedWords

# Weights are quantized to multiples of 1 / _WEIGHT_UNIT, so their sums do not depend on the order of addition.
_WEIGHT_UNIT = 256
_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f4")])
_TABLE_BITS = 12
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class WeightedMinHash:
    """Similarity threshold, shingle weighting and LSH settings for near-duplicate detection.

    A shingle's weight is its sublinear term frequency ``1 + ln(tf)``, which stops one repeated phrase from dominating
    a text, times its inverse document frequency ``ln(N / df)``, rescaled to ``[idf_floor, 1]``. Without the floor, the
    shingles of a heavily duplicated text would have almost no weight, and the largest clusters would be missed.

    With the defaults, a pair at the threshold shares a band with probability 0.998, and one at 0.85 with 0.9999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 6
    idf_floor: float = 0.5
    seed: int = 0
    band_bytes: ClassVar[int] = 8
    pairs_at_once: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 / _WEIGHT_UNIT <= self.idf_floor <= 1):
            raise ValueError(
                f"threshold must lie in (0, 1] and idf_floor in [1/{_WEIGHT_UNIT}, 1]"
            )

    @property
    def band_places(self) -> np.ndarray:
        return np.arange(self.bands * self.band_bytes).reshape(self.bands, -1)

    def idf(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        normalized_idf = 1 - np.log(doc_freqs) / math.log(max(n_docs, 2))
        return np.rint(
            _WEIGHT_UNIT * (self.idf_floor + (1 - self.idf_floor) * normalized_idf)
        )

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature of one non-empty document: its hashed ``(shingle, step)`` weighted samples."""
        size = self.bands * self.band_samples
        tables = _variate_tables(size, self.seed)
        columns = np.arange(size)
        min_log_a = np.full(size, np.inf, np.float32)
        signature = np.zeros(size, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            shifted = (
                shingles[batch]
                >> np.arange(0, 5 * _TABLE_BITS, _TABLE_BITS, np.uint64)[:, None]
            )
            r, r2, c, c2, beta = (
                t.take(idx, axis=0)
                for t, idx in zip(tables, shifted.view(np.int64) % len(tables[0]))
            )
            r += r2
            c += c2
            steps = np.floor(
                np.log(weights[batch], dtype=np.float32)[:, None] / r + beta
            )
            log_a = np.log(c) - r * (steps - beta + 1)
            min_rows = log_a.argmin(axis=0)
            is_new_min = log_a[min_rows, columns] < min_log_a
            min_log_a[is_new_min] = log_a[min_rows, columns][is_new_min]
            signature[is_new_min] = (
                shingles[batch][min_rows]
                + steps[min_rows, columns].astype(np.int64).view(np.uint64)
            )[is_new_min]
        return signature

    def plausible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Prefilter pairs with an exact upper bound: their overlap cannot exceed either side's non-unique weight."""
        (total_a, shared_a), (total_b, shared_b) = (
            sketches.view(np.float64)[:, -2:].T for sketches in (a, b)
        )
        max_overlap = np.minimum(shared_a, shared_b)
        return max_overlap / (total_a + total_b - max_overlap) >= self.threshold

    def similar(self, pairs: Sequence[tuple[bytes, bytes]]) -> list[bool]:
        return [
            weighted_jaccard(
                *(np.frombuffer(payload, _ENTRY_DTYPE) for payload in pair)
            )
            >= self.threshold
            for pair in pairs
        ]


def cluster_near_duplicates(
    docs: DataFrame, method: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    A cluster is a connected component of near duplicates, and its ``class_id`` is its smallest ``doc_id``. Exactly one
    row per cluster is kept, even with duplicate rows or ids. Null ids sort last, so ``class_id`` is null only if all
    ids in the cluster are null.

    Texts are lower-cased and split on whitespace. A text shorter than the shingle size is a single shingle. Null, empty
    and blank texts form one cluster. Texts are never truncated, and other columns are ignored.
    """
    return _assign_clusters(ChunkStore.of(select_texts(docs)), method).drop("address")


def drop_near_duplicates(
    docs: DataFrame, method: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, with all columns unchanged."""
    rows = alias_passthrough_columns(docs, "doc_id", "text")
    chunks = ChunkStore.of(rows)
    kept_addresses = _assign_clusters(chunks, method).filter("kept").select("address")
    return chunks.map(
        lambda chunk: chunk.rows.take(chunk.picks), rows.schema, kept_addresses
    ).toDF(*docs.columns)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Return ``sum(min weights) / sum(max weights)``. Both inputs must be sorted by shingle in ascending order."""
    aligned_b = b.take(np.searchsorted(b["shingle"], a["shingle"]), mode="clip")
    overlap = np.minimum(a["weight"], aligned_b["weight"])[
        a["shingle"] == aligned_b["shingle"]
    ].sum(dtype=np.float64)
    return float(
        overlap
        / (
            a["weight"].sum(dtype=np.float64)
            + b["weight"].sum(dtype=np.float64)
            - overlap
        )
    )


def _assign_clusters(chunks: ChunkStore, method: WeightedMinHash) -> DataFrame:
    chunks_with_freqs = chunks.with_sums(partial(_document_frequencies, method=method))
    n_docs = chunks.n_rows
    schema = "address long, doc_id long, digest binary, size long, centrality double, sketch binary"
    sketches = checkpoint_frame(
        chunks_with_freqs.map(
            partial(_compute_sketches, n_docs=n_docs, method=method), schema
        )
    )

    # Collapse exact duplicates into one graph node, represented by their first row.
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest", "address")
    ).alias("first")
    nodes = sketches.groupBy("digest", "size", "centrality", "sketch").agg(
        first_row, F.count("*").alias("copies")
    )
    nodes = checkpoint_frame(nodes.withColumn("node", F.col("first.address")))
    fetch_payloads = partial(
        chunks_with_freqs.map,
        partial(_build_payloads, n_docs=n_docs, method=method),
        "node long, payload binary",
    )
    component_labels = find_similar_groups(
        nodes.filter(F.isnotnull("sketch")), method, fetch_payloads
    )

    nodes = checkpoint_frame(
        with_component(
            nodes.select("node", "digest", "first", "copies"), component_labels
        )
    )
    clusters = nodes.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    cluster_by_digest = salted_join(nodes, clusters, ["component"]).select(
        "digest", "head", "class_size"
    )
    return salted_join(
        sketches.select("address", "doc_id", "digest"), cluster_by_digest, ["digest"]
    ).select(
        "address",
        "doc_id",
        F.col("head.doc_id").alias("class_id"),
        "class_size",
        (F.col("address") == F.col("head.address")).alias("kept"),
    )


class _ChunkShingles(NamedTuple):
    """A chunk's sorted ``distinct`` shingles, with each document's indices into them (``places``) and ``counts``."""

    words: HashedWords
    distinct: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk, shingle_size: int) -> _ChunkShingles:
        words = HashedWords.of(BinaryBuffer.of(pc.utf8_lower(chunk.rows["text"])))
        # Zero-pad each text so that a short text still produces one full shingle.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], shingle_size), 0)
        rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += padded[i : i + len(rolling_hashes)]
        doc_indices, starts = enumerate_ragged(
            np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        )
        distinct, shingle_indices = np.unique(
            rolling_hashes[
                words.offsets[doc_indices] + doc_indices * shingle_size + starts
            ],
            return_inverse=True,
        )
        keys = np.sort(doc_indices << 32 | shingle_indices)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = sizes_to_offsets(np.bincount(keys >> 32, minlength=len(chunk.rows)))
        return cls(words, distinct, keys & 0xFFFFFFFF, np.diff(runs), offsets)

    def entries(
        self, doc_freqs: np.ndarray, n_docs: int, method: WeightedMinHash
    ) -> np.ndarray:
        entries = np.empty(len(self.places), _ENTRY_DTYPE)
        entries["shingle"] = self.distinct[self.places]
        entries["weight"] = np.rint(
            (1 + np.log(self.counts)) * method.idf(doc_freqs, n_docs)[self.places]
        )
        return entries


def _document_frequencies(
    chunk: Chunk, method: WeightedMinHash
) -> tuple[np.ndarray, np.ndarray]:
    shingles = _ChunkShingles.of(chunk, method.shingle_words)
    return shingles.distinct, np.bincount(shingles.places)


def _compute_sketches(chunk: Chunk, n_docs: int, method: WeightedMinHash) -> pa.Table:
    """Compute each document's sketch: LSH band keys, total weight and weight of shingles shared with other documents.

    A document whose unique shingles alone keep it below the threshold cannot match any other, so its sketch is null.
    """
    shingles = _ChunkShingles.of(chunk, method.shingle_words)
    doc_freqs = chunk.sums[0].totals[:, 0]
    entries = shingles.entries(doc_freqs, n_docs, method)
    offsets = shingles.offsets
    total_weight = segment_sums(entries["weight"], offsets, np.float64)
    shared_weight = segment_sums(
        entries["weight"] * (doc_freqs > 1)[shingles.places], offsets, np.float64
    )
    centrality = shared_weight / np.maximum(total_weight, 1)
    is_candidate = centrality >= method.threshold

    signatures = np.zeros(
        (len(total_weight), method.bands * method.band_samples), np.uint64
    )
    for row in np.flatnonzero(is_candidate):
        doc_entries = entries[offsets[row] : offsets[row + 1]]
        signatures[row] = method.samples(doc_entries["shingle"], doc_entries["weight"])
    salted = splitmix64(signatures ^ splitmix64(np.arange(signatures.shape[1])))
    band_keys = salted.reshape(len(total_weight), method.bands, -1).sum(axis=2)
    sketches = to_binary(
        np.column_stack(
            [band_keys, total_weight.view(np.uint64), shared_weight.view(np.uint64)]
        )
    )
    return pa.table(
        {
            "address": chunk.base + np.arange(len(total_weight)),
            "doc_id": chunk.rows["doc_id"],
            "digest": to_binary(
                np.column_stack([shingles.words.digests(seed) for seed in (0, 1)])
            ),
            "size": np.diff(offsets) * _ENTRY_DTYPE.itemsize,
            "centrality": centrality,
            "sketch": pc.if_else(is_candidate, sketches, None),
        }
    )


def _build_payloads(chunk: Chunk, n_docs: int, method: WeightedMinHash) -> pa.Table:
    shingles = _ChunkShingles.of(chunk, method.shingle_words)
    entries = shingles.entries(chunk.sums[0].totals[:, 0], n_docs, method)
    payloads = to_binary(entries, shingles.offsets).take(chunk.picks)
    return pa.table({"node": chunk.base + chunk.picks, "payload": payloads})


@cache
def _variate_tables(size: int, seed: int) -> list[np.ndarray]:
    """Build four exponential and one uniform variate table, each indexed by different bits of a shingle hash.

    This is tabulation hashing: two exponentials sum to the Gamma(2, 1) variate that the sampling needs, at the
    cost of two row lookups instead of two hashes and logarithms per sample.
    """
    rng = np.random.default_rng(seed)
    n_rows = 1 << _TABLE_BITS
    quantiles = np.tile((np.arange(n_rows)[:, None] + 0.5) / n_rows, size)
    uniform = [rng.permuted(quantiles, axis=0) for _ in range(5)]
    return [
        table.astype(np.float32)
        for table in (*(-np.log(u) for u in uniform[:4]), uniform[4])
    ]
