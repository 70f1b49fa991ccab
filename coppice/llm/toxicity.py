"""A fastText-style classifier: a linear softmax over averaged subword embeddings (Joulin et al., 2016).

Each text is represented as a bag of words and character n-grams, so a misspelling not seen in training still shares
most of its embeddings with the correct spelling. The embeddings and softmax are trained jointly on a bounded sample of
the labelled rows, and the fixed-size model then scores every text map-side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.llm.arrays import (
    sizes_to_offsets,
    run_offsets,
    segment_sums,
    hash_spans,
    text_batch_slices,
)
from coppice.llm.frames import checkpoint_frame, alias_passthrough_columns, select_texts
from coppice.llm.tokenizing import decode_utf8_lossy
from coppice.llm.words import WORD_PATTERN, is_space
from coppice.runtime import ship_package, ensure_min_partitions

_TEXT_BATCH_BYTES = 64 << 10
# Long texts are scored in segments split at word boundaries, which bounds memory without changing the features.
_TEXT_SEGMENT_PATTERN = re.compile(
    rf"(?s).{{1,{_TEXT_BATCH_BYTES}}}(?:{WORD_PATTERN})?"
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLASS_SIGNS = np.array([-1.0, 1.0])
_BIAS_LEARNING_RATE = 0.05
# Embeddings below this strength would barely update, and they belong to the common n-grams that make steps expensive.
_MIN_ASSOCIATION_STRENGTH = 0.005


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings for lower-cased words and their n-grams. Word boundaries count as characters."""

    shortest: int = 3
    longest: int = 5
    bucket_bits: int = 20

    def bags(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sparse bag-of-features entries: text index, hash bucket and relative frequency."""
        for batch in text_batch_slices(texts, _TEXT_BATCH_BYTES):
            indices, features = np.arange(batch.stop - batch.start), self.buckets(
                _decode_texts(texts[batch])
            )
            keys = np.sort(
                np.concatenate(
                    [
                        np.repeat(indices << 32, np.diff(offsets)) | buckets
                        for buckets, offsets in features
                    ]
                )
            )
            runs = run_offsets(keys)
            sizes = np.bincount(keys >> 32)
            text_indices, buckets = np.divmod(keys[runs[:-1]], 1 << 32)
            yield text_indices + batch.start, buckets, np.diff(runs) / sizes[
                text_indices
            ]

    def buckets(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For words and then each n-gram length, yield the hash bucket of every occurrence and per-text offsets."""
        padded = [f" {text.lower()} " for text in texts]
        offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        in_word = ~is_space(codes)
        codes = codes * in_word

        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        word_buckets = hash_spans(
            (codes ^ codes >> 8).astype(np.uint8), starts, ends
        ) >> np.uint64(64 - self.bucket_bits)
        yield word_buckets.view(np.int64), np.searchsorted(starts, offsets)

        hashes = (codes + np.uint32(1)) * _HASH_MULTIPLIER
        is_valid = np.ones(len(codes), bool)
        for length in range(2, self.longest + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + codes[length - 1 :]
            ) * _HASH_MULTIPLIER
            is_valid = (
                is_valid[:-1] & in_word[length - 2 : -1]
                if length > 2
                else is_valid[:-1]
            )
            if length >= self.shortest:
                positions = np.flatnonzero(is_valid)
                yield (hashes[positions] >> (32 - self.bucket_bits)).astype(
                    np.int64
                ), np.searchsorted(positions, offsets)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier.

    Attributes:
        max_examples, max_bytes: limits on the training sample, of which each label may use half. Rows are sampled by
            a hash of their id, and the text that crosses the byte limit is the last one included.
        min_association: minimum G-test statistic against the label for a feature to get an embedding.
            Abuse is often a few words in a long text, so the many unrelated n-grams would otherwise cause overfitting.
    """

    subwords: SubwordConfig = SubwordConfig()
    max_examples: int = 8_000
    max_bytes: int = 32 << 20
    dimensions: int = 8
    min_association: float = 12.0
    steps: int = 400
    learning_rate: float = 0.3
    seed: int = 0


class SubwordClassifier(NamedTuple):
    """A softmax over mean-pooled ``embeddings``. Buckets that are not in ``known`` have zero vectors."""

    subwords: SubwordConfig
    known: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1. The output layer is linear, so it is applied before averaging."""
        margins = np.zeros(1 << self.subwords.bucket_bits, np.float32)
        margins[self.known] = self.embeddings @ self.weights @ _CLASS_SIGNS
        sums = np.zeros(len(texts))
        sizes = np.zeros(len(texts))
        for batch in text_batch_slices(texts, _TEXT_BATCH_BYTES):
            segments = zip_longest(
                *map(_TEXT_SEGMENT_PATTERN.findall, _decode_texts(texts[batch])),
                fillvalue="",
            )
            for buckets, offsets in chain.from_iterable(
                map(self.subwords.buckets, segments)
            ):
                sums[batch] += segment_sums(margins[buckets], offsets, np.float64)
                sizes[batch] += np.diff(offsets)
        return _sigmoid(sums / np.maximum(sizes, 1) + self.biases @ _CLASS_SIGNS)

    def score(self, text: Column | str) -> Column:
        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return probability(text)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train on the texts in ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Null ids and null or invalid labels are dropped. An id with both labels counts as 1, and if an id has several texts,
    one is chosen deterministically. Without examples of both labels, the model gives all texts the same score, which
    is close to 0 unless every example is labelled 1.
    """
    texts = select_texts(docs)
    valid_labels = alias_passthrough_columns(labels, "doc_id", "label").filter(
        F.col("label").isin(0, 1)
    )
    targets = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts, "doc_id", "semi")
    )
    targets = checkpoint_frame(
        targets.withColumn("turn", F.xxhash64(F.lit(config.seed), "doc_id"))
    )
    label_totals = targets.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    strata = [
        targets.filter(F.col("label") == k)
        .orderBy("turn")
        .limit(config.max_examples // 2)
        for k in (0, 1)
    ]

    sample = texts.join(F.broadcast(strata[0].union(strata[1])), "doc_id")
    sample = sample.groupBy("label", "turn").agg(F.min("text").alias("text"))
    text_bytes = F.octet_length("text")
    within_limit = (
        F.sum(text_bytes).over(Window.partitionBy("label").orderBy("turn")) - text_bytes
        < config.max_bytes // 2
    )
    examples = (
        sample.withColumn("fits", within_limit).filter("fits").toArrow().sort_by("turn")
    )
    return fit(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy(),
        config,
        np.array(label_totals),
    )


def score_documents(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row, based only on its full text.

    Null, empty and blank texts are scored from the biases alone. Null ids and duplicate rows are scored normally,
    and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return ensure_min_partitions(select_texts(docs)).select(
        "doc_id", model.score("text").alias("score")
    )


def drop_flagged(
    docs: DataFrame, model: SubwordClassifier, threshold: float
) -> DataFrame:
    """Return the rows that :func:`score_documents` scores below ``threshold``, with all columns unchanged."""
    ship_package(docs.sparkSession)
    return (
        alias_passthrough_columns(docs, "text")
        .filter(model.score("text") < threshold)
        .toDF(*docs.columns)
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    label_totals: np.ndarray,
) -> SubwordClassifier:
    """Minimise the cross-entropy with Adam. ``label_totals`` holds the row count of each label before sampling."""
    label_counts = np.bincount(labels, minlength=2)
    selected_buckets, strengths = _compute_label_associations(texts, labels, config)
    rng = np.random.default_rng(config.seed)
    embeddings = (
        rng.normal(0, 0.01, (len(selected_buckets), config.dimensions))
        * strengths[:, None]
    )
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    if not len(selected_buckets):
        return SubwordClassifier(
            config.subwords,
            selected_buckets,
            embeddings,
            weights,
            np.log(label_totals + (1e-3, 1e-9)),
        )

    rows, columns, values = _sparse_feature_entries(
        texts, selected_buckets, config.subwords
    )
    biases = np.log(label_counts)
    parameters = embeddings, weights, biases
    rates = (
        config.learning_rate * strengths[:, None],
        config.learning_rate,
        _BIAS_LEARNING_RATE,
    )
    first_moments = [np.zeros_like(p) for p in parameters]
    second_moments = [np.zeros_like(p) for p in parameters]
    for step in range(1, config.steps + 1):
        # With two classes only the logit difference matters, so per-text mean embeddings are never materialized.
        weight_diff = weights @ _CLASS_SIGNS
        margins = (
            np.bincount(rows, values * (embeddings @ weight_diff)[columns], len(labels))
            + biases @ _CLASS_SIGNS
        )
        errors = (_sigmoid(margins) - labels) / len(labels)
        bucket_grads = np.bincount(
            columns, values * errors[rows], len(selected_buckets)
        )
        gradients = (
            np.outer(bucket_grads, weight_diff),
            np.outer(bucket_grads @ embeddings, _CLASS_SIGNS),
            errors.sum() * _CLASS_SIGNS,
        )
        for parameter, gradient, rate, m, v in zip(
            parameters, gradients, rates, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= (
                rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return SubwordClassifier(
        config.subwords,
        selected_buckets,
        embeddings,
        weights,
        biases + np.log(label_totals / label_counts),
    )


def _compute_label_associations(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets associated with a label and their strengths (at most 1), which scale the learning rate."""
    label_counts = np.bincount(labels, minlength=2)
    doc_freqs = np.zeros((1 << config.subwords.bucket_bits, 2), np.int32)
    if not label_counts.all():
        return np.zeros(0, np.int64), np.zeros(0)
    for rows, buckets, _ in config.subwords.bags(texts):
        np.add.at(doc_freqs.reshape(-1), 2 * buckets + labels[rows], np.int32(1))
    seen_buckets = np.flatnonzero(doc_freqs.any(axis=1))
    doc_freqs = doc_freqs[seen_buckets]
    g_statistic = np.zeros(len(seen_buckets))
    for observed in (doc_freqs, label_counts - doc_freqs):
        expected = np.outer(observed.sum(axis=1), label_counts / len(labels))
        g_statistic += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=1)
    is_significant = g_statistic >= config.min_association
    log_ratios = (
        np.log(doc_freqs[is_significant] / label_counts + 1 / len(labels))
        @ _CLASS_SIGNS
    )
    strengths = np.sqrt(g_statistic[is_significant]) * log_ratios**2
    strengths /= strengths.max(initial=1e-9)
    return (
        seen_buckets[is_significant][strengths >= _MIN_ASSOCIATION_STRENGTH],
        strengths[strengths >= _MIN_ASSOCIATION_STRENGTH],
    )


def _sparse_feature_entries(
    texts: pa.Array, selected_buckets: np.ndarray, subwords: SubwordConfig
) -> list[np.ndarray]:
    """Return the matrix of texts by selected buckets in sparse COO format: rows, columns and values."""
    bucket_to_column = np.full(1 << subwords.bucket_bits, -1)
    bucket_to_column[selected_buckets] = np.arange(len(selected_buckets))
    batches = []
    for rows, buckets, values in subwords.bags(texts):
        selected = np.flatnonzero(bucket_to_column[buckets] >= 0)
        batches.append(
            (rows[selected], bucket_to_column[buckets[selected]], values[selected])
        )
    return [np.concatenate(arrays) for arrays in zip(*batches)]


def _decode_texts(texts: pa.Array) -> list[str]:
    return decode_utf8_lossy(texts.fill_null("").cast(pa.binary()))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
