"""Tokenize texts into sequences of word hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coppice.learning.trees.draws import splitmix64
from coppice.llm.arrays import BinaryBuffer, enumerate_ragged, segment_sums, hash_spans

# A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


class HashedWords(NamedTuple):
    """The words in a batch of texts: 64-bit hashes, byte lengths and per-text offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: BinaryBuffer,
        in_word: np.ndarray | None = None,
        is_word_start: np.ndarray | None = None,
    ) -> HashedWords:
        """Hash each run of bytes in the ``in_word`` mask, which defaults to all non-whitespace bytes.

        Runs are also split before each byte in the ``is_word_start`` mask.
        """
        in_word = ~is_space(texts.data) if in_word is None else in_word
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[texts.offsets] = True
        if is_word_start is not None:
            is_boundary[:-1] |= is_word_start
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            hash_spans(texts.data, starts, ends),
            ends - starts,
            np.searchsorted(starts, texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self, seed: int = 0) -> np.ndarray:
        """Return an order-sensitive 64-bit hash of each text's words."""
        _, positions = enumerate_ragged(self.counts)
        salts = splitmix64(np.arange(self.counts.max(initial=0)) + (seed << 32))
        return segment_sums(splitmix64(self.hashes ^ salts[positions]), self.offsets)
