"""Load tokenizers, find boundaries where splitting a text preserves its tokens, and encode texts piece by piece."""

from __future__ import annotations

import json
import os
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from coppice.llm.arrays import BinaryBuffer, hash_spans, to_binary, to_list_array
from coppice.llm.words import is_space

# Split patterns for which ``find_stable_boundaries`` is valid, in addition to the ByteLevel pre-tokenizer's own.
_KNOWN_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_CACHE_BYTES = 64 << 20
_PIECE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file or a SentencePiece model, serialized with the tasks that use it."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read ``name`` from a local directory on the driver, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )


def find_stable_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over the ``len(data) + 1`` UTF-8 byte positions, marking those that no token can span.

    A position is stable if it precedes ASCII whitespace that follows a non-whitespace character, or a period or comma
    that follows an ASCII letter. A split pattern that matches runs of one character class (letters, digits, other
    symbols, whitespace) with at most one leading space ends a match in both cases, regardless of context, and has no
    lookbehind. Merges stay within a match. Unicode composition and lowercasing do not cross these positions either,
    because the second character is a starter that never composes with a preceding character.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace = is_space(data)
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary[1:-1] = (whitespace[1:] & ~whitespace[:-1]) | (
        after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
    is_boundary[after_multibyte + 2] = ~_unicode_whitespace_suffixes()[
        data[after_multibyte], data[after_multibyte + 1]
    ]
    return is_boundary


def has_stable_boundaries(config: dict) -> bool:
    """Return whether :func:`find_stable_boundaries` is provably valid for a ``tokenizers`` configuration."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return [] if component is None else component.get(sequence_key, [component])

    def preserves_boundaries(normalizer: dict) -> bool:
        collapses_whitespace = (
            normalizer.get("pattern") == {"Regex": r"\s+"}
            and normalizer["content"] == " "
        )
        return normalizer["type"] in ("NFC", "Lowercase") or collapses_whitespace

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_by_char_class(step: dict) -> bool:
        is_known = (
            step["type"] == "Split" and step["pattern"].get("Regex") in _KNOWN_PATTERNS
        )
        return (
            step["invert"] and step["behavior"] == "Removed"
            if is_known
            else is_byte_level(step) and step["use_regex"]
        )

    def is_safe_added_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return (
            not is_context_sensitive
            and not find_stable_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(map(preserves_boundaries, get_steps(config["normalizer"], "normalizers")))
        and any(map(splits_by_char_class, pre_tokenizers[:1]))
        and all(map(is_byte_level, pre_tokenizers[1:]))
        and all(map(is_safe_added_token, config["added_tokens"]))
    )


class _PieceCache:
    """Array-backed cache of token ids per piece. Lookups search a sorted hash index, then compare the bytes."""

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding and storing any cache misses."""
        if (
            sum(
                array.nbytes
                for array in (self._pieces, self._ids, self._hashes, self._rows)
            )
            > _CACHE_BYTES
        ):
            self._forget_later_half()
        data, offsets = BinaryBuffer.of(pieces)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        rows = np.empty(len(pieces), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows[order] = self._rows.take(positions, mode="clip")
        is_miss = pc.not_equal(self._pieces.take(rows), pieces).to_numpy(
            zero_copy_only=False
        )[order]

        misses = order[is_miss]
        positions = positions[is_miss]
        rows[misses], new_pieces = len(self._pieces) + np.arange(
            len(misses)
        ), pieces.take(misses)
        batches = (
            decode_utf8_lossy(new_pieces[i : i + _PIECE_BATCH_SIZE])
            for i in range(0, len(misses), _PIECE_BATCH_SIZE)
        )
        encoded = [
            pa.array([*self._encode_pieces(batch)], self._ids.type) for batch in batches
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), pa.concat_arrays([self._ids, *encoded])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, rows[misses])
        return self._ids.take(rows)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be inserted first."""
        n_retained = (len(self._pieces) + 1) // 2
        self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        self._hashes, self._rows = (
            self._hashes[self._rows < n_retained],
            self._rows[self._rows < n_retained],
        )


class PieceEncoder(ABC):
    """Base encoder that splits texts at stable boundaries and stores each piece's token ids in a bounded cache."""

    def __init__(self, may_cut: bool):
        self._may_cut = may_cut
        self._cache = _PieceCache(self.encode_pieces)

    @abstractmethod
    def encode_pieces(self, pieces: list[str]) -> Iterable[list[int]]:
        """Return the token ids of each piece."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text is treated as empty."""
        buffer = BinaryBuffer.of(texts)
        is_boundary = (
            find_stable_boundaries(buffer.data)
            if self._may_cut
            else np.zeros(len(buffer.data) + 1, bool)
        )
        is_boundary[buffer.offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary(buffer.data, piece_offsets).dictionary_encode()
        ids = self._cache.ids_of(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, buffer.offsets)],
        )


class JsonTokenizer(PieceEncoder):
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer, with special tokens, truncation and padding disabled."""

    def __init__(self, file: TokenizerFile):
        super().__init__(has_stable_boundaries(json.loads(file.content)))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(file.content)
        self._library.no_truncation()
        self._library.no_padding()

    def encode_pieces(self, pieces: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        )

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoding = self._library.encode(text, add_special_tokens=False)
        return encoding.ids, encoding.offsets

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte positions that end a token in any context. All false for unsupported configurations."""
        return find_stable_boundaries(data) & self._may_cut


class SentencePieceTokenizer(PieceEncoder):
    """Wrapper for a SentencePiece model. The model marks the start of its input, so texts are encoded whole."""

    def __init__(self, file: TokenizerFile):
        super().__init__(may_cut=False)
        self._library = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        self._spaces_lead = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode_pieces(self, pieces: list[str]) -> Iterable[list[int]]:
        return self._library.encode(pieces, num_threads=1)

    def encode_with_offsets(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoding = self._library.encode(text, out_type="offset_mapping")
        return encoding["ids"], encoding["offsets"]

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        """Mark each space between visible ASCII characters as a boundary, provided no token has a non-leading space."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary[1:-2] = is_visible[:-2] & (data[1:-1] == 0x20) & is_visible[2:]
        return is_boundary & self._spaces_lead


@lru_cache(maxsize=1)
def library_tokenizer(file: TokenizerFile) -> JsonTokenizer | SentencePieceTokenizer:
    """Return the per-process tokenizer instance, so that its piece cache is reused across tasks."""
    return (
        SentencePieceTokenizer(file)
        if file.name.endswith(".model")
        else JsonTokenizer(file)
    )


def decode_utf8_lossy(values: pa.Array) -> list[str]:
    """Decode binary values to strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return values.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    except pa.ArrowInvalid:
        return [value.decode(errors="replace") for value in values.to_pylist()]


@cache
def _unicode_whitespace_suffixes() -> np.ndarray:
    """Build a lookup table, indexed by a non-ASCII character's last two bytes, of whether it may be whitespace."""
    lookup = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x80, sys.maxunicode + 1))):
        lookup[tuple(char.encode()[-2:])] = True
    return lookup
