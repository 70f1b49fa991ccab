"""Byte-level BPE encoding, using dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding the
pair's own bytes yields that pair. Each prefix of a word therefore has exactly one possible last token. An Aho-Corasick
automaton lists the tokens that are suffixes of the prefix, and the encoder selects the one that is compatible with the
last token of the preceding text. Backtracking from the end of the word gives its encoding without replaying merges.
"""

from __future__ import annotations

import gc
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from coppice.llm.arrays import (
    BinaryBuffer,
    sizes_to_offsets,
    batch_slices,
    release_memory,
    text_batch_slices,
    to_binary,
)
from coppice.llm.frames import alias_passthrough_columns, select_texts
from coppice.llm.tokenizing import (
    PieceEncoder,
    TokenizerFile,
    decode_utf8_lossy,
    has_stable_boundaries,
)
from coppice.runtime import ship_package, ensure_min_partitions

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PAIR_CACHE_SIZE = 1 << 16
_BATCH_BYTES = 1 << 20


class PrefixBpe(PieceEncoder):
    """Encoder and decoder for a byte-level BPE tokenizer file in the ``tokenizers`` library format."""

    def __init__(self, file: TokenizerFile):
        config = _load_validated_config(file)
        super().__init__(may_cut=True)
        vocabulary = config["model"]["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._spellings = _spellings(vocabulary, self._specials)

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # Map each reachable token to the (rank, left token, right token) of the merge that produces it.
        self._origins = {
            token: (-1, token, token)
            for text, token in vocabulary.items()
            if len(text) == 1
        }
        for (left, right), rank in sorted(
            self._ranks.items(), key=lambda item: item[1]
        ):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[vocabulary["".join(merges[rank])]] = (rank, left, right)
        if any(
            self._origins.get(part, (-1,))[0] > rank
            for pair, rank in self._ranks.items()
            for part in pair
        ):
            raise ValueError(
                f"{file.name} has a merge that ranks before the merge of one of its parts"
            )

        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if token in self._origins:
                self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()

    def encode_pieces(self, pieces: list[str]) -> Iterable[list[int]]:
        for piece in pieces:
            ids: list[int] = []
            for index, segment in enumerate(self._special_pattern.split(piece)):
                if index % 2:
                    ids.append(self._specials[segment])
                else:
                    for word, _ in self._splitter.pre_tokenize_str(segment):
                        ids += self._encode_word(word)
            yield ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = BinaryBuffer.of(
            self._spellings.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
                )
            )
        )
        row_offsets = token_bytes.offsets[
            sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return pa.array(
            decode_utf8_lossy(to_binary(token_bytes.data, row_offsets)), pa.string()
        )

    def _encode_word(self, word: str) -> list[int]:
        last_tokens: list[tuple[int, int] | None] = [None] * len(word)
        is_compatible = self._compatible
        for end, match in self._automaton.iter(word):
            if last_tokens[end] is None:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between two tokens.

        The merges that produced the tokens are undone in reverse order. For equal ranks, the leftmost applies first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def encode_texts(
    docs: DataFrame, tokenizer: TokenizerFile, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching ``tokenizers`` with ``add_special_tokens=False``.

    ``with_decoded`` adds a ``decoded`` column with the text decoded from those ids. Encoding needs no shuffle. Special
    token strings in the text are encoded as those tokens. Null text is treated as empty, and long text is not
    truncated. Rows with null ids and duplicate rows are encoded normally, and other columns are ignored.
    """

    def encode_batch(
        codec: PrefixBpe, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for row_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
            ids = codec.encode(batch["text"][row_slice])
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids}
            )
            yield (
                encoded.append_column("decoded", codec.decode(ids))
                if with_decoded
                else encoded
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return _map_with_codec(
        ensure_min_partitions(select_texts(docs)), tokenizer, encode_batch, schema
    )


def decode_ids(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Special tokens are kept, and null lists count as empty."""

    def decode_batch(
        codec: PrefixBpe, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for row_slice in batch_slices(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(),
            _BATCH_BYTES // 4,
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "text": codec.decode(batch["ids"][row_slice]),
                }
            )

    ids_df = alias_passthrough_columns(encoded_df, "doc_id", "ids").selectExpr(
        "CAST(doc_id AS long)", "ids"
    )
    return _map_with_codec(ids_df, tokenizer, decode_batch, "doc_id long, text string")


def _map_with_codec(
    rows: DataFrame, file: TokenizerFile, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(codec, batch)`` to each batch. Each task frees its codec and cache to save memory in later stages."""
    _load_validated_config(file)
    ship_package(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or PrefixBpe(file)
            yield from func(codec, batch)
        del codec
        gc.collect()
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def _load_validated_config(file: TokenizerFile) -> dict:
    config = json.loads(file.content)
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
    )
    is_byte_level = (
        has_stable_boundaries(config) and config["pre_tokenizer"]["type"] == "ByteLevel"
    )
    if not (
        is_plain_bpe
        and is_byte_level
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer")
    return config


def _spellings(vocabulary: dict[str, int], special_tokens: dict[str, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }
    token_bytes = {
        token: text.translate(code_point_to_byte).encode("latin-1")
        for text, token in vocabulary.items()
    }
    token_bytes |= {token: text.encode() for text, token in special_tokens.items()}
    return pa.array(
        [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
        pa.binary(),
    )
