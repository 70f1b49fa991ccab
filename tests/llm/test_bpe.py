import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import tokenizing
from coppice.llm.bpe import PrefixBpe, decode_ids, encode_texts
from coppice.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from coppice.llm.tokenizing import TokenizerFile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
)


@pytest.fixture(scope="module")
def codec():
    return PrefixBpe(TokenizerFile.read(BYTE_TOKENIZER))


@settings(max_examples=500, deadline=None)
@given(st.text(st.characters(codec="utf-8")) | st.text("ab0-=. \n", max_size=120))
def test_encoding_matches_reference_and_round_trips(codec, libraries, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [libraries[BYTE_TOKENIZER].encode(text).ids]
    assert codec.decode(ids).to_pylist() == [text]


def test_decoding_and_reencoding_random_ids_matches_reference(codec, libraries):
    reference = libraries[BYTE_TOKENIZER]
    rng = random.Random(0)
    ids = [
        [rng.randrange(rng.choice([300, 3000, 50_300])) for _ in range(4)]
        for _ in range(20_000)
    ]
    texts = codec.decode(pa.array(ids, pa.list_(pa.int32())))
    assert texts.to_pylist() == reference.decode_batch(ids, skip_special_tokens=False)
    assert codec.encode(texts).to_pylist() == [
        reference.encode(text).ids for text in texts.to_pylist()
    ]


def test_full_cache_does_not_affect_encoding(codec, libraries, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 5000)
    for text in (random_text(200, seed) for seed in range(5)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            libraries[BYTE_TOKENIZER].encode(text).ids
        ]


def test_edge_case_documents_round_trip(spark, libraries):
    tokenizer_file = TokenizerFile.read(BYTE_TOKENIZER)
    rows = [*enumerate([*EDGE_CASE_TEXTS, "ab" * 30_000]), *edge_case_rows()]
    encoded = encode_texts(documents(spark, rows), tokenizer_file, with_decoded=True)
    assert row_multiset(encoded) == Counter(
        (i, tuple(libraries[BYTE_TOKENIZER].encode(t or "").ids), t or "")
        for i, t in rows
    )
    assert row_multiset(decode_ids(encoded, tokenizer_file)) == Counter(
        (i, text or "") for i, text in rows
    )
    assert encode_texts(documents(spark, []), tokenizer_file).isEmpty()


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [64, None, -7, 99_999, 65])], "doc_id long, ids array<int>"
    )
    assert sorted(
        decode_ids(encoded, TokenizerFile.read(BYTE_TOKENIZER)).collect()
    ) == [(1, ""), (2, "ab")]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), TokenizerFile.read(WORD_TOKENIZER))
