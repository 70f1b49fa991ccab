import json
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coppice.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from coppice.llm.token_counts import count_tokens
from coppice.llm.tokenizing import TokenizerFile, library_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
)

FRAGMENTS = st.sampled_from(
    sorted({*"".join(EDGE_CASE_TEXTS), "'ll", "<|endoftext|>"})
) | st.sampled_from(" \n.a")


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_splitting_at_safe_boundaries_preserves_token_ids(libraries, name):
    tokenizer = library_tokenizer(TokenizerFile.read(name))

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        expected = [
            libraries[name].encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, libraries, name):
    tokenizer_file = TokenizerFile.read(name)
    reference_tokenizer = libraries.get(name) or SentencePieceProcessor(
        model_proto=tokenizer_file.content
    )
    texts = [text * copies for text in EDGE_CASE_TEXTS for copies in (1, 23)] + [
        random_text(99, 1)[:n] for n in range(98, 104)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    counts = count_tokens(
        documents(spark, rows), tokenizer_file, chunk_chars=50, overlap=12
    )
    expected = Counter(
        (i, len((text or "").encode()), len(reference_tokenizer.encode(text or "")))
        for i, text in rows
    )
    assert row_multiset(counts, "doc_id", "n_bytes", "n_tokens") == expected
    assert counts.filter("doc_id = 905").first().n_chunks > 1000


def test_overlap_grows_to_span_unsplittable_text(spark, libraries):
    texts = [f"{random_text(900, 1)} {'abc' * 150} {random_text(900, 2)}", "xyz" * 400]
    counts = count_tokens(
        documents(spark, enumerate(texts)), TokenizerFile.read(WORD_TOKENIZER), 64, 16
    )
    splittable, unsplittable = sorted(counts.collect())
    assert [splittable.n_tokens, unsplittable.n_tokens] == [
        len(libraries[WORD_TOKENIZER].encode(text)) for text in texts
    ]
    assert 1 < splittable.n_chunks < len(texts[0]) // 450 and unsplittable.n_chunks == 1


def test_text_is_not_chunked_for_tokenizer_without_known_safe_boundaries(spark):
    config = json.loads(TokenizerFile.read(BYTE_TOKENIZER).content)
    config["pre_tokenizer"]["use_regex"] = False
    tokenizer_file = TokenizerFile("unsplit.json", json.dumps(config).encode())
    text = random_text(60, 1)
    row = count_tokens(documents(spark, [(1, text)]), tokenizer_file, 128, 64).first()
    assert (row.n_tokens, row.n_chunks) == (
        len(Tokenizer.from_buffer(tokenizer_file.content).encode(text)),
        1,
    )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(
        documents(spark, []), TokenizerFile.read(WORD_TOKENIZER)
    ).isEmpty()
