from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from coppice.llm.queries import WORD_TOKENIZER
from coppice.llm.rans import CorruptFrameError, decode_frame, encode_frame
from coppice.llm.token_files import read_token_files, write_token_files
from coppice.llm.tokenizing import TokenizerFile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    id_order,
    edge_case_rows,
    random_text,
)

SKEWED_IDS = np.minimum(np.random.default_rng(0).zipf(1.6, 300_000), 500)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**20 - 1) | st.integers(0, 2), min_size=1, max_size=300),
    st.integers(1, 200),
)
def test_frame_encoding_round_trips(ids, block_size):
    assert decode_frame(encode_frame(np.array(ids), block_size)).tolist() == ids


def test_frame_size_is_close_to_entropy_bound():
    probs = np.unique_counts(SKEWED_IDS).counts / len(SKEWED_IDS)
    assert (
        len(encode_frame(SKEWED_IDS))
        < 1.08 * -(probs * np.log2(probs)).sum() * len(SKEWED_IDS) / 8
    )


def test_corruption_is_detected_and_other_blocks_remain_readable():
    frame = encode_frame(SKEWED_IDS)
    # Simulate corruption by flipping one bit at each offset.
    for offset in (0, 5, 9, 30, len(frame) // 2, len(frame) - 1):
        corrupted = frame[:offset] + bytes([frame[offset] ^ 4]) + frame[offset + 1 :]
        with pytest.raises(CorruptFrameError):
            decode_frame(corrupted)
    assert np.array_equal(
        decode_frame(corrupted, 20_000, 70_001), SKEWED_IDS[20_000:70_001]
    )
    with pytest.raises(CorruptFrameError):
        decode_frame(frame[:-4])


def test_documents_are_stored_contiguously_in_id_order(spark, libraries, tmp_path):
    filler = random_text(20_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *edge_case_rows(),
        *[(100 + i, f"{i} {filler}") for i in range(40)],
    ]
    path = str(tmp_path / "tokens")
    tokenizer_file = TokenizerFile.read(WORD_TOKENIZER)
    write_token_files(documents(spark, rows), tokenizer_file, path, end_id=2)
    stored = read_token_files(spark, path)
    expected = Counter(
        (i, (*libraries[WORD_TOKENIZER].encode(text or "").ids, 2)) for i, text in rows
    )
    assert row_multiset(stored, "doc_id", "ids") == expected

    starts, doc_ids, lengths = zip(
        *sorted(stored.selectExpr("start", "doc_id", "size(ids)").collect())
    )
    assert list(doc_ids) == sorted(doc_ids, key=id_order)
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert spark.read.parquet(path).select("shard").distinct().count() > 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), tokenizer_file, path, end_id=2)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        TokenizerFile.read(WORD_TOKENIZER),
        str(tmp_path / "tokens"),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
