from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from coppice.llm.queries import BYTE_TOKENIZER
from coppice.sources.tables import table_path
from tests.llm.support import row_multiset, documents, edge_case_rows

# Expected output ids of each stage for the edge-case rows, which are all unlabelled and have a null source.
EDGE_CASE_IDS = {
    "toxicity": [900, 901, 902, None, None, 903, 903, 904, 904, -5, 905, 906],
    "line_dedup": [900, 901, 902, None, None, 903, 904, 904, -5, 905],
    "near_dedup": [900, None, 903, 904, 904, -5, 905],
    "source_mix": [None, 903, 903, 904, 904, -5, 905, 906],
    "bpe_encoding": [900, 901, 902, None, None, 903, 903, 904, 904, -5, 905, 906],
}


def test_each_stage_consumes_previous_stage_output(
    spark, medium_data, libraries, tmp_path
):
    encoded = corpus_pipeline.run(spark, medium_data, str(tmp_path))
    raw, labels = (
        pd.read_parquet(table_path(medium_data, name))
        for name in ("documents", "labels")
    )
    non_toxic, line_deduped, near_deduped, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        output.dtypes.equals(raw.dtypes)
        for output in (non_toxic, line_deduped, near_deduped, mixed)
    )

    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.97 and retention_rates[1] < 0.35
    assert (
        set(near_deduped.doc_id) <= set(line_deduped.doc_id) < set(non_toxic.doc_id)
        and line_deduped.text.is_unique
    )
    assert line_deduped.n_chars.equals(line_deduped.text.str.len())
    assert (
        set(mixed.text) <= set(near_deduped.text)
        and mixed.doc_id.value_counts().max() == 2
    )
    assert mixed.text.str.split().map(len).sum() / near_deduped.text.str.split().map(
        len
    ).sum() == pytest.approx(1.5, 0.02)
    expected_ids = (
        tuple(libraries[BYTE_TOKENIZER].encode(text).ids) for text in mixed.text
    )
    assert row_multiset(encoded) == Counter(zip(mixed.doc_id, expected_ids))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=EDGE_CASE_IDS)
def test_stage_handles_edge_cases_clashing_columns_and_empty_input(
    spark, small_data, name, stage
):
    docs = documents(spark, edge_case_rows())
    result = stage(spark, docs, small_data)
    empty_result = stage(spark, documents(spark, []), small_data)
    expected = Counter((doc_id,) for doc_id in EDGE_CASE_IDS[name])
    assert (
        expected
        <= row_multiset(result, "doc_id")
        <= (expected + expected if name == "source_mix" else expected)
    )
    assert (
        result.columns
        == empty_result.columns
        == (["doc_id", "ids"] if name == "bpe_encoding" else docs.columns)
    )
    assert empty_result.isEmpty()


def test_filtering_stages_preserve_columns_of_any_type(spark, small_data):
    extra_exprs = """NULL, timestamp'2025-01-02 03:04:05', timestamp_ntz'2025-01-02 03:04:05', date'2025-01-02', 1.50,
        array(1), struct('x'), X'00ff', CAST(NULL AS string), 7""".split(
        ","
    )
    docs = spark.range(2).selectExpr(
        "CAST(id AS int)", "concat('text ', id)", "'web'", *extra_exprs
    )
    docs = docs.toDF("doc_id", "text", "source", *"aabcdefg", "lang", "text")
    result = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        result = stage(spark, result, small_data)
    assert result.dtypes == docs.dtypes and sorted(result.collect()) == sorted(
        docs.collect()
    )
