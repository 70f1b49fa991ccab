"""Integration tests that run the operators with their production settings on the test datasets."""

import hashlib
import math
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

from coppice.catalog import load_equivalent_sql
from coppice.cli import main
from coppice.llm import queries
from coppice.sources.tables import table_path
from tests.llm.support import words_of
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(medium_data):
    return (
        pd.read_parquet(table_path(medium_data, "documents"))
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def result_of(spark, medium_data, docs):
    def run_query(query):
        result = query(spark, medium_data).toPandas().set_index("doc_id").sort_index()
        assert result.index.equals(docs.index)
        return result

    return run_query


def is_held_out(docs, n_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % n_folds == 2 for doc_id in docs.index]
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_and_files_match_reference_tokenizer(result_of, docs, libraries):
    ids = [libraries[queries.WORD_TOKENIZER].encode(text).ids for text in docs.text]
    counts = result_of(queries.token_counts)
    files = result_of(queries.token_files)
    assert counts.n_tokens.tolist() == (files.n_tokens - 1).tolist() == [*map(len, ids)]
    assert (
        counts.over_limit.equals(counts.n_tokens > 2048) and counts.n_chunks.max() > 1
    )
    assert files.start.equals(files.n_tokens.cumsum() - files.n_tokens)
    assert files.ids_crc32.tolist() == [
        zlib.crc32(np.array([*token_ids, 2], "<u4")) for token_ids in ids
    ]


def test_bpe_digests_match_reference_tokenizer(result_of, docs, libraries):
    result = result_of(queries.bpe_round_trip)
    tokenizer = libraries[queries.BYTE_TOKENIZER]
    assert result.ids_sha256.tolist() == [
        sha256(",".join(map(str, tokenizer.encode(text).ids))) for text in docs.text
    ]
    assert result.decoded_sha256.equals(docs.text.map(sha256))


def test_toxicity_classifier_has_high_f1_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    result = queries.toxicity(spark, data_dir).toPandas().set_index("doc_id")
    assert (
        np.array_equal(result.held_out, is_held_out(result, 4))
        and result.score.between(0, 1).all()
    )
    holdout = pd.read_parquet(table_path(data_dir, "labels")).join(
        result[result.held_out], "doc_id", "inner"
    )
    assert (
        2
        * (holdout.toxic * holdout.predicted).sum()
        / (holdout.toxic + holdout.predicted).sum()
        > 0.93
    )


def test_exact_dedup_matches_equivalent_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_data, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            load_equivalent_sql(queries.exact_dedup)
        ).to_arrow_table()
    assert_same_rows(queries.exact_dedup(spark, medium_data).toArrow(), expected)


def test_embedding_links_match_full_cosine_similarity_matrix(spark, medium_data):
    table = pd.read_parquet(table_path(medium_data, "embeddings")).sort_values("vec_id")
    vectors = np.stack(table.embedding).astype(float)
    labels = table.label.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for threshold in (0.98, 0.3):
        result = (
            queries.embedding_dedup(spark, medium_data, threshold)
            .toPandas()
            .sort_values("vec_id")
        )
        links = (vectors @ vectors.T >= threshold) & (labels == labels[:, None])
        assert np.array_equal(result.n_links, links.sum(axis=1) - 1)


def test_source_mix_samples_one_and_a_half_times_corpus_size(result_of, docs):
    result = result_of(queries.source_mix)
    sources = result.groupby(docs.source).agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(
        1.5 * docs.text.map(words_of).map(len).sum()
    )
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all()


def test_duplicates_share_a_cluster_and_only_the_first_keeps_lines(result_of, docs):
    clusters = result_of(queries.near_dedup)
    lines = result_of(queries.line_dedup)
    assert clusters.groupby(docs.text).class_id.nunique().max() == 1
    assert 0.85 * len(docs) < clusters.kept.sum() < docs.text.nunique()
    assert lines[docs.text.duplicated()].eval("n_removed == n_lines").all()
    remaining = lines.text.str.split("\n").explode()
    assert remaining[remaining.str.contains("[a-z]")].is_unique


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_texts(result_of, docs):
    result = result_of(queries.lm_scores)
    held_out = is_held_out(docs, 7)
    tokens = docs.text.map(
        lambda text: [*(word.encode().lower() for word in words_of(text)), None]
    )
    counts = Counter(token for doc_tokens in tokens[~held_out] for token in doc_tokens)
    total = counts.total() + len(counts) + 1
    expected = [
        sum(math.log10((counts[token] + 1) / total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    np.testing.assert_allclose(result.base_score, expected)
    assert (
        np.array_equal(result.held_out, held_out)
        and (result.score > result.base_score)[held_out].mean() > 0.9
    )


def test_corpus_job_runs_from_cli(spark, medium_data, docs, tmp_path):
    main(
        ["token_counts", medium_data, "--result", str(tmp_path / "counts")],
        modules=[queries],
    )
    assert len(pd.read_parquet(tmp_path / "counts")) == len(docs)
