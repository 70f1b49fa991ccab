"""Corpus operators with their production settings, each applied to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm.bpe import encode_texts
from coppice.llm.embedding_dedup import find_cosine_duplicates
from coppice.llm.exact_dedup import find_exact_duplicates
from coppice.llm.frames import read_corpus_table
from coppice.llm.line_dedup import deduplicate_lines
from coppice.llm.mixing import MixtureConfig, cycling_weights, mix_report
from coppice.llm.suffix_tree import score_texts
from coppice.llm.token_counts import count_tokens
from coppice.llm.token_files import read_token_files, write_token_files
from coppice.llm.tokenizing import TokenizerFile
from coppice.llm.toxicity import SubwordClassifier, score_documents, train_classifier
from coppice.llm.weighted_minhash import cluster_near_duplicates
from coppice.runtime import resolve_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
END_ID = 2
TOXICITY_THRESHOLD = 0.3
MIXTURE = MixtureConfig(cycling_weights(3, 1, 2), budget=1.5, max_epochs=2)


def held_out(num_folds: int) -> Column:
    """Return a predicate that selects one holdout fold by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> SubwordClassifier:
    """Train a classifier on ``labels.toxic``, holding out the labels of a quarter of the documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    return train_classifier(
        docs, labels.select("doc_id", F.col("toxic").alias("label"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        TokenizerFile.read(WORD_TOKENIZER, tokenizer_dir),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out of training."""
    docs = read_corpus_table(spark, data_dir)
    scores = score_documents(docs, toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(4).alias("held_out"), "score", predicted)


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return find_cosine_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a weighted source mixture samples from each document, and their target shards."""
    return mix_report(read_corpus_table(spark, data_dir), MIXTURE)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("identity")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as compressed token ids, then read them back and report each one's offset and checksum."""
    path = resolve_output_dir(spark, output_dir, "token_files")
    tokenizer = TokenizerFile.read(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(read_corpus_table(spark, data_dir), tokenizer, path, END_ID)
    return read_token_files(spark, path, with_ids=False)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster using weighted five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report SHA-256 digests of its token ids and decoded text."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    return encode_texts(
        read_corpus_table(spark, data_dir), tokenizer, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree language model trained on six of seven folds."""
    return score_texts(read_corpus_table(spark, data_dir), held_out(7))
