"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage consumes the output of the previous one. All but the last preserve the input schema. Handling of null,
empty and duplicate rows is documented on the operator that each stage calls. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.llm.bpe import encode_texts
from coppice.llm.frames import read_corpus_table
from coppice.llm.line_dedup import drop_repeated_lines
from coppice.llm.mixing import mix_documents
from coppice.llm.queries import (
    BYTE_TOKENIZER,
    MIXTURE,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from coppice.llm.tokenizing import TokenizerFile
from coppice.llm.toxicity import drop_flagged
from coppice.llm.weighted_minhash import drop_near_duplicates
from coppice.runtime import resolve_output_dir


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled documents and drop all documents classified as toxic. Null text is scored as empty."""
    return drop_flagged(docs, toxicity_model(spark, docs, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line in each group of similar lines.

    Documents that lose all their lines are dropped; documents that were already empty are kept.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. Each document appears at most twice; those with no words are dropped."""
    return mix_documents(docs, MIXTURE)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of every row, including duplicates."""
    return encode_texts(docs, TokenizerFile.read(BYTE_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as a new table under ``output_dir``."""
    job_dir = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
