"""Write and read a corpus as compressed token ids, sorted by ascending ``doc_id``.

Each shard is a sequence of self-contained frames (see :mod:`coppice.llm.rans`) of whole documents. The frames and their
document index are stored in uncompressed Parquet, so that they are committed atomically on any file system that Spark
can write to, and so that a reader can split a shard across tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.llm.arrays import sizes_to_offsets, text_batch_slices, to_list_array
from coppice.llm.frames import select_texts
from coppice.llm.rans import CorruptFrameError, decode_frame, encode_frame
from coppice.llm.tokenizing import TokenizerFile, library_tokenizer
from coppice.runtime import ship_package

# ``first`` is the token offset of a frame within its shard.
_FRAME_SCHEMA = "shard long, first long, n_ids long, doc_ids array<long>, lengths array<long>, frame binary"
# Frames are 1-2 MB each, so the Parquet writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, tokenizer: TokenizerFile, path: str, end_id: int
) -> None:
    """Tokenize each text without special tokens, append ``end_id``, and write the ids to the new directory ``path``.

    A null or empty text yields only ``end_id``, and long texts are not truncated. Null ids sort last. Rows with
    duplicate ids are all written, with ties broken by a hash of the text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie")]
    texts = select_texts(docs).withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    frames = sorted_texts.mapInArrow(
        partial(_encode_frames, file=tokenizer, end_id=end_id), _FRAME_SCHEMA
    )
    frames.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode all frames into one row per document. A corrupt frame fails the job.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` (including the end id), ``ids_crc32`` (over
    the decoded ids as little-endian 32-bit integers) and ``ids``. Set ``with_ids=False`` to omit ``ids`` when only
    verifying the files.
    """
    ship_package(spark)
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(path)
    # One row per shard, so the size is bounded by the writer's number of shuffle partitions.
    shard_sizes = frames.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("origin"),
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return frames.join(F.broadcast(shard_offsets), "shard").mapInArrow(
        partial(_decode_frames, with_ids=with_ids), schema
    )


def _encode_frames(
    batches: Iterator[pa.RecordBatch], file: TokenizerFile, end_id: int
) -> Iterator[pa.RecordBatch]:
    frame_offset = 0
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"]):
            encoded = library_tokenizer(file).encode(batch["text"][row_slice])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            list_offsets = np.array([0, len(encoded)])
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "first": [frame_offset],
                    "n_ids": [len(ids)],
                    "doc_ids": to_list_array(batch["doc_id"][row_slice], list_offsets),
                    "lengths": to_list_array(np.diff(offsets) + 1, list_offsets),
                    "frame": [encode_frame(ids)],
                }
            )
            frame_offset += len(ids)


def _decode_frames(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            ids, offsets = decode_frame(row["frame"].as_py()), sizes_to_offsets(
                row["lengths"].values.to_numpy()
            )
            if not len(ids) == offsets[-1] == row["n_ids"].as_py():
                raise CorruptFrameError("a frame does not match its document index")
            columns = {
                "doc_id": row["doc_ids"].values,
                "start": row["origin"].as_py() + row["first"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": to_list_array(ids.view(np.int32), offsets)}
                    if with_ids
                    else {}
                )
            )
