"""Count tokens exactly in texts of any size, using overlap resynchronization.

A long text is split into overlapping chunks, which are tokenized in parallel with offsets. Tokens near the edges of a
chunk may be wrong, so adjacent chunks are spliced inside their overlap, at a provably stable position where both start
the same token. If any chunk boundary (``seam``) has no such position, the text is retried with a wider overlap until,
in the worst case, a single chunk covers it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.arrays import sizes_to_offsets, text_batch_slices
from coppice.llm.frames import checkpoint_frame, select_texts
from coppice.llm.tokenizing import TokenizerFile, library_tokenizer
from coppice.runtime import ship_package, ensure_min_partitions

_OVERLAP_GROWTH_FACTOR = 8
_PROPOSALS_PER_OVERLAP = 4
_CHUNK_SCHEMA = "row long, number long, text string, head long, tail long"
_PROPOSAL_COLUMNS = ["row", "seam", "position", "token", "share"]


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = 16_384,
    overlap: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the number of chunks used (``n_chunks``) for each input row.

    Counts match the tokenizer library's result for the whole text, without BOS or EOS tokens. Null text is treated as
    empty. Rows with null ids and duplicate rows are counted normally, and other columns are ignored.

    Args:
        chunk_chars: characters between chunk boundaries. A text up to this length is counted as a single chunk and
            skips the chunk shuffle.
        overlap: initial number of characters by which a chunk extends past each boundary.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most half of chunk_chars")
    ship_package(docs.sparkSession)
    texts = select_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_long = F.length("text") > chunk_chars
    schema = "doc_id long, n_bytes long, n_tokens long, n_chunks long"
    results = [
        ensure_min_partitions(texts.filter(~is_long)).mapInArrow(
            partial(_count_single_chunks, file=tokenizer), schema
        )
    ]

    pending = checkpoint_frame(
        texts.filter(is_long).withColumn("row", F.monotonically_increasing_id())
    )
    while not pending.isEmpty():
        counts = checkpoint_frame(
            _count_chunked_texts(
                pending, tokenizer, max(chunk_chars, 2 * overlap), overlap
            )
        )
        completed = pending.join(counts.filter("aligned"), "row")
        results.append(completed.select("doc_id", "n_bytes", "n_tokens", "n_chunks"))
        failed = counts.filter("NOT aligned")
        if failed.isEmpty():
            break
        pending = checkpoint_frame(pending.join(failed, "row", "semi"))
        overlap = overlap * _OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.union, results)


def _count_chunked_texts(
    texts: DataFrame, file: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each text's token count and whether every chunk boundary has a splice point (``aligned``).

    Each boundary contributes the left chunk's token count before the splice point minus the right chunk's. These
    differences sum to the text's token count. The end of the text is treated as a boundary with no right chunk.
    """
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, chunk_chars=chunk_chars, overlap=overlap),
        _CHUNK_SCHEMA,
    ).hint("rebalance")
    schema = ", ".join(f"{name} long" for name in _PROPOSAL_COLUMNS)
    proposals = chunks.mapInArrow(partial(_propose_splices, file=file), schema)
    matched_share = F.when(F.count("*") == 2, F.sum("share")).alias("share")
    splices = proposals.groupBy("row", "seam", "position", "token").agg(matched_share)
    earliest_share = F.min_by(
        "share", F.when(F.isnotnull("share"), F.col("position"))
    ).alias("share")
    return (
        splices.groupBy("row", "seam")
        .agg(earliest_share)
        .groupBy("row")
        .agg(
            F.sum("share").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.every(F.isnotnull("share")).alias("aligned"),
        )
    )


def _count_single_chunks(
    batches: Iterator[pa.RecordBatch], file: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"]):
            rows = batch[row_slice]
            counts = pc.list_value_length(
                library_tokenizer(file).encode(rows["text"])
            ).cast(pa.int64())
            columns = [
                rows["doc_id"],
                rows["n_bytes"],
                counts,
                np.ones(len(rows), np.int64),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_bytes", "n_tokens", "n_chunks"]
            )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks. ``head`` and ``tail`` are the overlap lengths with the previous and next chunk."""
    for batch in batches:
        for row, raw_text in zip(
            batch["row"].to_pylist(), batch["text"].cast(pa.binary())
        ):
            text = raw_text.as_py().decode(errors="replace")
            chunks = []
            for chunk_index, start in enumerate(range(0, len(text), chunk_chars)):
                stop = start + chunk_chars
                chunk_text = text[max(0, start - overlap) : stop + overlap]
                head = min(len(chunk_text), 2 * overlap) if start else 0
                tail = (
                    overlap + min(overlap, len(text) - stop) if stop < len(text) else 0
                )
                chunks.append(
                    {
                        "row": row,
                        "number": chunk_index,
                        "text": chunk_text,
                        "head": head,
                        "tail": tail,
                    }
                )
            yield pa.RecordBatch.from_pylist(chunks)


def _propose_splices(
    batches: Iterator[pa.RecordBatch], file: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        proposals = [
            proposal
            for chunk in batch.to_pylist()
            for proposal in _iter_splice_proposals(file, **chunk)
        ]
        yield pa.record_batch(list(np.array(proposals, np.int64).T), _PROPOSAL_COLUMNS)


def _iter_splice_proposals(
    file: TokenizerFile, row: int, number: int, text: str, head: int, tail: int
) -> Iterator[tuple]:
    """Yield a chunk's candidate splice points: token starts at the stable positions nearest each overlap's midpoint."""
    tokenizer = library_tokenizer(file)
    ids, offsets = tokenizer.encode_with_offsets(text)
    for boundary, sign, overlap_start, width in (
        (number, -1, 0, head),
        (number + 1, 1, len(text) - tail, tail),
    ):
        data = np.frombuffer(
            text[overlap_start : overlap_start + width].encode(), np.uint8
        )
        candidates = sizes_to_offsets((data & 0xC0) != 0x80)[tokenizer.boundaries(data)]
        for position in candidates[
            np.argsort(np.abs(candidates - width // 2), kind="stable")[
                :_PROPOSALS_PER_OVERLAP
            ]
        ].tolist():
            char_offset = overlap_start + position
            token_index = bisect_left(offsets, (char_offset, 0))
            if token_index < len(ids) and (
                token_index == 0 or offsets[token_index - 1][1] <= char_offset
            ):
                yield row, boundary, position, ids[token_index], sign * token_index
    # An unmatched sentinel records the boundary after this chunk. The last chunk emits a second one to match it.
    yield row, number + 1, -1, -1, 0
    if not tail:
        yield row, number + 1, -1, -1, len(ids)
