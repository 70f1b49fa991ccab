"""Convert partition data to and from Arrow tables and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coppice.runtime import ExecutionLimits, batch_by_size

_PACKED_SCHEMA = "fold int, rows binary"
_PACKED_BATCH_BYTES = 8 << 20

# Takes a fold number and rows from that fold, and returns zero or more result tables.
FoldMapper = Callable[[int, pa.Table], Iterable[pa.Table]]


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(list_array))
    return values.reshape(len(list_array), len(values) // len(list_array))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def serialize(rows: pa.RecordBatch | pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def deserialize(payload: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def map_folds(
    rows: DataFrame, func: FoldMapper, schema: str, max_rows: int | None = None
) -> DataFrame:
    """Apply ``func`` to each partition, split by ``fold`` into tables of up to roughly ``max_rows`` rows."""
    max_rows = max_rows or ExecutionLimits.of(rows.sparkSession).task_rows

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered_batches in batch_by_size(batches, len, max_rows):
            table = pa.Table.from_batches(buffered_batches)
            for fold in pc.unique(table["fold"]).to_pylist():
                for result in func(
                    fold, table.filter(pc.equal(table["fold"], fold)).combine_chunks()
                ):
                    yield from result.to_batches()

    return rows.mapInArrow(map_partition, schema)


class PackedRows:
    """Rows stored as serialized Arrow tables in a binary column, for reuse across many passes.

    Converting rows to Arrow costs several times as much as a pass over them, so it is done only once.
    """

    def __init__(self, frame: DataFrame):
        self.frame = frame

    @classmethod
    def of(cls, rows: DataFrame) -> PackedRows:
        return cls(map_folds(rows, _pack, _PACKED_SCHEMA))

    def map(self, func: FoldMapper, schema: str) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for fold, payload in zip(batch["fold"].to_pylist(), batch["rows"]):
                    for result in func(fold, deserialize(payload.as_buffer())):
                        yield from result.to_batches()

        return self.frame.mapInArrow(map_partition, schema)


def _pack(fold: int, table: pa.Table) -> Iterator[pa.Table]:
    for batch in table.to_batches(
        max_chunksize=max(1, len(table) * _PACKED_BATCH_BYTES // table.nbytes)
    ):
        yield pa.table(
            {"fold": pa.array([fold], pa.int32()), "rows": [serialize(batch)]}
        )
