"""Store a corpus once as compressed chunks for operators that make multiple passes over it.

Each row or line has an *address*: the chunk's base plus its index within the chunk. Addresses are unique even when ids
are null or duplicated, and stable because the chunks are checkpointed. Query results are co-partitioned with the
chunks that requested them, so a pass shuffles neither the corpus nor earlier results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.functions.columns import nested_literal
from coppice.learning.arrays import deserialize, serialize
from coppice.llm.arrays import (
    BATCH_BYTES,
    sizes_to_offsets,
    release_memory,
    text_batch_slices,
)
from coppice.llm.frames import checkpoint_by_key
from coppice.llm.key_sums import (
    REQUEST_SCHEMA,
    KeyTotals,
    aggregate_requests,
    num_key_ranges,
    pack_request,
)
from coppice.runtime import ship_package, get_shuffle_partitions

CHUNK_BYTES_SETTING = "spark.coppice.chunkBytes"

_ITEM_BITS = 32
_ROWS, _PICKS = -2, -1


class Chunk(NamedTuple):
    """Input to a pass: a chunk's base address, rows, earlier query results and selected item indices."""

    base: int
    rows: pa.Table
    sums: list[KeyTotals]
    picks: np.ndarray


# Returns a chunk's distinct 64-bit hashes in ascending order, and a row of integer values for each hash.
ChunkQuery = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ChunkStore:
    """Checkpointed chunks, indexed from 0, and their query results as (DataFrame, value column count) pairs.

    ``homes`` holds the partition key used to distribute each chunk and its results across ``n_partitions``.
    """

    stored: DataFrame
    homes: list[int]
    n_rows: int
    n_partitions: int
    answers: tuple[tuple[DataFrame, int], ...] = ()

    @property
    def count(self) -> int:
        return len(self.homes)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        preprocess: Callable[[pa.RecordBatch], pa.Table] = pa.table,
    ) -> ChunkStore:
        """Store rows in chunks of about ``spark.coppice.chunkBytes`` of ``text``. A row is never cut.

        A chunk is stored as what ``prepare`` makes of its rows, so work that all passes need is done once.
        """
        ship_package(rows.sparkSession)
        chunk_bytes = int(
            rows.sparkSession.conf.get(CHUNK_BYTES_SETTING, str(BATCH_BYTES))
        )
        n_partitions = get_shuffle_partitions(rows.sparkSession)

        def serialize_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in text_batch_slices(batch["text"], chunk_bytes)
            )
            for index, chunk in enumerate(chunks):
                header = {
                    "home": TaskContext.get().partitionId() << _ITEM_BITS | index,
                    "n_rows": len(chunk),
                }
                yield pa.RecordBatch.from_pylist(
                    [header | {"payload": serialize(preprocess(chunk), "zstd")}]
                )
            release_memory()

        chunks_df = checkpoint_by_key(
            rows.mapInArrow(serialize_chunks, "home long, n_rows long, payload binary"),
            "home",
            n_partitions,
        )
        headers = np.array(
            sorted(chunks_df.select("home", "n_rows").collect()), np.int64
        ).reshape(-1, 2)
        partition_offsets = nested_literal(
            sizes_to_offsets(np.bincount(headers[:, 0] >> _ITEM_BITS)).tolist(),
            "array<long>",
        )
        chunk_index = F.get(
            partition_offsets, F.shiftright("home", _ITEM_BITS).cast("int")
        ) + F.col("home") % (1 << _ITEM_BITS)
        indexed_df = chunks_df.select("home", chunk_index.alias("task"), "payload")
        return cls(
            indexed_df, headers[:, 0].tolist(), int(headers[:, 1].sum()), n_partitions
        )

    def map(
        self,
        func: Callable[[Chunk], pa.Table],
        schema: StructType | str,
        addresses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every chunk.

        ``addresses_df`` is a single column of distinct addresses, exposed as item indices in ``Chunk.picks``.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)
        widths = [width for _, width in self.answers]
        input_df = self.stored.withColumns(
            {"slot": F.lit(_ROWS), "place": F.lit(0).cast("long")}
        )
        for slot, (sums_df, _) in enumerate(self.answers):
            input_df = input_df.unionByName(
                sums_df.withColumnRenamed("sender", "task").withColumn(
                    "slot", F.lit(slot)
                )
            )
        if addresses_df is not None:
            chunk_index = F.shiftright(addresses_df[0], _ITEM_BITS)
            item_index = addresses_df[0] % (1 << _ITEM_BITS)
            selected_df = addresses_df.select(
                chunk_index.alias("task"),
                F.lit(_PICKS).alias("slot"),
                item_index.alias("place"),
            )
            input_df = input_df.unionByName(
                self._deliver(selected_df, "task"), allowMissingColumns=True
            )

        def process_chunk(group: pa.Table) -> pa.Table:
            def filter_by_slot(slot: int) -> pa.Table:
                return group.filter(pc.equal(group["slot"], slot))

            rows = deserialize(filter_by_slot(_ROWS)["payload"][0].as_py())
            sums = [
                KeyTotals.read(filter_by_slot(slot), width)
                for slot, width in enumerate(widths)
            ]
            base = group["task"][0].as_py() << _ITEM_BITS
            result = func(
                Chunk(base, rows, sums, np.sort(filter_by_slot(_PICKS)["place"]))
            ).cast(arrow_schema)
            release_memory()
            return result

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from process_chunk(
                        pa.table(batch.slice(row_index, 1))
                    ).to_batches()

        if not self.answers and addresses_df is None:
            return input_df.mapInArrow(process_partition, schema)
        return input_df.groupBy("home").applyInArrow(process_chunk, schema)

    def with_sums(self, query: ChunkQuery, width: int = 1) -> ChunkStore:
        """Sum the ``width`` values from ``query`` by key across all chunks. Later passes read them from ``sums``."""
        n_ranges = num_key_ranges(self.count)

        def build_request(chunk: Chunk) -> pa.Table:
            keys, values = query(chunk)
            return pack_request(
                chunk.base >> _ITEM_BITS, keys, values.reshape(-1, width), n_ranges
            )

        sums_df = aggregate_requests(
            self.map(build_request, REQUEST_SCHEMA), self.count, n_ranges, width
        )
        return replace(
            self, answers=(*self.answers, (self._deliver(sums_df, "sender"), width))
        )

    def _deliver(self, rows: DataFrame, chunk_index_col: str) -> DataFrame:
        """Co-partition each row with the chunk identified by ``chunk_index_col`` and checkpoint the result."""
        partition_key = F.get(
            nested_literal(self.homes, "array<long>"),
            F.col(chunk_index_col).cast("int"),
        )
        return checkpoint_by_key(
            rows.withColumn("home", partition_key), "home", self.n_partitions
        )
