"""Pack small rows into serialized blocks, so Spark's storage and shuffle overhead is per block rather than per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coppice.learning.arrays import deserialize, serialize
from coppice.llm.arrays import release_memory, enable_memory_reuse
from coppice.llm.frames import checkpoint_frame
from coppice.runtime import ship_package


@dataclass(frozen=True)
class PackedRows:
    """Checkpointed ``blocks`` that contain a total of ``count`` rows with the given ``schema``."""

    blocks: DataFrame
    schema: StructType
    count: int

    @classmethod
    def of(cls, rows: DataFrame) -> PackedRows:
        """Serialize each non-empty Arrow batch of ``rows`` into one block and checkpoint the result."""
        ship_package(rows.sparkSession)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {"n_rows": [len(batch)], "block": [serialize(batch)]}
                )

        blocks = checkpoint_frame(rows.mapInArrow(pack, "n_rows long, block binary"))
        return cls(
            blocks.select("block"),
            rows.schema,
            blocks.agg(F.sum("n_rows")).first()[0] or 0,
        )

    def map(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Deserialize each block and apply ``func`` to its rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            enable_memory_reuse()
            for batch in batches:
                for block in batch["block"]:
                    yield from func(deserialize(block.as_buffer())).to_batches()
            release_memory()

        return self.blocks.mapInArrow(map_blocks, schema)

    def select(self, *columns: str) -> DataFrame:
        """Unpack the given columns into a regular DataFrame."""
        return self.map(
            lambda rows: rows.select(columns),
            StructType([self.schema[name] for name in columns]),
        )
