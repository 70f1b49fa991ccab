"""Spark runtime utilities: session setup, execution limits, checkpointing and shipping code to executors."""

from __future__ import annotations

import gc
import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from importlib import import_module, resources
from importlib.resources.abc import Traversable
from threading import Lock

import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.sources import filesystem

MAX_CONCURRENT_JOBS = 6

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()

# Spark runs garbage collection after every Python task, and scanning the loaded libraries takes longer than a short
# task. Freeze them once per worker so the GC skips them. Import pandas first, since Arrow would load it later.
if TaskContext.get() is not None:
    import_module("pandas")
    gc.freeze()


@dataclass(frozen=True)
class ExecutionLimits:
    """Size thresholds used to choose an execution strategy. They never affect results.

    Attributes:
        task_rows: maximum number of rows that one Python task holds in memory (``spark.coppice.taskRows``).
        slice_rows: row count at which an ordered group is split into slices (``spark.coppice.sliceRows``).
        broadcast_bytes: maximum size of a single broadcast (``spark.coppice.broadcastBytes``).
    """

    task_rows: int = 1_000_000
    slice_rows: int = 200_000
    broadcast_bytes: int = 128 << 20

    @classmethod
    def of(cls, spark: SparkSession) -> ExecutionLimits:
        return cls(
            int(spark.conf.get("spark.coppice.taskRows", str(cls.task_rows))),
            int(spark.conf.get("spark.coppice.sliceRows", str(cls.slice_rows))),
            int(
                spark.conf.get("spark.coppice.broadcastBytes", str(cls.broadcast_bytes))
            ),
        )


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("coppice").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="coppice-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def store_batch(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and clean up its shuffle files before the next batch writes its own."""
    checkpointed = materialize(frame)
    # The session-level shuffle cleanup setting would also affect concurrent jobs.
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from settings or per-candidate results. Missing keys become null."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, so expensive per-row work uses all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds heavy computation and must not be coalesced by size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def broadcast_if_small(frame: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the broadcast limit, otherwise a sort-merge join."""
    can_broadcast = size_bytes <= ExecutionLimits.of(frame.sparkSession).broadcast_bytes
    return F.broadcast(frame) if can_broadcast else frame.hint("merge")


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield batches of consecutive items totalling at most ``max_size``. An oversized item gets its own batch."""
    batch: list[T] = []
    batch_size = 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, module.read_bytes())
        path = f"{get_shared_dir(spark)}/{__package__}-{uuid.uuid4().hex[:12]}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
