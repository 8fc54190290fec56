"""Utilities for Spark sessions, shared storage, reliable checkpoints and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab import filesystem
from cohortlab.errors import InvalidArgument

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
IDS_PER_BLOCK = 100_000

# Spark's default batch and partition sizes assume short rows, but a matrix line can be 100 kB long.
BATCH_SIZES = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Small batches allow buffer reuse and let the JVM and the Python worker run concurrently.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Compressed lines are small but expensive to process, so even small shuffle partitions need their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoints once they are no longer referenced. Long-running streams depend on this cleanup.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default codegen cache holds, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    spark = (
        SparkSession.builder.appName("cohortlab")
        .config(map=SESSION_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    set_defaults(spark, BATCH_SIZES)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder that lasts until the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise InvalidArgument(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = filesystem.create_temporary_folder(
            spark, tempfile.gettempdir(), f"cohortlab-{uuid.uuid4().hex}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application ends."""
    return filesystem.create_temporary_folder(
        spark, get_shared_folder(spark), f"scratch-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that downstream steps tolerate executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def repartition_if_needed(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a DataFrame if it would leave at least half the cores idle; otherwise return it unchanged."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if 2 * frame.rdd.getNumPartitions() > parallelism
        else frame.repartition(parallelism, *partition_cols)
    )


def row_number_in_partition() -> Column:
    """Return the 1-based row number within each partition, from the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % 2**33 + 1


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small metadata table, such as a model's features or a header's columns, to the driver.

    Raises ``InvalidArgument`` instead of truncating if there are more than ``limit`` rows.
    """
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InvalidArgument(f"at most {limit} {description} are supported")
    return rows


def iter_id_blocks(frame: DataFrame, column: str) -> Iterator[list[str]]:
    """Yield a column's distinct ids in lexicographic order, in blocks of at most ``IDS_PER_BLOCK``.

    Always yields at least one block, which may be empty.
    """
    ids_df = remaining_df = frame.select(column).distinct()
    while True:
        block = [
            row[0]
            for row in remaining_df.orderBy(column).limit(IDS_PER_BLOCK + 1).collect()
        ]
        yield block[:IDS_PER_BLOCK]
        if len(block) <= IDS_PER_BLOCK:
            return
        remaining_df = ids_df.where(col(column) >= block[-1])


def compute_checksum(frame: DataFrame) -> str:
    """Compute an order-independent checksum of a DataFrame's rows."""
    return str(
        frame.agg(F.sum(xxhash64(*frame.columns).cast("decimal(38)"))).first()[0]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as a model's slots or leaves, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class locked_cached_property(cached_property):
    """A thread-safe cached property for values that run Spark jobs. Concurrent callers wait for a single computation."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def concurrently(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in order."""
    return concurrently(spark, *(partial(action, item) for item in items))


@contextmanager
def in_background(
    spark: SparkSession, *actions: Callable[[], object]
) -> Iterator[None]:
    """Run Spark actions in background threads during the ``with`` block and wait for them on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
        for future in futures:
            future.result()
