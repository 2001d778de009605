"""Spark session setup, checkpointing, and size guards for collects and broadcasts."""

import atexit
import gc
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Maximum row count for collecting or broadcasting a narrow summary table.
SMALL_TABLE_ROWS = 100_000

# Default Arrow batches hold up to 10,000 packed images, and each of a task's Python workers buffers several batches.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with key cardinality, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with this package's defaults. Cluster settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("tallyray")
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyray-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if (
        active_dir is None
        or urlsplit(checkpoint_dir).path.strip("./") not in active_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger garbage collection to free unused plans, broadcasts and shuffles, and let the driver heap shrink.

    Spark cleans these up only after a driver GC, which the JVM defers while the heap can still grow.
    """
    gc.collect()
    spark._jvm.System.gc()


def repartition_evenly(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan to remove skew, such as when one input row expands into most of the output rows."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()),
        *keys,
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() <= cores else df
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int, per_core: int = 1
) -> int:
    """Compute a task count of ``per_core`` per core, adjusted to give each task ``min_rows`` to ``max_rows`` rows."""
    return max(
        1,
        min(per_core * spark.sparkContext.defaultParallelism, n_rows // min_rows),
        math.ceil(n_rows / max_rows),
    )


def collect_small(
    df: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raises ``ValueError`` rather than truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``limit`` rows; otherwise return it unchanged for a shuffle join."""
    table = df.limit(limit + 1).toArrow()
    return (
        df
        if len(table) > limit
        else F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, replacing non-finite floats with null."""
    cleaned_rows = [
        [None if isinstance(v, float) and not math.isfinite(v) else v for v in row]
        for row in rows
    ]
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = [
        pa.array([row[i] for row in cleaned_rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), spark_schema)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent steps in a thread pool so that short Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
