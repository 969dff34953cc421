"""Utilities for Spark session setup, shared scratch storage and input size checks."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Result = TypeVar("Result")

SMALL_INPUT_BYTES = 16 << 20
SMALL_INPUT_PARTITIONS = 64
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    # Capturing the call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with skew join optimization enabled; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tramlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def shuffle_partitions_at_most(spark: SparkSession, limit: int) -> Iterator[None]:
    """Temporarily cap the session's shuffle partition count, e.g. while starting a stream."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, min(int(original_partitions), limit))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM and can access its local resources."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which all executors share.

    Only a single-process session may fall back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tramlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tramlake/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that tolerates executor loss, and gives Spark accurate
    size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: str, purpose: str
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in a single pass."""
    observation = Observation()
    observed = rows.observe(observation, expr(f"count_if({condition}) AS matching"))
    return materialize(observed, purpose), observation.get["matching"]


def is_small(table: DataFrame) -> bool:
    """Return whether a table is small enough to sort efficiently in a single task.

    Uses the same size estimate as Spark's broadcast threshold and does not trigger a job. Tables
    of unknown size are treated as large.
    """
    statistics = table._jdf.queryExecution().optimizedPlan().stats()
    return int(str(statistics.sizeInBytes())) <= SMALL_INPUT_BYTES


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive processing.

    Large inputs already have many splits and are not shuffled.
    """
    if not is_small(table):
        return table
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(min(parallelism, SMALL_INPUT_PARTITIONS))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    tasks = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        return [future.result() for future in [pool.submit(task) for task in tasks]]


def coalesce_batches(
    rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate small Arrow batches to reduce per-batch transfer overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)
