"""Shared streaming utilities: file sources, triggers and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tramlake.functions.clock import week_start
from tramlake.operators.fleet import POLL_INTERVAL_SECONDS
from tramlake.runtime import scratch_path
from tramlake.schemas import Schema, to_ddl
from tramlake.sources.files import Folder
from tramlake.sources.tables import WeeklyTable, schema_of
from tramlake.sources.versions import Batch

BYTES_PER_BATCH = 8 << 30
REPLAY_BATCHES = 3


def landed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files arriving under ``path``, processing any backlog in size-limited batches."""
    return spark.readStream.load(
        path,
        file_format,
        to_ddl(schema),
        recursiveFileLookup=True,
        maxBytesPerTrigger=bytes_per_batch,
    )


def start_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    checkpoint_path: str,
    once: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch.

    The query triggers every poll interval or, with ``once``, processes available data and stops.
    Spark may replay a batch after a failure, so each one is identified by the stable query ID
    and its batch ID, which stored tables use to make writes idempotent.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(df, Batch(f"stream-{query_id or checkpoint_path}", batch_id))

    interval = f"{POLL_INTERVAL_SECONDS} seconds"
    trigger = {"availableNow": True} if once else {"processingTime": interval}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(outputMode=output_mode, checkpointLocation=checkpoint_path)
    )


def collect_week_starts(df: DataFrame, *time_exprs: str) -> set[date]:
    """Collect the distinct week start dates (Mondays) across all ``time_exprs``."""
    return set().union(
        *df.agg(*(collect_set(week_start(expr)) for expr in time_exprs)).first()
    )


def find_affected_folders(
    table: WeeklyTable, df: DataFrame, *time_exprs: str
) -> list[str]:
    """Return the folders of the weekly partitions that a batch must be merged with."""
    return (
        table.week_folders(collect_week_starts(df, *time_exprs))
        if table.folders()
        else []
    )


def replay(
    history: DataFrame,
    key: Sequence[str],
    start_job: Callable[..., StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job's tables by replaying historical data through it.

    Rows are hash-partitioned into batches by ``key``, so they arrive out of event-time order.
    The job is started for each batch as ``start_job(stream, checkpoint_path=..., once=True)``.
    Each run resumes from the checkpoint and stops once all available data is processed.
    """
    spark = history.sparkSession
    scratch = Folder(spark, scratch_path(spark, "replay"))
    batch_index = pmod(xxhash64(*key), lit(num_batches))
    history.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        scratch.path_of("waiting")
    )
    for name in scratch.children("waiting"):
        if not scratch.rename(f"waiting/{name}", f"landed/{name.replace('=', '-')}"):
            raise OSError(f"could not deliver {scratch.path_of(name)}")
        stream = landed(spark, scratch.path_of("landed"), schema_of(history))
        start_job(
            stream, checkpoint_path=scratch.path_of("progress"), once=True
        ).awaitTermination()
