"""Streaming ingestion of feed polls from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tramlake.jobs.ingest import ingest_files, ingest_positions
from tramlake.schemas import FEED_POLLS, HOME_TIME_ZONE, Schema
from tramlake.sources.versions import Batch
from tramlake.streaming.runner import landed, start_batches

_BINARY_FILES: Schema = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def landed_polls(spark: SparkSession, path: str, raw_files: bool = False) -> DataFrame:
    """Stream polls from Parquet, or from one binary file per response if ``raw_files`` is set."""
    if raw_files:
        return landed(spark, path, _BINARY_FILES, "binaryFile")
    return landed(spark, path, FEED_POLLS)


def stream_positions(
    polls: DataFrame,
    table_path: str,
    checkpoint_path: str,
    once: bool = False,
    time_zone: str = HOME_TIME_ZONE,
) -> StreamingQuery:
    """Ingest a stream of polls into the hot and quarantine tables, creating them if needed.

    Each micro-batch runs the batch job, so the result matches a single load of the same polls.
    There is no watermark: rows go to their event-time week regardless of how late they arrive.
    """
    ingest_job = ingest_positions if "poll_id" in polls.columns else ingest_files

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        ingest_job(batch_df, table_path, batch, time_zone)

    return start_batches(polls, ingest_batch, checkpoint_path, once)
