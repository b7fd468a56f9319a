"""Simulate batch boundaries over the log and report per-flush metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.clock import week_start, utc_day
from eventweir.operators.flush_schedule import flush_schedule
from eventweir.operators.records import PARTITION
from eventweir.plans.defaults import LOW_LATENCY
from eventweir.plans.ingestion.consume import consume_replay
from eventweir.settings import FlushPolicy
from eventweir.sources.replay import Replay
from eventweir.sources.store import TableStore
from eventweir.sources.tables import InputTables
from eventweir.streaming.store_sink import FLUSHES, DecodedLogSink
from eventweir.workspace import resolve_output_folder


def batch_by_size_or_time(
    spark: SparkSession, data_dir: str, policy: FlushPolicy = LOW_LATENCY
) -> DataFrame:
    """Dry-run a flush policy by splitting each log partition into the batches the policy would produce."""
    return flush_schedule(InputTables(spark, data_dir).log(), policy)


def batch_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the log week by week into a table of decoded messages, and return the metrics of each flush."""
    store = TableStore(spark, resolve_output_folder(spark, output))
    with Replay.week_by_week(InputTables(spark, data_dir).log()) as weekly_replay:
        consume_replay(weekly_replay, DecodedLogSink(store))
    metrics = (
        "received",
        "valid",
        "rejected",
        "first_offset",
        "last_offset",
        "elapsed_ms",
    )
    return store.read(FLUSHES).select(
        week_start(utc_day("first_ts")).alias("batch_week"), *PARTITION, *metrics
    )
