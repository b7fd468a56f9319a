"""Test consumer progress: starting offsets and batch assignment."""

from __future__ import annotations

import json
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from eventweir.settings import FlushPolicy
from eventweir.sources.brokers import FolderBroker, starting_offsets
from eventweir.sources.replay import assign_batches
from eventweir.sources.tables import outbox_schema
from eventweir.streaming.producer import publish
from eventweir.topics import LOGOUT
from tests.support import at, create_df, logout, collect_rows


def make_logout_rows(*offsets: int) -> list[tuple]:
    return [
        ("LogOut", 0, offset, at(offset), logout(f"s{offset}", at()))
        for offset in offsets
    ]


def publish_logouts(spark, broker: FolderBroker, *event_ids: int) -> None:
    publish(
        {
            LOGOUT: create_df(
                spark, outbox_schema(LOGOUT), [(n, f"s{n}", at()) for n in event_ids]
            )
        },
        broker,
    )


def test_kafka_starting_offsets_cover_every_partition():
    offsets = {("LogIn", 1): 2**33, ("Retired", 0): 5}
    assert json.loads(starting_offsets(offsets, {"LogIn": 3, "LogOut": 1})) == {
        "LogIn": {"0": -2, "1": 2**33, "2": -2},
        "LogOut": {"0": -2},
    }


def test_assign_batches_splits_large_log_by_exact_batch_size(spark):
    log_df = spark.range(600_000).selectExpr(
        "'LogIn' AS topic",
        "id % 7 AS partition_no",
        "id AS log_offset",
        "timestamp_millis(id % 999) AS broker_ts",
    )
    batches = assign_batches(log_df, FlushPolicy(100, timedelta(seconds=15))).groupBy(
        "batch"
    )
    batch_stats = sorted(
        collect_rows(batches.agg(count("*"), F.min("broker_ts"), F.max("broker_ts")))
    )
    assert [size for _, size, _, _ in batch_stats] == [100] * 6_000
    assert all(
        previous[3] <= current[2]
        for previous, current in zip(batch_stats, batch_stats[1:])
    )
