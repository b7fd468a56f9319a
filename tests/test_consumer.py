"""End-to-end consumer tests: replays, failures, restarts, new event types and both sink types."""

from __future__ import annotations
from datetime import timedelta

import pytest
from eventweir.operators.records import filter_topics
from eventweir.settings import (
    BackfillSettings,
    FlushPolicy,
    SettingsError,
    Subscription,
)
from eventweir.sources.replay import Replay
from eventweir.sources.tables import (
    ERRORS,
    LOG_SCHEMA,
    InputTables,
    archive_table,
    state_table,
)
from eventweir.streaming.queries import start_foreach_batch
from eventweir.topics import LOGIN, SESSION_TOPICS
from tests.support import at, create_df, login

STORE_TABLES = [
    *map(state_table, SESSION_TOPICS),
    *map(archive_table, SESSION_TOPICS),
    ERRORS,
]
SMALL_BATCH_POLICY = FlushPolicy(300, timedelta(weeks=9))
SMALL_LOG = [
    ("LogIn", 0, 1, at(1), login("s1", "a", at(1))),
    ("LogIn", 0, 2, at(2), "{"),
]


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return filter_topics(InputTables(spark, awkward_dir).log())


@pytest.mark.parametrize(
    ("policy", "sizes"),
    [
        (FlushPolicy(4, timedelta(days=9)), [4, 4, 2]),
        (FlushPolicy(99, timedelta(hours=6)), [6, 4]),
    ],
    ids=["size", "timeout"],
)
def test_replay_splits_batches_by_flush_policy(spark, tmp_path, policy, sizes):
    log_df = create_df(
        spark, LOG_SCHEMA, [("LogIn", 0, n, at(n), None) for n in reversed(range(10))]
    )
    batches = []

    def record_offsets(batch_df, batch_id) -> None:
        batches.append(sorted(row.log_offset for row in batch_df.collect()))

    Replay.in_arrival_order(log_df, policy).play(
        lambda stream_df: start_foreach_batch(stream_df, record_offsets, str(tmp_path))
    )
    assert [len(batch) for batch in batches] == sizes and sum(batches, []) == list(
        range(10)
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: FlushPolicy(batch_size=0),
        lambda: FlushPolicy(timeout=timedelta(0)),
        lambda: Subscription(topics=()),
        lambda: Subscription(topics=(LOGIN, LOGIN)),
        lambda: Subscription(group=" "),
        lambda: BackfillSettings(log="", commits="/in/commits", store="/out"),
        lambda: BackfillSettings(
            log="/in/log", commits="/in/commits", store="/in/log/out"
        ),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(SettingsError):
        build()
