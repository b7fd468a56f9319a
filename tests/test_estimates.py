"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from eventweir.operators.bloom import build_filter, probe_filter
from eventweir.operators.encode import encode
from eventweir.plans.estimates import sketches
from eventweir.topics import LOGOUT
from eventweir.workspace import write_table
from tests import one_by_one
from tests.support import read_input, collect_rows, sha1


@pytest.fixture(scope="module", params=["larger_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir) -> list[dict]:
    return one_by_one.decode_valid_rows(read_input(data_dir, "topic_log"))


def test_distinct_sessions_per_day_and_week(spark, data_dir, events):
    sessions_by_period = defaultdict(list)
    for event in events:
        day = event["broker_ts"].date()
        for period in (("day", day), ("week", day - timedelta(days=day.weekday()))):
            sessions_by_period[(event["topic"], *period)].append(event["session_id"])
    rows = collect_rows(sketches.approx_distinct_sessions(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(sessions_by_period)
    for *period, row_count, estimate in rows:
        session_ids = sessions_by_period[tuple(period)]
        assert row_count == len(session_ids)
        assert abs(estimate - len(set(session_ids))) <= max(
            2, 0.05 * len(set(session_ids))
        )


def test_lateness_quantiles_are_observed_delays_within_rank_error(
    spark, data_dir, events
):
    rows = collect_rows(sketches.approx_lateness_quantiles(spark, data_dir))
    assert len(rows) == 2 * len(sketches.QUANTILES_PER_MILLE)
    for topic, per_mille, row_count, delay_us in rows:
        delays = sorted(
            event["broker_ts"] - event["event_time"]
            for event in events
            if event["topic"] == topic
        )
        delay = timedelta(microseconds=delay_us)
        tolerance = 0.0005 * len(delays) + 1
        min_rank = bisect.bisect_left(delays, delay) + 1
        max_rank = bisect.bisect_right(delays, delay)
        assert row_count == len(delays) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(delays) * per_mille / 1000
            <= max_rank + tolerance
        )


def test_hot_sessions(spark, data_dir, events):
    counts = Counter(event["session_id"] for event in events)
    total = len(events)
    rows = collect_rows(sketches.approx_hot_sessions(spark, data_dir))
    assert {row[0] for row in rows} >= {
        session_id for session_id, count in counts.items() if count >= 0.002 * total
    }
    for session_id, estimate, total_rows in rows:
        assert total_rows == total and counts[session_id] >= 0.001 * total >= abs(
            estimate - counts[session_id]
        )


def test_archive_membership_has_no_false_negatives(spark, data_dir):
    archived = {
        (topic, partition, offset, digest.hex())
        for topic in ("LogIn", "LogOut")
        for partition, offset, _, digest, _ in read_input(
            data_dir, f"{topic.lower()}_archive"
        )
    }
    log = read_input(data_dir, "topic_log")
    records = {
        (*row[:3], sha1(row[4]).hex()) for row in log if row[0] in ("LogIn", "LogOut")
    }
    rows = collect_rows(sketches.approx_archive_membership(spark, data_dir))
    flagged = {row[:4] for row in rows if row[4]}
    assert sorted(row[:4] for row in rows) == sorted(records) and None not in {
        row[4] for row in rows
    }
    assert flagged >= records & archived
    assert len(flagged - archived) <= 0.01 * len(records - archived) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    num_keys = 300_000
    bloom_filter = write_table(
        build_filter(spark.range(num_keys), ["id"]), str(tmp_path / "filter")
    )
    positives_df = probe_filter(
        spark.range(2 * num_keys), ["id"], bloom_filter, "maybe"
    ).where("maybe")
    true_positives, false_positives = positives_df.selectExpr(
        f"count_if(id < {num_keys})", f"count_if(id >= {num_keys})"
    ).first()
    assert true_positives == num_keys and false_positives < num_keys / 400
    assert (
        sum(path.stat().st_size for path in (tmp_path / "filter").iterdir())
        < 2.6 * num_keys
    )


def test_error_bounds_hold_beyond_sketch_capacity(spark, tmp_path):
    total = 400_000
    # Share of rows per session: 10% for 'stuck', 0.2% for 'hot' and under 0.1% for 'warm'.
    session_expr = "if(id % 10 = 0, 'stuck', if(id % 500 = 1, 'hot', if(id % 1100 = 2, 'warm', string(id))))"
    events_df = spark.range(total).selectExpr(
        "id",
        f"{session_expr} AS session_id",
        "timestamp_micros(-id * id) AS event_time",
    )
    metadata_exprs = [
        "0L AS partition_no",
        "id AS log_offset",
        "timestamp_micros(0) AS broker_ts",
    ]
    log_df = encode(events_df, LOGOUT, "id").selectExpr(
        "topic", *metadata_exprs, "payload"
    )
    write_table(log_df, f"{tmp_path}/topic_log.parquet")
    assert total > 10 * max(
        sketches.KLL_SIZE, sketches.HOT_SESSION_COUNTERS, 2**sketches.HLL_PRECISION
    )

    for _, per_mille, _, delay_us in collect_rows(
        sketches.approx_lateness_quantiles(spark, str(tmp_path))
    ):
        assert np.sqrt(delay_us) == pytest.approx(
            total * per_mille / 1000, abs=0.0005 * total
        )
    hot_counts = {
        session_id: estimate
        for session_id, estimate, _ in collect_rows(
            sketches.approx_hot_sessions(spark, str(tmp_path))
        )
    }
    assert hot_counts == pytest.approx(
        {"stuck": total / 10, "hot": total / 500}, abs=0.001 * total
    )
    estimates = [
        row[-1]
        for row in collect_rows(sketches.approx_distinct_sessions(spark, str(tmp_path)))
    ]
    assert estimates == pytest.approx(
        [events_df.select("session_id").distinct().count()] * 2, rel=0.05
    )
