"""Test running aggregates, exact percentiles and size-or-time batching against pure-Python references."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.operators import flush_schedule, ordered
from eventweir.operators.flush_walk import FlushSimulator
from eventweir.operators.ordered import (
    after,
    before,
    overall,
    percentile,
    with_ranks,
    with_running_aggregates,
)
from eventweir.plans.progress.batches import batch_by_size_or_time
from eventweir.settings import FlushPolicy
from tests import one_by_one
from tests.support import assert_same_rows, create_df, read_input, collect_rows

SCHEMA = "name string, place bigint, amount bigint"


@pytest.fixture(params=[10, 10_000], ids=["cut", "whole"])
def groups(request, monkeypatch) -> dict[str, list[int]]:
    monkeypatch.setattr(ordered, "RANGE_ROWS", request.param)
    monkeypatch.setattr(ordered, "RANGES_PER_TASK", 100)
    rng = random.Random(3)
    return {
        name: [rng.randrange(-9, 9) for _ in range(size)]
        for name, size in {"hot": 300, "": 41, "x": 1}.items()
    }


def create_groups_df(spark, groups: dict[str, list[int]]):
    rows = [
        (name, index - 5, amount)
        for name, amounts in groups.items()
        for index, amount in enumerate(amounts)
    ]
    return create_df(spark, SCHEMA, reversed(rows))


def test_running_aggregates(spark, groups):
    aggregates = {
        "total": before("sum", "amount"),
        "high": before("max", "amount"),
        "low": after("min", "amount"),
        "whole": overall("sum", "amount"),
    }
    expected = [
        (
            name,
            i - 5,
            vals[i],
            sum(vals[:i]),
            max(vals[:i], default=None),
            min(vals[i + 1 :], default=None),
            sum(vals),
        )
        for name, vals in groups.items()
        for i in range(len(vals))
    ]
    assert_same_rows(
        collect_rows(
            with_running_aggregates(
                create_groups_df(spark, groups), ["name"], ["place"], **aggregates
            )
        ),
        expected,
    )


def test_exact_percentiles(spark, groups):
    percents = (1, 50, 95, 100)
    ranked_df = with_ranks(
        create_groups_df(spark, groups), ["name"], ["amount", "place"]
    )
    result_df = ranked_df.groupBy("name").agg(
        *[percentile("amount", p).alias(f"p{p}") for p in percents]
    )
    expected = [
        (name, *[sorted(vals)[math.ceil(p * len(vals) / 100) - 1] for p in percents])
        for name, vals in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    pauses=st.lists(
        st.sampled_from([0, 0, 1, 1, 2, 3, 5, 9, 40]), min_size=30, max_size=150
    ),
    size=st.integers(1, 6),
    timeout=st.integers(1, 16),
    extra_width=st.integers(0, 40),
)
def test_chunked_batching_matches_sequential_reference(
    pauses, size, timeout, extra_width
):
    times = np.cumsum(pauses) - 50
    chunk_size = size + extra_width
    simulator = FlushSimulator(size, timeout)
    last_flush, batches = (-1, times[0]), []
    for start in range(0, len(times), chunk_size):
        chunk = times[max(start - size, 0) : start + chunk_size]
        chunk_batches = simulator.batches(
            chunk, start, *last_flush, is_last=start + chunk_size >= len(times)
        )
        batches += zip(
            chunk_batches["row_count"],
            chunk_batches["first_time"],
            chunk_batches["flush_time"],
        )
        last_flush = simulator.cross(simulator.gates(chunk, start), *last_flush)
    assert batches == [
        batch[1:4]
        for batch in one_by_one.simulate_flushes(times.tolist(), size, timeout)
    ]


@pytest.mark.parametrize("rows_per_timeout", [10, 90, 110, 100_000])
def test_chunk_summary_stays_small_at_any_arrival_rate(rows_per_timeout):
    times = np.cumsum(
        np.random.default_rng(0).exponential(15e6 / rows_per_timeout, 50_000)
    ).astype(np.int64)
    assert len(FlushSimulator(100, 15_000_000).gates(times, start=0)) < len(times) / 20


@pytest.mark.parametrize(
    ("folder", "policy", "chunk_rows"),
    [("awkward_dir", FlushPolicy(4, timedelta(minutes=5)), 7)],
)
def test_batch_by_size_or_time_matches_sequential_reference(
    spark, request, monkeypatch, folder, policy, chunk_rows
):
    monkeypatch.setattr(flush_schedule, "CHUNK_ROWS", chunk_rows)
    data_dir = request.getfixturevalue(folder)
    times_by_partition = {}
    for topic, partition, _, broker_ts, _ in read_input(data_dir, "topic_log"):
        times_by_partition.setdefault((topic, partition), []).append(broker_ts)
    expected = [
        (*partition, *batch)
        for partition, times in times_by_partition.items()
        for batch in one_by_one.simulate_flushes(
            times, policy.batch_size, policy.timeout
        )
    ]
    assert {batch[-1] for batch in expected} == {"size", "timeout"}
    assert_same_rows(
        collect_rows(batch_by_size_or_time(spark, data_dir, policy)), expected
    )
