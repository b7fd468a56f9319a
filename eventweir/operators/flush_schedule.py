"""Compute the batches that a size-or-timeout flush policy produces from a log, with one consumer per partition.

Every size-triggered flush resets the timer, so each batch depends on all earlier ones. To avoid reading a
whole partition in one task, each partition is split into chunks of consecutive rows and processed in three steps:

1. Reduce each chunk, in parallel, to a small summary that maps any initial state to its final state.
2. Scan the summaries sequentially to find each chunk's actual initial state.
3. Compute each chunk's batches in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventweir.operators import flush_walk
from eventweir.operators.ordered import before, overall, with_running_aggregates
from eventweir.operators.records import PARTITION
from eventweir.settings import FlushPolicy
from eventweir.workspace import materialize

cloudpickle.register_pickle_by_value(flush_walk)

# Rows per chunk. The square root of the partition's row count is used instead if it is larger.
CHUNK_ROWS = 10_000

_CHUNK_KEY = (*PARTITION, "start")
_CHUNK_SCHEMA = "topic string, partition_no bigint, start bigint"
_INT64_LIST = pa.list_(pa.int64())

ArrowBatches = Iterator[pa.RecordBatch]


def flush_schedule(log: DataFrame, policy: FlushPolicy) -> DataFrame:
    """Return one row per batch: `batch_no` within its partition, `row_count`, `first_ts`, `flush_ts` and `cause`.

    Time is measured by `broker_ts`. The timer starts at a partition's first row. When it fires, it flushes the
    rows that arrived strictly earlier (`timeout`) and restarts, even if there were none. A full batch is
    flushed when its last row arrives (`size`), which also restarts the timer.
    """
    simulator = flush_walk.FlushSimulator(policy.batch_size, policy.timeout_micros)
    chunks_df = materialize(_build_chunks(log, policy.batch_size))
    initial_states_df = _find_preceding_flushes(
        _summarize_chunks(chunks_df, simulator), simulator
    )
    batches_df = materialize(
        _compute_batches(chunks_df.join(initial_states_df, list(_CHUNK_KEY)), simulator)
    )
    running_total_sql = (
        "sum(batches) OVER (PARTITION BY topic, partition_no ORDER BY start)"
    )
    return (
        batches_df.join(
            batches_df.selectExpr(
                *_CHUNK_KEY, f"{running_total_sql} - batches AS earlier"
            ),
            list(_CHUNK_KEY),
        )
        .selectExpr(
            *PARTITION,
            "earlier",
            "posexplode(arrays_zip(row_count, first_time, flush_time)) AS (n, batch)",
        )
        .selectExpr(
            *PARTITION,
            "earlier + n + 1 AS batch_no",
            "batch.row_count",
            "timestamp_micros(batch.first_time) AS first_ts",
            "timestamp_micros(batch.flush_time) AS flush_ts",
            f"if(batch.row_count = {policy.batch_size}, 'size', 'timeout') AS cause",
        )
    )


def _build_chunks(log: DataFrame, overlap: int) -> DataFrame:
    """Return each chunk's first row number and sorted `times`, including the previous chunk's last `overlap` times."""
    arrivals_df = log.selectExpr(
        *PARTITION,
        "unix_micros(broker_ts) AS time",
        "monotonically_increasing_id() AS tie",
    )
    numbered_df = with_running_aggregates(
        materialize(arrivals_df),
        PARTITION,
        ["time", "tie"],
        row_no=before("sum", "1L"),
        total=overall("sum", "1L"),
        origin=overall("min", "time"),
    )
    return (
        numbered_df.selectExpr(
            "*", f"greatest({max(CHUNK_ROWS, overlap)}, ceil(sqrt(total))) AS width"
        )
        .selectExpr("*", "row_no - row_no % width AS own")
        .selectExpr("*", "explode(array(own, own + width)) AS start")
        .where(f"row_no >= start - {overlap} AND start < total")
        .groupBy(*_CHUNK_KEY, "origin", expr("start + width >= total AS is_last"))
        .agg(expr("sort_array(collect_list(time)) AS times"))
    )


def _summarize_chunks(
    chunks_df: DataFrame, simulator: flush_walk.FlushSimulator
) -> DataFrame:
    def summarize(record_batches: ArrowBatches) -> ArrowBatches:
        for record_batch in record_batches:
            chunks = zip(record_batch["times"], record_batch["start"].to_pylist())
            gates = pa.array(
                [
                    simulator.gates(times.values.to_numpy(), start)
                    for times, start in chunks
                ],
                _INT64_LIST,
            )
            yield record_batch.select([*_CHUNK_KEY, "origin"]).append_column(
                "gates", gates
            )

    return chunks_df.mapInArrow(
        summarize, f"{_CHUNK_SCHEMA}, origin bigint, gates array<bigint>"
    )


def _find_preceding_flushes(
    summaries_df: DataFrame, simulator: flush_walk.FlushSimulator
) -> DataFrame:
    """Stream the summaries to find the row number and time of the last size-triggered flush before each chunk."""

    def propagate_state(record_batches: ArrowBatches) -> ArrowBatches:
        for record_batch in record_batches:
            initial_states = []
            for start, origin, gates in zip(
                record_batch["start"].to_pylist(),
                record_batch["origin"].to_pylist(),
                record_batch["gates"],
            ):
                if start == 0:
                    last_flush = (-1, origin)
                initial_states.append(last_flush)
                last_flush = simulator.cross(gates.values.to_numpy(), *last_flush)
            yield record_batch.select(list(_CHUNK_KEY)).append_column(
                "last_flush", pa.array(initial_states, _INT64_LIST)
            )

    sorted_df = summaries_df.repartition(*PARTITION).sortWithinPartitions(*_CHUNK_KEY)
    return sorted_df.mapInArrow(
        propagate_state, f"{_CHUNK_SCHEMA}, last_flush array<bigint>"
    )


def _compute_batches(
    chunks_df: DataFrame, simulator: flush_walk.FlushSimulator
) -> DataFrame:
    """Return each chunk's batch count (`batches`) and one array per batch attribute."""

    def split_into_batches(record_batches: ArrowBatches) -> ArrowBatches:
        for record_batch in record_batches:
            for index, chunk in enumerate(
                record_batch.drop_columns("times").to_pylist()
            ):
                times = record_batch["times"][index].values.to_numpy()
                batches = simulator.batches(
                    times, chunk["start"], *chunk["last_flush"], chunk["is_last"]
                )
                row = {column: [chunk[column]] for column in _CHUNK_KEY} | {
                    "batches": [len(batches["row_count"])]
                }
                yield pa.record_batch(
                    row
                    | {
                        name: pa.array([values], _INT64_LIST)
                        for name, values in batches.items()
                    }
                )

    arrays_schema = (
        "row_count array<bigint>, first_time array<bigint>, flush_time array<bigint>"
    )
    return chunks_df.mapInArrow(
        split_into_batches, f"{_CHUNK_SCHEMA}, batches bigint, {arrays_schema}"
    )
