"""Replay a stored table as a stream.

Spark's file source orders files by modification time, which does not guarantee row order. A replay
therefore stages the rows in batches, each with as many files as it needs, and moves one batch at a time
into the stream's input directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from eventweir.functions.clock import week_start, utc_day
from eventweir.operators.joins import broadcast_if_small
from eventweir.operators.ordered import before, with_running_aggregates
from eventweir.operators.records import ARRIVAL_ORDER
from eventweir.settings import FlushPolicy
from eventweir.sources.files import FileSystem
from eventweir.workspace import create_scratch_folder

# Latency does not matter when replaying a stored log, so use a long flush timeout.
REPLAY_POLICY = FlushPolicy(timeout=timedelta(weeks=2))

# Each file is read by a single task, so split batches into small files for parallelism.
_ROWS_PER_FILE = 10_000


class Replay:
    """Replays `df` as a stream, with one batch per value of the integer `batch_col`, in ascending order.

    Use it as a context manager so that the staged data is deleted on exit.
    """

    def __init__(self, df: DataFrame, batch_col: Column) -> None:
        self._spark = df.sparkSession
        self._schema = df.drop("batch").schema
        self._folder = create_scratch_folder(self._spark)
        self._files = FileSystem(self._spark, self._folder.path)
        self._staged, self._watched = (
            f"{self._folder.path}/staged",
            f"{self._folder.path}/watched",
        )
        writer = df.withColumn("batch", batch_col).write.option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        writer.partitionBy("batch").parquet(self._staged)
        self._files.make_folder(self._watched)
        batch_dirs = [
            name
            for name in self._files.names(self._staged)
            if name.startswith("batch=")
        ]
        self.waiting = sorted(int(name.removeprefix("batch=")) for name in batch_dirs)

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    @classmethod
    def in_arrival_order(
        cls, log: DataFrame, policy: FlushPolicy | None = None
    ) -> Replay:
        """Replay a log in arrival order, batched on broker time by `policy` (default: `REPLAY_POLICY`)."""
        return cls(assign_batches(log, policy or REPLAY_POLICY), col("batch"))

    @classmethod
    def week_by_week(cls, log: DataFrame) -> Replay:
        """Replay a log with one batch per non-empty week of broker time."""
        return cls(log, unix_date(week_start(utc_day("broker_ts"))))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the batches already released and any released later."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._watched, recursiveFileLookup=True
        )

    def release(self) -> None:
        """Atomically move the next batch, if any, into the stream's input directory."""
        if self.waiting:
            batch = self.waiting.pop(0)
            self._files.rename(
                f"{self._staged}/batch={batch}", f"{self._watched}/{batch}"
            )

    def play(
        self, start: Callable[[DataFrame], StreamingQuery], batches: int | None = None
    ) -> None:
        """Start a query on the stream, process the next `batches` (all by default) in order, and stop it."""
        run_replays([self], start, batches)

    def play_with_restart(self, start: Callable[[DataFrame], StreamingQuery]) -> None:
        """Process all batches, restarting the query from its checkpoint after the first one."""
        self.play(start, batches=1)
        self.play(start)


def run_replays(
    replays: Sequence[Replay],
    start: Callable[..., StreamingQuery],
    batches: int | None = None,
) -> None:
    """Like `Replay.play`, for a query that reads several replays. `start` receives one stream per replay."""
    query = start(*[replay.stream() for replay in replays])
    try:
        feed_batches(query, replays, batches)
    finally:
        query.stop()


def feed_batches(
    query: StreamingQuery, replays: Sequence[Replay], batches: int | None = None
) -> None:
    """Release the next `batches` (all by default) to a running query, waiting for each to be processed."""
    query.processAllAvailable()
    for _ in range(
        max(len(replay.waiting) for replay in replays) if batches is None else batches
    ):
        for replay in replays:
            replay.release()
        query.processAllAvailable()


def assign_batches(log: DataFrame, policy: FlushPolicy) -> DataFrame:
    """Add a `batch` column whose values increase in arrival order but are not consecutive.

    No batch exceeds the policy's batch size or spans its full timeout. Rows are split by exact rank into
    chunks of that size. The timeout restarts with each chunk and further splits any that fills too slowly.
    """
    timed_df = log.selectExpr(
        "*", "unix_micros(broker_ts) AS _time", "xxhash64(topic) AS _tie"
    )
    ranked_df = with_running_aggregates(
        timed_df, [], [*ARRIVAL_ORDER, "_tie"], _rank=before("sum", "1L")
    )
    ranked_df = ranked_df.selectExpr("*", f"_rank div {policy.batch_size} AS _run")
    chunk_starts_df = ranked_df.where(f"_rank % {policy.batch_size} = 0").selectExpr(
        "_run", "_time AS _start"
    )
    batch_start_expr = f"_time - (_time - _start) % {policy.timeout_micros}"
    chunks_df = broadcast_if_small(
        chunk_starts_df, at_most=log.count() // policy.batch_size + 1
    )
    return ranked_df.join(chunks_df, "_run").selectExpr(
        *log.columns, f"{batch_start_expr} + _run AS batch"
    )
