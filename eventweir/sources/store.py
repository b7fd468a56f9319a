"""Parquet table store with atomic multi-table transactions.

Spark commits one write at a time, but a batch must update several tables atomically. Each write therefore
goes to a new directory, a *segment*, which is invisible to readers until a small commit file lists it:

    <root>/login/<segment>/part-*.parquet
    <root>/_commits/000000000007.json

A batch writes only inserted and updated rows, so write volume is independent of table size. Keyed tables are
merge-on-read: readers apply the latest changes to the base segment. Files are never overwritten or deleted.

Any number of processes may read a store. Only one process may write at a time, from any number of threads
as long as each keyed table has a single writer. The file system must support atomic renames, which
streaming checkpoints also require.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from eventweir.operators.joins import broadcast_if_small
from eventweir.sources.files import FileSystem
from eventweir.sources.tables import Table
from eventweir.threads import run_concurrently

# Number of same-level segments that `compact` merges into one segment of the next level. Merges larger than
# MERGE_ROWS are skipped because they would stall a stream.
MERGE_FACTOR = 16
MERGE_ROWS = 10_000_000
# An adopted table starts at a level that incremental compaction never reaches.
_ADOPTED_SEGMENT_LEVEL = 32
# Offsets are distributed to write tasks in ranges of this size, so a hot partition spans many files.
_OFFSET_RANGE_SIZE = 2**18
# Ranges with fewer rows are cheaper to scan than to open separately, so they share a file until compaction.
_DEDICATED_FILE_MIN_ROWS = 100
# Maximum subdirectories per segment. Above this, every read would launch a listing task for each of them.
_NUM_SHARDS = 32

# A predicate, or a function that filters a DataFrame.
RowFilter = Column | str | Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another process committed to the store while a transaction was open."""


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch. Batch numbers restart with each new checkpoint, so the id includes the writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Segment:
    """Metadata for one segment directory.

    Attributes:
        level: The compaction level, i.e. how many times its rows have been merged.
        written: Number of rows written to it or to the segments merged into it. An upper bound on its row count.
        replacing: How many of those rows had an existing id and therefore updated an earlier row.
    """

    level: int
    written: int
    replacing: int = 0


@dataclass(frozen=True)
class Snapshot:
    """The store state recorded in one commit file.

    Attributes:
        version: The commit number, starting at 1.
        segments: The segments of each table, from oldest to newest.
        last_ids: The highest id allocated for each table.
        batches: The last batch number applied by each writer.
    """

    version: int = 0
    segments: dict[str, dict[str, Segment]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        content = json.loads(text)
        for segments in content["segments"].values():
            segments.update(
                {path: Segment(**segment) for path, segment in segments.items()}
            )
        return cls(**content)

    def row_counts(self, table: Table) -> tuple[int, int]:
        """Return the cumulative (inserted, updated) row counts. Keyed tables need an id column for this."""
        total = _merge_segment_metadata(self.segments.get(table.name, {}).values())
        return total.written - total.replacing, total.replacing


class TableStore:
    """A transactional store for the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._head = Snapshot()
        self._last_foreign_version = 0
        self._head_lock = threading.RLock()
        self._table_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)
        self._claimed_ids: dict[str, int] = defaultdict(int)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Pass it to `read` for a consistent view across tables."""
        with self._head_lock:
            version = self._latest_version()
            if version > self._head.version:
                self._head = Snapshot.from_json(
                    self._files.read_text(self._commit_path(version))
                )
                self._last_foreign_version = version
            return self._head

    def read(
        self, table: Table, snapshot: Snapshot | None = None, where: RowFilter = "true"
    ) -> DataFrame:
        """Read the table at `snapshot` (default: latest). Later commits do not affect the returned DataFrame.

        `where` is applied at scan time, before a keyed table is deduplicated. If it matches an old
        version of a row, it must therefore also match the latest.
        """
        segments = (snapshot or self.snapshot()).segments.get(table.name, {})
        return self._read_segments(table, segments, where).drop("_version")

    def read_few(
        self, table: Table, snapshot: Snapshot, where: RowFilter = "true"
    ) -> DataFrame:
        """Like `read`, for results small enough to shuffle. Scans and filters once, without broadcasting keys."""
        segments = snapshot.segments.get(table.name, {})
        if not table.key or len(segments) < 2:
            return self.read(table, snapshot, where)
        return _get_latest_rows(
            _apply_row_filter(self._scan_versions(table, segments), where), table
        ).select(*table.columns)

    def has_applied(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.snapshot().batches.get(batch.writer, -1) >= batch.number
        )

    @contextmanager
    def transaction(self, batch: BatchId | None = None) -> Iterator[Transaction]:
        """Stage writes and commit them unless the block raises. The commit marks `batch` as applied."""
        transaction = Transaction(self, self.snapshot())
        yield transaction
        self._commit(transaction, batch)

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Initialize the store as a shallow clone of existing Parquet tables. No-op if it already has commits.

        The files are referenced in place as base segments, so they must not be moved. They are never modified.
        """
        if self.snapshot().version:
            return
        with self.transaction() as transaction:

            def register_table(table: Table) -> None:
                path = self._files.absolute(paths[table])
                agg_exprs = "count(*)", f"max({table.id_column or 0})"
                row_count, last_id = (
                    self._scan(table, [path]).selectExpr(*agg_exprs).first()
                )
                transaction.added[table.name][path] = Segment(
                    _ADOPTED_SEGMENT_LEVEL, row_count
                )
                transaction.last_ids[table.name] = last_id or 0

            run_concurrently(self.spark, register_table, paths)

    def compact(self, table: Table, whole: bool = False) -> None:
        """Merge the newest segments once enough small ones accumulate, or all segments if `whole` is set.

        Incremental compaction is usually a no-op and rewrites little data, so a stream can run it after every batch.
        """
        with self._table_locks[table.name]:
            segments = self.snapshot().segments.get(table.name, {})
            if not (
                to_compact := (
                    segments if whole else _select_segments_to_compact(segments)
                )
            ):
                return
            with self.transaction() as transaction:
                df = self._read_segments(table, to_compact)
                df = (
                    _shard_rows(df, table, own_file_rows=1)
                    if table.offsets_within
                    else df.hint("rebalance")
                )
                path = self.write_segment(table, df)
                transaction.added[table.name][path] = _merge_segment_metadata(
                    to_compact.values()
                )
                transaction.dropped.update(to_compact)

    def unused_segments(self, table: Table) -> list[str]:
        """List segments orphaned by failed batches or compaction. They can be deleted once no job uses them."""
        active_segments = self.snapshot().segments.get(table.name, {})
        table_dir = f"{self.root}/{table.name}"
        return [
            path
            for name in self._files.names(table_dir)
            if (path := f"{table_dir}/{name}") not in active_segments
        ]

    def write_segment(self, table: Table, df: DataFrame) -> str:
        """Write `df` to a new, uncommitted segment and return its path."""
        segment_path = f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        if table.offsets_within:
            sorted_df = df.sortWithinPartitions(
                "shard", *table.offsets_within, "log_offset"
            )
            sorted_df.write.partitionBy("shard").parquet(segment_path)
        else:
            df.write.parquet(segment_path)
        return segment_path

    def claim_ids(self, table: Table, assign_ids: Callable[[int], int]) -> None:
        """Reserve ids. `assign_ids` receives the last allocated id, assigns ids above it and returns the highest.

        As with a database sequence, ids used by open transactions stay reserved, and a failed one leaves a gap.
        """
        with self._table_locks[table.name]:
            last_id = max(
                self._claimed_ids[table.name], self._head.last_ids.get(table.name, 0)
            )
            self._claimed_ids[table.name] = max(last_id, assign_ids(last_id))

    def _read_segments(
        self, table: Table, segments: Mapping[str, Segment], where: RowFilter = "true"
    ) -> DataFrame:
        """Read and merge segments. A large base is not shuffled unless the delta keys are too many to broadcast.

        Once delta rows outnumber base rows, shuffling both is cheaper than broadcasting the keys via the driver.
        """
        if not segments:
            return table.empty(self.spark)
        base_path, *delta_paths = segments
        if not table.key or not delta_paths:
            return self._scan(table, segments, where)
        delta_row_count = sum(segments[path].written for path in delta_paths)
        if delta_row_count > segments[base_path].written:
            return _get_latest_rows(self._scan_versions(table, segments, where), table)
        latest_df = delta_df = self._scan(table, delta_paths, where)
        if len(delta_paths) > 1:
            row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _version DESC)"
            latest_df = (
                delta_df.selectExpr("*", f"{row_number_expr} AS _age")
                .where("_age = 1")
                .drop("_age")
            )
        delta_keys_df = broadcast_if_small(delta_df.select(*table.key), delta_row_count)
        return latest_df.unionByName(
            self._scan(table, [base_path], where).join(
                delta_keys_df, list(table.key), "left_anti"
            )
        )

    def _scan_versions(
        self, table: Table, segments: Mapping[str, Segment], where: RowFilter = "true"
    ) -> DataFrame:
        """Scan all row versions of a keyed table. Rows from later segments have a higher `_recency`."""
        base_path, *delta_paths = segments
        # Ignore the base segment's `_version`: adopted files may carry versions from another store.
        base_df = self._scan(table, [base_path], where).withColumn("_recency", lit(0))
        return base_df.union(
            self._scan(table, delta_paths, where).withColumn(
                "_recency", col("_version")
            )
        )

    def _scan(
        self, table: Table, paths: Iterable[str], where: RowFilter = "true"
    ) -> DataFrame:
        reader = self.spark.read.schema(
            table.schema + (", _version bigint" if table.key else "")
        )
        return _apply_row_filter(
            reader.parquet(*paths, recursiveFileLookup=True), where
        )

    def _commit(self, transaction: Transaction, batch: BatchId | None) -> None:
        with self._head_lock:
            head = self.snapshot()
            if self._last_foreign_version > transaction.snapshot.version:
                raise ConcurrentWriteError(f"another process is writing to {self.root}")
            segments = {
                name: {
                    path: segment
                    for path, segment in paths.items()
                    if path not in transaction.dropped
                }
                for name, paths in head.segments.items()
            }
            for name, paths in transaction.added.items():
                segments[name] = segments.get(name, {}) | paths
            new_last_ids = {
                name: n
                for name, n in transaction.last_ids.items()
                if n > head.last_ids.get(name, 0)
            }
            applied_batches = {batch.writer: batch.number} if batch else {}
            commit = Snapshot(
                head.version + 1,
                segments,
                head.last_ids | new_last_ids,
                head.batches | applied_batches,
            )
            self._files.publish_text(
                self._commit_path(commit.version), json.dumps(asdict(commit))
            )
            self._head = commit

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
        version, step = self._head.version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"


class Transaction:
    """A set of writes that commit atomically. Reads use the snapshot taken when the transaction began."""

    def __init__(self, store: TableStore, snapshot: Snapshot) -> None:
        self._store = store
        self.snapshot = snapshot
        self.added: dict[str, dict[str, Segment]] = defaultdict(dict)
        self.dropped: set[str] = set()
        self.last_ids: dict[str, int] = {}

    def read(self, table: Table, where: RowFilter = "true") -> DataFrame:
        return self._store.read(table, self.snapshot, where)

    def read_few(self, table: Table, where: RowFilter = "true") -> DataFrame:
        return self._store.read_few(table, self.snapshot, where)

    def write(self, table: Table, df: DataFrame) -> None:
        """Append `df`, or upsert it if the table has a key. Upserted rows must be unique by key."""
        version_exprs = (
            [f"{self.snapshot.version + 1}L AS _version"] if table.key else []
        )
        df = df.selectExpr(*[f"`{column}`" for column in table.columns], *version_exprs)
        df = (
            _shard_rows(df, table, _DEDICATED_FILE_MIN_ROWS)
            if table.offsets_within
            else df
        )
        id_expr = table.id_column or "bigint(NULL)"
        observation = Observation()
        is_update = f"{bool(table.key)} AND {id_expr} <= {self.snapshot.last_ids.get(table.name, 0)}"
        metric_exprs = [
            "count(*) AS written",
            f"count_if({is_update}) AS replacing",
            f"max({id_expr}) AS last_id",
        ]
        path = self._store.write_segment(
            table, df.observe(observation, *map(expr, metric_exprs))
        )
        if (metrics := observation.get).get("written"):
            self.added[table.name][path] = Segment(
                0, metrics["written"], metrics["replacing"]
            )
            self.last_ids[table.name] = max(
                metrics["last_id"] or 0, self.last_ids.get(table.name, 0)
            )

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this transaction has written to `table` so far."""
        return self._store.read(table, Snapshot(segments=self.added))

    def write_numbered(
        self, table: Table, build_df: Callable[[int], DataFrame]
    ) -> None:
        """Write rows that need new surrogate ids. `build_df(last_id)` must assign ids greater than `last_id`."""

        def write_with_ids(last_id: int) -> int:
            self.write(table, build_df(last_id))
            return self.last_ids.get(table.name, last_id)

        self._store.claim_ids(table, write_with_ids)

    def write_all(self, changes: Mapping[Table, DataFrame]) -> None:
        """Write to several tables concurrently."""
        run_concurrently(
            self._store.spark, lambda table: self.write(table, changes[table]), changes
        )

    def clear(self, table: Table) -> None:
        """Truncate the table on commit, keeping only the rows written by this transaction."""
        self.dropped.update(self.snapshot.segments.get(table.name, {}))


def _apply_row_filter(df: DataFrame, where: RowFilter) -> DataFrame:
    return where(df) if callable(where) else df.where(where)


def _get_latest_rows(versions_df: DataFrame, table: Table) -> DataFrame:
    """Return each key's rows from the latest segment that contains it, using one shuffle and no join."""
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _recency DESC)"
    )
    return (
        versions_df.selectExpr("*", f"{rank_expr} AS _age")
        .where("_age = 1")
        .drop("_age", "_recency")
    )


def _shard_rows(df: DataFrame, table: Table, own_file_rows: int) -> DataFrame:
    """Colocate each offset range in one task and add `shard`, the subdirectory that separates broker partitions.

    Shards are assigned round-robin. Two partitions share a file only if they have the same task and shard.
    """
    partition_by, (*topic_cols, partition_col) = (
        ", ".join(table.offsets_within),
        table.offsets_within,
    )
    shard_expr = f"pmod(bigint(hash({', '.join(topic_cols) or 0})) + {partition_col} % {_NUM_SHARDS - 1}, {_NUM_SHARDS - 1}) + 1"
    range_count_expr = f"count(*) OVER (PARTITION BY {partition_by}, log_offset div {_OFFSET_RANGE_SIZE})"
    return df.selectExpr(
        "*", f"if({range_count_expr} >= {own_file_rows}, {shard_expr}, 0) AS shard"
    )


def _select_segments_to_compact(segments: Mapping[str, Segment]) -> dict[str, Segment]:
    """Select the newest segments, back to the oldest in a full level. Merging only a suffix preserves order."""
    paths, level_counts, row_count, selected_paths = list(segments), Counter(), 0, []
    for index in reversed(range(len(paths))):
        segment = segments[paths[index]]
        level_counts[segment.level] += 1
        if (row_count := row_count + segment.written) > MERGE_ROWS:
            break
        if level_counts[segment.level] >= MERGE_FACTOR:
            selected_paths = paths[index:]
    return {path: segments[path] for path in selected_paths}


def _merge_segment_metadata(segments: Collection[Segment]) -> Segment:
    return Segment(
        max((segment.level for segment in segments), default=0) + 1,
        sum(segment.written for segment in segments),
        sum(segment.replacing for segment in segments),
    )
