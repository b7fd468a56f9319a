"""Shared folders for job output and intermediate results.

Everything is stored under `spark.checkpoint.dir`, which is accessible to all executors and survives executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from eventweir.sources.files import FileSystem, TemporaryFolder
from eventweir.threads import run_concurrently

# Rows may be megabytes wide, and by default Parquet buffers 100 rows before checking the page size.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**25),
    "parquet.page.size.row.check.min": "4",
}

# Shuffle files are no longer needed once a table is written. By default Spark keeps them until the shuffle
# is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_settings: dict[SparkSession, ExitStack] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventweir-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return `output_path` if given, or else a unique path that is not cleaned up automatically."""
    return (
        output_path or f"{get_shared_root(spark)}/eventweir/output-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder that exists until it is removed or the application ends."""
    parent = f"{get_shared_root(spark)}/eventweir"
    return FileSystem(spark, parent).make_temporary_folder(parent)


def write_table(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write `rows` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, *partition_by: str
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subfolder named after it, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark,
        lambda name: write_table(tables[name], f"{folder}/{name}", *partition_by),
        tables,
    )
    return dict(zip(tables, written_dfs))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage to compute them once and truncate their lineage. Survives executor loss."""
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession).path}/rows")


class ScratchTables:
    """Context manager for the on-disk intermediate tables of a multi-step job.

    On exit, deletes every table that has not been released or passed to `keep`.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a scratch table and clean up the resulting shuffle files."""
        folder = create_scratch_folder(rows.sparkSession)
        with _enable_shuffle_cleanup(rows.sparkSession):
            table = write_table(rows, f"{folder.path}/rows", **_SCRATCH_WRITE_OPTIONS)
        self._folders[table] = folder
        return table

    def measure(
        self, rows: DataFrame, agg_expr: str = "count(*)"
    ) -> tuple[DataFrame, int]:
        """Like `write`, but also evaluate the SQL aggregate `agg_expr` in the same pass. A null result becomes 0."""
        observation = Observation()
        table = self.write(rows.observe(observation, expr(agg_expr).alias("value")))
        return table, observation.get["value"] or 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table until the application ends."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block. Reference-counted because threads share a session."""
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _cleanup_settings[spark] = ExitStack()
            _cleanup_settings[spark].enter_context(
                session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
            )
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                _cleanup_settings.pop(spark).close()


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed.

    Use `eager` if the first actions run concurrently, since each would otherwise compute the rows itself.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
