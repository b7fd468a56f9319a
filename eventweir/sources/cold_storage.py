"""Export raw archives as JSON Lines, for long-term storage independent of any table format.

    <folder>/export=000001/topic=LogIn/insert_day=2024-03-01/part-*.json
    <folder>/export=000001/_FOLDERS

Exports are incremental: only missing, corrupt or stale day partitions are written, so a rerun creates no
duplicates. The manifest of current partition folders is written last, so a failed export leaves the last
good copy intact. Superseded folders are left for the caller to delete.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from eventweir.functions.clock import utc_day
from eventweir.functions.iso_time import WIRE_FORMAT
from eventweir.operators.joins import lookup_join
from eventweir.sources.files import FileSystem
from eventweir.sources.tables import Table
from eventweir.workspace import materialize

EXPORT = Table(
    "export",
    "partition_no bigint, log_offset bigint, payload string, payload_sha1 binary, insert_date timestamp,"
    " topic string, insert_day date",
)
_DAY_PARTITION_COLUMNS = ("topic", "insert_day")
_JSON_OPTIONS = {"timestampFormat": WIRE_FORMAT, "timeZone": "UTC", "lineSep": "\n"}
_MANIFEST_FILE = "_FOLDERS"


def export_archives(archives: DataFrame, folder: str) -> list[str]:
    """Incrementally export `archives`, which needs a `topic` column. Return the subfolders now safe to delete."""
    spark = archives.sparkSession
    fs = FileSystem(archives.sparkSession, folder)
    df = archives.withColumn("insert_day", utc_day("insert_date"))
    previous_folders, retained_folders = _read_latest_manifest(fs, folder) or [], []
    if previous_folders:
        exported = _read(spark, folder, previous_folders, "PERMISSIVE")
        subfolder_expr = (
            r"regexp_extract(_metadata.file_path, '(export=\\d+/[^/]+/[^/]+)/[^/]+$')"
        )
        exported = exported.withColumn(
            "subfolder", expr(f"url_decode(replace({subfolder_expr}, '+', '%2B'))")
        )
        unchanged = materialize(
            _compute_checksums(exported, "subfolder").join(
                _compute_checksums(df), [*_DAY_PARTITION_COLUMNS, "lines", "checksum"]
            )
        )
        retained_folders = [
            row.subfolder for row in unchanged.select("subfolder").collect()
        ]
        df = lookup_join(df, unchanged, _DAY_PARTITION_COLUMNS, "left_anti")

    name = f"export={max((int(name[-6:]) for name in _list_exports(fs, folder)), default=0) + 1:06d}"
    df.hint("rebalance", *_DAY_PARTITION_COLUMNS).write.options(
        **_JSON_OPTIONS
    ).partitionBy(*_DAY_PARTITION_COLUMNS).json(f"{folder}/{name}")
    topic_folders = [
        f"{name}/{topic}"
        for topic in fs.names(f"{folder}/{name}")
        if topic.startswith("topic=")
    ]
    new_folders = [
        f"{topic}/{day}"
        for topic in topic_folders
        for day in fs.names(f"{folder}/{topic}")
    ]
    fs.publish_text(
        f"{folder}/{name}/{_MANIFEST_FILE}",
        json.dumps(sorted(retained_folders + new_folders)),
    )
    return [
        f"{folder}/{subfolder}"
        for subfolder in sorted(set(previous_folders) - set(retained_folders))
    ]


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete export. A malformed line or a missing column fails the job."""
    if (subfolders := _read_latest_manifest(FileSystem(spark, folder), folder)) is None:
        raise FileNotFoundError(f"{folder} holds no complete export")
    df = (
        _read(spark, folder, subfolders, "FAILFAST").select(*EXPORT.columns)
        if subfolders
        else EXPORT.empty(spark)
    )
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in df.columns)
    return df.where(
        f"assert_true({all_not_null}, 'an exported line lacks a column') IS NULL"
    )


def _read(
    spark: SparkSession, folder: str, subfolders: list[str], mode: str
) -> DataFrame:
    reader = spark.read.schema(EXPORT.schema).options(**_JSON_OPTIONS, basePath=folder)
    return reader.json([f"{folder}/{subfolder}" for subfolder in subfolders], mode=mode)


def _compute_checksums(df: DataFrame, *extra_keys: str) -> DataFrame:
    checksum = F.sum(xxhash64(*EXPORT.columns).cast("decimal(28)")).alias("checksum")
    return df.groupBy(*_DAY_PARTITION_COLUMNS, *extra_keys).agg(
        count("*").alias("lines"), checksum
    )


def _read_latest_manifest(fs: FileSystem, folder: str) -> list[str] | None:
    manifest_paths = (
        f"{folder}/{name}/{_MANIFEST_FILE}"
        for name in reversed(_list_exports(fs, folder))
    )
    return next(
        (json.loads(fs.read_text(path)) for path in manifest_paths if fs.exists(path)),
        None,
    )


def _list_exports(fs: FileSystem, folder: str) -> list[str]:
    return [name for name in fs.names(folder) if name.startswith("export=")]
