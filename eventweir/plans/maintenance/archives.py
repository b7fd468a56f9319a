"""Load and export the append-only tables: the raw archives and the dead-letter table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from eventweir.functions.fingerprint import fingerprint, utf8_length
from eventweir.operators.archive import new_archive_rows, new_dead_letters
from eventweir.operators.decode import decode
from eventweir.operators.offsets import offset_spans, offset_spans_predicate
from eventweir.operators.records import (
    RECORD_KEY,
    union_by_topic,
    valid_rows,
    with_hex_hash,
)
from eventweir.plans.defaults import BATCH_STAMP
from eventweir.sources.cold_storage import export_archives, read_export
from eventweir.sources.store import TableStore
from eventweir.sources.tables import ERRORS, InputTables, archive_table
from eventweir.topics import SESSION_TOPICS
from eventweir.workspace import resolve_output_folder


def archive_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stamp: datetime = BATCH_STAMP,
) -> DataFrame:
    """Insert each valid record into a copy of its topic's archive if absent, and return both archives."""
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, resolve_output_folder(spark, output))
    log = inputs.log()
    archives = {topic: archive_table(topic) for topic in SESSION_TOPICS}
    store.adopt({archive: inputs.path(archive.name) for archive in archives.values()})
    spans, changes = offset_spans(log), {}
    with store.transaction() as transaction:
        for topic, archive in archives.items():
            offset_predicate = offset_spans_predicate(
                spans.filter(pc.field("topic") == topic.name), archive.offsets_within
            )
            existing = transaction.read(archive, offset_predicate)
            changes[archive] = new_archive_rows(
                valid_rows(log, [topic]), existing, lit(stamp)
            )
        transaction.write_all(changes)
    archived = union_by_topic(
        {topic: store.read(archive) for topic, archive in archives.items()}
    )
    return with_hex_hash(archived.select(*RECORD_KEY, "payload", "insert_date"))


def dead_letter_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each rejected record to a copy of the dead-letter table if absent, and return the table."""
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, resolve_output_folder(spark, output))
    store.adopt(inputs.stored_paths())
    with store.transaction() as transaction:
        existing = transaction.read(
            ERRORS,
            offset_spans_predicate(offset_spans(inputs.log()), ERRORS.offsets_within),
        )
        transaction.write_numbered(
            ERRORS, partial(new_dead_letters, decode(inputs.log()), existing)
        )
    return with_hex_hash(
        store.read(ERRORS).select("error_id", *RECORD_KEY, "payload", "error_text")
    )


def export_and_reload_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both archives as JSON Lines, read them back, and return control totals per topic and day.

    Rerunning with the same `output` overwrites only the daily partitions that have changed.
    """
    export_path = f"{resolve_output_folder(spark, output)}/archive_export"
    export_archives(InputTables(spark, data_dir).archives(), export_path)
    return (
        read_export(spark, export_path)
        .groupBy("topic", "insert_day")
        .agg(
            count("*").alias("row_count"),
            F.sum(utf8_length("payload")).alias("payload_bytes"),
            count_if(fingerprint("payload") == col("payload_sha1")).alias("intact"),
            F.max("insert_date").alias("last_insert"),
        )
    )
