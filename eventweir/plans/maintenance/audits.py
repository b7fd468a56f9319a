"""Audit the stored tables against the log, their payload hashes and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, sha1, when

from eventweir.functions.clock import MILLISECOND, micros_between
from eventweir.functions.fingerprint import as_hex, fingerprint
from eventweir.operators.joins import broadcast_if_small
from eventweir.operators.offsets import IS_PENDING, with_committed_offset
from eventweir.operators.records import (
    RECORD_KEY,
    PARTITION,
    POSITION_KEY,
    union_by_topic,
    deduplicate_records,
    with_fingerprint,
    filter_topics,
    union_all,
    valid_rows,
)
from eventweir.settings import DEFAULT_GROUP
from eventweir.sources.tables import InputTables, archive_table
from eventweir.topics import SESSION_TOPICS
from eventweir.workspace import materialize, resolve_output_folder, write_table

# Maximum error from rounding stored timestamps to 1/300 of a second.
ROUNDING_TOLERANCE = 2 * MILLISECOND


def reconcile_log_with_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Count the subscribed topics' records by status: `archived`, `dead_lettered`, `both`, `pending` or `lost`.

    A record is lost if the consumer group has committed past its offset and no table contains it. Lost
    records are written with the log's schema so they can be replayed.
    """
    status_counts, lost_records = reconcile(InputTables(spark, data_dir), group)
    write_table(lost_records, f"{resolve_output_folder(spark, output)}/lost_records")
    return status_counts


def reconcile(inputs: InputTables, group: str) -> tuple[DataFrame, DataFrame]:
    """Return record counts by partition and status, and the lost records with their payloads.

    Records are compared by key only. Payloads are fetched afterwards, for the few lost records.
    """
    log = with_fingerprint(filter_topics(inputs.log()))
    records = _flag_table_membership(
        log=log, archived=inputs.archives(), dead=filter_topics(inputs.errors())
    ).where("log")
    status_expr = f"""CASE WHEN archived AND dead THEN 'both'
                      WHEN archived THEN 'archived'
                      WHEN dead THEN 'dead_lettered'
                      WHEN {IS_PENDING} THEN 'pending'
                      ELSE 'lost' END AS status"""
    # Put each lost record in its own group, so one pass yields both the totals and the lost record keys.
    status_groups = materialize(
        with_committed_offset(records, inputs.commits(), group)
        .selectExpr(*RECORD_KEY, status_expr)
        .groupBy(
            *PARTITION,
            "status",
            expr("if(status = 'lost', struct(log_offset, payload_sha1), NULL) AS lost"),
        )
        .agg(
            expr("count(*) AS records"),
            expr("min(log_offset) AS first"),
            expr("max(log_offset) AS last"),
        )
    )
    status_counts = status_groups.groupBy(*PARTITION, "status").agg(
        expr("sum(records) AS records"),
        expr("min(first) AS first_offset"),
        expr("max(last) AS last_offset"),
    )
    lost_keys = broadcast_if_small(
        status_groups.where("status = 'lost'").select(*PARTITION, "lost.*")
    )
    lost_records = deduplicate_records(
        log.join(lost_keys, list(RECORD_KEY), "left_semi"), "payload"
    )
    return status_counts, lost_records.select(*inputs.log().columns)


def offset_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets reused for different payloads, which indicates a truncated or recreated partition."""
    inputs = InputTables(spark, data_dir)
    return (
        _flag_table_membership(
            log=with_fingerprint(inputs.log()),
            store=union_all([inputs.archives(), inputs.errors()]),
        )
        .groupBy(*POSITION_KEY)
        .agg(
            expr("count(*) AS payloads"),
            expr("count_if(log) AS in_log"),
            expr("count_if(store) AS in_store"),
        )
        .where("payloads > 1")
    )


def _flag_table_membership(**tables: DataFrame) -> DataFrame:
    """Return one row per record key found in any table, with a boolean membership column for each table."""
    tagged_keys = union_all(
        df.selectExpr(*RECORD_KEY, f"'{name}' AS holder") for name, df in tables.items()
    )
    return tagged_keys.groupBy(*RECORD_KEY).agg(
        *[expr(f"any(holder = '{name}') AS {name}") for name in tables]
    )


def verify_stored_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived and dead-lettered payloads that no longer match the hash computed at ingestion."""
    inputs = InputTables(spark, data_dir)
    tables = {
        archive_table(topic).name: union_by_topic({topic: inputs.archive(topic)})
        for topic in SESSION_TOPICS
    }
    tables["stored_errors"] = inputs.errors()
    hash_columns = (
        as_hex("payload_sha1").alias("stored_sha1"),
        sha1("payload").alias("actual_sha1"),
    )
    return (
        union_all(
            df.withColumn("source_table", lit(name)) for name, df in tables.items()
        )
        .where(fingerprint("payload") != col("payload_sha1"))
        .select("source_table", *POSITION_KEY, *hash_columns)
    )


def audit_state_against_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions whose state rows are inconsistent with their valid archived messages.

    `finding` is the first that applies of `missing_row`, `no_source`, `stale_time`, `time_ahead` and
    `foreign_email` (a stored email that appears in none of the session's messages).
    """
    inputs = InputTables(spark, data_dir)
    key_columns = ("topic", "session_id", "email")
    stored = inputs.states().selectExpr(*key_columns, "event_time AS stored_time")
    archived = valid_rows(inputs.archives()).selectExpr(
        *key_columns, "event_time AS archived_time"
    )
    max_times = [
        expr(f"max({column}) AS {column}")
        for column in ("stored_time", "archived_time")
    ]
    per_email = union_all([stored, archived]).groupBy(*key_columns).agg(*max_times)
    sessions = per_email.groupBy("topic", "session_id").agg(
        expr("any(archived_time IS NULL) AS foreign"), *max_times
    )
    state_lag_us = micros_between("stored_time", "archived_time")
    finding = (
        when(isnull("stored_time"), "missing_row")
        .when(isnull("archived_time"), "no_source")
        .when(state_lag_us > ROUNDING_TOLERANCE, "stale_time")
        .when(state_lag_us < -ROUNDING_TOLERANCE, "time_ahead")
        .when(col("foreign"), "foreign_email")
    )
    findings = sessions.select(
        "topic", "session_id", finding.alias("finding"), "stored_time", "archived_time"
    )
    return findings.where("finding IS NOT NULL")
