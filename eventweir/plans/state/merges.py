"""Variants of the upsert that keeps the latest event time. Each writes the full merged table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, current_timestamp, expr

from eventweir.functions.clock import DAY, add_micros, interval_start
from eventweir.operators.decode import decode, valid
from eventweir.operators.ids import get_max_id, with_ids, with_ids_by_batch
from eventweir.operators.records import (
    ARRIVAL_ORDER,
    deduplicate_records,
    filter_topics,
    valid_rows,
)
from eventweir.operators.upsert import reduce_events_by_key, merge
from eventweir.sources.tables import InputTables, state_table
from eventweir.topics import LOGIN, LOGOUT, Topic
from eventweir.workspace import materialize, resolve_output_folder, write_table


def upsert_logins_loose_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the login table, ignoring case and trailing spaces when matching session IDs.

    This mirrors a database's default collation. Each session keeps the ID from its first record,
    and `spellings` counts the distinct raw IDs that were merged.
    """
    topic = replace(LOGIN, loose_keys=True)
    events = valid_rows(InputTables(spark, data_dir).log(), [LOGIN])
    sessions = reduce_events_by_key(
        events, topic, current_timestamp(), spellings=count_distinct("session_id")
    )
    logins = with_ids(sessions, topic.id_column, ["match_key"], last_id=0)
    return _write_state(logins, topic, output, "spellings").select(
        "session_id", "email", "event_time", "spellings"
    )


def upsert_logouts_rounded_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge logouts at the stored table's precision of 1/300 second, and return each row's outcome.

    Without rounding, a replayed event whose stored timestamp was rounded down would be treated as newer.
    """
    inputs = InputTables(spark, data_dir)
    topic = replace(LOGOUT, round_times=True)
    incoming = reduce_events_by_key(
        valid_rows(inputs.log(), [LOGOUT]), topic, current_timestamp()
    )
    return _merge_into_copy(inputs, incoming, topic, output, "outcome").selectExpr(
        "if(outcome = 'inserted', NULL, logout_id) AS stored_id",
        "session_id",
        "event_time",
        "outcome",
    )


def ids_and_audit_stamps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the logout table as a nightly job would, with one batch per day and end-of-day audit timestamps.

    All days are merged in a single pass. IDs and audit timestamps are the same as if the batches had been
    applied sequentially.
    """
    events = valid_rows(InputTables(spark, data_dir).log(), [LOGOUT])
    sessions = materialize(
        reduce_events_by_key(
            events, LOGOUT, stamp=add_micros(interval_start("broker_ts", DAY), DAY)
        )
    )
    logouts = with_ids_by_batch(
        sessions, LOGOUT.id_column, ["match_key"], last_id=0, batch="insert_date"
    )
    written = _write_state(logouts, LOGOUT, output)
    return written.select(
        "session_id", "logout_id", "event_time", "insert_date", "update_date"
    )


def backfill_added_field(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge logins into a copy of the stored table, adding a `build` column from the optional `Build` field.

    Each session gets its last non-null value in arrival order. Redeliveries do not affect that order.
    """
    inputs = InputTables(spark, data_dir)
    events = valid(
        decode(
            filter_topics(inputs.log(), [LOGIN]), [LOGIN], optional={"build": "Build"}
        )
    )
    last_build = expr(
        f"max_by(build, struct({', '.join(ARRIVAL_ORDER)})) FILTER (WHERE build IS NOT NULL)"
    )
    records = deduplicate_records(events, *LOGIN.columns, "build")
    incoming = reduce_events_by_key(
        records, LOGIN, current_timestamp(), build=last_build
    )
    logins = _merge_into_copy(inputs, incoming, LOGIN, output, "build")
    return logins.select("session_id", "email", "event_time", "build")


def _merge_into_copy(
    inputs: InputTables,
    incoming: DataFrame,
    topic: Topic,
    output: str | None,
    extra_column: str,
) -> DataFrame:
    stored = inputs.state(topic)
    return _write_state(
        merge(stored, incoming, topic, get_max_id(stored, topic.id_column)),
        topic,
        output,
        extra_column,
    )


def _write_state(
    df: DataFrame, topic: Topic, output: str | None, *extra_columns: str
) -> DataFrame:
    table = state_table(topic)
    return write_table(
        df.select(*table.columns, *extra_columns),
        f"{resolve_output_folder(df.sparkSession, output)}/{table.name}",
    )
