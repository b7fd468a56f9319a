"""Repair the state tables: rebuild from the archives, deduplicate, replay lost records or redrive dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from eventweir.functions.fingerprint import fingerprint
from eventweir.operators.archive import archive_rows
from eventweir.operators.decode import decode, rejected, valid, clear_valid_payloads
from eventweir.operators.ids import with_ids
from eventweir.operators.joins import skew_join
from eventweir.operators.records import RECORD_KEY, union_by_topic, filter_topics
from eventweir.operators.upsert import filter_changed_rows, reduce_events_by_key, merge
from eventweir.plans.maintenance.audits import reconcile
from eventweir.plans.summaries import count_changes
from eventweir.settings import DEFAULT_GROUP, Subscription
from eventweir.sources.store import TableStore, Transaction
from eventweir.sources.tables import (
    ERRORS,
    InputTables,
    Table,
    archive_table,
    state_table,
)
from eventweir.streaming.consumer import utc_now
from eventweir.streaming.store_sink import StoreSink
from eventweir.topics import LOGIN, SESSION_TOPICS, Topic
from eventweir.workspace import cached, materialize, resolve_output_folder, write_tables

# The closest approximation of arrival order available from the archive columns.
_ARCHIVE_ORDER = ("insert_date", "partition_no", "log_offset", "payload_sha1")


def rebuild_state_from_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the login and logout tables from the archives alone, with new ids and unrounded timestamps.

    Rows whose payload is invalid or no longer matches its hash are excluded and quarantined.
    """
    corruption_reason = when(fingerprint("payload") != col("payload_sha1"), "damaged")
    decoded = decode(InputTables(spark, data_dir).archives()).withColumn(
        "reason", coalesce(corruption_reason, "reason")
    )
    with cached(clear_valid_payloads(decoded), eager=True) as validated:
        tables = {
            "quarantine": rejected(validated).select(
                *RECORD_KEY, "payload", "insert_date", "reason"
            )
        }
        for topic in SESSION_TOPICS:
            events = valid(filter_topics(validated, [topic]))
            sessions = reduce_events_by_key(
                events, topic, col("insert_date"), _ARCHIVE_ORDER, records=count("*")
            )
            sessions_with_ids = with_ids(
                sessions, topic.id_column, ["match_key"], last_id=0
            )
            tables[topic.table] = sessions_with_ids.select(
                *state_table(topic).columns, "records"
            )
        written = write_tables(tables, resolve_output_folder(spark, output))
    rebuilt = union_by_topic({topic: written[topic.table] for topic in SESSION_TOPICS})
    return rebuilt.select(
        "topic", "session_id", "email", "event_time", "insert_date", "records"
    )


def repair_repeated_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stored sessions and write a mapping from dropped ids to retained ids.

    Keeps each session's row with the smallest id, updated to the session's latest event time and update date.
    """
    inputs, tables = InputTables(spark, data_dir), {}
    for topic in SESSION_TOPICS:
        stored, id_column = inputs.state(topic), topic.id_column
        deduplicated = stored.groupBy(topic.key).agg(
            expr(f"min({id_column}) AS {id_column}"),
            *[
                expr(f"min_by({column}, {id_column}) AS {column}")
                for column in (*topic.attributes, "insert_date")
            ],
            *[
                expr(f"max({column}) AS {column}")
                for column in (topic.time, "update_date")
            ],
            expr("count(*) AS rows_merged"),
        )
        retained_ids = deduplicated.where("rows_merged > 1").selectExpr(
            topic.key, f"{id_column} AS kept_id"
        )
        id_map = skew_join(stored, retained_ids, [topic.key]).selectExpr(
            f"{id_column} AS dropped_id", "kept_id"
        )
        tables[topic.table] = deduplicated.select(*stored.columns, "rows_merged")
        tables[f"{topic.table}_id_map"] = id_map.where("dropped_id != kept_id")
    written = write_tables(tables, resolve_output_folder(spark, output))
    sessions = union_by_topic(
        {
            t: written[t.table].withColumnRenamed(t.id_column, "kept_id")
            for t in SESSION_TOPICS
        }
    )
    return sessions.select(
        "topic",
        "session_id",
        "kept_id",
        "email",
        "event_time",
        "insert_date",
        "update_date",
        "rows_merged",
    )


def replay_lost_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Ingest records that the consumer group committed past but never stored, and count the changes per table.

    A backfill would miss them because it starts at the committed offsets. They are applied to copies of the
    stored tables under a separate consumer group, so the original group's offsets are unchanged.
    """
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, resolve_output_folder(spark, output))
    store.adopt(inputs.stored_paths(*SESSION_TOPICS))
    initial_snapshot = store.snapshot()
    _, lost_records = reconcile(inputs, group)
    StoreSink(store, Subscription(group=f"{group}-replay")).flush(
        materialize(lost_records)
    )
    return count_changes(store, initial_snapshot, SESSION_TOPICS)


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry dead letters with the tolerant decoder, marking each `recovered`, `already_archived` or `still_bad`.

    In one transaction on copies of the stored tables, recovered events are upserted in `error_id` order,
    their payloads are archived unchanged, and only `still_bad` records remain in the dead-letter table.
    """
    inputs = InputTables(spark, data_dir)
    store = TableStore(spark, resolve_output_folder(spark, output))
    store.adopt(inputs.stored_paths(*SESSION_TOPICS))
    with store.transaction() as transaction:
        retried = materialize(_retry_dead_letters(transaction))
        batch_ts = lit(utc_now())
        changes = {ERRORS: retried.where("outcome = 'still_bad'")}
        for topic in SESSION_TOPICS:
            changes |= _build_recovery_writes(
                transaction,
                topic,
                filter_topics(retried, [topic]).where("outcome = 'recovered'"),
                batch_ts,
            )
        transaction.clear(ERRORS)
        transaction.write_all(changes)
    value_exprs = [
        f"if(outcome = 'recovered', {column}, NULL) AS {column}"
        for column in LOGIN.columns
    ]
    reason_expr = "if(outcome = 'still_bad', reason, NULL) AS reason"
    return retried.selectExpr("error_id", "topic", "outcome", reason_expr, *value_exprs)


def _retry_dead_letters(transaction: Transaction) -> DataFrame:
    """Re-decode the first dead letter for each record key and add an `outcome` column."""
    first_error = expr("min(struct(error_id, payload, error_text)) AS first")
    dead_letters = (
        transaction.read(ERRORS)
        .groupBy(*RECORD_KEY)
        .agg(first_error)
        .select(*RECORD_KEY, "first.*")
    )
    archives = union_by_topic(
        {topic: transaction.read(archive_table(topic)) for topic in SESSION_TOPICS}
    )
    outcome = "CASE WHEN archived THEN 'already_archived' WHEN reason IS NULL THEN 'recovered' ELSE 'still_bad' END"
    return (
        decode(dead_letters, tolerant=True)
        .join(
            archives.selectExpr(*RECORD_KEY, "true AS archived"),
            list(RECORD_KEY),
            "left",
        )
        .selectExpr("*", f"{outcome} AS outcome")
    )


def _build_recovery_writes(
    transaction: Transaction, topic: Topic, events: DataFrame, batch_ts: Column
) -> dict[Table, DataFrame]:
    state = state_table(topic)
    incoming = reduce_events_by_key(events, topic, batch_ts, order=["error_id"])
    last_id = transaction.snapshot.last_ids.get(state.name, 0)
    return {
        state: filter_changed_rows(
            merge(transaction.read(state), incoming, topic, last_id)
        ),
        archive_table(topic): archive_rows(events).withColumn("insert_date", batch_ts),
    }
