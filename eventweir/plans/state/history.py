"""Change feed, version history, log compaction and conflict reporting for the session upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventweir.operators.joins import skew_join
from eventweir.operators.ordered import after, before, overall, with_running_aggregates
from eventweir.operators.records import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    valid_records,
    valid_rows,
    with_hex_hash,
)
from eventweir.operators.sessions import aggregate_login_sessions
from eventweir.sources.tables import InputTables
from eventweir.topics import LOGIN
from eventweir.workspace import materialize, resolve_output_folder, write_table

_SESSION_KEY = ("topic", "session_id")
_ARRIVAL_ORDER_SQL = ", ".join(ARRIVAL_ORDER)


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid record's effect as `insert`, `update`, `same` (equal event time) or `stale`.

    `previous_time` is the session's maximum event time across the stored state and all earlier log records.
    """
    inputs = InputTables(spark, data_dir)
    stored = (
        inputs.states()
        .groupBy(*_SESSION_KEY)
        .agg(expr("max(event_time) AS event_time"))
    )
    records = valid_records(inputs.log(), "session_id", "event_time")
    # Add each session's stored event time as a seed row that sorts before all of its log records.
    seed_exprs = [
        "false AS in_log",
        "timestamp_micros(0) AS broker_ts",
        "0L AS partition_no",
        "0L AS log_offset",
    ]
    event_times = records.selectExpr("*", "true AS in_log").unionByName(
        stored.selectExpr("*", *seed_exprs), True
    )
    with_previous = with_running_aggregates(
        materialize(event_times),
        _SESSION_KEY,
        ["in_log", *ARRIVAL_ORDER],
        previous_time=before("max", "event_time"),
    )
    effect = """CASE WHEN previous_time IS NULL THEN 'insert'
                     WHEN event_time > previous_time THEN 'update'
                     WHEN event_time = previous_time THEN 'same'
                     ELSE 'stale' END AS effect"""
    changes = with_previous.where("in_log").selectExpr(
        *RECORD_KEY, "session_id", "event_time", "previous_time", effect
    )
    return with_hex_hash(changes)


def session_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each session's row (SCD Type 2), with its validity interval in broker time."""
    records = valid_records(InputTables(spark, data_dir).log(), *LOGIN.columns).drop(
        "payload_sha1"
    )
    with_previous = with_running_aggregates(
        materialize(records),
        _SESSION_KEY,
        ARRIVAL_ORDER,
        previous_time=before("max", "event_time"),
    )
    versions = with_running_aggregates(
        materialize(
            with_previous.where(
                "previous_time IS NULL OR event_time > previous_time"
            ).drop("previous_time")
        ),
        _SESSION_KEY,
        ARRIVAL_ORDER,
        earlier=before("sum", "1L"),
        first=overall("min", f"struct({_ARRIVAL_ORDER_SQL}, email)"),
        valid_to=after("min", "broker_ts"),
    )
    history = versions.selectExpr(
        *_SESSION_KEY,
        "earlier + 1 AS version_no",
        "first.email",
        "event_time",
        "broker_ts AS valid_from",
        "valid_to",
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output)}/session_history"
    )


def compact_topic_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the minimal subset of the log from which a new consumer can rebuild the same logins and logouts.

    Broker-side compaction does not work for these topics: the messages have no key, and keeping only the latest
    would lose the first email and whether a logout was updated. Each session retains its first record and one
    with its maximum event time. For a login, the latter is sufficient if it also has the first email.
    """
    log = InputTables(spark, data_dir).log()
    row_struct = f"struct({_ARRIVAL_ORDER_SQL}, payload)"
    latest_only = f"topic = '{LOGIN.name}' AND of_first_email.age = newest.age"
    compacted = (
        valid_rows(log)
        .groupBy(*_SESSION_KEY, "email")
        .agg(
            expr(f"min({row_struct}) AS first"),
            expr(
                f"min(struct(-unix_micros(event_time) AS age, {row_struct} AS row)) AS own"
            ),
        )
        .groupBy(*_SESSION_KEY)
        .agg(
            *map(
                expr,
                [
                    "min(first) AS first",
                    "min(own) AS newest",
                    "min_by(own, first) AS of_first_email",
                ],
            )
        )
        .selectExpr(
            "topic",
            f"inline(if({latest_only}, array(of_first_email.row), array_distinct(array(first, newest.row))))",
        )
    )
    return write_table(
        compacted.select(*log.columns),
        InputTables(spark, resolve_output_folder(spark, output)).path("topic_log"),
    )


def email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emails that the login merge discards because the session already has a different email."""
    inputs = InputTables(spark, data_dir)
    candidate_emails = materialize(
        valid_records(inputs.log(), "session_id", "email", topics=[LOGIN])
        .groupBy("session_id", expr("email AS other_email"))
        .agg(
            expr("count(*) AS records"),
            expr(f"min(struct({_ARRIVAL_ORDER_SQL})) AS first"),
        )
    )
    retained_emails = (
        candidate_emails.groupBy("session_id")
        .agg(
            expr("min_by(other_email, first) AS first_email"),
            expr("count(*) AS emails"),
        )
        .join(aggregate_login_sessions(inputs.state(LOGIN)), "session_id", "left")
        .where("emails > 1 OR email != first_email")
        .selectExpr("session_id", "coalesce(email, first_email) AS kept_email")
    )
    return (
        skew_join(candidate_emails, retained_emails, ["session_id"])
        .where("other_email != kept_email")
        .selectExpr(
            "session_id",
            "other_email",
            "kept_email",
            "records",
            "first.broker_ts AS first_seen",
        )
    )
