"""Streaming queries that track sessions across both topics. Each reads log rows and maintains a table.

Per-session state uses a built-in streaming aggregation rather than a custom state function or a stream-stream
join. Spark partially aggregates a hot session's records before the shuffle and keeps one small state row for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from eventweir.functions.clock import HOUR, micros_between, add_micros
from eventweir.operators.decode import decode
from eventweir.operators.joins import bloom_prefilter_by_keys, skew_join, anti_join
from eventweir.operators.records import ARRIVAL_ORDER, valid_rows
from eventweir.sources.store import TableStore, Transaction
from eventweir.sources.tables import Table
from eventweir.streaming.queries import (
    build_large_state_settings,
    start_transactional_write,
)
from eventweir.topics import LOGIN, LOGOUT
from eventweir.workspace import cached

PAIRS = Table(
    "session_pairs",
    "session_id string, email string, login_time timestamp, logout_time timestamp,"
    " duration_us bigint, paired_at timestamp",
    key=("session_id",),
)
TIMEOUTS = Table(
    "session_timeouts", "session_id string, email string, deadline timestamp"
)
ENRICHED_LOGOUTS = Table(
    "enriched_logouts",
    "partition_no bigint, log_offset bigint, session_id string, logout_time timestamp,"
    " email string, login_time timestamp",
)
# Sessions awaiting a logout, plus a sentinel row with a null session ID whose deadline stores the watermark.
_PENDING_SESSIONS = Table("waiting_sessions", TIMEOUTS.schema)

LOGOUT_TIMEOUT = 12 * HOUR

_LOGIN_FILTER = f"FILTER (WHERE topic = '{LOGIN.name}')"
_LOGOUT_FILTER = f"FILTER (WHERE topic = '{LOGOUT.name}')"
_FIRST_LOGIN_EXPR = (
    f"min(struct({', '.join(ARRIVAL_ORDER)}, email)) {_LOGIN_FILTER} AS first_login"
)
_FIRST_LOGOUT_EXPR = f"min(broker_ts) {_LOGOUT_FILTER} AS first_logout_ts"


def start_session_pairing(
    log_df: DataFrame, store: TableStore, state_partitions: int | None = None
) -> StreamingQuery:
    """Upsert sessions with both a login and a logout into `PAIRS`, regardless of the order or gap between the two.

    Later records update a pair's timestamps. Rows may arrive out of order.
    """
    pairs_df = (
        valid_rows(log_df)
        .groupBy("session_id")
        .agg(
            expr(_FIRST_LOGIN_EXPR),
            expr(_FIRST_LOGOUT_EXPR),
            expr(f"max(event_time) {_LOGIN_FILTER} AS login_time"),
            expr(f"max(event_time) {_LOGOUT_FILTER} AS logout_time"),
        )
        .where("login_time IS NOT NULL AND logout_time IS NOT NULL")
        .selectExpr(
            "*",
            "first_login.email",
            "greatest(first_login.broker_ts, first_logout_ts) AS paired_at",
        )
        .withColumn("duration_us", micros_between("login_time", "logout_time"))
    )
    return start_transactional_write(
        pairs_df, store, [PAIRS], settings=build_large_state_settings(state_partitions)
    )


def start_timeout_alerts(
    log_df: DataFrame, store: TableStore, state_partitions: int | None = None
) -> StreamingQuery:
    """Append one alert to `TIMEOUTS` for each session with no logout within 12 hours of its first login.

    The watermark is the maximum `broker_ts` seen, so rows must arrive in that order. Rejected rows have a null
    session ID; they form one group that only advances the watermark.
    """
    sessions_df = (
        decode(log_df)
        .groupBy("session_id")
        .agg(
            expr(_FIRST_LOGIN_EXPR),
            expr(_FIRST_LOGOUT_EXPR),
            expr("max(broker_ts) AS last_ts"),
        )
        .select(
            "*",
            "first_login.email",
            add_micros("first_login.broker_ts", LOGOUT_TIMEOUT).alias("deadline"),
        )
    )
    return start_transactional_write(
        sessions_df,
        store,
        [TIMEOUTS, _PENDING_SESSIONS],
        _emit_timeout_alerts,
        build_large_state_settings(state_partitions),
    )


def _emit_timeout_alerts(changed: DataFrame, transaction: Transaction) -> None:
    with cached(changed):
        pending_df = transaction.read(_PENDING_SESSIONS)
        prev_watermark_df = pending_df.where("session_id IS NULL").selectExpr(
            "deadline AS last_ts", "deadline AS old_ts"
        )
        timestamps_df = changed.select("last_ts").unionByName(
            prev_watermark_df, allowMissingColumns=True
        )
        watermark_micros = timestamps_df.selectExpr(
            "unix_micros(max(old_ts))", "unix_micros(max(last_ts))"
        ).first()
        prev_watermark, watermark = (
            timestamp_micros(lit(value).cast("bigint")) for value in watermark_micros
        )

        # Deadlines before the previous watermark were resolved by an earlier batch.
        is_unresolved = prev_watermark.isNull() | (col("deadline") >= prev_watermark)
        no_logout_by_deadline = "session_id IS NOT NULL AND (first_logout_ts IS NULL OR first_logout_ts > deadline)"
        unchanged_df = anti_join(
            pending_df.where("session_id IS NOT NULL"), changed, ["session_id"]
        )
        candidates_df = unchanged_df.unionByName(
            changed.where(no_logout_by_deadline)
            .where(is_unresolved)
            .select(*TIMEOUTS.columns)
        )
        watermark_df = changed.sparkSession.range(0, 1, numPartitions=1).select(
            watermark.alias("deadline")
        )
        still_pending_df = candidates_df.where(
            col("deadline") >= watermark
        ).unionByName(watermark_df, allowMissingColumns=True)
        transaction.clear(_PENDING_SESSIONS)
        transaction.write_all(
            {
                TIMEOUTS: candidates_df.where(col("deadline") < watermark),
                _PENDING_SESSIONS: still_pending_df,
            }
        )


def start_logout_enrichment(
    log_df: DataFrame, store: TableStore, sessions_df: DataFrame
) -> StreamingQuery:
    """Append each valid logout row to `ENRICHED_LOGOUTS` with its session's email and login time, if known.

    `sessions_df` is a static table with one row per `session_id`. Each batch prefilters the scan with a
    Bloom filter on its join keys to avoid shuffling the whole table.
    """

    def write_batch(logouts_df: DataFrame, transaction: Transaction) -> None:
        with cached(logouts_df):
            prefiltered_df = bloom_prefilter_by_keys(
                sessions_df, logouts_df.select("session_id"), logouts_df.count()
            ).hint("merge")
            transaction.write(
                ENRICHED_LOGOUTS,
                skew_join(logouts_df, prefiltered_df, ["session_id"], "left"),
            )

    columns = ("partition_no", "log_offset", "session_id", "event_time AS logout_time")
    return start_transactional_write(
        valid_rows(log_df, [LOGOUT]).selectExpr(*columns),
        store,
        [ENRICHED_LOGOUTS],
        write_batch,
    )
