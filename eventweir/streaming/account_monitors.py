"""Streaming queries that monitor logins per account. Rows must arrive in `broker_ts` order.

Both compute exact distinct session counts. A streaming aggregation would have to hold all of an account's
sessions in one set, and a session window shuffles all of an account's rows to one task. These queries store
one table row per session instead, which distributes hot accounts across the cluster and avoids skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from eventweir.functions.clock import MINUTE, add_micros, interval_index, interval_start
from eventweir.operators.joins import skew_join
from eventweir.operators.records import valid_rows
from eventweir.sources.store import TableStore, Transaction
from eventweir.sources.tables import Table
from eventweir.streaming.queries import start_transactional_write
from eventweir.topics import LOGIN
from eventweir.workspace import cached

BURSTS = Table(
    "login_bursts",
    "email string, window_start timestamp, sessions bigint, first_ts timestamp, last_ts timestamp",
    key=("email", "window_start"),
)
VISITS = Table(
    "visits",
    "email string, visit_start timestamp, visit_end timestamp, logins bigint, sessions bigint",
    key=("email", "visit_start"),
)
_RECENT_ACTIVITY = Table(
    "recent_sightings",
    "email string, session_id string, first_ts timestamp, last_ts timestamp",
)
_VISIT_SESSIONS = Table(
    "visit_sessions", "email string, visit_start timestamp, session_id string"
)

BURST_WINDOW = 10 * MINUTE
BURST_SLIDE = 5 * MINUTE
BURST_MIN_SESSIONS = 5

VISIT_GAP = 30 * MINUTE


def start_burst_alerts(log: DataFrame, store: TableStore) -> StreamingQuery:
    """Maintain `BURSTS`: the sliding ten-minute windows in which an account opens at least five sessions."""
    return start_transactional_write(
        _decode_valid_logins(log), store, [BURSTS, _RECENT_ACTIVITY], _update_bursts
    )


def start_visits(log: DataFrame, store: TableStore) -> StreamingQuery:
    """Maintain `VISITS`: logins sessionized per account with a 30-minute inactivity gap, including open visits."""
    return start_transactional_write(
        _decode_valid_logins(log), store, [VISITS, _VISIT_SESSIONS], _update_visits
    )


def _decode_valid_logins(log: DataFrame) -> DataFrame:
    return valid_rows(log, [LOGIN]).select("email", "session_id", "broker_ts")


def _aggregate_logins_by_pane(logins: DataFrame, pane_micros: int) -> DataFrame:
    """Aggregate logins by account, session and pane (a fixed-length time bucket)."""
    return logins.groupBy(
        "email", "session_id", interval_index("broker_ts", pane_micros).alias("pane")
    ).agg(
        expr("min(broker_ts) AS first_ts"),
        expr("max(broker_ts) AS last_ts"),
        expr("count(*) AS logins"),
    )


def _get_time_range(activity_df: DataFrame) -> tuple[Column, Column] | None:
    """Return the batch's minimum and maximum timestamps as literals, or None if it is empty."""
    min_ts, max_ts = activity_df.selectExpr(
        "unix_micros(min(first_ts))", "unix_micros(max(last_ts))"
    ).first()
    return (
        None
        if min_ts is None
        else (timestamp_micros(lit(min_ts)), timestamp_micros(lit(max_ts)))
    )


def _update_bursts(logins: DataFrame, transaction: Transaction) -> None:
    """Recompute the windows that overlap the batch, and retain the activity of windows that are still open."""

    def get_earliest_window_start(ts: Column) -> Column:
        return add_micros(interval_start(ts, BURST_SLIDE), BURST_SLIDE - BURST_WINDOW)

    with cached(
        _aggregate_logins_by_pane(logins, BURST_SLIDE).select(*_RECENT_ACTIVITY.columns)
    ) as new_activity_df:
        if not (time_range := _get_time_range(new_activity_df)):
            return
        recompute_from, retain_from = map(get_earliest_window_start, time_range)
        activity_df = new_activity_df.unionByName(transaction.read(_RECENT_ACTIVITY))
        window = F.window(
            "first_ts", f"{BURST_WINDOW} microseconds", f"{BURST_SLIDE} microseconds"
        )
        bursts_df = (
            activity_df.groupBy("email", window)
            .agg(
                expr("count(DISTINCT session_id) AS sessions"),
                expr("min(first_ts) AS first_ts"),
                expr("max(last_ts) AS last_ts"),
            )
            .selectExpr("*", "window.start AS window_start")
            .where(
                (col("sessions") >= BURST_MIN_SESSIONS)
                & (col("window_start") >= recompute_from)
            )
        )
        transaction.clear(_RECENT_ACTIVITY)
        transaction.write_all(
            {
                BURSTS: bursts_df,
                _RECENT_ACTIVITY: activity_df.where(col("first_ts") >= retain_from),
            }
        )


def _update_visits(logins: DataFrame, transaction: Transaction) -> None:
    """Extend open visits with the batch, start new ones, and store the sessions of visits that remain open."""
    visit_key = ["email", "visit_start"]
    with cached(_aggregate_logins_by_pane(logins, VISIT_GAP)) as activity_df:
        if not (time_range := _get_time_range(activity_df)):
            return
        was_open, is_still_open = (
            col("visit_end") >= add_micros(ts, -VISIT_GAP) for ts in time_range
        )
        open_visits_df = transaction.read_few(VISITS, was_open)
        min_visit_start = open_visits_df.selectExpr("min(visit_start)").scalar()
        known_sessions_df = transaction.read(
            _VISIT_SESSIONS, col("visit_start") >= min_visit_start
        )
        agg_cols = ["visit_end", "visit_logins", "known_sessions"]
        sessions_df = (
            skew_join(
                activity_df,
                _assign_panes_to_visits(activity_df, open_visits_df),
                ["email", "pane"],
            )
            .select(*visit_key, "session_id", *agg_cols)
            .distinct()
            .join(
                known_sessions_df.selectExpr("*", "true AS known"),
                [*visit_key, "session_id"],
                "left",
            )
        )
        with cached(sessions_df, eager=True):
            visits_df = (
                sessions_df.groupBy(*visit_key, *agg_cols)
                .agg(expr("known_sessions + count_if(known IS NULL) AS sessions"))
                .withColumnRenamed("visit_logins", "logins")
            )
            transaction.write_all(
                {
                    VISITS: visits_df,
                    _VISIT_SESSIONS: sessions_df.where(isnull("known") & is_still_open),
                }
            )


def _assign_panes_to_visits(
    activity_df: DataFrame, open_visits_df: DataFrame
) -> DataFrame:
    """Assign each (account, pane) to a visit and add that visit's aggregates.

    The pane length equals the inactivity gap, so a pane never contains two visits. The window functions
    therefore process at most 48 rows per account per day, regardless of login volume.
    """
    panes_df = activity_df.groupBy("email", "pane").agg(
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
        expr("sum(logins) AS logins"),
    )
    prior_visits_df = open_visits_df.withColumnsRenamed(
        {"visit_start": "first_ts", "visit_end": "last_ts"}
    )
    account_window = "OVER (PARTITION BY email ORDER BY pane NULLS FIRST)"
    visit_window = "OVER (PARTITION BY email, visit_start)"
    return (
        panes_df.unionByName(prior_visits_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"unix_micros(first_ts) - unix_micros(lag(last_ts) {account_window}) AS pause",
        )
        .selectExpr(
            "*",
            f"max(if(pause <= {VISIT_GAP}, NULL, first_ts)) {account_window} AS visit_start",
        )
        .selectExpr(
            "email",
            "pane",
            "visit_start",
            f"max(last_ts) {visit_window} AS visit_end",
            f"sum(logins) {visit_window} AS visit_logins",
            f"coalesce(sum(sessions) {visit_window}, 0) AS known_sessions",
        )
    )
