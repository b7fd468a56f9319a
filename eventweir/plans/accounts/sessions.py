"""Duration, concurrency, overlap and re-login reports for stored sessions.

Relationships between sessions are computed with running aggregates over time instead of self-joins, so
the cost stays proportional to the row count even if one account has a third of all sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from eventweir.functions.clock import HOUR, MINUTE, micros_between, interval_start
from eventweir.operators.graph import find_roots
from eventweir.operators.ordered import before, with_running_aggregates
from eventweir.operators.sessions import (
    get_positive_duration_sessions,
    join_logins_with_logouts,
)
from eventweir.sources.tables import InputTables
from eventweir.topics import LOGIN, LOGOUT
from eventweir.workspace import materialize

# Maximum gap after a logout for a login to count as a continuation of that session.
RELOGIN_WINDOW = 5 * MINUTE


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored sessions as `closed` (with a duration), `open`, `orphan_logout` or `reversed`."""
    inputs = InputTables(spark, data_dir)
    duration = micros_between("login_time", "logout_time")
    status = (
        when(isnull("logout_time"), "open")
        .when(isnull("login_time"), "orphan_logout")
        .when(duration < 0, "reversed")
        .otherwise("closed")
    )
    sessions = join_logins_with_logouts(
        inputs.state(LOGIN), inputs.state(LOGOUT), "full"
    )
    return sessions.withColumns(
        {"status": status, "duration_us": when(duration >= 0, duration)}
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrency for each hour in which a session starts or ends."""
    inputs = InputTables(spark, data_dir)
    event_counts = (
        get_positive_duration_sessions(inputs.state(LOGIN), inputs.state(LOGOUT))
        .selectExpr(
            "stack(2, login_time, 1, 0, logout_time, 0, 1) AS (instant, started, ended)"
        )
        .groupBy("instant")
        .agg(expr("sum(started) AS started"), expr("sum(ended) AS ended"))
    )
    # The concurrency just before an event counts toward the same hour, unless the event is on the hour boundary.
    peak_expr = "max(greatest(level + started - ended, if(instant > hour_start, level, 0))) AS peak"
    return (
        with_running_aggregates(
            materialize(event_counts),
            [],
            ["instant"],
            level=before("sum", "started - ended"),
        )
        .withColumn("hour_start", interval_start("instant", HOUR))
        .groupBy("hour_start")
        .agg(
            expr("sum(started) AS started"),
            expr("sum(ended) AS ended"),
            expr(peak_expr),
        )
    )


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that overlap others of the same account, a sign of shared credentials.

    A session overlaps every session that started before its logout and had not ended by its login.
    """
    inputs = InputTables(spark, data_dir)
    # For equal timestamps, sort logouts first, then logins, then the 'look' rows that read the active session count.
    events = get_positive_duration_sessions(
        inputs.state(LOGIN), inputs.state(LOGOUT)
    ).selectExpr(
        "session_id",
        "email",
        "xxhash64(session_id) AS tie",
        "stack(3, logout_time, 0, 'logout', login_time, 1, 'login', login_time, 2, 'look') AS (instant, turn, step)",
    )
    running_counts = with_running_aggregates(
        materialize(events),
        ["email"],
        ["instant", "turn", "tie"],
        started=before("sum", "int(step = 'login')"),
        ended=before("sum", "int(step = 'logout')"),
    )
    return (
        running_counts.where("step != 'login'")
        .groupBy("session_id", "email")
        .agg(
            expr("sum(if(step = 'logout', started, -ended)) - 1 AS overlap_count"),
            expr("sum(if(step = 'look', started - ended, 0)) - 1 AS active_at_login"),
        )
        .where("overlap_count > 0")
    )


def relogin_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each session to its predecessor within `RELOGIN_WINDOW`, and resolve its chain's root and its depth."""
    inputs = InputTables(spark, data_dir)
    links = materialize(
        _find_previous_sessions(
            join_logins_with_logouts(inputs.state(LOGIN), inputs.state(LOGOUT))
        )
    )
    roots = find_roots(
        links.where("previous_session IS NOT NULL").toDF("node", "parent")
    )
    return links.join(
        roots.withColumnRenamed("node", "session_id"), "session_id", "left"
    ).selectExpr(
        "session_id",
        "previous_session",
        "coalesce(root, session_id) AS root_session",
        "coalesce(depth, 0) AS depth",
    )


def _find_previous_sessions(sessions: DataFrame) -> DataFrame:
    """For each session, find the account's earlier session with the latest logout at or before its login.

    A session becomes a candidate at the first timestamp that is after its login and at or after its logout.
    Each login is matched to the candidate with the latest logout, if that is within `RELOGIN_WINDOW`.
    """
    events = (
        sessions.selectExpr(
            "*",
            "unix_micros(login_time) AS login",
            "unix_micros(logout_time) AS logout",
        )
        .selectExpr(
            "*",
            "stack(2, greatest(login + 1, logout), false, login, true) AS (instant, is_login)",
        )
        .where("is_login OR logout IS NOT NULL")
        .selectExpr(
            "session_id",
            "email",
            "logout",
            "instant",
            "is_login",
            "xxhash64(session_id) AS tie",
        )
    )
    latest_logout = before(
        "min", "if(is_login, NULL, struct(-logout, session_id, logout))"
    )
    logins = with_running_aggregates(
        materialize(events),
        ["email"],
        ["instant", "is_login", "tie"],
        offer=latest_logout,
    ).where("is_login")
    is_recent = f"instant - offer.logout <= {RELOGIN_WINDOW}"
    return logins.selectExpr(
        "session_id", f"if({is_recent}, offer.session_id, NULL) AS previous_session"
    )
