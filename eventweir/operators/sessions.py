"""Derive sessions from the state tables, deduplicating sessions that were stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate_login_sessions(logins: DataFrame) -> DataFrame:
    """Return one row per session, with its first stored `email` and its latest event time as `login_time`."""
    return logins.groupBy("session_id").agg(
        expr("min_by(email, login_id) AS email"), expr("max(event_time) AS login_time")
    )


def join_logins_with_logouts(
    logins: DataFrame, logouts: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `aggregate_login_sessions` with each session's latest `logout_time`, using the join type `how`."""
    latest_logouts = logouts.groupBy("session_id").agg(
        expr("max(event_time) AS logout_time")
    )
    return aggregate_login_sessions(logins).join(latest_logouts, "session_id", how)


def get_positive_duration_sessions(logins: DataFrame, logouts: DataFrame) -> DataFrame:
    """Return the sessions whose logout is strictly after their login."""
    return join_logins_with_logouts(logins, logouts, "inner").where(
        "logout_time > login_time"
    )
