"""Account activity metrics. Each session is counted once and attributed to the email of its first stored row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from eventweir.functions.clock import micros_between, week_start, utc_day
from eventweir.operators.ordered import percentile, with_ranks
from eventweir.operators.sessions import (
    aggregate_login_sessions,
    join_logins_with_logouts,
)
from eventweir.sources.tables import InputTables
from eventweir.topics import LOGIN, LOGOUT
from eventweir.workspace import materialize

_TRAILING_DAYS = (7, 28)


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of active, new, and trailing 7- and 28-day active accounts for each day with a session.

    Each active day is forward-filled until the account's next one, which turns distinct counts into plain sums.
    """
    max_trailing_days = max(_TRAILING_DAYS)
    account_window = "OVER (PARTITION BY email ORDER BY active_day)"
    account_days = (
        aggregate_login_sessions(InputTables(spark, data_dir).state(LOGIN))
        .groupBy("email", utc_day("login_time").alias("active_day"))
        .agg(expr("count(*) AS sessions"))
        .selectExpr(
            "*",
            f"lag(active_day) {account_window} IS NULL AS is_first",
            f"least(datediff(lead(active_day) {account_window}, active_day), {max_trailing_days}) AS stands",
        )
    )
    return (
        account_days.groupBy("active_day", "stands")
        .agg(
            expr("sum(sessions) AS sessions"),
            expr("count(*) AS accounts"),
            expr("count_if(is_first) AS new"),
        )
        .selectExpr("*", "explode(sequence(0, stands - 1)) AS age")
        .groupBy(expr("active_day + age AS login_day"))
        .agg(
            expr("sum(sessions) FILTER (WHERE age = 0) AS sessions"),
            expr("sum(accounts) FILTER (WHERE age = 0) AS accounts"),
            expr("sum(new) FILTER (WHERE age = 0) AS new_accounts"),
            *[
                expr(f"sum(accounts) FILTER (WHERE age < {days}) AS accounts_{days}d")
                for days in _TRAILING_DAYS
            ],
        )
        .where("sessions IS NOT NULL")
    )


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's sessions: total and open counts, first and last login, and median duration."""
    inputs = InputTables(spark, data_dir)
    sessions = materialize(
        join_logins_with_logouts(inputs.state(LOGIN), inputs.state(LOGOUT)).withColumns(
            {
                "duration": micros_between("login_time", "logout_time"),
                "tie": xxhash64("session_id"),
            }
        )
    )
    account_stats = sessions.groupBy("email").agg(
        expr("count(*) AS sessions"),
        expr("count_if(logout_time IS NULL) AS open_sessions"),
        expr("min(login_time) AS first_login"),
        expr("max(login_time) AS last_login"),
        expr(
            "min(struct(-unix_micros(login_time), session_id)).session_id AS latest_session"
        ),
    )
    ranked_sessions = with_ranks(
        sessions.where("duration >= 0"), ["email"], ["duration", "tie"]
    )
    medians = ranked_sessions.groupBy("email").agg(
        percentile("duration", 50).alias("median_duration_us")
    )
    return account_stats.join(medians, "email", "left")


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into cohorts by the week of their first login, and compute weekly retention rates."""
    account_weeks = (
        aggregate_login_sessions(InputTables(spark, data_dir).state(LOGIN))
        .select("email", week_start(utc_day("login_time")).alias("week"))
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY email) AS cohort_week")
    )
    return (
        account_weeks.groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_after")
        )
        .agg(expr("count(*) AS accounts"))
        .selectExpr("*", "max(accounts) OVER (PARTITION BY cohort_week) AS cohort_size")
        .selectExpr("*", "accounts / cohort_size AS retained")
    )
