"""Model account login patterns by hour of day. All hours are in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, col, expr, lit, ln

from eventweir.functions.clock import hour_of_day
from eventweir.operators.joins import skew_join
from eventweir.operators.kmeans import refine_clusters
from eventweir.operators.records import ARRIVAL_ORDER, valid_rows
from eventweir.operators.sessions import aggregate_login_sessions
from eventweir.sources.tables import InputTables
from eventweir.topics import LOGIN
from eventweir.workspace import materialize

# The four six-hour parts of a day.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

# Weight of the global prior, as an equivalent number of an account's own sessions.
PRIOR_SESSIONS = 5


def cluster_account_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into four k-means clusters by their share of logins in each part of the day.

    Clusters are initialized from each account's busiest part of the day. All accounts have equal weight.
    """
    shares = [
        expr(f"count_if(hour div 6 = {index}) / count(*) AS {part}")
        for index, part in enumerate(DAY_PARTS)
    ]
    sessions = _read_session_hours(InputTables(spark, data_dir))
    accounts = materialize(
        sessions.groupBy("email").agg(expr("count(*) AS sessions"), *shares)
    )
    features = array(*DAY_PARTS)
    initial_cluster = (array_position(features, array_max(features)) - 1).cast("int")
    return accounts.withColumn(
        "cluster_no",
        refine_clusters(accounts, DAY_PARTS, "1", initial_cluster, k=len(DAY_PARTS)),
    )


def score_unusual_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a login-hour anomaly score for each session that is not yet stored.

    The probability of an hour is the account's share of stored sessions in that hour, smoothed towards the
    global distribution. `surprise` is the negative natural logarithm of that probability.
    """
    inputs = InputTables(spark, data_dir)
    stored_sessions = _read_session_hours(inputs)
    new_sessions = materialize(
        valid_rows(inputs.log(), [LOGIN])
        .groupBy("session_id")
        .agg(
            expr(f"min(struct({', '.join(ARRIVAL_ORDER)}, email, event_time)) AS first")
        )
        .join(stored_sessions, "session_id", "left_anti")
        .select(
            "session_id",
            "first.email",
            hour_of_day("first.event_time").alias("login_hour"),
        )
    )
    hourly_counts = dict(stored_sessions.groupBy("hour").count().collect())
    prior = lit(
        [
            (hourly_counts.get(hour, 0) + 1) / (sum(hourly_counts.values()) + 24)
            for hour in range(24)
        ]
    )
    accounts = (
        stored_sessions.groupBy("email", "hour")
        .count()
        .groupBy("email")
        .agg(
            expr("sum(count) AS known_sessions"),
            expr("map_from_entries(collect_list((hour, count))) AS by_hour"),
        )
    )
    observed_count = expr("coalesce(by_hour[login_hour], 0)")
    probability = (observed_count + PRIOR_SESSIONS * prior[col("login_hour")]) / (
        col("known_sessions") + PRIOR_SESSIONS
    )
    return (
        skew_join(new_sessions, accounts, ["email"], "left")
        .fillna({"known_sessions": 0})
        .select(
            "session_id",
            "email",
            "login_hour",
            "known_sessions",
            (-ln(probability)).alias("surprise"),
        )
    )


def _read_session_hours(inputs: InputTables) -> DataFrame:
    return aggregate_login_sessions(inputs.state(LOGIN)).withColumn(
        "hour", hour_of_day("login_time")
    )
