"""Graph analysis of accounts linked by logins with the same session id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from eventweir.operators.graph import connected_components, hop_distances
from eventweir.operators.joins import find_hot_keys, skew_join
from eventweir.operators.records import deduplicate_records, valid_rows
from eventweir.sources.tables import InputTables
from eventweir.topics import LOGIN
from eventweir.workspace import materialize


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components, each identified by its smallest email."""
    account_sessions = materialize(
        _read_logins_with_identifiers(spark, data_dir)
        .select("email", "session_id")
        .distinct()
    )
    # Linking a session's emails to one representative gives the same components as linking every pair.
    shared_sessions = (
        account_sessions.groupBy("session_id")
        .agg(expr("min(email) AS b"), expr("count(*) AS emails"))
        .where("emails > 1")
    )
    components = connected_components(
        skew_join(account_sessions, shared_sessions, ["session_id"]).selectExpr(
            "email AS a", "b"
        )
    )
    component_sizes = components.groupBy(expr("component AS group_email")).agg(
        expr("count(*) AS others")
    )
    accounts = (
        account_sessions.select("email")
        .distinct()
        .join(components.withColumnRenamed("node", "email"), "email", "left")
        .selectExpr("email", "coalesce(component, email) AS group_email")
    )
    return skew_join(
        accounts,
        component_sizes,
        ["group_email"],
        "left",
        find_hot_keys(components, ["component"]),
    ).selectExpr("email", "group_email", "coalesce(others, 0) + 1 AS group_size")


def exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable account's hop distance, via shared sessions, from the most replayed session."""
    records = deduplicate_records(
        _read_logins_with_identifiers(spark, data_dir), "email", "session_id"
    )
    edges = materialize(
        records.groupBy(expr("email AS node"), expr("session_id AS hub")).count()
    )
    most_replayed = (
        edges.groupBy("hub")
        .agg(expr("sum(count) AS records"))
        .orderBy(desc("records"), "hub")
        .limit(1)
    )
    seed_accounts = materialize(
        edges.join(broadcast(most_replayed), "hub", "left_semi")
    )
    return hop_distances(edges, seed_accounts).toDF("email", "hops", "via_email")


def _read_logins_with_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid logins, excluding empty emails and session ids, which would link unrelated accounts."""
    return valid_rows(InputTables(spark, data_dir).log(), [LOGIN]).where(
        "email != '' AND session_id != ''"
    )
