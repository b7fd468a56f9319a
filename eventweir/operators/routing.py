"""Assign each decoded message to exactly one route.

Each topic has the routes `<table>_events` and `<table>_rejects`; messages from other topics are `unrouted`.
Events have their topic's columns. Rejected and unrouted rows keep their position, payload and reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from eventweir.operators.records import POSITION_KEY
from eventweir.topics import Topic, fields_by_column

_DIAGNOSTIC_COLUMNS = (*POSITION_KEY, "broker_ts", "payload", "reason")


def add_route_columns(
    decoded: DataFrame, topics: Sequence[Topic], *passthrough: str
) -> DataFrame:
    """Select each row's `route`, that route's columns and the `passthrough` columns. Other routes' columns are null."""
    is_valid = col("reason").isNull()
    table_name = coalesce(
        *[when(col("topic") == topic.name, topic.table) for topic in topics]
    )
    route = coalesce(
        concat(table_name, when(is_valid, "_events").otherwise("_rejects")),
        lit("unrouted"),
    )
    diagnostics = [
        when(~is_valid, col(column)).alias(column) for column in _DIAGNOSTIC_COLUMNS
    ]
    return decoded.select(
        route.alias("route"), *fields_by_column(topics), *diagnostics, *passthrough
    )


def split_by_route(
    routed: DataFrame, topics: Sequence[Topic], *passthrough: str
) -> dict[str, DataFrame]:
    """Return each route's rows with only its own columns. Partition pruning applies if stored by `route`."""
    route_columns = {"unrouted": _DIAGNOSTIC_COLUMNS}
    for topic in topics:
        route_columns[f"{topic.table}_events"] = (
            *topic.attributes,
            topic.time,
            topic.key,
        )
        route_columns[f"{topic.table}_rejects"] = _DIAGNOSTIC_COLUMNS
    return {
        route: routed.where(col("route") == route).select(*columns, *passthrough)
        for route, columns in route_columns.items()
    }
