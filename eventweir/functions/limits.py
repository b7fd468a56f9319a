"""Validate typed values against the column constraints of the state tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from eventweir.topics import Topic

# The range of a SQL DATETIME column.
EARLIEST_TIME = "1753-01-01T00:00:00Z"
LATEST_TIME = "9999-12-31T23:59:59.997Z"


def violation_reason(topic: Topic) -> Column:
    """Return the reason code for a row's first constraint violation, or null if there is none."""
    return _first({condition: reason for reason, _, condition in _limit_checks(topic)})


def violation_column(topic: Topic) -> Column:
    """Return the column name for a row's first constraint violation, or null if there is none."""
    return _first({condition: column for _, column, condition in _limit_checks(topic)})


def _limit_checks(topic: Topic) -> list[tuple[str, str, str]]:
    """Return a (reason, column, SQL violation condition) tuple for each constraint."""
    in_range = f"`{topic.time}` >= TIMESTAMP '{EARLIEST_TIME}' AND `{topic.time}` <= TIMESTAMP '{LATEST_TIME}'"
    return [
        *[("missing_field", column, f"`{column}` IS NULL") for column in topic.columns],
        *[
            ("too_long", f.column, f"length(`{f.column}`) > {f.max_length}")
            for f in topic.text_fields
        ],
        ("out_of_range", topic.time, f"NOT ({in_range})"),
    ]


def _first(labels_by_condition: dict[str, str]) -> Column:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for condition, label in labels_by_condition.items()
    )
    return expr(f"CASE {when_clauses} END")
