"""Validate typed events and encode them as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from eventweir.functions.iso_time import WIRE_FORMAT
from eventweir.functions.limits import violation_reason, violation_column
from eventweir.topics import Topic

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": WIRE_FORMAT,
    "timeZone": "UTC",
}


def encode(events: DataFrame, topic: Topic, *passthrough_columns: str) -> DataFrame:
    """Encode each event as a `(topic, message_key, payload)` message, followed by `passthrough_columns`.

    The payload is a compact JSON object with fields in declaration order and explicit nulls.
    The message key is null, so the broker distributes messages across partitions. Events are not validated.
    """
    fields = struct(*[col(field.column).alias(field.name) for field in topic.fields])
    return events.select(
        lit(topic.name).alias("topic"),
        lit(None).cast("string").alias("message_key"),
        to_json(fields, _JSON_OPTIONS).alias("payload"),
        *passthrough_columns,
    )


def check_limits(events: DataFrame, topic: Topic) -> DataFrame:
    """Add `reason` and `bad_column` to flag state table constraint violations. Both are null for valid events."""
    return events.withColumns(
        {"reason": violation_reason(topic), "bad_column": violation_column(topic)}
    )
