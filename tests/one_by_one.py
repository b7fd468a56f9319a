"""Naive row-by-row reference implementation used to verify the Spark plans."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

from eventweir.topics import SESSION_TOPICS

_TIME_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,16}))?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?",
    re.ASCII,
)
_MIN_TIMESTAMP = datetime(1753, 1, 1, tzinfo=timezone.utc)
_MAX_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59, 997000, tzinfo=timezone.utc)


def decode(
    topic_name: str, payload: str | None, topics=SESSION_TOPICS
) -> tuple[str | None, dict]:
    """Return the rejection reason (None if valid) and the decoded values keyed by column."""
    topic = next((topic for topic in topics if topic.name == topic_name), None)
    if topic is None:
        return "unknown_topic", {}
    if not payload:
        return "empty_payload", {}
    try:
        parsed = json.loads(payload, parse_constant=int)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "malformed_json", {}

    text_values = {field: parsed.get(field.name) for field in topic.text_fields}
    time_key = topic.time_field.name
    if not isinstance(parsed.get(time_key, ""), str) or not all(
        isinstance(text, str | None) for text in text_values.values()
    ):
        return "wrong_type", {}
    if time_key in parsed and _parse_time_since_min(parsed[time_key]) is None:
        return "bad_timestamp", {}
    if time_key not in parsed or None in text_values.values():
        return "missing_field", {}
    if any(len(text) > field.max_length for field, text in text_values.items()):
        return "too_long", {}
    if (
        not timedelta(0)
        <= _parse_time_since_min(parsed[time_key])
        <= _MAX_TIMESTAMP - _MIN_TIMESTAMP
    ):
        return "out_of_range", {}
    return None, {
        topic.time: _MIN_TIMESTAMP + _parse_time_since_min(parsed[time_key])
    } | {f.column: text for f, text in text_values.items()}


def _parse_time_since_min(text: str) -> timedelta | None:
    if not (match := _TIME_PATTERN.fullmatch(text)):
        return None
    *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
    utc_offset = timedelta(hours=int(hours), minutes=int(minutes))
    try:
        local_time = datetime(
            *map(int, datetime_parts),
            int(fraction[:6].ljust(6, "0")),
            tzinfo=timezone.utc,
        )
    except ValueError:
        return None
    return (
        local_time - _MIN_TIMESTAMP + (utc_offset if sign == "-" else -utc_offset)
        if utc_offset <= timedelta(hours=14)
        else None
    )


def decode_valid_rows(log, topics=SESSION_TOPICS) -> list[dict]:
    """Return the valid log rows in arrival order, with their decoded values."""
    rows = []
    for topic, partition, offset, broker_ts, payload in sorted(
        log, key=lambda row: (row[3], row[1], row[2], row[0])
    ):
        reason, values = decode(topic, payload, topics)
        if reason is None:
            rows.append(
                {
                    "topic": topic,
                    "record": (partition, offset, payload),
                    "broker_ts": broker_ts,
                    **values,
                }
            )
    return rows


def merge(state: list[dict], event: dict, topic, merge_ts: datetime) -> None:
    """Upsert one event into a state table in place. Inserted rows are not assigned an id."""
    matches = [row for row in state if row[topic.key] == event[topic.key]]
    if not matches:
        values = {column: event[column] for column in topic.columns}
        state.append(
            {
                topic.id_column: None,
                **values,
                "insert_date": merge_ts,
                "update_date": None,
            }
        )
    for row in matches:
        if event[topic.time] > row[topic.time]:
            row[topic.time] = event[topic.time]
            if topic.stamp_updates:
                row["update_date"] = merge_ts


def simulate_flushes(arrival_times: list, batch_size: int, timeout) -> list[tuple]:
    """Return the batches flushed for one partition as `(batch_no, row_count, first_ts, flush_ts, cause)`."""
    batches = []
    buffer = []
    deadline = min(arrival_times) + timeout

    def flush(flush_ts, cause: str) -> None:
        if buffer:
            batches.append((len(batches) + 1, len(buffer), buffer[0], flush_ts, cause))
            buffer.clear()

    for arrival_ts in sorted(arrival_times):
        if arrival_ts >= deadline:
            flush(deadline, "timeout")
            deadline += ((arrival_ts - deadline) // timeout + 1) * timeout
        buffer.append(arrival_ts)
        if len(buffer) == batch_size:
            flush(arrival_ts, "size")
            deadline = arrival_ts + timeout
    flush(deadline, "timeout")
    return batches
