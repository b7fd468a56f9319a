"""Shared test data builders and assertions. All emails, ids and payloads in the tests are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from eventweir.plans import cross_check
from eventweir.sources.tables import (
    COMMITS_SCHEMA,
    ERRORS,
    LOG_SCHEMA,
    archive_table,
    outbox_schema,
    state_table,
)
from eventweir.topics import LOGIN, LOGOUT

START = datetime(2024, 3, 14, tzinfo=timezone.utc)

INPUT_SCHEMAS = {
    "topic_log": LOG_SCHEMA,
    "offset_commits": COMMITS_SCHEMA,
    "stored_logins": state_table(LOGIN).schema,
    "stored_logouts": state_table(LOGOUT).schema,
    "login_archive": archive_table(LOGIN).schema,
    "logout_archive": archive_table(LOGOUT).schema,
    "stored_errors": ERRORS.schema,
    "login_outbox": outbox_schema(LOGIN),
    "logout_outbox": outbox_schema(LOGOUT),
}
_UTC = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": _UTC,
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(hours=hours, **timedelta_kwargs)


def login(session_id: str, email: str, event_time: datetime, **extra_fields) -> str:
    return json.dumps(
        {
            "Email": email,
            "Time": event_time.isoformat(),
            "SessionId": session_id,
            **extra_fields,
        },
        separators=(",", ":"),
    )


def logout(session_id: str, event_time: datetime, **extra_fields) -> str:
    return json.dumps(
        {"SessionId": session_id, "Time": event_time.isoformat(), **extra_fields},
        separators=(",", ":"),
    )


def sha1(payload: str | None) -> bytes:
    return hashlib.sha1((payload or "").encode()).digest()


def create_arrow_table(schema: str, rows) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], arrow_type)
            for i, (name, arrow_type) in enumerate(fields)
        }
    )


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(schema, list(rows)))


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_input(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or an Arrow table as tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        column.cast(_UTC) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def expected_rows(data_dir: str, statement_name: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, cross_check.load_statement(statement_name)))


def assert_same_rows(actual, expected) -> None:
    """Assert that two lists of rows are equal, ignoring order and rounding floats to nine decimal places."""

    def to_multiset(rows) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
