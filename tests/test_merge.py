"""Tests for upserts by latest event time, surrogate ids and insert-if-absent."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from eventweir.operators import upsert
from eventweir.operators.archive import new_archive_rows
from eventweir.operators.decode import decode
from eventweir.operators.ids import get_max_id, with_ids
from eventweir.operators.records import valid_rows
from eventweir.operators.upsert import reduce_events_by_key, find_hot_keys, merge
from eventweir.plans.state.merges import ids_and_audit_stamps
from eventweir.sources.tables import LOG_SCHEMA, InputTables, archive_table, state_table
from eventweir.topics import LOGIN, LOGOUT
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    login,
    logout,
    read_input,
    collect_rows,
    sha1,
)

MERGE_TIMESTAMP = at(days=30)
STORED_LOGIN = (5, "a", at(10), "s1", at(), None)


def run_merge(
    spark, topic, stored_rows: list[tuple], payloads: list[str]
) -> list[tuple]:
    """Merge payloads into the stored rows and return the rows with their outcomes, without ids or insert dates."""
    log_df = create_df(
        spark,
        LOG_SCHEMA,
        [(topic.name, 0, n, at(n), payload) for n, payload in enumerate(payloads)],
    )
    incoming_df = reduce_events_by_key(
        valid_rows(log_df, [topic]), topic, lit(MERGE_TIMESTAMP)
    )
    merged_df = merge(
        create_df(spark, state_table(topic).schema, stored_rows),
        incoming_df,
        topic,
        last_id=5,
    )
    return collect_rows(
        merged_df.orderBy(topic.id_column).drop(topic.id_column, "insert_date")
    )


def test_newer_login_updates_only_event_time(spark):
    assert run_merge(spark, LOGIN, [STORED_LOGIN], [login("s1", "b", at(11))]) == [
        ("a", at(11), "s1", None, "advanced")
    ]


def test_merge_ignores_events_with_equal_or_older_event_time(spark):
    payloads = [login("s1", "b", at(10)), login("s1", "c", at(9))]
    assert run_merge(spark, LOGIN, [STORED_LOGIN], payloads) == [
        ("a", at(10), "s1", None, "unchanged")
    ]


def test_new_session_uses_first_email_and_max_event_time(spark):
    payloads = [
        login("s1", "z", at(10)),
        login("s1", "b", at(12)),
        login("s1", "c", at(11)),
    ]
    assert run_merge(spark, LOGIN, [], payloads) == [
        ("z", at(12), "s1", None, "inserted")
    ]


def test_newer_logout_sets_update_date(spark):
    payloads = [logout("s1", at(11)), logout("s2", at(10)), logout("s2", at(11))]
    assert run_merge(spark, LOGOUT, [(5, at(10), "s1", at(), None)], payloads) == [
        (at(11), "s1", MERGE_TIMESTAMP, "advanced"),
        (at(11), "s2", MERGE_TIMESTAMP, "inserted"),
    ]


def test_keys_match_exactly_unless_loose_keys_is_enabled(spark):
    payloads = [login("S1  ", "b", at(11))]
    assert [row[-1] for row in run_merge(spark, LOGIN, [STORED_LOGIN], payloads)] == [
        "unchanged",
        "inserted",
    ]
    loose_key_topic = replace(LOGIN, loose_keys=True)
    assert run_merge(spark, loose_key_topic, [STORED_LOGIN], payloads) == [
        ("a", at(11), "s1", None, "advanced")
    ]


@pytest.mark.parametrize("topic", [LOGIN, LOGOUT], ids=lambda topic: topic.table)
@pytest.mark.parametrize("crowded", [[], ["s0"]], ids=["together", "spread"])
def test_merge_matches_row_by_row_reference(spark, awkward_dir, topic, crowded):
    inputs = InputTables(spark, awkward_dir)
    columns = state_table(topic).columns
    expected_state = [
        dict(zip(columns, row))
        for row in read_input(awkward_dir, f"stored_{topic.table}s")
    ]
    for event in one_by_one.decode_valid_rows(
        read_input(awkward_dir, "topic_log"), [topic]
    ):
        one_by_one.merge(expected_state, event, topic, MERGE_TIMESTAMP)

    last_id = get_max_id(inputs.state(topic), topic.id_column)
    incoming_df = reduce_events_by_key(
        valid_rows(inputs.log(), [topic]), topic, lit(MERGE_TIMESTAMP)
    )
    rows = collect_rows(
        merge(inputs.state(topic), incoming_df, topic, last_id, crowded).select(
            *columns
        )
    )
    assert len({row[0] for row in rows}) == len(rows)
    assert_same_rows(
        [row if row[0] <= last_id else (None, *row[1:]) for row in rows],
        [map(row.get, columns) for row in expected_state],
    )


def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    stored_df = spark.range(6 * upsert.HOT_KEY_ROW_THRESHOLD).selectExpr(
        "id AS login_id", "if(id % 3 = 0, 'stuck', string(id div 4)) AS session_id"
    )
    assert find_hot_keys(stored_df, LOGIN) == ["stuck"]


def test_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(50_000).selectExpr("string(id) AS key")
    rows, repartitioned_rows = (
        collect_rows(with_ids(df, "n", ["key"], 100))
        for df in (keys_df, keys_df.repartition(5))
    )
    assert sorted(rows) == sorted(repartitioned_rows)
    assert len({n for _, n in rows}) == 50_000 and min(n for _, n in rows) > 100


def test_archive_deduplicates_by_offset_and_payload(spark):
    archived_payload = logout("s1", at(1))
    new_payload = logout("s1", at(2))
    archive_df = create_df(
        spark,
        archive_table(LOGOUT).schema,
        [(0, 7, archived_payload, sha1(archived_payload), at())],
    )
    log = [
        ("LogOut", 0, offset, at(n), p)
        for n, (offset, p) in enumerate(
            [
                (7, archived_payload),
                (7, new_payload),
                (8, archived_payload),
                (8, archived_payload),
            ]
        )
    ]
    new_rows_df = new_archive_rows(
        decode(create_df(spark, LOG_SCHEMA, log)), archive_df, lit(MERGE_TIMESTAMP)
    )
    assert_same_rows(
        collect_rows(new_rows_df),
        [
            (0, 7, new_payload, sha1(new_payload), MERGE_TIMESTAMP),
            (0, 8, archived_payload, sha1(archived_payload), MERGE_TIMESTAMP),
        ],
    )
