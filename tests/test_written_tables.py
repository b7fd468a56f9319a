"""Test the side outputs that jobs write in addition to their returned results."""

from __future__ import annotations

from collections import defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from eventweir.operators.records import RECORD_KEY, union_by_topic, with_fingerprint
from eventweir.operators.routing import split_by_route
from eventweir.plans.maintenance import archives, audits, erasure, repairs
from eventweir.plans.messages.decoding import route_and_split_messages
from eventweir.plans.state.history import compact_topic_log
from eventweir.sources.cold_storage import export_archives, read_export
from eventweir.sources.tables import ERRORS, InputTables, archive_table, state_table
from eventweir.topics import LOGIN, LOGOUT, SESSION_TOPICS
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    at,
    login,
    read_input,
    collect_rows,
    sha1,
    write_inputs,
)


def test_export_round_trips_after_successful_and_failed_reruns(
    spark, awkward_dir, tmp_path
):
    archive_df = InputTables(spark, awkward_dir).archives()
    export_archives(archive_df.where("topic = 'LogIn'"), str(tmp_path))
    export_archives(archive_df, str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError), match="broken off"):
        export_archives(
            archive_df.where("assert_true(topic = 'LogIn', 'broken off') IS NULL"),
            str(tmp_path),
        )
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path)).select(*archive_df.columns)),
        collect_rows(archive_df),
    )


def test_export_rerun_rewrites_only_changed_day_partitions(
    spark, awkward_dir, tmp_path
):
    archive_df = (
        InputTables(spark, awkward_dir).archives().replace("LogOut", "Log Out/%+é")
    )
    assert (
        export_archives(archive_df, str(tmp_path))
        == export_archives(archive_df, str(tmp_path))
        == []
    )
    assert (
        sum(path.read_bytes().count(b"\n") for path in tmp_path.rglob("*.json"))
        == archive_df.count()
    )

    filtered_df = archive_df.where(
        f"NOT (topic = 'LogIn' AND insert_date BETWEEN '{at(11)}' AND '{at(12)}')"
    )
    assert export_archives(filtered_df, str(tmp_path)) == [
        f"{tmp_path}/export=000001/topic=LogIn/insert_day=2024-03-14"
    ]
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path)).select(*archive_df.columns)),
        collect_rows(filtered_df),
    )


# Both lines are synthetic and intentionally corrupt.
@pytest.mark.parametrize("line", ['{"partition_no":1,"log_off', '{"partition_no":1}'])
def test_read_export_fails_on_corrupt_line(spark, awkward_dir, tmp_path, line):
    export_archives(InputTables(spark, awkward_dir).archives(), str(tmp_path))
    (
        tmp_path / "export=000001/topic=LogIn/insert_day=2024-03-14/damaged.json"
    ).write_text(line)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="FAILED_READ_FILE|lacks a column"
    ):
        read_export(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "job", [archives.archive_insert_if_absent, archives.dead_letter_append]
)
def test_append_is_idempotent(spark, awkward_dir, tmp_path, job):
    assert_same_rows(
        collect_rows(job(spark, awkward_dir, str(tmp_path))),
        collect_rows(job(spark, awkward_dir, str(tmp_path))),
    )


def test_each_route_has_its_own_schema(spark, awkward_dir, tmp_path):
    route_and_split_messages(spark, awkward_dir, str(tmp_path))
    routed_df = spark.read.parquet(str(tmp_path / "routes"))
    route_columns = {
        route: df.columns
        for route, df in split_by_route(routed_df, SESSION_TOPICS, "log_day").items()
    }
    for row in routed_df.toArrow().to_pylist():
        assert {column for column, value in row.items() if value is not None} <= {
            "route",
            *route_columns[row["route"]],
        }
    reject_columns = [
        "topic",
        "partition_no",
        "log_offset",
        "broker_ts",
        "payload",
        "reason",
        "log_day",
    ]
    assert route_columns == {
        "login_events": ["email", "event_time", "session_id", "log_day"],
        "logout_events": ["event_time", "session_id", "log_day"],
        **dict.fromkeys(
            ["login_rejects", "logout_rejects", "unrouted"], reject_columns
        ),
    }


def test_lost_records_are_written_for_replay(spark, awkward_dir, tmp_path):
    totals = (
        audits.reconcile_log_with_store(spark, awkward_dir, str(tmp_path))
        .where("status = 'lost'")
        .collect()
    )
    lost_df = spark.read.parquet(str(tmp_path / "lost_records"))
    inputs = InputTables(spark, awkward_dir)
    assert lost_df.count() == sum(row.records for row in totals) > 0
    assert set(collect_rows(lost_df)) <= set(read_input(awkward_dir, "topic_log"))
    for stored_df in (inputs.archives(), inputs.errors()):
        assert (
            with_fingerprint(lost_df)
            .join(stored_df, list(RECORD_KEY), "left_semi")
            .count()
            == 0
        )


def test_log_compaction_keeps_minimum_records_per_session(spark, awkward_dir):
    def replay_events(events: list[dict]) -> list[dict]:
        state = []
        topic = LOGIN if events[0]["topic"] == LOGIN.name else LOGOUT
        for event in events:
            one_by_one.merge(state, event, topic, at())
        return state

    def group_by_session(log: list[tuple]) -> dict[tuple, list[dict]]:
        sessions = defaultdict(list)
        for event in one_by_one.decode_valid_rows(log):
            sessions[event["topic"], event["session_id"]].append(event)
        return sessions

    compacted = group_by_session(collect_rows(compact_topic_log(spark, awkward_dir)))
    for session_key, events in group_by_session(
        read_input(awkward_dir, "topic_log")
    ).items():
        assert len(compacted[session_key]) == (
            1
            if replay_events(events) in [replay_events([event]) for event in events]
            else 2
        )


def test_erasure_deletes_exactly_the_reported_rows(spark, awkward_dir, tmp_path):
    audit_rows = erasure.erase_domain_accounts(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    table_names = {
        "login": "stored_logins",
        "logout": "stored_logouts",
        "error": "stored_errors",
    }
    for target in ("login", "logout", "login_archive", "logout_archive", "error"):
        before, after = (
            read_input(data_dir, table_names.get(target, target))
            for data_dir in (awkward_dir, str(tmp_path))
        )
        deleted_keys = {
            (row.row_id,) if target in table_names else row[3:]
            for row in audit_rows
            if row.target == target
        }
        expected = [
            row
            for row in before
            if (row[:1] if target in table_names else (*row[:2], row[3].hex()))
            not in deleted_keys
        ]
        assert len(expected) == len(before) - len(deleted_keys)
        assert_same_rows(after, expected)
    assert audit_rows and erasure.erase_domain_accounts(spark, str(tmp_path)).isEmpty()


def test_rebuild_quarantines_corrupt_and_invalid_records(spark, awkward_dir, tmp_path):
    repairs.rebuild_state_from_archive(spark, awkward_dir, str(tmp_path))
    validation_results = [
        (
            topic.name,
            payload,
            (
                "damaged"
                if sha1(payload) != digest
                else one_by_one.decode(topic.name, payload)[0]
            ),
        )
        for topic in SESSION_TOPICS
        for _, _, payload, digest, _ in read_input(
            awkward_dir, archive_table(topic).name
        )
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "topic", "payload", "reason"
    )
    assert_same_rows(
        collect_rows(quarantine_df),
        [result for result in validation_results if result[2]],
    )


def test_repair_maps_duplicate_ids_to_canonical_id(spark, awkward_dir, tmp_path):
    repairs.repair_repeated_sessions(spark, awkward_dir, str(tmp_path))
    logins = sorted(read_input(awkward_dir, "stored_logins"), reverse=True)
    canonical_ids = {row[3]: row[0] for row in logins}
    expected = [
        (row[0], canonical_ids[row[3]])
        for row in logins
        if row[0] != canonical_ids[row[3]]
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "login_id_map"))), expected
    )


def test_redrive_merges_in_error_id_order_and_retains_invalid_records(
    spark, store, tmp_path
):
    second, first = (
        login("s1", email, at(hour)).replace("Email", "email")
        for email, hour in (("b", 9), ("a", 2))
    )
    newer = login("s0", "z", at(5)).replace("T05", " 05")
    archived = login("s2", "c", at(1))
    dead_letters = {8: second, 3: first, 4: newer, 5: archived, 6: "{"}
    data_dir = write_inputs(
        tmp_path / "inputs",
        stored_errors=[
            (n, "LogIn", 0, 20 - n, payload, sha1(payload), "failed")
            for n, payload in dead_letters.items()
        ],
        stored_logins=[(70, "y", at(1), "s0", at(1), None)],
        login_archive=[(0, 15, archived, sha1(archived), at(1))],
    )
    repairs.redrive_dead_letters(spark, data_dir, store.root)
    logins_df = store.read(state_table(LOGIN)).selectExpr(
        "login_id > 70", "email", "event_time", "session_id"
    )
    assert_same_rows(
        collect_rows(logins_df), [(False, "y", at(5), "s0"), (True, "a", at(9), "s1")]
    )
    archive_df = union_by_topic(
        {topic: store.read(archive_table(topic)) for topic in SESSION_TOPICS}
    )
    assert_same_rows(
        collect_rows(archive_df.select("payload")),
        [(first,), (second,), (newer,), (archived,)],
    )
    assert collect_rows(store.read(ERRORS)) == [
        (6, "LogIn", 0, 14, "{", sha1("{"), "failed")
    ]
