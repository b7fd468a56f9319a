"""Tests for the brokers and the CLI."""

from __future__ import annotations

from datetime import timedelta

import pytest

from eventweir import cli
from eventweir.operators.encode import encode
from eventweir.settings import FlushPolicy
from eventweir.sources.brokers import KafkaBroker, from_kafka_rows, to_kafka_rows
from eventweir.sources.tables import outbox_schema
from eventweir.streaming.consumer import consume
from eventweir.streaming.producer import publish
from eventweir.topics import LOGOUT, SESSION_TOPICS
from tests.support import assert_same_rows, at, expected_rows, create_df, collect_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_kafka_source_options_apply_batch_size_and_timeout():
    policy = FlushPolicy(100, timedelta(seconds=15))
    assert KafkaBroker("broker.example:9092").source_options(
        SESSION_TOPICS, policy
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "LogIn,LogOut",
        "startingOffsets": "earliest",
        "minOffsetsPerTrigger": "100",
        "maxOffsetsPerTrigger": "100",
        "maxTriggerDelay": "15000ms",
    }


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = encode(
        create_df(spark, outbox_schema(LOGOUT), [(1, "é", at())]), LOGOUT
    )
    kafka_df = to_kafka_rows(messages_df).selectExpr(
        "topic",
        "key",
        "binary(value) AS value",
        "3 AS partition",
        "9L AS offset",
        f"TIMESTAMP '{at()}' AS timestamp",
    )
    assert collect_rows(from_kafka_rows(kafka_df)) == [
        ("LogOut", 3, 9, at(), messages_df.first().payload)
    ]


def test_cli_runs_listed_job_and_saves_result(run, spark, sample_dir, tmp_path, capsys):
    run("list")
    assert "session_durations: Pair stored logins" in capsys.readouterr().out
    run("run", "session_durations", "--data", sample_dir, "--save", tmp_path / "result")
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(
        collect_rows(saved_df), expected_rows(sample_dir, "session_durations")
    )


def test_cli_reports_invalid_setting_before_writing(run, tmp_path, capsys):
    path_args = [
        "--topic-folder",
        tmp_path / "a",
        "--store",
        tmp_path / "b",
        "--checkpoint",
        tmp_path / "c",
    ]
    with pytest.raises(SystemExit):
        run("consume", *path_args, "--batch-size", 0)
    assert "batch_size must be at least 1" in capsys.readouterr().err and not any(
        tmp_path.iterdir()
    )
