"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from eventweir.operators import joins, offsets, ordered
from eventweir.operators.joins import lookup_join, skew_join
from eventweir.operators.offsets import resume
from eventweir.operators.ordered import before, with_running_aggregates
from eventweir.operators.records import valid_records, valid_rows
from eventweir.operators.upsert import (
    reduce_events_by_key,
    merge,
    prefilter_stored_rows,
)
from eventweir.sources.store import TableStore
from eventweir.sources.tables import (
    COMMITS_SCHEMA,
    LOG_SCHEMA,
    InputTables,
    archive_table,
    state_table,
)
from eventweir.streaming.batch import cached_batch
from eventweir.topics import LOGIN
from eventweir.workspace import materialize, get_shared_root
from tests.support import assert_same_rows, at, create_df, collect_rows


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast disabled and 16 KB partition size and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_payloads_are_parsed_once_in_the_jvm_and_never_shuffled(
    spark, sample_dir, plan_of
):
    valid_df = valid_records(
        InputTables(spark, sample_dir).log(), "email", topics=[LOGIN]
    ).where("email != ''")
    plan = plan_of(valid_df, "formatted")
    assert plan.count("from_json(ArrayType(MapType") == 1 and "Python" not in plan
    assert "EqualTo(topic,LogIn)" in plan
    (exchange_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert "payload#" not in exchange_input


@pytest.mark.parametrize(
    ("how", "count"), [("inner", 45_000), ("left", 90_000), ("left_anti", 45_000)]
)
def test_skew_join_salts_hot_key_without_aqe(cluster_like, how, count):
    cluster_like.conf.set("spark.sql.adaptive.enabled", False)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    df = cluster_like.range(90_000, numPartitions=2).selectExpr(key_expr, "id")
    joined_df = skew_join(
        df, df.where("key % 2 = 0").groupBy("key").count(), ["key"], how
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 15_000


def test_lookup_join_broadcasts_only_within_row_limit(
    cluster_like, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    df = cluster_like.range(100)
    assert "Broadcast" in plan_of(lookup_join(df, cluster_like.range(10), ["id"]))
    assert "Broadcast" not in plan_of(lookup_join(df, cluster_like.range(11), ["id"]))


def test_running_aggregates_split_hot_key_with_tied_timestamps(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 200)
    df = cluster_like.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS instant", "id"
    )
    result_df = with_running_aggregates(
        df, ["key"], ["instant", "id"], earlier=before("sum", "1L")
    )
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("earlier"))
        .collect()
    )
    assert (
        max(row[1] for row in partition_stats) < 4_000
        and max(row[2] for row in partition_stats) == 9_999
    )


def test_merge_shuffles_state_table_once(cluster_like, sample_dir, plan_of):
    inputs = InputTables(cluster_like, sample_dir)
    updates_df = reduce_events_by_key(
        valid_rows(inputs.log(), [LOGIN]), LOGIN, lit(at())
    )
    plan = plan_of(merge(inputs.state(LOGIN), updates_df, LOGIN, 0))
    assert (
        plan.count("Exchange") == plan.count("FileScan") == 2 and "partial_min" in plan
    )


@pytest.mark.parametrize("broadcast_rows", [100, 10], ids=["keys", "bloom_filter"])
def test_stored_rows_are_prefiltered_before_shuffle(
    cluster_like, tmp_path, plan_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    table = state_table(LOGIN)
    store = TableStore(cluster_like, str(tmp_path))
    for hour in (1, 2, 3):
        logins = [(n, "a", at(hour), f"s{n}", at(), None) for n in range(1_000)]
        with store.transaction() as transaction:
            transaction.write(table, create_df(cluster_like, table.schema, logins))
    events_df = create_df(cluster_like, table.schema, logins[:100])
    filtered_df = store.read(
        table, where=lambda df: prefilter_stored_rows(df, events_df, 100, LOGIN)
    )
    plan = plan_of(filtered_df)
    rows = collect_rows(filtered_df)
    for above_scan in plan.split("FileScan")[:-1]:
        assert above_scan.rfind("Exchange hashpartitioning") < above_scan.rfind(
            "BroadcastHashJoin"
        )
    assert set(logins[:100]) <= set(rows) <= set(logins) and len(rows) < 110


def test_state_read_after_small_batches_shuffles_only_deltas(
    cluster_like, sample_dir, tmp_path, plan_of
):
    table = state_table(LOGIN)
    store = TableStore(cluster_like, str(tmp_path))
    store.adopt(InputTables(cluster_like, sample_dir).stored_paths(LOGIN))
    for num_shuffles in (0, 1):
        with store.transaction() as transaction:
            transaction.write(
                table,
                create_df(
                    cluster_like,
                    table.schema,
                    [(1, "a", at(num_shuffles), "s1", at(), None)],
                ),
            )
        delta_plan, base_plan = plan_of(store.read(table)).split("BroadcastHashJoin")
        assert (
            delta_plan.count("Exchange hashpartitioning") == num_shuffles
            and "stored_logins" not in delta_plan
        )
        assert (
            "Exchange hashpartitioning" not in base_plan
            and "stored_logins" in base_plan
        )


def test_offset_filter_is_bounded_complete_and_pushed_down(
    cluster_like, sample_dir, plan_of
):
    log_df = create_df(
        cluster_like,
        LOG_SCHEMA,
        [("LogIn", n % 500, 7 * n, at(), None) for n in range(2_000)],
    )
    with cached_batch(log_df) as batch:
        condition = batch.offset_filter(archive_table(LOGIN))
    assert (
        condition.count(" OR ") < offsets.MAX_FILTER_RANGES
        and log_df.where(condition).count() == 2_000
    )
    assert "GreaterThanOrEqual(log_offset" in plan_of(
        InputTables(cluster_like, sample_dir).archive(LOGIN).where(condition)
    )


def test_resume_pushes_down_offset_filter(cluster_like, sample_dir, plan_of):
    inputs = InputTables(cluster_like, sample_dir)
    pushed_filters = re.findall(
        r"PushedFilters: .*", plan_of(resume(inputs.log(), inputs.commits(), "ingest"))
    )
    assert "log_offset" in pushed_filters[0].split("ReadSchema")[0]


def test_resume_with_many_partitions_keeps_uncommitted_partitions(spark):
    log = [
        ("Log'In", partition, offset, at(), None)
        for partition in range(200)
        for offset in range(9)
    ]
    commits = [
        ("ingest", "Log'In", partition, 2 + partition % 5, at())
        for partition in range(200)
        if partition % 17
    ]
    pending_df = resume(
        create_df(spark, LOG_SCHEMA, log),
        create_df(spark, COMMITS_SCHEMA, commits),
        "ingest",
    )
    expected = [row for row in log if row[1] % 17 == 0 or row[2] >= 2 + row[1] % 5]
    assert_same_rows(collect_rows(pending_df.drop("committed_offset")), expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_state_read_skips_broadcast_when_deltas_exceed_base(spark, store, plan_of):
    table = state_table(LOGIN)
    batches = [
        [(n, "a", at(hour), f"s{n}", at(), None) for n in range(hour, hour + 3)]
        for hour in (1, 2, 3)
    ]
    for logins in batches:
        with store.transaction() as transaction:
            transaction.write(table, create_df(spark, table.schema, logins))
    latest_rows = [batches[0][0], batches[1][0], *batches[2]]
    assert "Broadcast" not in plan_of(store.read(table))
    assert_same_rows(collect_rows(store.read(table)), latest_rows)
    store.compact(table, whole=True)
    assert_same_rows(collect_rows(store.read(table)), latest_rows)


def test_committed_offsets_are_broadcast_with_integer_join_key(spark, plan_of):
    log_df = create_df(
        spark,
        LOG_SCHEMA,
        [
            (topic, 0, n, at(), None)
            for topic in ("LogIn", "LogOut", "New")
            for n in (1, 2)
        ],
    )
    pending_df = offsets.filter_from_offsets(
        log_df, {("LogIn", 0): 2, ("LogOut", 0): 1}
    )
    assert re.search(r"BroadcastHashJoin \[partition_no#\d+L\]", plan_of(pending_df))
    expected = [
        ("LogIn", 2, 2),
        ("LogOut", 1, 1),
        ("LogOut", 2, 1),
        ("New", 1, None),
        ("New", 2, None),
    ]
    assert_same_rows(
        collect_rows(pending_df.select("topic", "log_offset", "committed_offset")),
        expected,
    )
