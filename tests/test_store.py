"""Test table store transactions, versioning, ID allocation and compaction."""

from __future__ import annotations

import pytest

from eventweir.operators.ids import with_ids
from eventweir.sources import store as store_module
from eventweir.sources.store import BatchId, ConcurrentWriteError, TableStore
from eventweir.sources.tables import Table
from tests.support import create_df, collect_rows

KEYED_TABLE = Table("keyed", "name string, amount bigint", key=("name",))
UNKEYED_TABLE = Table("plain", KEYED_TABLE.schema)
AUTO_ID_TABLE = Table("numbered", "row_id bigint, name string", id_column="row_id")


def write(
    store: TableStore, table: Table, *rows: tuple, batch_id: BatchId | None = None
) -> None:
    with store.transaction(batch_id) as transaction:
        transaction.write(table, create_df(store.spark, table.schema, rows))


def content(store: TableStore, table: Table) -> list[tuple]:
    return sorted(collect_rows(store.read(table)))


def test_keyed_table_upserts_and_unkeyed_table_appends(store):
    for table in (KEYED_TABLE, UNKEYED_TABLE):
        write(store, table, ("a", 2), ("b", 1))
        write(store, table, ("a", 1))
    assert content(store, KEYED_TABLE) == [("a", 1), ("b", 1)]
    assert content(store, UNKEYED_TABLE) == [("a", 1), ("a", 2), ("b", 1)]


def test_writes_are_visible_only_after_commit(spark, store):
    reader = TableStore(spark, store.root)
    df = create_df(spark, KEYED_TABLE.schema, [("a", 1)])
    pre_commit_df = reader.read(KEYED_TABLE)
    with store.transaction() as transaction:
        transaction.write_all({KEYED_TABLE: df, UNKEYED_TABLE: df})
        assert content(reader, KEYED_TABLE) == content(reader, UNKEYED_TABLE) == []
    assert content(reader, KEYED_TABLE) == content(reader, UNKEYED_TABLE) == [("a", 1)]
    assert collect_rows(pre_commit_df) == []


def test_failed_transaction_leaves_only_an_orphaned_segment(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction(
        BatchId("job", 0)
    ) as transaction:
        transaction.write(
            UNKEYED_TABLE, create_df(spark, UNKEYED_TABLE.schema, [("a", 1)])
        )
        raise ZeroDivisionError
    assert content(store, UNKEYED_TABLE) == []
    assert not store.has_applied(BatchId("job", 0))
    assert len(store.unused_segments(UNKEYED_TABLE)) == 1


def test_applied_batches_are_persisted_per_writer(spark, store):
    for batch_number in range(6):
        with store.transaction(BatchId("job", batch_number)):
            pass
    reopened_store = TableStore(spark, store.root)
    assert reopened_store.has_applied(BatchId("job", 5))
    assert not reopened_store.has_applied(BatchId("job", 6))
    assert not reopened_store.has_applied(BatchId("other", 0))


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as transaction:
        transaction.write(
            UNKEYED_TABLE, create_df(spark, UNKEYED_TABLE.schema, [("late", 1)])
        )
        write(TableStore(spark, store.root), UNKEYED_TABLE, ("first", 1))
    assert content(store, UNKEYED_TABLE) == [("first", 1)]


def test_concurrent_transactions_allocate_unique_ids(spark, store):
    names_df = create_df(spark, "name string", [("a",), ("b",)])
    with store.transaction() as first_transaction, store.transaction() as second_transaction:
        for transaction in (first_transaction, second_transaction):
            transaction.write_numbered(
                AUTO_ID_TABLE,
                lambda last_id: with_ids(names_df, "row_id", ["name"], last_id),
            )
    ids = {row_id for row_id, _ in content(store, AUTO_ID_TABLE)}
    assert len(ids) == 4 and store.snapshot().last_ids[AUTO_ID_TABLE.name] == max(ids)


def test_compaction_merges_segments_and_preserves_data(store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 3)
    for amount in range(11):
        write(store, KEYED_TABLE, (f"k{amount % 4}", -amount))
        store.compact(KEYED_TABLE)
    latest_rows = [("k0", -8), ("k1", -9), ("k2", -10), ("k3", -7)]
    assert (
        content(store, KEYED_TABLE) == latest_rows
        and len(store.snapshot().segments[KEYED_TABLE.name]) == 2
    )
    store.compact(KEYED_TABLE, whole=True)
    assert (
        content(store, KEYED_TABLE) == latest_rows
        and len(store.snapshot().segments[KEYED_TABLE.name]) == 1
    )


def test_incremental_compaction_skips_large_segments(store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    monkeypatch.setattr(store_module, "MERGE_ROWS", 5)
    for amount, row_count in enumerate([4, 4, 1, 1, 1]):
        write(store, KEYED_TABLE, *[(f"k{n}", amount) for n in range(row_count)])
        store.compact(KEYED_TABLE)
    assert [
        segment.written
        for segment in store.snapshot().segments[KEYED_TABLE.name].values()
    ] == [4, 5, 2]
    assert content(store, KEYED_TABLE) == [("k0", 4), ("k1", 1), ("k2", 1), ("k3", 1)]


def test_segment_directory_count_is_bounded_with_many_broker_partitions(spark, store):
    table = Table(
        "positions",
        "partition_no bigint, log_offset bigint",
        offsets_within=("partition_no",),
    )
    positions = [
        (partition, offset) for partition in range(70) for offset in range(100)
    ]
    write(store, table, *positions)
    directories = {path.rpartition("/")[0] for path in store.read(table).inputFiles()}
    assert len(directories) <= int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    )
    assert content(store, table) == positions


def test_adopted_table_accepts_writes_without_modifying_source_files(
    spark, store, tmp_path
):
    source_dir = tmp_path / "source"
    create_df(spark, KEYED_TABLE.schema, [("a", 1), ("b", 1)]).write.parquet(
        str(source_dir)
    )
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    store.adopt({KEYED_TABLE: str(source_dir)})
    write(store, KEYED_TABLE, ("a", 0))
    store.adopt({KEYED_TABLE: str(source_dir)})
    store.compact(KEYED_TABLE, whole=True)
    assert content(store, KEYED_TABLE) == [("a", 0), ("b", 1)]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == original_files
