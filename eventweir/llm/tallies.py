"""Join corpus-wide aggregates to each document's hashes without exploding to one row per hash.

Documents are partitioned into blocks and hashes into buckets, both of bounded size. Each block sends each bucket
one row of arrays with its partial aggregates, and the bucket returns the global aggregates. A hash is therefore sent
once per block that contains it, regardless of its frequency, and there are never more rows than hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate maximum number of hashes per block or bucket. A task holds one group in memory at a time.
_HASHES_PER_GROUP = 2**18


@dataclass(frozen=True)
class HashAggregation:
    """The aggregates to compute per hash: its entry count (`holders`), minimum key (`first`) and `extremes`.

    Attributes:
        entries: Maps a batch of rows to the arrays `hash`, `first` (the key of each hash's row) and the `extremes`.
        extremes: Maps each additional array to its aggregate function, "min" or "max". Nulls are skipped.
        wanted: A predicate on the aggregates of repeated hashes. Only matching hashes are returned.
    """

    entries: Callable[[pa.RecordBatch], Mapping[str, pa.Array | np.ndarray]]
    extremes: Mapping[str, str] = field(default_factory=dict)
    wanted: pc.Expression = field(default_factory=lambda: pc.scalar(True))


def map_with_hash_aggregates(
    df: DataFrame,
    n_hashes: int,
    spec: HashAggregation,
    compute: Callable[
        [pa.RecordBatch, np.ndarray, pa.Table], Sequence[pa.Array | np.ndarray]
    ],
    schema: str,
) -> DataFrame:
    """Map each block of `df` to the columns returned by `compute`, which must be in `schema` order.

    Args:
        df: A materialized DataFrame. Rows with the same `key` are assigned to the same block.
        n_hashes: The total number of hash entries. Overestimating by a small factor is fine.
        compute: Takes a block, the ascending indices of its entries whose hash is repeated and satisfies
            `spec.wanted`, and the aggregates for those entries. Blocks with no such entries are skipped.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(n_partitions, -(-n_hashes // _HASHES_PER_GROUP))
    aggregates = {"holders": "sum", "first": "min", **spec.extremes}
    columns = ["hash", *aggregates]
    shuffle_ddl = ", ".join(
        ["block int", "bucket int", *(f"{name} array<bigint>" for name in columns)]
    )
    shuffle_schema, output_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (shuffle_ddl, schema)
    )

    def aggregate(entries: pa.Table) -> pa.Table:
        totals = entries.group_by("hash", use_threads=False).aggregate(
            list(aggregates.items())
        )
        return totals.select(
            ["hash", *map("_".join, aggregates.items())]
        ).rename_columns(columns)

    def unpack(packed: pa.Table) -> pa.Table:
        return pa.table({name: pc.list_flatten(packed[name]) for name in columns})

    def combine(block: pa.Table) -> pa.Table:
        entries = spec.entries(_to_record_batch(block))
        partials = aggregate(
            pa.table({**entries, "holders": np.ones(len(entries["hash"]), np.int64)})
        )
        buckets, lists = _pack_by_group(
            partials, partials["hash"].to_numpy() % n_groups
        )
        return pa.table(
            [pa.repeat(block["block"][0], len(buckets)), buckets, *lists],
            schema=shuffle_schema,
        )

    def merge(bucket: pa.Table) -> pa.Table:
        partials = unpack(bucket)
        idx, totals = _lookup_totals(
            partials["hash"],
            aggregate(partials).filter((pc.field("holders") > 1) & spec.wanted),
        )
        source_blocks = np.repeat(
            bucket["block"].to_numpy(), pc.list_value_length(bucket["hash"]).to_numpy()
        )
        blocks, lists = _pack_by_group(totals, source_blocks[idx])
        return pa.table(
            [blocks, pa.repeat(bucket["bucket"][0], len(blocks)), *lists],
            schema=shuffle_schema,
        )

    def map_block(block: pa.Table, packed_totals: pa.Table) -> pa.Table:
        if not len(packed_totals):
            return output_schema.empty_table()
        batch = _to_record_batch(block)
        matches = _lookup_totals(
            pa.array(spec.entries(batch)["hash"]), unpack(packed_totals)
        )
        return pa.table(list(compute(batch, *matches)), schema=output_schema)

    agg_input, map_input = (
        df.selectExpr("*", f"int(pmod(xxhash64(key), {n_groups})) AS block")
        for _ in range(2)
    )
    merged = (
        agg_input.groupBy("block")
        .applyInArrow(combine, shuffle_ddl)
        .groupBy("bucket")
        .applyInArrow(merge, shuffle_ddl)
    )
    return (
        map_input.groupBy("block")
        .cogroup(merged.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def _pack_by_group(
    table: pa.Table, group_ids: np.ndarray
) -> tuple[np.ndarray, list[pa.ListArray]]:
    """Return the distinct `group_ids`, and each column of `table` packed into one list per group."""
    sizes = np.bincount(group_ids)
    distinct = np.flatnonzero(sizes)
    ordered = table.take(np.argsort(group_ids, kind="stable"))
    offsets = np.append(0, sizes[distinct].cumsum()).astype(np.int32)
    return distinct, [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in ordered.columns
    ]


def _lookup_totals(
    hashes: pa.Array | pa.ChunkedArray, totals: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    """Return the indices of the `hashes` found in `totals`, and the matching row for each."""
    idx = pc.index_in(hashes, totals["hash"])
    return np.flatnonzero(np.asarray(idx.is_valid())), totals.take(idx.drop_null())
