"""Consumer offset tracking: a group's committed offsets and its pending records."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from eventweir.operators.joins import broadcast_if_small, lookup_join
from eventweir.operators.records import PARTITION

# Predicate matching the unconsumed rows in the output of `with_committed_offset`.
IS_PENDING = "committed_offset IS NULL OR log_offset >= committed_offset"

# Maximum number of ranges in a scan filter. Above this, partitions share a range and the filter is less selective.
MAX_FILTER_RANGES = 128

# The next offset to read for each topic and partition. Its size depends on the partition count, not the data volume.
Offsets = Mapping[tuple[str, int], int]

_OFFSETS_SCHEMA = pa.schema(
    {"topic": pa.string(), "partition_no": pa.int64(), "committed_offset": pa.int64()}
)

Item = TypeVar("Item")


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest `committed_offset` per consumer group and partition, taking the highest on a tie.

    An earlier commit with a higher offset is ignored, since a group may be rewound on purpose.
    """
    latest_offset = expr(
        "max(struct(commit_ts, next_offset)).next_offset AS committed_offset"
    )
    return commits.groupBy("consumer_group", *PARTITION).agg(latest_offset)


def with_committed_offset(df: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Add the group's `committed_offset` for each row's partition, or null if there is no commit."""
    return lookup_join(
        df, _committed_offsets_for_group(commits, group), PARTITION, "left"
    )


def get_group_offsets(commits: DataFrame, group: str) -> Offsets:
    """Collect a consumer group's committed offsets, keyed by topic and partition."""
    return {
        (topic, partition): offset
        for topic, partition, offset in _committed_offsets_for_group(
            commits, group
        ).collect()
    }


def _committed_offsets_for_group(commits: DataFrame, group: str) -> DataFrame:
    return committed_offsets(commits.where(col("consumer_group") == group)).drop(
        "consumer_group"
    )


def offsets_table(spark: SparkSession, offsets: Offsets) -> DataFrame:
    rows = [
        dict(zip(_OFFSETS_SCHEMA.names, (*partition, offset)))
        for partition, offset in offsets.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _OFFSETS_SCHEMA))


def resume(log: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Return the rows that the group has not consumed yet; see `filter_from_offsets`."""
    return filter_from_offsets(log, get_group_offsets(commits, group))


def filter_from_offsets(log: DataFrame, offsets: Offsets) -> DataFrame:
    """Filter a batch or stream to rows at or above their `committed_offset`, or in partitions without one.

    The exact filter needs a join and cannot be pushed down to the scan, so a coarser predicate is applied
    first to skip files and row groups that are already consumed.
    """
    sorted_offsets = sorted(
        (*partition, offset) for partition, offset in offsets.items()
    )
    for topic, partitions in groupby(sorted_offsets, key=itemgetter(0)):
        log = log.where(
            (col("topic") != topic)
            | ~expr(_consumed_predicate([row[1:] for row in partitions]))
        )
    offset_lookup = broadcast_if_small(
        _key_by_partition_number(log.sparkSession, offsets), len(offsets)
    )
    other_columns = [log[column] for column in log.columns if column not in PARTITION]
    offset = expr("try_element_at(_by_topic, topic) AS committed_offset")
    return (
        log.join(offset_lookup, "partition_no", "left")
        .select(*PARTITION, *other_columns, offset)
        .where(IS_PENDING)
    )


def _key_by_partition_number(spark: SparkSession, offsets: Offsets) -> DataFrame:
    """Key the offsets by partition number. A string join key would cost tens of MB of driver memory per broadcast."""
    by_partition = defaultdict(list)
    for (topic, partition_no), offset in offsets.items():
        if topic is not None:
            by_partition[partition_no].append((topic, offset))
    schema = pa.schema(
        {"partition_no": pa.int64(), "_by_topic": pa.map_(pa.string(), pa.int64())}
    )
    return spark.createDataFrame(
        pa.table([list(by_partition), list(by_partition.values())], schema=schema)
    )


def _consumed_predicate(partition_offsets: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that matches only consumed rows, from one topic's sorted (partition, offset) pairs."""
    range_predicates = [
        f"partition_no BETWEEN {partitions[0]} AND {partitions[-1]} AND log_offset < {min(offsets)}"
        for partitions, offsets in (
            zip(*chunk) for chunk in _group_into_filter_ranges(partition_offsets)
        )
        if partitions[-1] - partitions[0] == len(partitions) - 1
    ]
    return " OR ".join(range_predicates) or "false"


def offset_spans(log: DataFrame) -> pa.Table:
    """Return the `first_offset` and `last_offset` of each topic and partition."""
    bounds = expr("min(log_offset) AS first_offset"), expr(
        "max(log_offset) AS last_offset"
    )
    return log.groupBy(*PARTITION).agg(*bounds).toArrow()


def offset_spans_predicate(spans: pa.Table, columns: Sequence[str]) -> str:
    """Build a SQL predicate covering all `offset_spans`, for a table in which `columns` identify the partition.

    New records are at the end of their partitions. When each file holds one partition, this lets the lookup
    of already stored records skip the row groups of all earlier offsets.
    """
    sorted_spans = (
        spans.select([*columns, "first_offset", "last_offset"])
        .sort_by("first_offset")
        .to_pylist()
    )
    range_predicates = []
    for chunk in _group_into_filter_ranges(sorted_spans):
        literals = {
            column: sorted({_sql_literal(span[column]) for span in chunk})
            for column in columns
        }
        partition_predicates = [
            f"{column} IN ({', '.join(literals[column])})" for column in columns
        ]
        first = chunk[0]["first_offset"]
        last = max(span["last_offset"] for span in chunk)
        range_predicates.append(
            " AND ".join(
                [
                    *partition_predicates,
                    f"log_offset >= {first}",
                    f"log_offset <= {last}",
                ]
            )
        )
    return " OR ".join(range_predicates) or "false"


def _sql_literal(value: str | int) -> str:
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )


def _group_into_filter_ranges(partitions: Sequence[Item]) -> list[Sequence[Item]]:
    """Split sorted partitions into at most `MAX_FILTER_RANGES` chunks to bound the size of a scan filter."""
    chunk_size = math.ceil(len(partitions) / MAX_FILTER_RANGES) or 1
    return [
        partitions[start : start + chunk_size]
        for start in range(0, len(partitions), chunk_size)
    ]


def high_watermarks(log: DataFrame) -> DataFrame:
    """Return the highest offset, its latest timestamp and the next offset per partition of a batch or stream."""
    return (
        log.groupBy(*PARTITION)
        .agg(expr("max(struct(log_offset, broker_ts)) AS top"))
        .selectExpr(
            *PARTITION,
            "top.log_offset AS last_offset",
            "top.log_offset + 1 AS next_offset",
            "top.broker_ts AS last_ts",
        )
    )
