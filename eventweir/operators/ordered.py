"""Skew-tolerant running aggregates over ordered groups.

A window function sorts each group in a single task, which does not scale when one partition or stuck session
holds a third of the log. `with_running_aggregates` gives the same results without that bottleneck:

1. Sample the data to find large groups and the bounds that split them into ranges of similar size.
2. Apply the window function within each range.
3. Combine those results with a small table of per-range totals to aggregate across ranges.

The bounds follow the data distribution, so bursts in time cause no skew. They only affect performance.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    try_element_at,
    when,
)

from eventweir.functions.binding import let

# The target range size is a fraction of the average rows per task, with a minimum of RANGE_ROWS.
RANGE_ROWS = 25_000
MAX_RANGES = 16_384
RANGES_PER_TASK = 3
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A `sum`, `min` or `max` of the SQL expression `value` over a window frame within a row's group.

    For an empty frame, `sum` is 0, and `min` and `max` are null.
    """

    aggregate: str
    value: str
    part: str

    def over(self, value: str, keys: Sequence[str], order: Sequence[str]) -> str:
        """Build the window expression that applies the aggregate to `value`."""
        window_spec = f"PARTITION BY {', '.join(keys)}"
        if self.part != "overall":
            # Spark recomputes a frame of following rows for every row, so reverse the sort order instead.
            direction = "ASC" if self.part == "before" else "DESC"
            window_spec += (
                f" ORDER BY {', '.join(f'{column} {direction}' for column in order)}"
            )
            window_spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.aggregate}({value}) OVER ({window_spec})"

    def combine(self, within_range: str, across_ranges: str) -> str:
        """Combine the aggregate within a row's range with the aggregate of range totals. Either may be null."""
        if self.part == "overall":
            return f"coalesce({across_ranges}, {within_range})"
        if self.aggregate == "sum":
            return f"coalesce({within_range}, 0) + coalesce({across_ranges}, 0)"
        return f"{'least' if self.aggregate == 'min' else 'greatest'}({within_range}, {across_ranges})"


def before(aggregate: str, value: str) -> RunningAggregate:
    """Define an aggregate over the rows preceding the current row."""
    return RunningAggregate(aggregate, value, "before")


def after(aggregate: str, value: str) -> RunningAggregate:
    """Define an aggregate over the rows following the current row."""
    return RunningAggregate(aggregate, value, "after")


def overall(aggregate: str, value: str) -> RunningAggregate:
    """Define an aggregate over the whole group."""
    return RunningAggregate(aggregate, value, "overall")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, partitioned by `keys`, which must not be null.

    Args:
        df: The input. It is read several times, so it should be materialized.
        keys: The grouping columns. If empty, all rows form one group.
        order: Non-null integer, boolean or timestamp sort columns. Tied rows stay in the same range in
            arbitrary order, so the sort key should be close to unique.
        aggregates: The aggregates to compute, keyed by output column name.
    """
    sort_key = _sort_key(df, keys, order)
    bounds = _find_range_bounds(df, sort_key)
    is_split = col("_group").isin(sorted({bound[0] for bound in bounds}))
    range_index = (
        when(is_split, _range_index(sort_key, bounds)).otherwise(0)
        if bounds
        else lit(0)
    )
    ranged = df.withColumn("_group", sort_key[0]).withColumn("_range", range_index)
    group_keys = ["_group", *keys]
    range_keys = ["_group", *keys, "_range"]

    windowed = ranged.selectExpr(
        "*",
        *[
            f"{agg.over(agg.value, range_keys, order)} AS _own_{name}"
            for name, agg in aggregates.items()
        ],
    )
    if bounds:
        # Small enough to broadcast: one row per range of a split group, at most twice the number of bounds.
        range_totals = [
            expr(f"{agg.aggregate}({agg.value}) AS {name}")
            for name, agg in aggregates.items()
        ]
        window_exprs = [
            f"{agg.over(name, group_keys, ['_range'])} AS _others_{name}"
            for name, agg in aggregates.items()
        ]
        across_ranges = (
            ranged.where(is_split)
            .groupBy(range_keys)
            .agg(*range_totals)
            .selectExpr(*range_keys, *window_exprs)
        )
        windowed = windowed.join(broadcast(across_ranges), range_keys, "left")
    output_exprs = [
        f"{agg.combine(f'_own_{name}', f'_others_{name}' if bounds else 'NULL')} AS {name}"
        for name, agg in aggregates.items()
    ]
    return windowed.selectExpr(*df.columns, *output_exprs)


def with_ranks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add the rank and group size for `percentile`. The first `order` column is the value; the rest break ties."""
    return with_running_aggregates(
        df,
        keys,
        order,
        rows_before=before("sum", "1L"),
        group_rows=overall("sum", "1L"),
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate `with_ranks` output to the nearest-rank percentile: the value at rank ceil(percent * n / 100) of n."""
    return expr(
        f"max(if(rows_before + 1 = (group_rows * {percent} + 99) div 100, {value}, NULL))"
    )


def _sort_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build an integer array that sorts rows by group hash, then by the `order` columns."""
    dtypes = dict(df.dtypes)
    order_exprs = [
        f"unix_micros({c})" if dtypes[c] == "timestamp" else f"CAST({c} AS bigint)"
        for c in order
    ]
    return expr(f"array(xxhash64({', '.join(keys) or 0}), {', '.join(order_exprs)})")


def _find_range_bounds(df: DataFrame, sort_key: Column) -> list[list[int]]:
    """Return the ordered sort keys at which a new range starts within a group, using a sample of bounded size."""
    row_count, conf = df.count(), df.sparkSession.conf
    if row_count <= RANGE_ROWS:
        return []
    num_tasks = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_ranges = min(
        RANGES_PER_TASK * int(num_tasks or conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGES,
    )
    fraction = min(_SAMPLES_PER_RANGE / max(RANGE_ROWS, row_count / num_ranges), 1.0)
    sample = sorted(
        row[0]
        for row in df.sample(fraction=fraction, seed=0).select(sort_key).collect()
    )
    groups = (list(sort_keys) for _, sort_keys in groupby(sample, key=itemgetter(0)))
    return [
        bound
        for sort_keys in groups
        for bound in sort_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]


def _range_index(sort_key: Column, bounds: list[list[int]]) -> Column:
    """Count the bounds at or below `sort_key`. Binary search keeps the query plan small for any number of bounds."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<array<bigint>>")
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def binary_search(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                try_element_at(bounds_array, index + step) <= key, index + step
            ).otherwise(index)

        return F.aggregate(steps, lit(0), advance)

    return let(sort_key, binary_search)
