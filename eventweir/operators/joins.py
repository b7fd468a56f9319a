"""Join helpers that broadcast based on actual row counts and handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit

from eventweir.operators.bloom import required_blocks, build_filter, probe_filter

# The maximum number of rows to broadcast. Broadcast rows are narrow: bounded-length keys and a few numeric columns.
BROADCAST_ROWS = 500_000

# Each key gets one salt value per _ROWS_PER_SALT rows, as estimated from a sample.
_ROWS_PER_SALT = 1_000
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1_024


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` is within the row limit. Counts the rows unless the bound `at_most` is given."""
    return (
        broadcast(df)
        if (df.count() if at_most is None else at_most) <= BROADCAST_ROWS
        else df
    )


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, broadcasting it if its row count allows and falling back to `skew_join` otherwise."""
    if table.count() <= BROADCAST_ROWS:
        return df.join(broadcast(table), list(join_keys), how)
    return skew_join(df, table, join_keys, how)


def anti_join(df: DataFrame, table: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with no match in `table`, whose keys must be unique.

    Uses a sort-merge left join, so no data passes through the driver. By default, Spark would broadcast a small
    `table`, once per micro-batch when streaming. It would also push an anti join below an aggregation of `df`,
    so duplicates would be shuffled without being combined first.
    """
    existing_keys_df = table.select(*join_keys, lit(True).alias("_held")).hint("merge")
    return (
        df.join(existing_keys_df, list(join_keys), "left")
        .where("_held IS NULL")
        .select(*df.columns)
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Prefilter a large table at scan time, ahead of a shuffle that only needs the rows with the given keys.

    Matching rows are always kept, and non-matching rows may be. The strategy depends on `key_count`, the row
    count of `keys_df`: broadcast the keys up to the broadcast limit, broadcast a Bloom filter up to 16 times
    that limit, and skip filtering beyond that.
    """
    if key_count <= BROADCAST_ROWS:
        return table.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return bloom_prefilter_by_keys(table, keys_df, key_count)


def bloom_prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Prefilter like `prefilter_by_keys`, but keep the keys on the executors even when there are few of them.

    Use this for steps that run on every batch: the Bloom filter takes a few bytes per key, whereas the
    driver allocates tens of megabytes for any broadcast of string keys.
    """
    if (num_blocks := required_blocks(key_count)) <= BROADCAST_ROWS:
        bloom_filter = broadcast(build_filter(keys_df, keys_df.columns, num_blocks))
        return (
            probe_filter(table, keys_df.columns, bloom_filter, "_maybe", num_blocks)
            .where("_maybe")
            .drop("_maybe")
        )
    return table


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt values to distribute its rows across.

    A sample is aggregated on the executors, and at most `_MAX_HOT_KEYS` counts are collected. The counts only
    affect partitioning, never query results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.selectExpr(f"{_key_hash(join_keys)} AS key_hash").sample(
        fraction=_SAMPLE_FRACTION, seed=0
    )
    counts_df = sample_df.groupBy("key_hash").count()
    hot_keys_df = counts_df.selectExpr(
        "key_hash", f"ceil(count / {_SAMPLE_FRACTION * _ROWS_PER_SALT}) AS lanes"
    ).where("lanes > 1")
    return {
        key: min(num_salts, 4 * num_partitions)
        for key, num_salts in hot_keys_df.orderBy(desc("lanes")).take(_MAX_HOT_KEYS)
    }


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of `left_df` to distribute their rows across tasks.

    Left rows with a hot key are salted by a hash of all their columns, which is deterministic across task
    retries. Matching right rows are replicated for every salt value. Both sides come directly from a shuffle, so
    adaptive query execution can still split skew that salting cannot, such as identical rows, or broadcast a
    small side.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        hot: The result of `find_hot_keys` for `left_df`, or for a cheaper DataFrame with the same keys. If
            omitted, `left_df` is read an extra time to compute it.
    """
    hot = find_hot_keys(left_df, join_keys) if hot is None else hot
    if not hot:
        return left_df.join(right_df, list(join_keys), how)
    hashes = ", ".join(f"{key}L" for key in hot)
    salt_counts = ", ".join(map(str, hot.values()))
    key_hash = _key_hash(join_keys)
    num_salts_sql = f"if({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({salt_counts}))[{key_hash}], 1)"
    salted_df = left_df.selectExpr(
        "*", f"int(pmod(xxhash64(*), {num_salts_sql})) AS _lane"
    )
    replicated_df = right_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _lane"
    )
    return salted_df.join(replicated_df, [*join_keys, "_lane"], how).drop("_lane")


def _key_hash(join_keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in join_keys)})"
