"""A blocked Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key sets eight bits in one block of four 64-bit words. The filter is built with an aggregation and probed
with an equi-join on the block number. It uses 2.5 bytes per key, with a false positive rate of about 1 in 700.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

KEYS_PER_BLOCK = 16
_WORDS = range(4)


def required_blocks(key_count: int) -> int:
    return key_count // KEYS_PER_BLOCK + 1


def build_filter(
    df: DataFrame, key_columns: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """Build a filter, sized for `df` by default. Each row is a non-empty block, with the block count in `blocks`."""
    num_blocks = num_blocks or required_blocks(df.count())
    words = [expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}") for word in _WORDS]
    return (
        _with_hash_columns(df, key_columns, num_blocks)
        .groupBy("block")
        .agg(*words)
        .selectExpr("*", f"{num_blocks}L AS blocks")
    )


def probe_filter(
    df: DataFrame,
    key_columns: Sequence[str],
    bloom_filter: DataFrame,
    output_column: str,
    num_blocks: int | None = None,
) -> DataFrame:
    """Add a boolean `output_column`: true if the row's key may be in the filter, false if it is definitely not.

    The key columns must have the same types as when the filter was built. If `num_blocks` is omitted, it is
    read from the filter.
    """
    if num_blocks is None:
        (num_blocks,) = bloom_filter.select("blocks").first() or (1,)
    all_bits_set = " AND ".join(
        f"(word_{word} & {_bit_mask_sql(word)}) <=> {_bit_mask_sql(word)}"
        for word in _WORDS
    )
    joined_df = _with_hash_columns(df, key_columns, num_blocks).join(
        bloom_filter, "block", "left"
    )
    return joined_df.selectExpr(*df.columns, f"{all_bits_set} AS {output_column}")


def _with_hash_columns(
    df: DataFrame, key_columns: Sequence[str], num_blocks: int
) -> DataFrame:
    key_sql = ", ".join(key_columns)
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key_sql}), {num_blocks}) AS block",
        f"xxhash64(1, {key_sql}) AS bits",
    )


def _bit_mask_sql(word: int) -> str:
    """Return SQL for the key's two-bit mask in a word. Each bit position comes from six bits of the key's hash."""
    return "({} | {})".format(
        *[
            f"shiftleft(1L, int(shiftright(bits, {12 * word + offset}) & 63))"
            for offset in (0, 6)
        ]
    )
