"""Generate surrogate IDs without a global sort or a shared counter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from eventweir.operators.joins import find_hot_keys, skew_join

# The maximum number of tasks that can assign IDs to a batch in parallel.
ID_BUCKETS = 16_384


def with_ids(
    df: DataFrame, id_column: str, key_columns: Sequence[str], last_id: int
) -> DataFrame:
    """Assign each row an ID greater than `last_id`.

    Rows must be unique on `key_columns` and are hashed into buckets. Bucket `n` assigns offsets `n`,
    `n + ID_BUCKETS`, and so on in key order. IDs have gaps, but depend only on the set of keys, so they are
    deterministic across task retries and reruns.
    """
    return df.withColumn(id_column, _id_offset(key_columns) + last_id)


def with_ids_by_batch(
    df: DataFrame, id_column: str, key_columns: Sequence[str], last_id: int, batch: str
) -> DataFrame:
    """Assign the same IDs as calling `with_ids` for each `batch` value in order.

    `df` is read several times. The only serial step is a running sum over one value per batch.
    """
    bucketed_df = df.withColumn(id_column, _id_offset(key_columns, batch))
    preceding_batches = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    batch_offsets_df = (
        bucketed_df.groupBy(batch)
        .agg(F.max(id_column).alias("_used"))
        .select(
            batch,
            coalesce(F.sum("_used").over(preceding_batches), lit(0)).alias("_used"),
        )
    )
    joined_df = skew_join(
        bucketed_df, batch_offsets_df, [batch], hot=find_hot_keys(df, [batch])
    )
    return joined_df.withColumn(
        id_column, col(id_column) + col("_used") + last_id
    ).drop("_used")


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the highest existing ID, or 0 if there is none. Never negative, so that new IDs are positive."""
    return max(df.agg(F.max(id_column)).first()[0] or 0, 0)


def bucket_sql(key_columns: Sequence[str], shift: str = "0") -> str:
    """Return SQL for a key's 1-based bucket number, shifted by `shift` buckets with wraparound."""
    return f"pmod(pmod(xxhash64({', '.join(key_columns)}), {ID_BUCKETS}) + {shift}, {ID_BUCKETS}) + 1"


def id_offset_sql(bucket: str, row_number: str) -> str:
    """Return SQL for a row's offset from the last ID, given its `bucket` and 1-based `row_number` within it."""
    return f"({row_number} - 1L) * {ID_BUCKETS} + {bucket}"


def _id_offset(key_columns: Sequence[str], *partition_columns: str) -> Column:
    bucket = bucket_sql(key_columns)
    row_number = f"row_number() OVER (PARTITION BY {', '.join([*partition_columns, bucket])} ORDER BY {', '.join(key_columns)})"
    return expr(id_offset_sql(bucket, row_number))
