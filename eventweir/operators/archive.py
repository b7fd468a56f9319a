"""Insert-if-absent logic for the raw archives and the dead-letter table.

Both kinds of table are append-only, and records that already exist are skipped. This makes replaying a
batch idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from eventweir.operators.decode import rejected, valid
from eventweir.operators.ids import with_ids
from eventweir.operators.joins import anti_join
from eventweir.operators.records import RECORD_KEY

# An archive holds one topic, so the topic is not part of its key.
ARCHIVE_KEY = ("partition_no", "log_offset", "payload_sha1")


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate `df` by key and return the rows that are not in `existing_df`, whose keys must be unique.

    The other columns of `df` must be functionally dependent on the key. Duplicates are combined before
    the shuffle, and the join reuses that shuffle.
    """
    return anti_join(df.dropDuplicates(list(key_columns)), existing_df, key_columns)


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Project one topic's valid rows to the archive schema, without `insert_date`."""
    return valid(decoded).select(
        "partition_no", "log_offset", "payload", "payload_sha1"
    )


def dead_letter_rows(decoded: DataFrame) -> DataFrame:
    """Project rejected rows to the dead-letter schema, without `error_id`. All columns are non-null."""
    return rejected(decoded).selectExpr(
        *RECORD_KEY, "coalesce(payload, '') AS payload", "reason AS error_text"
    )


def new_archive_rows(
    decoded: DataFrame, archive_df: DataFrame, insert_date: Column
) -> DataFrame:
    """Return the rows to append to a topic's archive, including stale events."""
    return find_new_rows(archive_rows(decoded), archive_df, ARCHIVE_KEY).withColumn(
        "insert_date", insert_date
    )


def new_dead_letters(decoded: DataFrame, errors: DataFrame, last_id: int) -> DataFrame:
    """Return the rows to append to the dead-letter table, with IDs greater than `last_id`."""
    new_errors_df = find_new_rows(
        dead_letter_rows(decoded), errors.select(*RECORD_KEY).distinct(), RECORD_KEY
    )
    return with_ids(new_errors_df, "error_id", RECORD_KEY, last_id)
