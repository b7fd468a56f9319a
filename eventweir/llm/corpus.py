"""Assign each document a unique integer key, for operators that split documents and regroup the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, to_json, xxhash64

from eventweir.llm.batches import whole_text
from eventweir.operators.joins import broadcast_if_small
from eventweir.workspace import materialize

# A hash between 2^62 and 2^63, so that surrogate keys sort after typical ids.
_SURROGATE_KEY_SQL = (
    "shiftrightunsigned(xxhash64(doc_id, doc_id IS NULL, text), 2) + shiftleft(1L, 62)"
)


class Corpus:
    """A document table with a `key` that identifies each distinct (id, text) pair.

    The key is the `doc_id` where possible, so a table with unique, non-null ids is read as is. A row gets a
    surrogate key only if its id is null or its text differs from the first text (by hash) with that id.

    Attributes:
        rows: `key`, `doc_id`, `text` and the original columns as the struct `row`, for every input row.
        texts: `key` and `text`, one row per document.
    """

    def __init__(self, docs: DataFrame) -> None:
        rows = docs.select(
            col("doc_id").cast("bigint"), whole_text(), struct("*").alias("row")
        )
        invalid_ids = (
            rows.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
        )
        self._has_sound_ids = invalid_ids.isEmpty()
        if self._has_sound_ids:
            self.rows = rows.selectExpr("doc_id AS key", "*")
            self.texts = self.rows.select("key", "text")
            return

        id_stats = rows.groupBy("doc_id").agg(
            count("*").alias("n"), F.min(xxhash64("text")).alias("first_text")
        )
        duplicate_ids = materialize(
            id_stats.where("n > 1 AND doc_id IS NOT NULL").drop("n")
        )
        rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left")
        has_valid_id = "doc_id IS NOT NULL AND first_text IS NULL"
        rows = rows.selectExpr(
            f"if({has_valid_id} OR first_text = xxhash64(text), doc_id, {_SURROGATE_KEY_SQL}) AS key",
            "*",
        )
        self.rows = rows.drop("first_text")
        deduplicated_texts = materialize(
            rows.where(f"NOT ({has_valid_id})").select("key", "text").distinct()
        )
        self.texts = (
            rows.where(has_valid_id)
            .select("key", "text")
            .unionByName(deduplicated_texts)
        )

    def texts_of(self, keys: DataFrame) -> DataFrame:
        """Filter `texts` to `keys`, which must be a materialized table of distinct `key` values."""
        return self.texts.join(broadcast_if_small(keys), "key", "left_semi")

    def report(self, results: DataFrame) -> DataFrame:
        """Left join each input row's `doc_id` to `results`, which must have at most one row per `key`."""
        return (
            self.rows.select("key", "doc_id").join(results, "key", "left").drop("key")
        )

    def as_ids(self, df: DataFrame, key_column: str) -> DataFrame:
        """Replace the keys in `key_column` with their document ids."""
        if self._has_sound_ids:
            return df
        id_lookup = self.rows.selectExpr(
            f"key AS {key_column}", "doc_id AS _id"
        ).distinct()
        return (
            df.join(id_lookup, key_column)
            .withColumn(key_column, col("_id"))
            .select(*df.columns)
        )

    def once_each(self) -> DataFrame:
        """Deduplicate `rows` by key. If other columns differ, keep the row whose JSON sorts first."""
        if self._has_sound_ids:
            return self.rows
        first_row = min_by(struct("doc_id", "text", "row"), to_json("row"))
        return (
            self.rows.groupBy("key")
            .agg(first_row.alias("first"))
            .select("key", "first.*")
        )
