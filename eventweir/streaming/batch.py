"""A cached batch of messages with summary statistics, as passed to every sink."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventweir.operators.offsets import offset_spans_predicate
from eventweir.operators.records import PARTITION, filter_topics
from eventweir.sources.tables import Table
from eventweir.topics import Topic
from eventweir.workspace import cached


@dataclass(frozen=True)
class Batch:
    """A batch of messages and its per-partition statistics.

    Attributes:
        rows: The cached log rows. If they have not been decoded, all count as valid.
        summary: One row per topic and partition: `received`, `valid`, `rejected`, `first_offset`,
            `last_offset` and `first_ts`. Its size depends on the partition count, not on message volume.
    """

    rows: DataFrame
    summary: pa.Table

    def of(self, topic: Topic) -> Batch:
        """Return the batch filtered to one topic."""
        return Batch(
            filter_topics(self.rows, [topic]),
            self.summary.filter(pc.field("topic") == topic.name),
        )

    def count(self, metric: str) -> int:
        """Return the number of `received`, `valid` or `rejected` rows."""
        return sum(self.summary[metric].to_pylist())

    def offset_filter(self, table: Table) -> str:
        """Build a SQL predicate that matches the rows of `table` within the batch's offset ranges."""
        return offset_spans_predicate(self.summary, table.offsets_within)


@contextmanager
def cached_batch(rows: DataFrame) -> Iterator[Batch]:
    """Yield a `Batch` cached for the duration of the block, so writes to several tables compute it only once."""
    rejected_expr = "count(reason)" if "reason" in rows.columns else "0L"
    with cached(rows):
        summary_df = rows.groupBy(*PARTITION).agg(
            expr("count(*) AS received"),
            expr(f"count(*) - {rejected_expr} AS valid"),
            expr(f"{rejected_expr} AS rejected"),
            expr("min(log_offset) AS first_offset"),
            expr("max(log_offset) AS last_offset"),
            expr("min(broker_ts) AS first_ts"),
        )
        yield Batch(rows, summary_df.toArrow())
