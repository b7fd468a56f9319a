"""Audit log of all flush attempts, used to detect a stalled topic while the others are still running."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from eventweir.operators.records import filter_topics
from eventweir.sources.store import TableStore
from eventweir.sources.tables import ERRORS, Table, archive_table
from eventweir.streaming.batch import Batch
from eventweir.topics import Topic

JOURNAL = Table(
    "journal",
    "run_no int, topic string, first_ts timestamp, status string, received bigint, stored_records bigint,"
    " error_text string, noted_at timestamp",
)


class Journal:
    """Records the flush attempts of the sinks that write to a store. Each instance starts a new run."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._run_no = (store.read(JOURNAL).agg(F.max("run_no")).first()[0] or 0) + 1

    def note(self, topic: Topic, batch: Batch, failure: Exception | None) -> None:
        """Record a flush attempt. Register this as a listener with `Sink.watch`.

        The entry is written in a separate transaction, so a failed batch cannot roll it back.
        """
        archived_count, _ = self._store.snapshot().row_counts(archive_table(topic))
        entry = {
            "run_no": pa.scalar(self._run_no, pa.int32()),
            "topic": topic.name,
            "first_ts": pc.min(batch.summary["first_ts"]),
            "status": "failed" if failure else "committed",
            "received": batch.count("received"),
            "stored_records": archived_count
            + filter_topics(self._store.read(ERRORS), [topic]).count(),
            "error_text": pa.scalar(
                failure and f"{type(failure).__name__}: {failure}", pa.string()
            ),
        }
        entry_df = self._store.spark.createDataFrame(
            pa.Table.from_pylist([entry])
        ).coalesce(1)
        with self._store.transaction() as transaction:
            transaction.write(
                JOURNAL, entry_df.withColumn("noted_at", current_timestamp())
            )
        self._store.compact(JOURNAL)
