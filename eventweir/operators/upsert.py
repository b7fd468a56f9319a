"""Upsert events into a current-state table, keeping the latest event time for each key.

The result is equivalent to applying the events sequentially in arrival order:

* A new key inserts a row with the event's values.
* For an existing key, a strictly later event time replaces the stored one, and sets `update_date` if the
  topic enables `stamp_updates`. An equal or earlier time is a no-op.
* The id, the other attributes and `insert_date` never change, and no rows are deleted.

Events are pre-aggregated by key before any shuffle, so a stuck session causes no skew, and neither
redeliveries nor batch boundaries affect the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from eventweir.functions.clock import round_to_sql_datetime
from eventweir.operators.ids import bucket_sql, id_offset_sql
from eventweir.operators.joins import bloom_prefilter_by_keys
from eventweir.operators.records import ARRIVAL_ORDER, union_all
from eventweir.topics import Topic

# Keys with this many stored rows are salted across _HOT_KEY_BUCKETS buckets. One row in _HOT_KEY_SAMPLE_ROWS is sampled.
HOT_KEY_ROW_THRESHOLD = 25_000
_HOT_KEY_BUCKETS = 1_024
_HOT_KEY_SAMPLE_ROWS = 100

_BUCKET_WINDOW_SPEC = "PARTITION BY _lane ORDER BY match_key, _stored"


def match_key(topic: Topic) -> Column:
    """Build the `match_key` column used to match the topic's events to stored rows."""
    key_expr = f"lower(rtrim(`{topic.key}`))" if topic.loose_keys else f"`{topic.key}`"
    return F.expr(f"{key_expr} AS match_key")


def reduce_events_by_key(
    events: DataFrame,
    topic: Topic,
    stamp: Column,
    order: Sequence[str] = ARRIVAL_ORDER,
    group_columns: Sequence[str] = (),
    **extra_aggregates: Column,
) -> DataFrame:
    """Reduce events to one row per key, as if they were upserted into an empty table.

    Args:
        events: Rows with the topic's columns and the `order` columns.
        topic: The event type.
        stamp: The write timestamp of an event. A constant for one batch; for several batches at once, it
            must be non-decreasing in `order`.
        order: The order in which the events are applied.
        group_columns: Additional grouping columns, included in the output.
        extra_aggregates: Additional aggregates per key. `merge` propagates them to every row with that key.

    Returns:
        The state columns without the id, plus `match_key` and `newest_stamp`, the write timestamp of the
        first event with the latest event time.
    """
    time_column = f"`{topic.time}`"
    if topic.round_times:
        events = events.withColumn(topic.time, round_to_sql_datetime(topic.time))
    first_event_fields = ", ".join(
        f"`{column}`" for column in (*order, "_stamp", *topic.columns)
    )
    grouped = (
        events.withColumn("_stamp", stamp)
        .groupBy(*group_columns, match_key(topic))
        .agg(
            F.expr(f"min(struct({first_event_fields})) AS _first"),
            F.expr(
                f"min(struct(-unix_micros({time_column}), _stamp, {time_column})) AS _newest"
            ),
            *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
        )
    )
    return grouped.selectExpr(
        *group_columns,
        "match_key",
        *[f"_first.`{column}`" for column in topic.attributes],
        f"_newest.{time_column}",
        f"_first.`{topic.key}`",
        "_first._stamp AS insert_date",
        f"if({topic.stamp_updates} AND _newest.{time_column} > _first.{time_column}, _newest._stamp, NULL) AS update_date",
        "_newest._stamp AS newest_stamp",
        *extra_aggregates,
    )


def merge(
    stored: DataFrame,
    incoming: DataFrame,
    topic: Topic,
    last_id: int,
    hot_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return the state table after upserting a batch, with each row's `outcome`: inserted, advanced or unchanged.

    Stored rows with duplicate keys are all retained and compared independently.

    Args:
        stored: The state table, or just the rows whose keys may appear in the batch.
        incoming: The output of `reduce_events_by_key`.
        topic: The event type.
        last_id: Inserted rows get ids greater than this.
        hot_keys: The table's `find_hot_keys` result, if already computed.
    """
    time_column = f"`{topic.time}`"
    id_column = topic.id_column
    extra_columns = [
        column
        for column in incoming.columns
        if column not in (*stored.columns, "match_key", "newest_stamp")
    ]
    hot_keys = find_hot_keys(stored, topic) if hot_keys is None else hot_keys
    incoming_struct = f"struct({', '.join(['match_key', time_column, 'newest_stamp', *extra_columns])})"
    running_window = f"OVER ({_BUCKET_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    matched = _union_with_buckets(stored, incoming, topic, hot_keys).selectExpr(
        "*",
        f"last(if(_stored, NULL, {incoming_struct}), true) {running_window} AS _offer",
        f"NOT (_stored OR _crowded OR lead(match_key) OVER ({_BUCKET_WINDOW_SPEC}) <=> match_key) AS _new",
    )

    is_same_key = "_offer.match_key = match_key"
    is_newer = f"{is_same_key} AND _offer.{time_column} > {time_column}"
    merge_exprs = {
        id_column: f"coalesce({id_column}, {id_offset_sql('_lane', f'count_if(_new) {running_window}')} + {last_id})",
        topic.time: f"if({is_newer}, _offer.{time_column}, {time_column})",
        "update_date": f"if({topic.stamp_updates} AND {is_newer}, _offer.newest_stamp, update_date)",
        **{
            column: f"if({is_same_key}, _offer.{column}, NULL)"
            for column in extra_columns
        },
        "outcome": f"CASE WHEN _new THEN 'inserted' WHEN {is_newer} THEN 'advanced' ELSE 'unchanged' END",
    }
    output_exprs = {column: f"`{column}`" for column in stored.columns} | merge_exprs
    return matched.where("_stored OR _new").selectExpr(
        *[f"{expr} AS `{name}`" for name, expr in output_exprs.items()]
    )


def _union_with_buckets(
    stored: DataFrame, incoming: DataFrame, topic: Topic, hot_keys: Sequence[str]
) -> DataFrame:
    """Union the stored and incoming rows, adding the bucket that `operators.ids` assigns to each key.

    In `_BUCKET_WINDOW_SPEC`, an incoming row sorts directly before the stored rows with its key, so one shuffle
    both matches rows and assigns new ids, where joins would need several. The stored rows of a hot key are
    salted across many buckets, and its incoming row is replicated to all of them.
    """
    is_hot_key = col("match_key").isin(list(hot_keys)).alias("_crowded")
    num_salts = f"if(_crowded, {_HOT_KEY_BUCKETS}, 1)"
    salted_stored = stored.select("*", match_key(topic), is_hot_key).selectExpr(
        "*", "true AS _stored", f"pmod(hash({topic.id_column}), {num_salts}) AS _salt"
    )
    salted_incoming = incoming.select("*", is_hot_key).selectExpr(
        "*", "false AS _stored", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return union_all([salted_stored, salted_incoming]).selectExpr(
        "*", f"{bucket_sql(['match_key'], '_salt')} AS _lane"
    )


def find_hot_keys(stored: DataFrame, topic: Topic) -> list[str]:
    """Sample the state table to find match keys with too many rows for a single task.

    `merge` never inserts an existing key, so the result stays valid as long as it is the table's only writer.
    The result only affects performance. It is capped at the largest keys: any other holds under 0.1% of the table.
    """
    sample = stored.where(
        f"pmod(xxhash64({topic.id_column}), {_HOT_KEY_SAMPLE_ROWS}) = 0"
    )
    hot_key_counts = (
        sample.groupBy(match_key(topic))
        .count()
        .where(f"count * {_HOT_KEY_SAMPLE_ROWS} >= {HOT_KEY_ROW_THRESHOLD}")
    )
    return [
        row.match_key
        for row in hot_key_counts.orderBy(desc("count"))
        .limit(_HOT_KEY_BUCKETS)
        .collect()
    ]


def prefilter_stored_rows(
    stored: DataFrame, events: DataFrame, event_count: int, topic: Topic
) -> DataFrame:
    """Bloom-filter the stored rows by the batch's keys without a shuffle. The result may include false positives."""
    keyed = stored.select("*", match_key(topic))
    return bloom_prefilter_by_keys(
        keyed, events.select(match_key(topic)), event_count
    ).drop("match_key")


def filter_changed_rows(merged: DataFrame) -> DataFrame:
    """Return the inserted and updated rows of a `merge` result."""
    return merged.where("outcome != 'unchanged'").drop("outcome")
