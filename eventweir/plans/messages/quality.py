"""Data quality reports on client messages: rejection rates, schema drift and duplicate payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from eventweir.functions import strict_json
from eventweir.functions.clock import utc_day
from eventweir.operators.decode import decode
from eventweir.operators.records import (
    deduplicate_records,
    with_fingerprint,
    valid_records,
    with_hex_hash,
)
from eventweir.sources.tables import InputTables
from eventweir.topics import SESSION_TOPICS


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by topic, day and outcome (`valid` or the rejection reason)."""
    records = deduplicate_records(decode(InputTables(spark, data_dir).log()), "reason")
    return (
        records.groupBy(
            "topic",
            utc_day("broker_ts").alias("log_day"),
            expr("coalesce(reason, 'valid') AS outcome"),
        )
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT payload_sha1) AS payloads"),
        )
        .selectExpr(
            "*", "records / sum(records) OVER (PARTITION BY topic, log_day) AS share"
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's top-level fields and JSON types, when they were seen, and whether they are declared.

    Includes every record whose payload is a single strict JSON object, regardless of validity or topic.
    """
    records = with_fingerprint(InputTables(spark, data_dir).log()).withColumn(
        "shape", _extract_field_types(col("payload"))
    )
    # A few schemas cover nearly all records, so aggregate by schema before exploding the fields.
    by_schema = deduplicate_records(records, "shape").groupBy("topic", "shape")
    declared_fields = [
        f"('{topic.name}', '{field.name}')"
        for topic in SESSION_TOPICS
        for field in topic.fields
    ]
    return (
        by_schema.agg(
            expr("count(*) AS records"),
            expr("min(broker_ts) AS first"),
            expr("max(broker_ts) AS last"),
        )
        .selectExpr(
            "topic",
            "records",
            "first",
            "last",
            "inline_outer(shape) AS (field_name, json_type)",
        )
        .where("field_name IS NOT NULL")
        .groupBy("topic", "field_name", "json_type")
        .agg(
            expr("sum(records) AS records"),
            expr("min(first) AS first_seen"),
            expr("max(last) AS last_seen"),
        )
        .selectExpr(
            "*", f"(topic, field_name) IN ({', '.join(declared_fields)}) AS declared"
        )
    )


def _extract_field_types(payload: Column) -> Column:
    """Return a JSON object's `(name, type)` pairs. Payloads with only the declared string fields skip parsing."""
    fast_paths = []
    for topic in SESSION_TOPICS:
        field_names = [field.name for field in topic.fields]
        field_structs = ", ".join(
            f"named_struct('name', '{name}', 'type', 'string')" for name in field_names
        )
        fast_paths.append(
            when(
                strict_json.is_plain(payload, field_names),
                expr(f"array({field_structs})"),
            )
        )
    return coalesce(
        *fast_paths, strict_json.parse_object(payload, strict_json.JsonObject.types)
    )


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid payloads that appear at multiple positions in a topic. Redeliveries do not count as duplicates."""
    return with_hex_hash(
        valid_records(InputTables(spark, data_dir).log(), "session_id")
        .groupBy("topic", "payload_sha1", "session_id")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT partition_no) AS partition_count"),
            expr("min(broker_ts) AS first_ts"),
            expr("max(broker_ts) AS last_ts"),
        )
        .where("copies > 1")
    )
