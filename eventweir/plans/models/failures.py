"""Group dead letters by error message template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventweir.operators.decode import decode
from eventweir.operators.templates import normalize_message, add_template_column
from eventweir.sources.tables import InputTables
from eventweir.workspace import materialize


def mine_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from dead-letter error messages and find the most common cause of each.

    Returns one row per `template`, where `<*>` marks a variable part, with its `dead_letters` count, its `share`
    of the total, and the `example` with the smallest id. `cause` is the most common result of re-decoding the
    payloads, and `cause_share` is its relative frequency. Valid payloads have the cause `transient` and are
    counted in `retryable`.
    """
    errors = InputTables(spark, data_dir).errors()
    message_counts = materialize(
        decode(errors)
        .groupBy(
            normalize_message("error_text").alias("shape"),
            expr("coalesce(reason, 'transient') AS cause"),
        )
        .agg(
            expr("count(*) AS letters"),
            expr("min(struct(error_id, error_text)) AS first"),
        )
    )
    cause_counts = (
        add_template_column(message_counts, weight="letters")
        .groupBy("template", "cause")
        .agg(expr("sum(letters) AS letters"), expr("min(first) AS first"))
    )
    templates = cause_counts.groupBy("template").agg(
        expr("sum(letters) AS dead_letters"),
        expr("min(struct(-letters, cause, letters)) AS usual"),
        expr("sum(if(cause = 'transient', letters, 0)) AS retryable"),
        expr("min(first) AS first"),
    )
    return templates.selectExpr(
        "template",
        "dead_letters",
        f"dead_letters / {errors.count()} AS share",
        "usual.cause",
        "usual.letters / dead_letters AS cause_share",
        "retryable",
        "first.error_id AS example_id",
        "first.error_text AS example",
    )
