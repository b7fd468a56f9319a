"""Erase the accounts of an email domain from all stored tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit

from eventweir.operators.archive import ARCHIVE_KEY
from eventweir.operators.decode import decode
from eventweir.operators.joins import lookup_join
from eventweir.operators.records import (
    RECORD_KEY,
    union_by_topic,
    union_all,
    with_hex_hash,
)
from eventweir.settings import SettingsError
from eventweir.sources.tables import ERRORS, InputTables, Table, archive_table
from eventweir.threads import run_concurrently
from eventweir.topics import LOGIN, LOGOUT, SESSION_TOPICS
from eventweir.workspace import ScratchTables, resolve_output_folder, write_table


def erase_domain_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    domain: str = "tessivo.example",
) -> DataFrame:
    """Write the five stored tables without the accounts of an email domain, and return an erasure receipt.

    Removes the accounts' logins, the logouts of sessions with no login from another domain, and every raw
    message that is such a logout or contains an address at the domain, even if escaped. The receipt identifies
    each removed row by `row_id` or log position and contains no personal data. The output tables are then
    rescanned, and the job fails if any matching rows remain.
    """
    if not re.fullmatch(r"[A-Za-z0-9.-]+", domain):
        raise SettingsError(f"{domain!r} is not a domain name")
    inputs = InputTables(spark, data_dir)
    cleaned = InputTables(spark, resolve_output_folder(spark, output))
    source_paths = inputs.stored_paths(*SESSION_TOPICS)
    target_paths = cleaned.stored_paths(*SESSION_TOPICS)

    def write_cleaned_table(table: Table) -> None:
        df = spark.read.schema(table.schema).parquet(source_paths[table])
        key_columns = (
            [col("row_id").alias(table.id_column)] if table.id_column else ARCHIVE_KEY
        )
        keys = receipt.where(col("target") == table.name).select(*key_columns)
        write_table(
            lookup_join(df, keys, keys.columns, "left_anti").select(*table.columns),
            target_paths[table],
        )

    with ScratchTables() as scratch:
        session_flags = (
            inputs.state(LOGIN)
            .groupBy("session_id")
            .agg(every(_contains_domain_email("email", domain)).alias("is_erased"))
        )
        erased_sessions = scratch.write(session_flags.where("is_erased"))
        receipt = write_table(
            _find_rows_to_erase(inputs, erased_sessions, domain),
            cleaned.path("erasure_receipt"),
        )
        run_concurrently(spark, write_cleaned_table, target_paths)
        if remaining_count := _find_rows_to_erase(
            cleaned, erased_sessions, domain
        ).count():
            raise RuntimeError(
                f"{remaining_count} rows of the erased accounts are still in {cleaned.folder}"
            )
    return with_hex_hash(receipt)


def _find_rows_to_erase(
    tables: InputTables, erased_sessions: DataFrame, domain: str
) -> DataFrame:
    """Return the `target` table, `row_id` and record key of each row to erase."""
    raw_tables = {
        archive_table(topic).name: union_by_topic({topic: tables.archive(topic)})
        for topic in SESSION_TOPICS
    }
    raw_tables[ERRORS.name] = tables.errors()
    messages = decode(
        union_all(df.withColumn("target", lit(name)) for name, df in raw_tables.items())
    )
    messages = messages.withColumn(
        "is_named",
        _contains_domain_email("payload", domain)
        | _contains_domain_email("email", domain),
    ).drop("payload")
    messages = lookup_join(messages, erased_sessions, ["session_id"], "left")
    logouts = lookup_join(
        tables.state(LOGOUT), erased_sessions, ["session_id"], "left_semi"
    )
    matches = [
        tables.state(LOGIN)
        .where(_contains_domain_email("email", domain))
        .selectExpr("'login' AS target", "login_id AS row_id"),
        logouts.selectExpr("'logout' AS target", "logout_id AS row_id"),
        messages.where(
            f"is_named OR is_erased AND topic = '{LOGOUT.name}'"
        ).withColumnRenamed("error_id", "row_id"),
    ]
    return union_all(matches).select("target", "row_id", *RECORD_KEY)


def _contains_domain_email(column: str, domain: str) -> Column:
    """Check whether the column contains an email address at exactly this domain, ignoring ASCII case."""
    return col(column).rlike(rf"(?i)@{re.escape(domain)}(?![a-z0-9.-])")
