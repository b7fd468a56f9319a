"""Decode, validate and fingerprint messages using their topic's schema.

An invalid message never fails a job. It is rejected with the first reason that applies:

| reason           | meaning                                                            |
| ---------------- | ------------------------------------------------------------------ |
| `unknown_topic`  | no schema is known for the topic                                   |
| `empty_payload`  | the payload is null or empty                                       |
| `malformed_json` | the payload is not exactly one strict JSON object                  |
| `wrong_type`     | a field is not a string (a null text field only counts as missing) |
| `bad_timestamp`  | the timestamp is not a valid ISO 8601 date and time                |
| `missing_field`  | a field is absent or null                                          |
| `too_long`       | a string exceeds its column's length limit                         |
| `out_of_range`   | the timestamp is outside its column's range                        |

Field names must match exactly. The last value of a duplicate field is used, and undeclared fields are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from eventweir.functions import strict_json
from eventweir.functions.binding import let
from eventweir.functions.fingerprint import fingerprint
from eventweir.functions.iso_time import parse_iso_time
from eventweir.functions.limits import violation_reason
from eventweir.functions.strict_json import NULL_TOKEN
from eventweir.topics import SESSION_TOPICS, TimeField, Topic, fields_by_column


def decode(
    messages_df: DataFrame,
    topics: Sequence[Topic] = SESSION_TOPICS,
    *,
    tolerant: bool = False,
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `payload_sha1`, `reason` and the topics' columns to a batch or streaming DataFrame.

    `reason` is null for a valid message, and the decoded columns are null for a rejected one.

    Args:
        messages_df: Rows with `topic` and `payload`. An existing `payload_sha1` column is preserved.
        topics: The known event types.
        tolerant: Match field names ignoring ASCII case, and accept a space instead of the `T` in timestamps.
        optional: Maps extra output columns to the names of top-level string fields. Non-string values
            are treated as absent and do not cause a rejection.
    """
    context = messages_df.sparkSession.sparkContext
    projections, output_generator = _build_decoder(
        context, tuple(topics), tolerant, tuple((optional or {}).items())
    )
    if "payload_sha1" not in messages_df.columns:
        messages_df = messages_df.withColumn("payload_sha1", fingerprint("payload"))
    passthrough_columns = messages_df.columns
    for projection in projections:
        messages_df = messages_df.withColumns(projection)
    return messages_df.select(*passthrough_columns, output_generator)


def valid(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("reason IS NULL")


def rejected(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("reason IS NOT NULL")


def clear_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Set `payload` to null on valid rows, for jobs that cache rows and only need the rejected payloads."""
    return decoded_df.withColumn("payload", expr("if(reason IS NULL, NULL, payload)"))


@lru_cache
def _build_decoder(
    context: SparkContext,
    topics: tuple[Topic, ...],
    tolerant: bool,
    optional: tuple[tuple[str, str], ...],
) -> tuple[list[dict[str, Column]], Column]:
    """Build the intermediate projections, in dependency order, and the generator for the output columns.

    This takes about a thousand JVM calls, so the result is cached per `context`.
    """
    fields = fields_by_column(topics)
    raw_fields = col("_sent")
    values = {column: raw_fields[column] for column in (*fields, *dict(optional))}
    reasons = [raw_fields["reason"]]
    for column, field in fields.items():
        if isinstance(field, TimeField):
            values[column] = parse_iso_time(raw_fields[column], allow_space=tolerant)
            reasons.append(
                when(raw_fields[column].isNotNull() & isnull(column), "bad_timestamp")
            )
    reasons.append(
        _value_by_topic({topic: violation_reason(topic) for topic in topics})
    )

    projections = [
        {"_sent": _read_fields(topics, tolerant, dict(optional))},
        values,
        {"reason": coalesce(*reasons)},
    ]
    output_columns = [
        when(isnull("reason"), col(column)).alias(column) for column in values
    ]
    # Use a generator to block predicate pushdown. Otherwise Catalyst would push filters on these columns
    # through the projections and parse the payload again for every reference.
    return projections, inline(array(struct("reason", *output_columns)))


def _read_fields(
    topics: Sequence[Topic], tolerant: bool, optional: Mapping[str, str]
) -> Column:
    """Return a struct of each column's raw string value, with a `reason` if the values cannot be extracted.

    Most payloads are in the plain format that producers write and take a fast path that splits on quotes.
    The rest fall back to the full parser.
    """
    payload = col("payload")
    fields = fields_by_column(topics)
    null_string = lit(None).cast("string")

    def build_result(reason: Column, strings: Mapping[str, Column]) -> Column:
        return struct(
            reason.alias("reason"),
            *[strings.get(c, null_string).alias(c) for c in (*fields, *optional)],
        )

    def from_plain(topic: Topic) -> Column:
        names = [field.name for field in topic.fields]
        result = strict_json.read_plain(
            payload,
            names,
            lambda values: build_result(null_string, dict(zip(topic.columns, values))),
        )
        return when(
            strict_json.is_plain(payload, names, extras_except=list(optional.values())),
            result,
        )

    def from_object(parsed: strict_json.JsonObject) -> Column:
        tokens = [
            parsed.token(_field_name(topics, column), tolerant).alias(column)
            for column in fields
        ]
        tokens += [
            parsed.token(lit(name)).alias(column) for column, name in optional.items()
        ]
        return let(struct(*tokens), from_tokens)

    def from_tokens(tokens: Column) -> Column:
        strings = {
            column: strict_json.token_text(tokens[column])
            for column in (*fields, *optional)
        }
        has_wrong_type = lit(False)
        for column, field in fields.items():
            is_set = (
                tokens[column].isNotNull()
                if isinstance(field, TimeField)
                else tokens[column] != NULL_TOKEN
            )
            has_wrong_type |= is_set & strings[column].isNull()
        return build_result(when(has_wrong_type, "wrong_type"), strings)

    is_known_topic = col("topic").isin([topic.name for topic in topics])
    failure_reason = (
        when(~is_known_topic, "unknown_topic")
        .when(payload != "", "malformed_json")
        .otherwise("empty_payload")
    )
    fast_path = (
        []
        if tolerant
        else [_value_by_topic({topic: from_plain(topic) for topic in topics})]
    )
    return coalesce(
        *fast_path,
        when(is_known_topic, strict_json.parse_object(payload, from_object)),
        build_result(failure_reason, {}),
    )


def _field_name(topics: Sequence[Topic], column: str) -> Column:
    """Return the source field name for `column` in the row's topic, or null if the topic has no such column."""
    return _value_by_topic(
        {
            topic: lit(f.name)
            for topic in topics
            for f in topic.fields
            if f.column == column
        }
    )


def _value_by_topic(values: Mapping[Topic, Column]) -> Column:
    return coalesce(
        *[when(col("topic") == topic.name, value) for topic, value in values.items()]
    )
