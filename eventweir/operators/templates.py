"""Extract templates from free-text log messages.

Three steps each reduce the number of distinct messages, without pairwise comparisons:

1. Mask quoted text and words that contain a digit as parameters.
2. Mask words that are much less frequent at their position than the other words in the message.
3. Merge messages that differ in a single word by masking that word, unless nearly all have the same word.
   This keeps a few corrupted messages from changing a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha1,
    trim,
    when,
)

from eventweir.operators.joins import skew_join
from eventweir.workspace import materialize

PARAMETER_PLACEHOLDER = "<*>"

# A word is rare if its frequency is below this fraction of the median in its message, or of its alternatives' total.
RARE_WORD_RATIO = 0.1
# Two messages are merged only if they have at least this many other words in common.
MIN_SHARED_WORDS = 3

_QUOTED_PATTERN = r""""[^"]*"|'(?<!\w')[^']*'(?!\w)"""
_WORD_WITH_DIGIT_PATTERN = r"(?<!\w)[A-Za-z_]*+\d\w*+(?:[-.:]\w++)*+"
_TOKEN_PATTERN = r"(?U) ?(?:<\*>|\w+|\S)"
_WORD_PATTERN = r"(?U)\w"


def normalize_message(text: Column | str) -> Column:
    """Mask quoted text and words that contain a digit, and normalize whitespace."""
    masked = regexp_replace(
        regexp_replace(text, _QUOTED_PATTERN, PARAMETER_PLACEHOLDER),
        _WORD_WITH_DIGIT_PATTERN,
        PARAMETER_PLACEHOLDER,
    )
    return trim(regexp_replace(masked, r"(?U)\s+", " "))


def add_template_column(messages: DataFrame, weight: str) -> DataFrame:
    """Add `template` to materialized rows with normalized text in `shape` and a message count in column `weight`."""
    messages = messages.withColumn("_shape_id", sha1("shape"))
    tokens = (
        messages.groupBy("_shape_id", "shape")
        .agg(F.sum(weight).alias("count"))
        .select(
            "_shape_id",
            "count",
            regexp_extract_all("shape", lit(_TOKEN_PATTERN), 0).alias("tokens"),
        )
        .selectExpr(
            "_shape_id",
            "count",
            "size(tokens) AS length",
            "posexplode(tokens) AS (place, token)",
        )
    )
    tokens = _merge_near_duplicates(materialize(_mask_rare_words(tokens)))
    templates = tokens.groupBy("_shape_id").agg(
        expr(
            "array_join(sort_array(collect_list(struct(place, token))).token, '') AS template"
        )
    )
    return (
        messages.join(templates, "_shape_id", "left")
        .fillna({"template": ""})
        .drop("_shape_id")
    )


def _mask_rare_words(tokens: DataFrame) -> DataFrame:
    join_keys = ["length", "place", "token"]
    token_support = skew_join(
        tokens, tokens.groupBy(join_keys).agg(expr("sum(count) AS support")), join_keys
    )
    median_support = token_support.groupBy("_shape_id").agg(
        expr("median(support) AS typical")
    )
    is_rare = col("support") < RARE_WORD_RATIO * col("typical")
    return token_support.join(median_support, "_shape_id").select(
        "_shape_id", "count", "place", _mask_token_if(is_rare)
    )


def _merge_near_duplicates(tokens: DataFrame) -> DataFrame:
    """Merge messages that differ in one word. Message hashes XOR their token hashes, so any token can be XORed out."""
    message_hashes = tokens.groupBy("_shape_id").agg(
        expr("bit_xor(xxhash64(place, token)) AS whole"),
        count_if(col("token").rlike(_WORD_PATTERN)).alias("words"),
    )
    context_hashes = tokens.join(message_hashes, "_shape_id").selectExpr(
        "*", "whole ^ xxhash64(place, token) AS rest"
    )
    variant_counts = context_hashes.groupBy("rest", "place", "whole").agg(
        expr("sum(count) AS count")
    )
    variability = variant_counts.groupBy("rest", "place").agg(
        expr(f"1 - max(count) / sum(count) >= {RARE_WORD_RATIO} AS varies")
    )
    is_parameter = col("varies") & (col("words") > MIN_SHARED_WORDS)
    return skew_join(context_hashes, variability, ["rest", "place"]).select(
        "_shape_id", "place", _mask_token_if(is_parameter)
    )


def _mask_token_if(condition: Column) -> Column:
    masked = regexp_replace("token", f"{_WORD_PATTERN}+", PARAMETER_PLACEHOLDER)
    return when(condition, masked).otherwise(col("token")).alias("token")
