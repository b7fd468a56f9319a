"""Find licences by the digest of their canonical text, with built-in functions only.

Copies of a licence differ in case, layout, punctuation, list numbering, copyright lines and spelling. The
canonical form drops all of that, so one equi-join on its SHA-256 recognizes them. Any other change of
wording, such as an added "not", gives another digest: a match is never a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat,
    contains,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    when,
)

from eventweir.llm.batches import whole_text
from eventweir.llm.corpus import Corpus
from eventweir.llm.license_catalog import common_licenses
from eventweir.operators.joins import broadcast_if_small
from eventweir.workspace import materialize

# Spellings that mean the same, and the one that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]"
# A sign or a year tells a copyright line from a sentence that happens to be wrapped before that word.
_COPYRIGHT = r"(?:(?:portions\h+)?copyright[\h:]*(?:\(c\)|©|\d{4}|[<\[{])|(?<=\()c\)\h*\d{4}).*\n?"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h+\p{L})"
_IGNORED_PATTERN = rf"(?md)^(?:{_NON_ALPHANUMERIC}*+(?:{_COPYRIGHT}|{_LIST_NUMBER})|[^\p{{L}}\p{{N}}\n©]*+©.*\n?)"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
_PREFIX_CHARS = 32


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """For every row: `doc_id`, the `digest` of its canonical text, and what was recognized.

    The entire text is looked up, and so is each entire line, paragraph and run of consecutive paragraphs, which
    finds a notice or licence inside a longer document. `whole_text_license` is the licence that the text as a whole
    is, the least id if several have that text, or null. `licenses` holds all that were found, sorted. An empty or
    null text has none.

    Args:
        known: The `license` and `text` to look for, by default `common_licenses`. Rows without either are ignored.
    """
    corpus = Corpus(docs)
    table = _build_digest_table(
        common_licenses(docs.sparkSession) if known is None else known
    )
    texts = corpus.texts.select("key", canonical_lines(col("text")).alias("text"))
    units = _extract_lookup_units(texts, table).select(
        "key", "is_whole", _digest(col("unit"))
    )

    found = units.join(
        broadcast_if_small(table.select("digest", "ids")), "digest", "left"
    ).where("is_whole OR ids IS NOT NULL")
    summary = found.groupBy("key").agg(
        expr("max(digest) FILTER (WHERE is_whole) AS digest"),
        expr("min(array_min(ids)) FILTER (WHERE is_whole) AS whole_text_license"),
        expr("sort_array(array_distinct(flatten(collect_set(ids)))) AS licenses"),
    )
    return corpus.report(summary)


def canonical_lines(text: Column) -> Column:
    """The letters and digits that count, in lower case and one spelling, with the line breaks still in place."""
    text = regexp_replace(lower(text), _IGNORED_PATTERN, "")
    text = regexp_replace(
        replace(text, lit("&"), lit("and")), f"{_NON_ALPHANUMERIC}+", ""
    )
    for variant, kept in SPELLINGS.items():
        text = replace(text, lit(variant.replace(" ", "")), lit(kept.replace(" ", "")))
    return text


def _extract_lookup_units(texts: DataFrame, table: DataFrame) -> DataFrame:
    """Each `unit` of the canonical texts to look up.

    A run of paragraphs can only equal a known text with its opening and its length, so no other is put together.
    """
    shortest = min(table.agg(F.min("length")).first()[0] or 1, _PREFIX_CHARS)
    reserved = (
        f"'{_RIGHTS_RESERVED_TEXT}' || opening, length + {len(_RIGHTS_RESERVED_TEXT)}"
    )
    openings = table.selectExpr(
        f"stack(2, opening, length, {reserved}) AS (opening, length)"
    )
    openings = openings.groupBy(substring("opening", 1, shortest).alias("opening"))
    openings = materialize(openings.agg(collect_set("length").alias("lengths")))

    unwrapped = array_remove(
        split(regexp_replace("text", "\n(?<!\n\n)(?!\n)", ""), "\n"), ""
    )
    texts = texts.withColumn(
        "paragraphs", when(contains("text", lit("\n\n")), unwrapped).otherwise(array())
    )
    units = posexplode(concat(array("text"), "paragraphs", split("text", "\n")))
    opening = expr(
        f"left(array_join(slice(paragraphs, pos, {shortest}), ''), {shortest})"
    )
    opening = when(expr("0 < pos AND pos < size(paragraphs)"), opening)
    parts = texts.select("key", "paragraphs", units).withColumn("opening", opening)
    parts = parts.join(broadcast_if_small(openings), "opening", "left").selectExpr(
        "key",
        "pos",
        "col",
        "lengths",
        "if(lengths IS NULL, NULL, slice(paragraphs, pos, array_max(lengths))) AS rest",
    )
    fitting = "filter(lengths, n -> aggregate(rest, 0, (chars, p) -> if(chars < n, chars + length(p), chars)) = n)"
    runs = f"transform({fitting}, n -> left(array_join(slice(rest, 1, n), ''), n))"
    return parts.selectExpr(
        "key",
        "pos = 0 AS is_whole",
        f"explode(array(col) || coalesce({runs}, array())) AS unit",
    )


def _join_lines(lines: Column) -> Column:
    """A reservation of rights in front of other terms belongs to the copyright line, and is dropped like it."""
    return regexp_replace(
        replace(lines, lit("\n")), f"^{_RIGHTS_RESERVED_TEXT}(?=.)", ""
    )


def _digest(lines: Column) -> Column:
    return sha2(_join_lines(lines), 256).alias("digest")


def _build_digest_table(known: DataFrame) -> DataFrame:
    texts = known.where("license IS NOT NULL").select(
        "license", canonical_lines(whole_text()).alias("text")
    )
    joined = _join_lines(col("text"))
    shape = substring(joined, 1, _PREFIX_CHARS).alias("opening"), length(joined).alias(
        "length"
    )
    digests = texts.where(col("text").rlike(r"[^\n]")).select(
        "license", _digest(col("text")), *shape
    )
    return materialize(
        digests.groupBy("digest", "opening", "length").agg(
            collect_set("license").alias("ids")
        )
    )
