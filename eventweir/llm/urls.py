"""Allow or block URLs using host and path rules.

Rules are stored in a trie keyed by host labels from right to left, then by path segments. The trie is
broadcast, so each URL needs one traversal regardless of the number of rules, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventweir.llm.batches import whole_text
from eventweir.workspace import materialize

Verdict = Literal["allow", "block"]

# Maximum total rule characters per trie. Larger rule sets are applied in multiple passes.
TRIE_CHARS = 4_000_000

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::\d*+)?\z"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_UPPER, _UPPER.lower())
# Fields are ordered by precedence, so the greatest struct is the best match; "block" sorts after "allow".
_MATCH_TYPE = (
    "struct<host_labels: bigint, path_chars: bigint, verdict: string, rule: string>"
)


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Verdict
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"a rule needs a verdict, a host, and a path that is empty or starts with /: {self}"
            )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: Verdict = "allow",
    trie_chars: int = TRIE_CHARS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` (or null) and `verdict` for every row of `pages`.

    The host runs from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased, and the path
    runs from there up to `?` or `#`. Both are empty if `url` is null or has no `://`. Rule precedence is
    longest host, then longest path, then block over allow. If no rule matches, the verdict is `default`.
    Each row is classified independently, regardless of its id.
    """
    matched = _with_best_match(
        pages.select("page_id", "url"), *_host_and_path(), rules, trie_chars
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return matched.select("row.page_id", "host", "path", "best.rule", verdict)


def drop_blocked(
    pages: DataFrame, rules: Iterable[Rule], default: Verdict = "allow"
) -> DataFrame:
    """Filter `pages` to the allowed rows, preserving all columns.

    Unlike `classify_urls`, this normalizes the URL by stripping user info, the port and a trailing dot from the
    host, and treating an empty path as `/`. This prevents such variants of a URL from bypassing a rule.
    """
    host, path = _host_and_path()
    host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
    path = regexp_replace(path, r"^\z", "/")
    matched = _with_best_match(pages, host, path, rules, TRIE_CHARS)
    return matched.where(coalesce("best.verdict", lit(default)) == "allow").select(
        "row.*"
    )


def _host_and_path() -> list[Column]:
    return [regexp_extract(whole_text("url"), _URL_PARTS, group) for group in (1, 2)]


def _with_best_match(
    pages: DataFrame, host: Column, path: Column, rules: Iterable[Rule], trie_chars: int
) -> DataFrame:
    matched = pages.select(
        struct("*").alias("row"),
        translate(host, _UPPER, _UPPER.lower()).alias("host"),
        path.alias("path"),
        lit(None).cast(_MATCH_TYPE).alias("best"),
    )
    for batch_index, batch in enumerate(_batch_rules(rules, trie_chars)):
        matched = materialize(matched) if batch_index else matched
        matched = matched.withColumn(
            "best", greatest("best", _lookup_in_trie(pages, _build_trie(batch)))
        )
    return matched


def _batch_rules(rules: Iterable[Rule], max_chars: int) -> Iterable[list[Rule]]:
    batch, batch_chars = [], 0
    for rule in rules:
        rule_chars = len(rule.host) + len(rule.path)
        if batch and batch_chars + rule_chars > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(rule)
        batch_chars += rule_chars
    yield batch


def _build_trie(rules: list[Rule]) -> dict:
    """Build a trie of nested dicts, keyed by "." + label for hosts and "/" + segment for paths.

    A rule's path may end mid-segment. That segment prefix is stored with its match under the key "".
    """
    root: dict = {}
    for rule in rules:
        host = rule.host.translate(_TO_LOWER)
        labels = host.split(".")
        *segments, prefix = rule.path.split("/")
        node = root
        for key in [f".{label}" for label in reversed(labels)] + [
            f"/{segment}" for segment in segments
        ]:
            node = node.setdefault(key, {})
        match = (len(labels), len(rule.path), rule.verdict, host + rule.path)
        prefixes = node.setdefault("", {}).setdefault(len(prefix), {})
        prefixes[prefix] = max(match, prefixes.get(prefix, match))
    return root


def _longest_match(trie: dict, host: str, path: str) -> tuple | None:
    matches, segments = [], path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(f".{label}")) is None:
            break
        node = trie
        for segment in segments:
            matches += (
                prefixes.get(segment[:length])
                for length, prefixes in node.get("", {}).items()
            )
            if (node := node.get(f"/{segment}")) is None:
                break
    return max(filter(None, matches), default=None)


def _lookup_in_trie(pages: DataFrame, trie: dict) -> Column:
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)
    match_type = to_arrow_type(DataType.fromDDL(_MATCH_TYPE))

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [_longest_match(broadcast_trie.value, host, path) for host, path in urls],
            match_type,
        )

    return arrow_udf(match_urls, _MATCH_TYPE)("host", "path")
