"""Decontaminate training data by finding documents that quote a benchmark, even with small edits.

Benchmark items are split into roughly sentence-length segments, which measure how much of an item a document
contains. A quote may not cover a full segment, so every window of the minimum quote length is also searched for,
using excerpts that overlap across segment boundaries. Segments and excerpts are broadcast in blocks of bounded
size. Each block requires one scan of the documents, in which `PatternIndex` filters by q-grams and verifies by
alignment. Document text is not shuffled, and tasks emit only matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct, xxhash64

from eventweir.llm.batches import map_column, map_slices, whole_text
from eventweir.llm.corpus import Corpus
from eventweir.llm.phrases import PhraseIndex
from eventweir.llm.qgram_filter import PatternIndex, Q
from eventweir.operators.joins import skew_join
from eventweir.operators.records import union_all
from eventweir.workspace import ScratchTables

BLOCK_SEGMENTS = 16_384

# Searches a batch of texts for one block's segments. Returns each match's row index, segment hash and edit distance.
_SearchFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for detecting quotes. Matching is case-insensitive and collapses whitespace to single spaces.

    Attributes:
        edit_percent: Maximum edit distance for a segment or window, as a percentage of its length. A document
            that matches a full item within this threshold also matches at least one of its segments.
        segment_chars: Maximum segment length. Longer items are split into equal-length segments.
        min_chars: Minimum length for fuzzy matching. Shorter items must match exactly and at word boundaries.
            Empty or null items never match.
        quote_chars: Number of consecutive characters, from any offset in an item, that count as a quote.
    """

    edit_percent: int = 10
    segment_chars: int = 160
    min_chars: int = 32
    quote_chars: int = 64

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_percent < 100 / Q
            or self.min_chars < Q
            or self.segment_chars < 2 * self.min_chars
        ):
            raise ValueError(
                f"need edit_percent below {100 / Q}, and {Q} <= min_chars <= segment_chars / 2"
            )
        if self.quote_chars < Q:
            raise ValueError(f"need quote_chars of at least {Q}")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: LeakConfig = LeakConfig(),
    block_segments: int = BLOCK_SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` for every row. Empty or null text has no leaks.

    Each leak holds the benchmark `item_id`, how many of its `n_segments` were `found` in full, and their total
    `edits`. Both `found` and `edits` are 0 if the quote covers no full segment. Items with identical text are
    reported separately, while duplicate `benchmark` rows are reported once.
    """
    corpus = Corpus(docs)
    with ScratchTables() as scratch:
        segments = scratch.write(_segment_benchmark(benchmark, leak))
        search_fns = _iter_block_searches(
            segments, leak.edit_percent, block_segments, scratch
        )
        matches = [
            scratch.write(_find_matches(corpus.texts, search_fn))
            for search_fn in search_fns
        ]
        if not matches:
            matches = [segments.selectExpr("0L AS key", "segment", "0L AS edits")]
        matched_segments = skew_join(
            union_all(matches), segments.drop("text", "window"), ["segment"]
        )
        item_matches = matched_segments.groupBy("key", "item_id", "n_segments")
        item_matches = item_matches.agg(
            expr("count_if(is_whole) AS found"),
            expr("sum(if(is_whole, edits, 0)) AS edits"),
        )
        item_matches = scratch.keep(scratch.write(item_matches))
    sorted_leaks = sort_array(
        collect_list(struct("item_id", "n_segments", "found", "edits"))
    ).alias("leaks")
    return corpus.report(item_matches.groupBy("key").agg(sorted_leaks)).selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: LeakConfig = LeakConfig(),
    block_segments: int = BLOCK_SEGMENTS,
) -> DataFrame:
    """Drop the rows of `docs` that quote a benchmark item, preserving all columns.

    Rows are searched and filtered in the same scan. With multiple blocks, each scans the previous block's output.
    """
    with ScratchTables() as scratch:
        search_fns, tables = (
            _iter_block_searches(
                _segment_benchmark(benchmark, leak),
                leak.edit_percent,
                block_segments,
                scratch,
            ),
            [],
        )
        for block_id, search_fn in enumerate(search_fns):
            if block_id:
                docs = scratch.write(docs)
                scratch.release(*tables)
                tables = [docs]
            docs = docs.where(~_has_match(search_fn))
        for table in tables:
            scratch.keep(table)
    return docs


def normalize(text: str) -> str:
    return " ".join(text.casefold().split())


def segments_of(item: str, leak: LeakConfig) -> list[str]:
    text = normalize(item)
    n_segments = math.ceil(len(text) / leak.segment_chars)
    return [
        text[len(text) * i // n_segments : len(text) * (i + 1) // n_segments]
        for i in range(n_segments)
    ]


def _split_into_excerpts(item: str, leak: LeakConfig) -> list[str]:
    """Split an item into bounded-length excerpts so that each `quote_chars` window falls in exactly one."""
    text = normalize(item)
    length = leak.segment_chars + leak.quote_chars - 1
    return [
        text[start : start + length]
        for start in range(0, len(text) - leak.quote_chars + 1, leak.segment_chars)
    ]


def _segment_benchmark(benchmark: DataFrame, leak: LeakConfig) -> DataFrame:
    """Explode benchmark items into one row per segment or excerpt.

    Each row has `item_id`, the item's `n_segments`, `text`, a `segment` hash and `is_whole` (false for excerpts).
    `window` is the number of consecutive characters a document must match; 0 requires an exact match of the full text.
    """

    def split_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        return [
            batch["item_id"],
            *(
                [split(text, leak) for text in texts]
                for split in (segments_of, _split_into_excerpts)
            ),
        ]

    items = benchmark.select("item_id", whole_text()).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    items = map_slices(
        items,
        split_batch,
        f"item_id {id_type}, segments array<string>, excerpts array<string>",
    )
    segments = items.selectExpr(
        "item_id",
        "size(segments) AS n_segments",
        "posexplode(concat(segments, excerpts))",
    )
    segments = segments.selectExpr(
        "item_id", "n_segments", "col AS text", "pos < n_segments AS is_whole"
    )
    full_window_sql = f"if(length(text) < {leak.min_chars}, 0, length(text))"
    segments = segments.withColumn(
        "window", expr(f"if(is_whole, {full_window_sql}, {leak.quote_chars})")
    )
    return segments.withColumn("segment", xxhash64("text", "window"))


def _iter_block_searches(
    segments: DataFrame, edit_percent: int, block_size: int, scratch: ScratchTables
) -> Iterator[_SearchFn]:
    """Yield a search function per block of about `block_size` distinct segments, collecting one block at a time."""
    unique_segments, n_segments = scratch.measure(
        segments.select("segment", "text", "window").distinct()
    )
    n_blocks = math.ceil(n_segments / block_size)
    for block_id in range(n_blocks):
        if block := [
            tuple(row)
            for row in unique_segments.where(
                f"pmod(segment, {n_blocks}) = {block_id}"
            ).collect()
        ]:
            yield _build_search(
                segments.sparkSession.sparkContext.broadcast(block), edit_percent
            )


def _build_search(
    block: Broadcast[list[tuple[int, str, int]]], edit_percent: int
) -> _SearchFn:
    # Each task gets its own copy of this cache and builds the indexes lazily on its first batch.
    index_cache: list[tuple[PatternIndex | PhraseIndex, np.ndarray]] = []

    def search(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not index_cache:
            index_cache.extend(_build_indexes(block.value, edit_percent))
        normalized = [normalize(text) for text in texts.to_pylist()]
        matches = []
        for index, segment_hashes in index_cache:
            row_indices, pattern_indices, edits = index.search(normalized)
            matches.append(
                np.stack([row_indices, segment_hashes[pattern_indices], edits])
            )
        return tuple(np.hstack(matches))

    return search


def _build_indexes(
    block: list[tuple[int, str, int]], edit_percent: int
) -> Iterator[tuple[PatternIndex | PhraseIndex, np.ndarray]]:
    """Yield (index, segment hashes) for long (fuzzy-match) and short (exact-match) segments, where present."""
    if long_segments := [
        (segment_hash, text, window) for segment_hash, text, window in block if window
    ]:
        segment_hashes, patterns, windows = map(list, zip(*long_segments))
        yield PatternIndex(patterns, edit_percent, windows), np.array(segment_hashes)
    if short_segments := {
        segment_hash: text for segment_hash, text, window in block if not window
    }:
        yield PhraseIndex(list(short_segments.values())), np.array(list(short_segments))


def _find_matches(texts: DataFrame, search_fn: _SearchFn) -> DataFrame:
    def search_batch(batch: pa.RecordBatch) -> list:
        row_indices, segment_hashes, edits = search_fn(batch["text"])
        return [batch["key"].take(row_indices), segment_hashes, edits]

    return map_slices(texts, search_batch, "key bigint, segment bigint, edits bigint")


def _has_match(search_fn: _SearchFn) -> Column:
    return map_column(
        whole_text(),
        lambda texts: pa.array(np.isin(range(len(texts)), search_fn(texts)[0])),
        "boolean",
    )
