"""Find and remove exact and near-duplicate passages, both across documents and within a document.

1. Group each document's shingles into compact windows, once per hash function.
2. Join each window to the first window with the same signature, so the number of matches is linear rather than
   quadratic in the number of documents that share a passage.
3. Use an interval join to find candidate spans where enough hash functions agree on one source.
4. Verify the candidates and their context against the words of both documents.

The first document with a signature may contain only part of a passage, masking the document that contains all of it.
The search therefore continues for spans that step 4 left unresolved but that share enough signatures with an earlier one:

5. Count the shingles around these spans. Where previously seen shingles could form a passage with a word that is
   not yet removed, select the rarest as probes, enough that any source of that passage must contain one.
6. Verify earlier occurrences of the probes, sampling more on each pass, until the word is removed or none remain.

Every exact duplicate is found. A near-duplicate is found if enough hash functions agree with any of its sources,
regardless of which other documents contain parts of it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    zip_with,
)

from eventweir.functions.binding import let
from eventweir.llm.batches import SLICE_BYTES, map_slices
from eventweir.llm.compact_windows import compact_windows
from eventweir.llm.corpus import Corpus
from eventweir.llm.ragged import Ragged, from_lists, ranges
from eventweir.llm.tallies import HashAggregation, map_with_hash_aggregates
from eventweir.llm.words import mix64, ngrams, word_hashes
from eventweir.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
    skew_join,
)
from eventweir.workspace import ScratchTables, session_settings

# Verification fetches words in tiles of this size, so a frequently matched document is never shuffled whole.
_TILE_WORDS = 256
# The same words may be compared in hundreds of alignments, so materialize only about this many shingles at a time.
_COMPARISON_BATCH_SIZE = 2**16

# Approximate number of occurrences sampled per probe in the first pass, and the growth factor for each later pass.
_INITIAL_SOURCE_LIMIT = 4
_SOURCE_LIMIT_GROWTH = 16
# After this many occurrences of a probe fail to match, the rest must also have the repeated-word run it depends on.
_HIGH_DOC_FREQUENCY = _INITIAL_SOURCE_LIMIT * _SOURCE_LIMIT_GROWTH

# Workers process one slice at a time, so larger batches would only waste Python worker and JVM memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

_WINDOWS_SCHEMA = "key bigint, signature array<bigint>, pivot array<int>, near array<int>, far array<int>"


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeated passages.

    Attributes:
        min_words: Minimum passage length in words.
        shingle_words: Number of words per shingle.
        similarity: Minimum Jaccard similarity between the shingles of a `min_words`-word passage and its source.
        hashes: Number of hash functions.
        min_agreeing: Number of hash functions that must agree for a span to be verified. The defaults give 97%
            recall for minimum-length passages at the similarity threshold, and higher recall for all others.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_agreeing: int = 2

    def __post_init__(self) -> None:
        has_valid_bounds = (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_agreeing <= self.hashes
        )
        if not has_valid_bounds or not 0 < self.similarity <= 1:
            raise ValueError(f"inconsistent settings: {self}")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Number of shingles two minimum-length passages must share to meet the similarity threshold."""
        return math.ceil(
            2 * self.width * self.similarity / (1 + self.similarity) - 1e-9
        )


def repeated_passages(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return one row per repeated passage: `doc_id`, the word range [`start`, `end`) and `source_ids`.

    A source is a document with a smaller id, or the same document if the passage occurs at least `min_words` words
    earlier, so first occurrences are excluded. Overlapping or adjacent passages are merged. Texts shorter than
    `min_words` words, including empty and null ones, have no passages. Duplicate rows have their passages listed once.
    """
    corpus = Corpus(docs)
    return corpus.as_ids(_find_passages(corpus, config), "key").withColumnRenamed(
        "key", "doc_id"
    )


def cut_repeated_passages(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_removed_words`, `source_ids`, removed `passages` and remaining `text`.

    Each word is removed with its trailing whitespace. Texts without repeated passages, including nulls, are returned
    unchanged, except that the output is always valid UTF-8.
    """
    return _cut_passages(Corpus(docs), config).selectExpr(
        "doc_id",
        "aggregate(passages, 0L, (words, p) -> words + p.end - p.start) AS n_removed_words",
        "sort_array(array_distinct(flatten(passages.source_ids))) AS source_ids",
        "passages",
        "make_valid_utf8(remainder) AS text",
    )


def drop_repeated_passages(
    docs: DataFrame,
    config: RepeatConfig = RepeatConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove repeated passages from `text`, dropping a row only if the removal leaves it with no words.

    If `length_column` exists in `docs`, it is updated to the remaining character count of each modified text.
    """
    deduplicated = _cut_passages(Corpus(docs), config).where(
        r"size(passages) = 0 OR remainder RLIKE r'\S'"
    )
    row = col("row").withField("text", col("remainder"))
    if length_column in docs.columns:
        row = row.withField(
            length_column,
            F.length("remainder").cast(docs.schema[length_column].dataType),
        )
    return deduplicated.select(
        when(F.size("passages") > 0, row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _cut_passages(corpus: Corpus, config: RepeatConfig) -> DataFrame:
    sorted_passages = sort_array(
        collect_list(struct("start", "end", "source_ids"))
    ).alias("passages")
    passages = _find_passages(corpus, config)
    n_sources = passages.selectExpr("coalesce(sum(size(source_ids)), 0)").first()[0]
    passages_by_doc = broadcast_if_small(
        passages.groupBy("key").agg(sorted_passages), at_most=n_sources
    )
    rows = corpus.rows.drop("text").join(passages_by_doc, "key", "left")

    def remove_passages(words: Column) -> Column:
        starts = array_prepend("passages.end", 0)
        ends = array_append("passages.start", F.size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    remaining_words = let(
        regexp_extract_all("row.text", lit(r"(?:^\s+)?\S+\s*"), 0), remove_passages
    )
    remainder = when(col("passages").isNull(), col("row.text")).otherwise(
        array_join(remaining_words, "")
    )
    return rows.withColumns(
        {"remainder": remainder, "passages": coalesce("passages", array())}
    )


def _find_passages(corpus: Corpus, config: RepeatConfig) -> DataFrame:
    with ScratchTables() as scratch, session_settings(
        corpus.texts.sparkSession, _SMALL_BATCH_CONF
    ):
        windows, count = scratch.measure(
            _windows(corpus.texts, config), "sum(size(signature))"
        )
        shared_windows = scratch.write(_find_shared_windows(windows, count))
        scratch.release(windows)

        candidates = scratch.write(
            _bundle_candidates(
                _find_candidates(_find_minhash_matches(shared_windows, config), config)
            )
        )
        verified = scratch.write(
            _verify_candidates(_attach_word_hashes(candidates, corpus, scratch), config)
        )
        shared_runs, count = scratch.measure(
            _find_shared_runs(shared_windows, verified, config), "sum(size(starts))"
        )
        scratch.release(shared_windows, candidates)
        unresolved_runs = scratch.write(
            _find_unresolved_runs(shared_runs, count, config)
        )
        shingles, count = scratch.measure(
            _extract_shingles(unresolved_runs, corpus, config), "sum(size(shingles))"
        )
        scratch.release(shared_runs, unresolved_runs)
        repeated_shingles = scratch.write(_held(shingles, count, config))
        scratch.release(shingles)

        verified = _add_passages_from_other_sources(
            verified, repeated_shingles, corpus, config, scratch
        )
        return scratch.keep(
            scratch.write(_merge_spans(corpus.as_ids(verified, "source")))
        )


def _windows(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Compute each document's compact windows as parallel arrays. Minimum-length passages that start `near` to
    `far` words before a `pivot` share its `signature`; longer passages are composed of these. A signature modulo
    the number of hash functions identifies the function that produced it.
    """

    def build_windows(batch: pa.RecordBatch) -> list:
        shingles = ngrams(word_hashes(batch["text"]), config.shingle_words)
        parts = []
        for hash_idx in range(config.hashes):
            hashes = mix64(shingles.values + np.uint64(hash_idx))
            left, pivot, right = compact_windows(
                Ragged(hashes, shingles.offsets), config.width
            )
            near = np.maximum(pivot + config.width - right, 0)
            far = np.minimum(pivot - left, config.width - 1)
            signature = (
                hashes[pivot].view(np.int64) // (2 * config.hashes) * config.hashes
                + hash_idx
            )
            parts.append(np.stack([pivot, signature, near, far]))
        windows = np.concatenate(parts, axis=1)
        pivot, signature, near, far = windows[:, np.argsort(windows[0])]
        row = shingles.rows_at(pivot)
        return _group_by_row(
            batch["key"], row, signature, pivot - shingles.offsets[row], near, far
        )

    return map_slices(texts, build_windows, _WINDOWS_SCHEMA)


def _find_shared_windows(windows: DataFrame, n_windows: int) -> DataFrame:
    """Return windows with a duplicate signature, adding the first document with that signature as `source`.

    `recurs` is true if an earlier window in the same document has the same signature.
    """

    def select_shared(
        batch: pa.RecordBatch, indices: np.ndarray, aggregates: pa.Table
    ) -> list:
        row = from_lists(batch["signature"]).rows_at(indices)
        signature, *other_columns = (
            from_lists(batch[name]).values[indices]
            for name in ("signature", "pivot", "near", "far")
        )
        recurs = _first_index_in_row(signature, row) < np.arange(len(row))
        return _group_by_row(
            batch["key"],
            row,
            signature,
            *other_columns,
            recurs,
            aggregates["first"].to_numpy(),
        )

    aggregation = HashAggregation(lambda batch: _hash_entries(batch, "signature"))
    return map_with_hash_aggregates(
        windows,
        n_windows,
        aggregation,
        select_shared,
        f"{_WINDOWS_SCHEMA}, recurs array<boolean>, source array<bigint>",
    )


def _hash_entries(batch: pa.RecordBatch, column: str) -> dict[str, np.ndarray]:
    hashes = from_lists(batch[column])
    return {
        "hash": hashes.values,
        "first": np.repeat(batch["key"].to_numpy(), hashes.lengths),
    }


def _group_by_row(keys: pa.Array, row: np.ndarray, *columns: np.ndarray) -> list:
    """Group by the ascending `row` indices, returning each row's key and one list of values per column."""
    group_starts = _run_starts(row)
    return [keys.take(row[group_starts]), *_split_into_lists(group_starts, *columns)]


def _run_starts(*labels: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal labels."""
    is_run_start = np.ones(len(labels[0]), bool)
    is_run_start[1:] = np.any([label[1:] != label[:-1] for label in labels], axis=0)
    return np.flatnonzero(is_run_start)


def _split_into_lists(starts: np.ndarray, *columns: np.ndarray) -> list[pa.ListArray]:
    """Split each column into lists that begin at the indices in `starts`."""
    return [
        Ragged(column, np.append(starts, len(column))).to_arrow() for column in columns
    ]


def _first_index_in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each hash, return the flat index of its first occurrence in the same row."""
    salted = hashes.view(np.uint64) + mix64(row.astype(np.uint64))
    _, first_indices, inverse = np.unique(
        salted, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _is_earlier_sql(config: RepeatConfig) -> str:
    """Build a SQL predicate: the `source` passage at offset `shift` precedes the one in `key` without overlapping it."""
    return f"source < key OR source = key AND shift <= -{config.min_words}"


def _find_minhash_matches(shared_windows: DataFrame, config: RepeatConfig) -> DataFrame:
    """Find ranges [`first`, `last`] of passage starts whose MinHash matches `source` at offset `shift`."""
    shared_windows = shared_windows.selectExpr(
        "key", "inline(arrays_zip(signature, pivot, near, far, recurs, source))"
    )
    source_windows = shared_windows.where("key = source AND NOT recurs").selectExpr(
        "signature", "struct(pivot, near, far) AS origin"
    )
    matches = skew_join(
        shared_windows.where("key != source OR recurs"), source_windows, ["signature"]
    ).selectExpr(
        "key",
        "source",
        "origin.pivot - pivot AS shift",
        "pivot - least(far, origin.far) AS first",
        "pivot - greatest(near, origin.near) AS last",
    )
    return matches.where("first <= last").where(_is_earlier_sql(config))


def _find_candidates(matches: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return the candidate word range [`start`, `end`) for each source and alignment.

    Intervals from the same hash function never overlap, so a sweep over their endpoints counts the agreeing functions.
    They need not agree on the alignment, since inserting or deleting a word changes it. Padding on both sides lets
    verification reach the passage boundaries, where the hashes may differ by chance.
    """
    endpoints = matches.selectExpr(
        "key", "source", "shift", "stack(2, first, 1, last + 1, -1) AS (at, change)"
    )
    sweep_window = "OVER (PARTITION BY key, source ORDER BY at, change, shift)"
    overlap_counts = endpoints.selectExpr(
        "*",
        f"sum(change) {sweep_window} AS agreeing",
        f"lead(at) {sweep_window} AS until",
    )
    candidate_groups = overlap_counts.where(
        f"agreeing >= {config.min_agreeing} AND at < until"
    ).groupBy("key", "source", "shift")
    margin = config.min_words
    return candidate_groups.agg(
        expr(f"greatest(min(at) - {margin}, 0) AS start"),
        expr(f"max(until) + {config.min_words + margin} AS end"),
    )


def _bundle_candidates(candidates: DataFrame) -> DataFrame:
    """Group `alignments` that start in the same pair of tiles, so their words are fetched only once."""
    source_start = "greatest(start + shift, 0)"
    tiles = (
        f"start div {_TILE_WORDS} AS tile",
        f"{source_start} div {_TILE_WORDS} AS source_tile",
    )
    bundles = candidates.selectExpr("*", *tiles).groupBy(
        "key", "source", "tile", "source_tile"
    )
    return bundles.agg(
        expr("min(start) AS own_start"),
        expr("max(end) AS own_end"),
        expr(f"min({source_start}) AS source_start"),
        expr("max(end + shift) AS source_end"),
        expr("collect_list(struct(shift, start, end)) AS alignments"),
    ).drop("tile", "source_tile")


def _attach_word_hashes(
    bundles: DataFrame, corpus: Corpus, scratch: ScratchTables
) -> DataFrame:
    """Add word hashes to each bundle: `words` starting at `own_start` and `source_words` starting at `source_start`."""
    target_fields = "true, key, own_start, own_end"
    source_fields = "false, source, source_start, source_end"
    sides = bundles.selectExpr(
        "*",
        f"stack(2, {target_fields}, {source_fields}) AS (is_own, holder, low, high)",
    )
    required_tiles = sides.selectExpr(
        "*",
        f"explode(sequence(low - low % {_TILE_WORDS}, high - 1, {_TILE_WORDS})) AS tile",
    )
    required_tiles = required_tiles.withColumn(
        "alignments", expr("if(is_own AND tile <= low, alignments, NULL)")
    )
    doc_keys = scratch.write(sides.selectExpr("holder AS key").distinct())
    fetched_tiles = skew_join(
        required_tiles, _split_into_tiles(corpus.texts_of(doc_keys)), ["holder", "tile"]
    ).withColumn(
        "words",
        expr("slice(words, greatest(low - tile, 0) + 1, high - greatest(low, tile))"),
    )

    def concat_tiles(condition: str) -> Column:
        return expr(
            f"flatten(sort_array(collect_list(if({condition}, struct(tile, words), NULL))).words)"
        )

    return fetched_tiles.groupBy("key", "source", "own_start", "source_start").agg(
        concat_tiles("is_own").alias("words"),
        concat_tiles("NOT is_own").alias("source_words"),
        F.first("alignments", ignorenulls=True).alias("alignments"),
    )


def _split_into_tiles(texts: DataFrame) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> list:
        words = word_hashes(batch["text"])
        tiles = ranges(np.zeros(len(words), np.int64), -(-words.lengths // _TILE_WORDS))
        row = tiles.row_numbers()
        start = tiles.values * _TILE_WORDS
        offsets = np.append(words.offsets[row] + start, len(words.values))
        return [
            batch["key"].take(row),
            start,
            Ragged(words.values.astype(np.int32), offsets).to_arrow(),
        ]

    return map_slices(texts, split_batch, "holder bigint, tile int, words array<int>")


def _verify_candidates(bundles: DataFrame, config: RepeatConfig) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> list:
        target_shingles, source_shingles = (
            ngrams(from_lists(batch[side]), config.shingle_words)
            for side in ("words", "source_words")
        )
        bundle_idx = np.repeat(
            np.arange(len(batch)), batch["alignments"].value_lengths().to_numpy()
        )
        shift, start, end = (
            field.to_numpy() for field in batch["alignments"].flatten().flatten()
        )
        key, source, target_start, source_start = (
            column.to_numpy()[bundle_idx] for column in batch.columns[:4]
        )
        target_offset = start - target_start
        source_offset = start + shift - source_start
        length = np.minimum(
            end - start - config.shingle_words + 1,
            target_shingles.lengths[bundle_idx] - target_offset,
        ).clip(0)
        max_lookahead = np.where(key == source, -shift - config.min_words, config.width)
        spans = []
        for chunk in np.split(
            np.arange(len(bundle_idx)),
            np.flatnonzero(np.diff(length.cumsum() // _COMPARISON_BATCH_SIZE)) + 1,
        ):
            sides = ((target_shingles, target_offset), (source_shingles, source_offset))
            slices = [
                _slice_with_padding(
                    rows, bundle_idx[chunk], offset[chunk], length[chunk]
                )
                for rows, offset in sides
            ]
            row, span_start, span_end = find_similar_spans(
                *slices, max_lookahead[chunk], config
            )
            spans.append([chunk[row], span_start, span_end])
        row, span_start, span_end = np.hstack(spans)
        return [key[row], source[row], start[row] + span_start, start[row] + span_end]

    return map_slices(
        bundles,
        verify_batch,
        "key bigint, source bigint, start int, end int",
        by="words",
        size=2**18,
    )


def _slice_with_padding(
    rows: Ragged, row: np.ndarray, start: np.ndarray, length: np.ndarray
) -> Ragged:
    """Slice `length` values from each `row` beginning at `start`, padding out-of-bounds positions with 0."""
    indices = ranges(rows.offsets[row] + start, length)
    row_start = np.repeat(rows.offsets[row], length)
    row_end = np.repeat(rows.offsets[row + 1], length)
    in_bounds = (indices.values >= row_start) & (indices.values < row_end)
    values = np.zeros(len(indices.values), rows.values.dtype)
    values[in_bounds] = rows.values[indices.values[in_bounds]]
    return Ragged(values, indices.offsets)


def find_similar_spans(
    target: Ragged, source: Ragged, max_lookahead: np.ndarray, config: RepeatConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare aligned, equal-length rows of shingles and return the row, start and end of each repeated passage.

    A shingle is shared if the source has it at the same position, or within the number of word insertions or
    deletions that the similarity threshold allows. Each row's `max_lookahead` caps the forward offset, which
    prevents overlapping matches within a text. A passage starts and ends with a shared shingle.
    """
    rows = target.row_numbers().astype(np.uint64)
    target_shingles = target.values + rows
    source_shingles = source.values + rows
    max_lookahead = max_lookahead.clip(0, config.width).astype(
        np.min_scalar_type(config.width)
    )
    is_shared = target_shingles == source_shingles
    max_lookahead = np.repeat(max_lookahead, target.lengths)
    for offset in range(1, config.width - config.min_shared + 1):
        is_shared[offset:] |= target_shingles[offset:] == source_shingles[:-offset]
        is_shared[:-offset] |= (
            target_shingles[:-offset] == source_shingles[offset:]
        ) & (max_lookahead[:-offset] >= offset)
    return _spans_from_mask(Ragged(is_shared, target.offsets), config)


def _spans_from_mask(
    is_shared: Ragged, config: RepeatConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each passage in the mask. Adding shared shingles never reduces coverage."""
    prefix_sum = np.concatenate([[0], np.cumsum(is_shared.values)])
    starts = np.flatnonzero(
        prefix_sum[config.width :] - prefix_sum[: -config.width] >= config.min_shared
    )
    row = is_shared.rows_at(starts)
    in_bounds = starts + config.width <= is_shared.offsets[row + 1]
    starts, row = starts[in_bounds], row[in_bounds]
    if not len(starts):
        return row, starts, starts
    is_boundary = (starts[1:] - starts[:-1] > config.width) | (row[1:] > row[:-1])
    is_span_start = np.concatenate([[True], is_boundary])
    is_span_end = np.concatenate([is_boundary, [True]])

    shared_indices = np.flatnonzero(is_shared.values)
    row = row[is_span_start]
    start = shared_indices[prefix_sum[starts[is_span_start]]] - is_shared.offsets[row]
    end = (
        shared_indices[prefix_sum[starts[is_span_end] + config.width] - 1]
        + config.shingle_words
        - is_shared.offsets[row]
    )
    meets_min_length = end - start >= config.min_words
    return row[meets_min_length], start[meets_min_length], end[meets_min_length]


def _find_shared_runs(
    shared_windows: DataFrame, verified: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Find each document's runs of passage starts with enough shared `signatures` (one per hash function, 0 if unshared).

    `is_open` marks unresolved runs: enough of their signatures occur earlier, but no verified passage covers them.
    """

    def sweep_intervals(batch: pa.RecordBatch) -> list:
        signature, pivot, near, far, recurs, source, start, end = (
            np.asarray(c.flatten()) for c in batch.columns[1:]
        )
        window_row, passage_row = (
            from_lists(batch[name]).row_numbers() for name in ("pivot", "start")
        )
        row = np.concatenate([window_row, window_row, passage_row, passage_row])
        position = np.concatenate(
            [pivot - far, pivot - near + 1, start, end - config.min_words + 1]
        )
        order = np.argsort((row << 32) + position)

        def build_events(
            window_values: np.ndarray, passage_value: int = 0, end_sign: int = -1
        ) -> np.ndarray:
            passage_values = np.full(len(start), passage_value)
            return np.concatenate(
                [
                    window_values,
                    end_sign * window_values,
                    passage_values,
                    end_sign * passage_values,
                ]
            )[order]

        n_shared = build_events(np.ones_like(pivot)).cumsum()
        n_passages = build_events(np.zeros_like(pivot), 1).cumsum()
        n_seen_earlier = build_events(
            (batch["key"].to_numpy()[window_row] != source) | recurs
        ).cumsum()
        row = row[order]
        position = position[order]
        is_unresolved = (n_seen_earlier >= config.min_agreeing) & (n_passages == 0)
        run_idx = np.flatnonzero(
            (n_shared[:-1] >= config.min_agreeing) & (np.diff(position) > 0)
        )
        by_hash_function = (
            np.where(signature % config.hashes == hash_idx, signature, 0)
            for hash_idx in range(config.hashes)
        )
        signatures = [
            np.bitwise_xor.accumulate(build_events(values, end_sign=1))[run_idx]
            for values in by_hash_function
        ]
        key, *runs = _group_by_row(
            batch["key"],
            row[run_idx],
            position[run_idx],
            position[run_idx + 1],
            is_unresolved[run_idx],
        )
        return [
            key,
            *runs,
            *_split_into_lists(
                _run_starts(row[run_idx]) * config.hashes,
                np.column_stack(signatures).ravel(),
            ),
        ]

    spans_by_doc = verified.groupBy("key").agg(
        collect_list("start").alias("start"), collect_list("end").alias("end")
    )
    schema = "key bigint, starts array<int>, ends array<int>, is_open array<boolean>, signatures array<bigint>"
    return map_slices(
        shared_windows.join(spans_by_doc, "key", "left"),
        sweep_intervals,
        schema,
        by="pivot",
        size=2**16,
    )


def _find_unresolved_runs(
    shared_runs: DataFrame, n_runs: int, config: RepeatConfig
) -> DataFrame:
    """Return each document's runs with a sketch that is unresolved in one location and also occurs in an earlier one.

    A sketch is a hash of `min_agreeing` of a run's signatures; each combination of them produces one sketch.
    """
    hash_combinations = np.array(
        list(combinations(range(config.hashes), config.min_agreeing))
    )

    def compute_sketches(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        signatures = (
            from_lists(batch["signatures"])
            .values.view(np.uint64)
            .reshape(-1, config.hashes)
        )
        run_idx, combination_idx = np.nonzero(
            (signatures != 0)[:, hash_combinations].all(axis=2)
        )
        sketch = np.zeros(len(run_idx), np.uint64)
        for hash_idx in hash_combinations.T:
            sketch = mix64(sketch + signatures[run_idx, hash_idx[combination_idx]])
        return run_idx, sketch.view(np.int64)

    def build_entries(batch: pa.RecordBatch) -> dict:
        (run_idx, sketch), starts = compute_sketches(batch), from_lists(batch["starts"])
        key = np.repeat(batch["key"].to_numpy(), starts.lengths)[run_idx]
        is_resolved = ~np.asarray(batch["is_open"].flatten())[run_idx]
        return {
            "hash": sketch,
            "first": key,
            "start": starts.values[run_idx],
            "last_open": pa.array(key, mask=is_resolved),
            "open_end": pa.array(
                from_lists(batch["ends"]).values[run_idx], mask=is_resolved
            ),
        }

    def select_runs(
        batch: pa.RecordBatch, indices: np.ndarray, aggregates: pa.Table
    ) -> list:
        run_idx = compute_sketches(batch)[0][indices]
        starts = from_lists(batch["starts"])
        ends = from_lists(batch["ends"])
        run_idx = run_idx[_run_starts(run_idx)]
        return _group_by_row(
            batch["key"],
            starts.rows_at(run_idx),
            starts.values[run_idx],
            ends.values[run_idx],
        )

    repeats_across_docs = pc.field("first") < pc.field("last_open")
    repeats_within_doc = pc.field("start") + config.min_shared < pc.field("open_end")
    aggregation = HashAggregation(
        build_entries,
        {"start": "min", "last_open": "max", "open_end": "max"},
        repeats_across_docs | repeats_within_doc,
    )
    schema = "key bigint, starts array<int>, ends array<int>"
    return map_with_hash_aggregates(
        shared_runs, n_runs * len(hash_combinations), aggregation, select_runs, schema
    )


def _extract_shingles(
    unresolved_runs: DataFrame, corpus: Corpus, config: RepeatConfig
) -> DataFrame:
    """Extract the `shingles` in and around unresolved runs, one row per consecutive sequence starting at `place`."""

    def extract_batch(batch: pa.RecordBatch) -> list:
        shingles = ngrams(word_hashes(batch["text"]), config.shingle_words)
        runs = from_lists(batch["starts"])
        doc_start = shingles.offsets[runs.row_numbers()]
        doc_end = shingles.offsets[runs.row_numbers() + 1]
        starts = doc_start + runs.values - config.min_words
        ends = (
            doc_start
            + from_lists(batch["ends"]).values
            + config.width
            + config.min_words
        )
        indices = np.flatnonzero(
            _mask_from_ranges(
                np.maximum(starts, doc_start),
                np.minimum(ends, doc_end),
                len(shingles.values),
            )
        )
        row = shingles.rows_at(indices)
        position = indices - shingles.offsets[row]
        shingle = shingles.values[indices].view(np.int64)
        run_starts = _run_starts(row, position - np.arange(len(position)))
        return [
            batch["key"].take(row[run_starts]),
            position[run_starts],
            *_split_into_lists(run_starts, shingle),
        ]

    texts = corpus.texts_of(unresolved_runs.select("key")).join(unresolved_runs, "key")
    return map_slices(
        texts, extract_batch, "key bigint, place int, shingles array<bigint>"
    )


def _held(shingles: DataFrame, n_shingles: int, config: RepeatConfig) -> DataFrame:
    """Return repeated `shingles` and their frequencies (`holders`), one row per consecutive sequence starting at `place`.

    `is_first` marks a shingle's first occurrence; `is_later` marks occurrences that can count as a repeat of it.
    """

    def select_repeated(
        batch: pa.RecordBatch, indices: np.ndarray, aggregates: pa.Table
    ) -> list:
        rows = from_lists(batch["shingles"])
        row = rows.rows_at(indices)
        shingle = rows.values[indices]
        key = batch["key"].to_numpy()[row]
        position = batch["place"].to_numpy()[row] + indices - rows.offsets[row]
        first_doc_idx = np.flatnonzero(key == aggregates["first"].to_numpy())
        first_doc_idx = first_doc_idx[np.argsort(position[first_doc_idx])]
        gap = np.full(len(indices), config.min_words)
        gap[first_doc_idx] = (
            position[first_doc_idx]
            - position[
                first_doc_idx[
                    _first_index_in_row(shingle[first_doc_idx], key[first_doc_idx])
                ]
            ]
        )
        is_first = gap == 0
        is_later = gap >= config.min_words
        run_starts = _run_starts(
            row, position - np.arange(len(position)), is_first, is_later
        )
        run_columns = [
            column[run_starts] for column in (key, position, is_first, is_later)
        ]
        return [
            *run_columns,
            *_split_into_lists(run_starts, shingle, aggregates["holders"].to_numpy()),
        ]

    schema = "key bigint, place int, is_first boolean, is_later boolean, shingles array<bigint>, holders array<bigint>"
    return map_with_hash_aggregates(
        shingles,
        n_shingles,
        HashAggregation(lambda batch: _hash_entries(batch, "shingles")),
        select_repeated,
        schema,
    )


def _add_passages_from_other_sources(
    verified: DataFrame,
    repeated_shingles: DataFrame,
    corpus: Corpus,
    config: RepeatConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Add passages whose source is not the first occurrence of their signatures.

    A document is processed until it has no probes left or all occurrences of its probes have been checked. A frequent
    passage is therefore resolved from a small sample of its occurrences, avoiding an all-pairs comparison.
    """
    seen_shingles = scratch.write(
        _find_previously_seen_shingles(repeated_shingles, config)
    )
    source_limit = _INITIAL_SOURCE_LIMIT
    while True:
        probes, count = scratch.measure(
            _build_probes(seen_shingles, verified, source_limit, config)
        )
        if not count:
            return verified
        sources = scratch.write(
            _sample_probe_sources(
                repeated_shingles, probes, count, source_limit, config
            )
        )
        candidates = scratch.write(_find_probe_candidates(probes, sources, config))
        verified = verified.unionByName(
            scratch.write(
                _verify_candidates(
                    _attach_word_hashes(candidates, corpus, scratch), config
                )
            )
        )
        pending_keys, count = scratch.measure(
            probes.where(f"holders > {source_limit}").select("key").distinct()
        )
        scratch.release(probes, sources, candidates)
        if not count:
            return verified
        previous_shingles = seen_shingles
        seen_shingles = scratch.write(
            seen_shingles.join(
                broadcast_if_small(pending_keys, count), "key", "left_semi"
            )
        )
        scratch.release(previous_shingles)
        source_limit *= _SOURCE_LIMIT_GROWTH


def _find_previously_seen_shingles(
    repeated_shingles: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Collect previously seen `shingles` per document, keeping documents with enough of them to form a passage.

    The shingles are stored as consecutive runs, each with a start position (`place`) and a `length`.
    """
    repeats_by_doc = repeated_shingles.where("is_later").groupBy("key")
    seen_shingles = repeats_by_doc.agg(
        collect_list(struct("place", "shingles", "holders")).alias("seen")
    )
    return seen_shingles.selectExpr(
        "key",
        "seen.place",
        "transform(seen, run -> size(run.shingles)) AS length",
        "flatten(seen.shingles) AS shingles",
        "flatten(seen.holders) AS holders",
    ).where(f"size(shingles) >= {config.min_shared}")


def _build_probes(
    seen_shingles: DataFrame,
    verified: DataFrame,
    source_limit: int,
    config: RepeatConfig,
) -> DataFrame:
    """Return each probe's `shingle`, frequency (`holders`) and the `companion` a source must have nearby (0 if none).

    Each row covers positions `first` through `last`, which differ only within a repeated-word run.
    """

    def select_probes(batch: pa.RecordBatch) -> list:
        run_starts, lengths, shingles, frequencies, starts, ends = (
            from_lists(column) for column in batch.columns[1:]
        )
        positions = Ragged(
            ranges(run_starts.values, lengths.values).values, shingles.offsets
        )
        documents = zip(
            *(
                column.rows()
                for column in (positions, shingles, frequencies, starts, ends)
            )
        )
        probes_by_doc = [
            _select_document_probes(*document, source_limit, config)
            for document in documents
        ]
        indices, companion = np.hstack(
            [
                probes + [[offset], [0]]
                for probes, offset in zip(probes_by_doc, positions.offsets)
            ]
        )
        row = positions.rows_at(indices)
        position = positions.values[indices]
        shingle = shingles.values[indices]
        first, last = _run_bounds(position, row, shingle, companion)
        probe_columns = [
            column[first]
            for column in (shingle, frequencies.values[indices], companion)
        ]
        return [
            batch["key"].take(row[first]),
            position[first],
            position[last],
            *probe_columns,
        ]

    spans_by_doc = verified.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("cut")
    )
    rows = seen_shingles.join(spans_by_doc, "key", "left").select(
        *seen_shingles.columns, "cut.start", "cut.end"
    )
    schema = "key bigint, first int, last int, shingle bigint, holders bigint, companion bigint"
    return map_slices(rows, select_probes, schema, by="shingles", size=2**18)


def _run_bounds(
    positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive positions with equal labels."""
    order = np.lexsort([positions, *labels])
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (np.diff(positions[order]) != 1) | np.diff(
        np.stack(labels)[:, order]
    ).any(axis=0)
    return order[is_run_start], order[np.roll(is_run_start, -1)]


def _select_document_probes(
    positions: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    source_limit: int,
    config: RepeatConfig,
) -> np.ndarray:
    """Return the index and companion of each probe, given a document's previously seen shingles and removed spans.

    A repeated-word run matches every other run of that word at every alignment. Unless the run forms a passage by
    itself, a source must also share a neighboring shingle, so the neighbors become the probes, with the run's shingle
    as their companion. They also replace frequent probes that need the run to form a passage, such as a common line
    following it.
    """
    size = positions.max() + config.min_words
    radius = 2 * (config.width - config.min_shared) + 1
    is_removed = _mask_from_ranges(starts, ends, size)
    is_probe = _probe_mask(positions, frequencies, is_removed, config)
    replacements = []
    if not is_probe.any():
        return np.empty((2, 0), np.int64)
    ordered_shingles = shingles[np.argsort(positions)]
    is_frequent = np.minimum(frequencies, source_limit) > _HIGH_DOC_FREQUENCY
    run_shingles = set(
        ordered_shingles[1:][ordered_shingles[1:] == ordered_shingles[:-1]].tolist()
    )

    def replace_with_neighbors(shingle: int, is_replaced: np.ndarray) -> None:
        run_positions = positions[shingles == shingle]
        probe_positions = positions[is_replaced]
        is_neighbor = _mask_from_ranges(
            run_positions - radius, run_positions + radius + 1, size
        )
        is_neighbor &= _mask_from_ranges(
            probe_positions - 3 * config.min_words,
            probe_positions + 3 * config.min_words,
            size,
        )
        neighbor_indices = np.flatnonzero(
            is_neighbor[positions] & (shingles != shingle)
        )
        replacements.append([neighbor_indices, np.full(len(neighbor_indices), shingle)])
        is_probe[is_replaced] = False

    for shingle in run_shingles.intersection(shingles[is_probe].tolist()):
        run_positions = positions[shingles == shingle]
        if not len(
            _newly_cut_words(
                _mask_from_indices(run_positions, size), is_removed, config
            )
        ):
            replace_with_neighbors(shingle, is_probe & (shingles == shingle))
    frequent_positions = positions[is_probe & is_frequent]
    is_near = _mask_from_ranges(
        frequent_positions - config.min_words,
        frequent_positions + config.min_words,
        size,
    )[positions]
    for shingle in sorted(run_shingles.intersection(shingles[is_near].tolist())):
        other_positions = positions[shingles != shingle]
        needs_run = ~_uncut_passage_mask(
            _mask_from_indices(other_positions, size), is_removed, config
        )[positions]
        if (
            is_replaced := is_probe & is_frequent & needs_run & (shingles != shingle)
        ).any():
            replace_with_neighbors(shingle, is_replaced)
    standalone_probes = np.flatnonzero(is_probe)
    companion_probes = (
        [np.unique(np.hstack(replacements), axis=1)] if replacements else []
    )
    return np.hstack(
        [[standalone_probes, np.zeros_like(standalone_probes)], *companion_probes]
    )


def _uncut_passage_mask(
    is_shared: np.ndarray, is_removed: np.ndarray, config: RepeatConfig
) -> np.ndarray:
    """Return a mask of the passages formed by `is_shared` that contain at least one word not yet removed."""
    _, starts, ends = _spans_from_mask(
        Ragged(is_shared, np.array([0, len(is_shared)])), config
    )
    remaining_prefix_sum = np.append(0, np.cumsum(~is_removed))
    has_remaining_words = remaining_prefix_sum[ends] > remaining_prefix_sum[starts]
    return _mask_from_ranges(
        starts[has_remaining_words], ends[has_remaining_words], len(is_removed)
    )


def _newly_cut_words(
    is_shared: np.ndarray, is_removed: np.ndarray, config: RepeatConfig
) -> np.ndarray:
    """Return the positions of the additional words that a source with the `is_shared` shingles would remove."""
    _, starts, ends = _spans_from_mask(
        Ragged(is_shared, np.array([0, len(is_shared)])), config
    )
    return (
        np.flatnonzero(_mask_from_ranges(starts, ends, len(is_removed)) & ~is_removed)
        if len(starts)
        else starts
    )


def _probe_mask(
    positions: np.ndarray,
    frequencies: np.ndarray,
    is_removed: np.ndarray,
    config: RepeatConfig,
) -> np.ndarray:
    """Select rare shingles as probes until the unselected ones cannot remove any additional words."""
    size = len(is_removed)
    is_unselected = _mask_from_indices(positions, size)
    while True:
        word_positions = _newly_cut_words(is_unselected, is_removed, config)
        if not len(word_positions):
            return ~is_unselected[positions]
        is_near = (
            is_unselected
            & _mask_from_ranges(
                word_positions - config.min_words,
                word_positions + config.min_words,
                size,
            )
        )[positions]
        is_rare = is_near & (frequencies <= 2 * frequencies[is_near].min())
        covers_word = (
            is_rare
            & _mask_from_ranges(
                word_positions - config.shingle_words + 1, word_positions + 1, size
            )[positions]
        )
        is_unselected[positions[covers_word if covers_word.any() else is_rare]] = False


def _mask_from_indices(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask


def _mask_from_ranges(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open ranges."""
    start_counts, end_counts = (
        np.bincount(np.minimum(np.maximum(bounds, 0), size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return (start_counts - end_counts).cumsum()[:-1] > 0


def _sample_probe_sources(
    repeated_shingles: DataFrame,
    probes: DataFrame,
    n_probes: int,
    source_limit: int,
    config: RepeatConfig,
) -> DataFrame:
    """Sample each probe's first occurrence and about `source_limit` others, or all of them if within the limit.

    Each row covers positions `first_origin` through `last_origin`. Occurrences are emitted with companion 0 and
    with each nearby `companion`, limited to the combinations that a probe requires.
    """
    sample_score = (
        f"pmod(xxhash64(key, place div {config.min_words}), {2**40}) / {2**40}"
    )
    repeated_shingles = repeated_shingles.selectExpr(
        "*", "posexplode(shingles) AS (step, shingle)"
    ).selectExpr(
        "key",
        "place + step AS place",
        "shingle",
        "holders[step] AS holders",
        "is_first",
    )
    sampled = repeated_shingles.where(
        f"is_first OR {sample_score} * holders < {source_limit}"
    ).select("key", "place", "shingle")
    sampled = prefilter_by_keys(sampled, probes.select("shingle").distinct(), n_probes)
    block = f"place div {4 * (config.width - config.min_shared) + 1}"
    companions = (
        probes.where("companion != 0").selectExpr("companion AS shingle").distinct()
    )
    runs = lookup_join(repeated_shingles, companions, ["shingle"], "left_semi")
    runs = runs.selectExpr("key", "shingle", f"{block} AS block").distinct()
    nearby_companions = runs.withColumn(
        "block", expr("explode(sequence(block - 1, block + 1))")
    )
    nearby_companions = nearby_companions.groupBy("key", "block").agg(
        collect_set("shingle").alias("companions")
    )
    sampled = sampled.selectExpr("*", f"{block} AS block").join(
        nearby_companions.hint("merge"), ["key", "block"], "left"
    )
    companion = "explode(array_append(coalesce(companions, array()), 0L)) AS companion"
    sampled = sampled.selectExpr("key AS source", "shingle", "place", companion)
    pair_hash = "xxhash64(shingle, companion) AS pair"
    sampled = prefilter_by_keys(
        sampled.selectExpr("*", pair_hash),
        probes.selectExpr(pair_hash).distinct(),
        n_probes,
    ).drop("pair")
    run_id = expr(
        "place - row_number() OVER (PARTITION BY source, shingle, companion ORDER BY place)"
    )
    bounds = F.min("place").alias("first_origin"), F.max("place").alias("last_origin")
    return (
        sampled.withColumn("run", run_id)
        .groupBy("source", "shingle", "companion", "run")
        .agg(*bounds)
        .drop("run")
    )


def _find_probe_candidates(
    probes: DataFrame, sources: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Generate a candidate for every alignment of a probe with an earlier occurrence.

    Two repeated-word runs join as a single row regardless of length. Their alignments are derived from their endpoints.
    """
    pairs = skew_join(probes, sources, ["shingle", "companion"]).where("source <= key")
    shifts = pairs.selectExpr(
        "*", "explode(sequence(first_origin - last, last_origin - first)) AS shift"
    )
    margin = 3 * config.min_words
    start = expr(
        f"greatest(min(greatest(first, first_origin - shift)) - {margin}, 0) AS start"
    )
    end = expr(f"max(least(last, last_origin - shift)) + {margin} AS end")
    shifts = shifts.where(_is_earlier_sql(config))
    return _bundle_candidates(shifts.groupBy("key", "source", "shift").agg(start, end))


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY key ORDER BY start, end"
    previous_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_group_starts = spans.selectExpr(
        "*", f"if(start <= {previous_max_end}, NULL, start) AS opening"
    )
    merged = with_group_starts.selectExpr(
        "key", f"max(opening) OVER ({window_spec}) AS start", "end", "source"
    ).groupBy("key", "start")
    return merged.agg(
        F.max("end").alias("end"), sort_array(collect_set("source")).alias("source_ids")
    )
