"""Similarity digests built from a document's least probable byte windows.

Each 64-byte window is ranked by how rare its entropy is in a corpus. A window that is the rarest in enough
neighbourhoods is selected as a feature, so selection depends on local content rather than position. Features
are inserted into a chain of small Bloom filters, and the similarity of two digests is their bit overlap in
excess of chance. See Roussev, "Data Fingerprinting with Similarity Digests" (2010).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventweir.llm.batches import map_column, map_slices, iter_slice_bounds, whole_text
from eventweir.llm.ragged import Ragged, from_lengths, ranges, raw_bytes, to_binary
from eventweir.llm.words import hash_runs

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1_001
# A window is a feature if it is the rarest in at least MIN_VOTES runs of NEIGHBOURHOOD consecutive windows.
NEIGHBOURHOOD = 64
MIN_VOTES = 16
FILTER_BYTES = 256
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

_FILTER_BITS = 8 * FILTER_BYTES
_NO_WINDOW = ENTROPY_CLASSES
# Entropy contribution of a byte value at each possible frequency in a window, in units of 2^-20 of a class.
_PROBABILITIES = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
_ENTROPY_TERMS = np.round(
    -_PROBABILITIES
    * np.log2(_PROBABILITIES)
    / np.log2(WINDOW_BYTES)
    * (ENTROPY_CLASSES - 1)
    * 2**20
)
_ENTROPY_DELTAS = np.diff(_ENTROPY_TERMS, prepend=0).astype(np.int32)


def entropy_ranks(docs: DataFrame) -> list[int]:
    """Rank entropy classes by frequency across all windows, rarest first. Higher entropy ranks first on ties.

    Digests are only comparable if they were built with the same ranks, so store the ranks alongside them.
    """

    def compute_histogram(batch: pa.RecordBatch) -> list:
        counts = np.bincount(entropy_classes(raw_bytes(batch["text"])))[
            :ENTROPY_CLASSES
        ]
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_slices(
        docs.select(whole_text()), compute_histogram, "class bigint, windows bigint"
    )
    window_counts = dict(
        partial_counts.groupBy("class").agg(F.sum("windows")).collect()
    )
    sorted_classes = sorted(
        range(ENTROPY_CLASSES),
        key=lambda entropy: (window_counts.get(entropy, 0), -entropy),
    )
    return np.argsort(sorted_classes).tolist()


def digest(text: Column | str, ranks: Sequence[int]) -> Column:
    """Return a text's concatenated Bloom filters as binary. Identical texts have identical digests.

    Empty or null text produces no filters. Text shorter than one window is hashed as a single feature.
    """
    return map_column(
        whole_text(text),
        lambda texts: _build_bloom_filters(features(raw_bytes(texts), ranks)),
        "binary",
    )


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Score the containment of the smaller digest in the larger, from 0 (no better than chance) to 1.

    Two empty or null digests score 1. An empty digest scores 0 against any non-empty digest.
    """

    def compare(first_digests: pa.Array, second_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(compare_digests, first_digests.to_pylist(), second_digests.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(compare, "double")(first, second)


def compare_versions(
    ranks: Sequence[int], text: Column | str, *versions: Column | str
) -> Column:
    """Return a struct with the `digests` of a text and its versions, and each version's similarity in `likenesses`.

    Equivalent to `digest` and `digest_similarity`, but runs in one pass and digests duplicates within a batch once.
    """
    result_type = "struct<digests: array<binary>, likenesses: array<double>>"
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def compare(*columns: pa.Array) -> pa.Array:
        results = []
        for start, length in iter_slice_bounds(columns[0]):
            encoded = pa.concat_arrays(
                [texts.slice(start, length) for texts in columns]
            ).dictionary_encode()
            digests = (
                _build_bloom_filters(features(raw_bytes(encoded.dictionary), ranks))
                .take(encoded.indices)
                .to_pylist()
            )
            for original, *others in (digests[row::length] for row in range(length)):
                results.append(
                    (
                        [original, *others],
                        [compare_digests(original, other) for other in others],
                    )
                )
        return pa.array(results, arrow_type)

    return arrow_udf(compare, result_type)(*map(whole_text, (text, *versions)))


def entropy_classes(texts: Ragged) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, or `ENTROPY_CLASSES` if it overruns the text.

    Entropy is computed as a rolling sum: the change when a byte enters or leaves the window depends only
    on how many times that byte value occurs in the window.
    """
    data = texts.values
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])

    classes = np.zeros(len(data), np.int16)
    classes[: 1 - WINDOW_BYTES] = (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] + 2**19
    ) >> 20
    tail_lengths = np.minimum(texts.lengths, WINDOW_BYTES - 1)
    classes[ranges(texts.offsets[1:] - tail_lengths, tail_lengths).values] = _NO_WINDOW
    return classes


def features(texts: Ragged, ranks: Sequence[int]) -> Ragged:
    """Return each text's feature hashes, ordered by position."""
    starts = _select_features(
        entropy_classes(texts), np.array([*ranks, _NO_WINDOW], np.int64)
    )
    windows = sliding_window_view(
        np.pad(texts.values, (0, WINDOW_BYTES)), WINDOW_BYTES
    )[starts]
    words_per_window = WINDOW_BYTES // 8
    hashes = hash_runs(
        windows.reshape(-1).view("<u8"),
        np.arange(len(starts)) * words_per_window,
        words_per_window,
    )

    short_rows = np.flatnonzero((texts.lengths > 0) & (texts.lengths < WINDOW_BYTES))
    short_hashes = [
        xxhash.xxh3_64_intdigest(texts.values[texts.offsets[i] : texts.offsets[i + 1]])
        for i in short_rows
    ]
    starts = np.append(starts, texts.offsets[short_rows])
    hashes = np.append(hashes, np.array(short_hashes, np.uint64))
    order = np.argsort(starts)
    return Ragged(hashes[order], np.searchsorted(starts[order], texts.offsets))


def _select_features(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the offsets of windows that are rarest in at least `MIN_VOTES` neighbourhoods. Ties go to the leftmost.

    A neighbourhood may extend past either end of a text. It never includes a window from the next text,
    because no window starts in a text's last 63 bytes.
    """
    minima = (
        ranks.take(np.pad(classes, (NEIGHBOURHOOD - 1, 0), constant_values=_NO_WINDOW))
        << 32
    )
    minima += np.arange(len(minima))
    for power in range(NEIGHBOURHOOD.bit_length() - 1):
        minima = np.minimum(minima[: -(2**power)], minima[2**power :])
    run_starts = np.flatnonzero(np.diff(minima, prepend=-1))
    selected = minima[run_starts[np.diff(run_starts, append=len(minima)) >= MIN_VOTES]]
    return (selected[selected >> 32 != _NO_WINDOW] & 0xFFFFFFFF) - (NEIGHBOURHOOD - 1)


def _build_bloom_filters(hashes: Ragged) -> pa.Array:
    """Build each text's Bloom filter chain from its deduplicated features."""
    is_first = np.zeros(len(hashes.values), bool)
    is_first[
        np.unique(
            hashes.values + hashes.row_numbers().astype(np.uint64), return_index=True
        )[1]
    ] = True
    hashes = hashes.where(is_first)
    n_filters = -(-hashes.lengths // FEATURES_PER_FILTER)
    slots = ranges(
        (np.cumsum(n_filters) - n_filters) * FEATURES_PER_FILTER, hashes.lengths
    ).values

    bits = np.zeros((n_filters.sum(), _FILTER_BITS), bool)
    remaining_hash = hashes.values
    for _ in range(BITS_PER_FEATURE):
        remaining_hash, bit_indices = np.divmod(remaining_hash, np.uint64(_FILTER_BITS))
        bits[slots // FEATURES_PER_FILTER, bit_indices] = True
    return to_binary(from_lengths(np.packbits(bits), n_filters * FILTER_BYTES))


def compare_digests(first: bytes | None, second: bytes | None) -> float:
    """Average the best-match score of each filter in the digest with fewer set bits, weighted by popcount."""
    if not first or not second:
        return float(not first and not second)
    by_popcount = sorted(
        (first, second),
        key=lambda chain: (int.from_bytes(chain, "big").bit_count(), chain),
    )
    smaller, larger = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for chain in by_popcount
    )
    smaller_popcounts = _popcount(smaller)
    larger_popcounts = _popcount(larger)

    def score_best_match(bloom_filter: np.ndarray, popcount: int) -> float:
        expected_overlap = popcount * larger_popcounts / _FILTER_BITS
        return np.max(
            (_popcount(bloom_filter & larger) - expected_overlap)
            / (popcount - expected_overlap),
            initial=0,
        )

    return float(
        np.average(
            list(map(score_best_match, smaller, smaller_popcounts)),
            weights=smaller_popcounts,
        )
    )


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
