"""Hash words and word n-grams to 64-bit integers.

Text is tokenized on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventweir.llm.ragged import Ragged, sliding_uint64, ranges, raw_bytes

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array) -> Ragged:
    """Tokenize each text and hash each word as the sum of position-dependent hashes of its 8-byte chunks."""
    data = raw_bytes(pc.ascii_lower(texts))
    in_word = (data.values != ord(" ")) & (
        (data.values < ord("\t")) | (data.values > ord("\r"))
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[data.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    windows = sliding_uint64(data.values)

    def hash_chunks(chunk_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining_bytes = (word_ends - chunk_starts).view(np.uint64)
        return mix64(
            (windows[chunk_starts] << (8 - np.minimum(remaining_bytes, 8) << 3))
            + remaining_bytes * _GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunks = ranges(
        np.ones(len(long_words), np.int64),
        (ends[long_words] - starts[long_words] - 1) // 8,
    )
    word_indices = np.repeat(long_words, extra_chunks.lengths)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + 8 * extra_chunks.values, ends[word_indices]),
    )
    return Ragged(hashes, np.searchsorted(starts, data.offsets))


def ngrams(words: Ragged, n: int) -> Ragged:
    """Return the word n-gram hashes of each row, in order. Rows with fewer than n words produce none."""
    starts = ranges(words.offsets[:-1], np.maximum(words.lengths - n + 1, 0))
    return Ragged(hash_runs(words.values, starts.values, n), starts.offsets)


def shingle_sets(words: Ragged, n: int) -> Ragged:
    """Return each row's distinct n-gram hashes, sorted ascending. A row of 1 to n - 1 words is a single shingle."""
    lengths = words.lengths
    starts = ranges(words.offsets[:-1], np.maximum(lengths - n + 1, lengths > 0))
    hashes = hash_runs(np.pad(words.values, (0, n)), starts.values, n)
    for length in range(1, n):
        short_row_offsets = starts.offsets[:-1][lengths == length]
        hashes[short_row_offsets] = hash_runs(
            words.values, starts.values[short_row_offsets], length
        )
    return Ragged(hashes, starts.offsets).distinct()[0]


def hash_runs(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` consecutive values at each start index."""
    hashes = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + values[offset:][starts].astype(np.uint64, copy=False))
    return hashes
