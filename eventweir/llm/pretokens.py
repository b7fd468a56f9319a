"""Pre-tokenize texts for byte-level BPE. Tokens never cross pre-token boundaries.

The output matches `SPLIT_PATTERN`. Each boundary depends on only a few neighboring characters, so a whole
batch can be split with vectorized array comparisons, several times faster than with a regex engine.
"""

from __future__ import annotations

import os
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from eventweir.llm.ragged import Ragged, code_points, raw_bytes, to_binary

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of characters on either side that can affect a pre-token boundary.
CONTEXT_CHARS = 4

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Uses the tokenizer's own regex engine, because engines disagree on recently added Unicode letters.
    """
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            code_points([bytes(matcher.encode_ordinary(all_chars)).decode()]).values
        ] = char_class
    return classes


def pretoken_starts(texts: pa.Array, classes: np.ndarray) -> Ragged:
    """Return the start offset of each pre-token, in code points from the start of its text."""
    chars = code_points(texts.to_pylist())
    n_chars = len(chars.values)
    padded_chars = np.pad(chars.values, (0, CONTEXT_CHARS))
    char_classes = classes[padded_chars]
    is_text_start = np.zeros(len(padded_chars), bool)
    is_text_start[chars.offsets] = True

    is_start = is_text_start.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next pre-token.
    is_last_whitespace = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:]
    )
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (padded_chars[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (padded_chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (padded_chars[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    positions = np.flatnonzero(is_start[:n_chars])
    offsets = np.searchsorted(positions, chars.offsets)
    return Ragged(positions - np.repeat(chars.offsets[:-1], np.diff(offsets)), offsets)


def split_at(texts: pa.Array, starts: Ragged) -> pa.DictionaryArray:
    """Split the texts at `starts` and return all substrings in order as one dictionary-encoded array."""
    data = raw_bytes(texts)
    char_byte_offsets = np.flatnonzero(data.values & 0xC0 != 0x80)
    text_char_offsets = np.searchsorted(char_byte_offsets, data.offsets[:-1])
    split_offsets = char_byte_offsets[
        starts.values + np.repeat(text_char_offsets, starts.lengths)
    ]
    return to_binary(
        Ragged(data.values, np.append(split_offsets, len(data.values))), pa.string()
    ).dictionary_encode()
