"""Search a batch of texts for many short phrases, matching exactly and only at word boundaries."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

from eventweir.llm.ragged import Ragged, code_points

_ALPHABET_SIZE = sys.maxunicode + 1
# These scripts do not require spaces between words, so a word can start or end at any character.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH",
    "HANGUL",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


class PhraseIndex:
    """A trie of distinct, non-empty phrases, with vectorized traversal from all word boundaries."""

    def __init__(self, phrases: list[str]) -> None:
        children, terminal_nodes = {}, []
        for phrase in phrases:
            node = 0
            for char in phrase:
                node = children.setdefault(
                    node * _ALPHABET_SIZE + ord(char), len(children) + 1
                )
            terminal_nodes.append(node)
        self._edges, self._children = np.array(sorted(children.items())).T.copy()
        self._phrase_at = np.full(len(children) + 1, -1)
        self._phrase_at[terminal_nodes] = np.arange(len(phrases))

    def search(self, texts: list[str]) -> np.ndarray:
        """Return matches as three parallel arrays: text index, phrase index and edit distance (always 0)."""
        chars = code_points(texts)
        results = [np.empty((3, 0), np.int64)]
        is_boundary = _word_boundaries(chars)
        position = np.flatnonzero(is_boundary[:-1])
        row = chars.rows_at(position)
        node = np.zeros_like(position)
        while len(position):
            edge = node * _ALPHABET_SIZE + chars.values.take(position, mode="clip")
            edge_idx = np.minimum(
                np.searchsorted(self._edges, edge), len(self._edges) - 1
            )
            can_advance = (self._edges[edge_idx] == edge) & (
                position < chars.offsets[row + 1]
            )
            row = row[can_advance]
            position = position[can_advance] + 1
            node = self._children[edge_idx[can_advance]]
            matches = np.stack([row, self._phrase_at[node], np.zeros_like(row)])
            results.append(
                np.unique(matches[:, (matches[1] >= 0) & is_boundary[position]], axis=1)
            )
        return np.hstack(results)


def _word_boundaries(chars: Ragged) -> np.ndarray:
    """Return a word-boundary mask with one entry before each character and one after the last."""
    is_word_char = np.bincount(chars.values) > 0
    is_word_char[is_word_char.copy()] = [
        _continues_word(chr(code_point)) for code_point in np.flatnonzero(is_word_char)
    ]
    in_word = is_word_char[chars.values]
    is_boundary = np.ones(len(chars.values) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[chars.offsets] = True
    return is_boundary


def _continues_word(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN" and not unicodedata.name(
        char, ""
    ).startswith(_UNSPACED_SCRIPTS)
