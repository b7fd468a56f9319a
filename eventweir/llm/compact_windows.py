"""Min-hashes of all long subsequences of a text, stored in linear space.

The Cartesian tree of a hash sequence has the minimum at its root, with subtrees built from the values on either
side. Any subsequence that lies within a node's range and contains the node has that node's hash as its min-hash,
so a single node (a compact window) represents all of them. Only nodes spanning at least `width` positions are
needed, about two per `width` positions. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for
Large Language Model Memorization Evaluation" (2023).
"""

from __future__ import annotations

import numpy as np

from eventweir.llm.ragged import Ragged

# Break ties between equal hashes by hashed position, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def compact_windows(hashes: Ragged, width: int) -> np.ndarray:
    """Return the nodes of each row's Cartesian tree that span at least `width` positions.

    The result is three arrays of indices into `hashes.values`: left, pivot and right. The minimum hash in
    [left, right) is at the pivot. All trees are built together, level by level.
    """
    tiebreakers = np.arange(len(hashes.values) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    priorities = (
        np.pad(hashes.values, (0, 1)) >> np.uint64(32) << np.uint64(32) | tiebreakers
    )
    levels = [np.empty((3, 0), np.int64)]
    left = hashes.offsets[:-1]
    right = hashes.offsets[1:]
    while (is_wide := right - left >= width).any():
        left, right = left[is_wide], right[is_wide]
        minima = np.minimum.reduceat(
            priorities[: right[-1] + 1], _interleave(left, right)
        )[::2]
        pivot = (minima.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)).astype(
            np.int64
        )
        levels.append(np.stack([left, pivot, right]))
        left = _interleave(left, pivot + 1)
        right = _interleave(pivot, right)
    return np.concatenate(levels, axis=1)


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
