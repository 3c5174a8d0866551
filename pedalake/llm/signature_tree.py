"""Jaccard similarity self-join over a bounded block of sets, using dual traversal of a signature tree."""

from dataclasses import dataclass

import numpy as np

from pedalake.llm.arrays import parent_indices

_FANOUT = 4
_WORD_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class _Level:
    """One level of the signature tree, in which each node summarises the sets in its subtree.

    ``bitmaps`` is the bitwise OR of the sets' bitmaps. ``min_size`` is the smallest set size, and ``max_size`` is the
    largest after excluding tokens unique to one set. ``min_labels`` and ``max_labels`` bound each label column.
    """

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    min_labels: np.ndarray
    max_labels: np.ndarray

    def __len__(self) -> int:
        return len(self.min_size)

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self), _FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.min_size, starts),
            np.maximum.reduceat(self.max_size, starts),
            np.minimum.reduceat(self.min_labels, starts),
            np.maximum.reduceat(self.max_labels, starts),
        )

    def prune(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node pairs that may contain a match, with an upper bound on the overlap between their sets."""
        scaled_min_overlap = threshold_pct * (
            self.min_size[left] + self.min_size[right]
        )
        min_labels = np.minimum(self.min_labels[left], self.min_labels[right])
        max_labels = np.maximum(self.max_labels[left], self.max_labels[right])
        size_mask = (100 + threshold_pct) * np.minimum(
            self.max_size[left], self.max_size[right]
        ) >= scaled_min_overlap
        is_candidate = size_mask & (min_labels != max_labels).all(axis=1)
        left = left[is_candidate]
        right = right[is_candidate]
        scaled_min_overlap = scaled_min_overlap[is_candidate]

        overlap = np.zeros(len(left), np.int64)
        batch_size = max(1, _WORD_BATCH_SIZE // self.bitmaps.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlap[batch] = np.bitwise_count(
                self.bitmaps[left[batch]] & self.bitmaps[right[batch]]
            ).sum(axis=1)
        is_candidate = (100 + threshold_pct) * overlap >= scaled_min_overlap
        return left[is_candidate], right[is_candidate], overlap[is_candidate]


def similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and overlap of all pairs of non-empty sets with Jaccard similarity >= ``threshold_pct``%.

    ``tokens`` is the flattened array of sets. ``labels`` has one row per set, and pairs with an equal value in any
    label column are skipped. Each token in two or more sets gets its own bit, so the bound is exact at the leaves.
    """
    order = np.lexsort([*labels.T, sizes])
    bitmaps = _bitmaps(tokens, sizes)[order]
    shared_sizes = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    levels = [_Level(bitmaps, sizes[order], shared_sizes, labels[order], labels[order])]
    while len(levels[-1]) > _FANOUT:
        levels.append(levels[-1].parents())

    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    for level in reversed(levels):
        left = np.add.outer(left * _FANOUT, left_child)
        right = np.add.outer(right * _FANOUT, right_child)
        is_valid_pair = (left <= right) & (right < len(level))
        left, right, overlap = level.prune(
            left[is_valid_pair], right[is_valid_pair], threshold_pct
        )
    return order[left], order[right], overlap


def _bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    _, inverse, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = (token_counts > 1)[inverse]
    bits = (np.cumsum(token_counts > 1) - 1)[inverse[is_shared]]
    width = int(bits.max(initial=0)) // 64 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(
        bitmaps,
        parent_indices(sizes)[is_shared] * width + bits // 64,
        np.uint64(1) << (bits % 64).view(np.uint64),
    )
    return bitmaps.reshape(len(sizes), width)
