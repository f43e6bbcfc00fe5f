"""Multikey quicksort and duplicate detection for a single bucket of suffixes.

The sort follows Bentley and Sedgewick, "Fast algorithms for sorting and searching strings"
(SODA 1997), treating eight bytes as one character and partitioning all unsorted ranges at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from blotter.llm.hashing import concat_ranges


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as matrix rows, zero-padded to a multiple of eight bytes."""

    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "Strings":
        """Pack strings of bounded length into a matrix."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = lengths.max(initial=0) // 8 * 8 + 8
        return cls(
            np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width), lengths
        )

    def common_prefix(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of rows."""
        words = self.matrix.view(np.uint64)
        word_idx = np.zeros(len(first), np.int64)
        pending = np.arange(len(first))
        for column in range(words.shape[1] - 1):
            pending = pending[
                words[first[pending], column] == words[second[pending], column]
            ]
            word_idx[pending] += 1
        mismatches = (words[first, word_idx] ^ words[second, word_idx]).view(
            np.uint8
        ).reshape(-1, 8) != 0
        lcp = 8 * word_idx + np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), 8
        )
        return np.minimum(lcp, np.minimum(self.lengths[first], self.lengths[second]))


def multikey_quicksort(strings: Strings) -> np.ndarray:
    """Return the row indices in lexicographic byte order."""
    keys = np.column_stack(
        [strings.matrix.view(">u8"), strings.lengths.astype(np.uint64)]
    )
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[order[positions], depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        # Three-way partition around the pivot. Only the equal partition advances to the next word.
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def iter_match_candidates(
    lcp: np.ndarray, left_ranks: np.ndarray, min_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of suffix array positions that include each suffix's best matches.

    ``lcp[i]`` is the common prefix length of suffix i and its predecessor, and ``left_ranks`` ranks
    the suffixes by their reversed left context. Among suffixes that share a prefix of a given
    length, neighbours by left rank match furthest to the left. It is therefore enough to compare
    those neighbours in successively narrower LCP intervals, starting at ``min_lcp`` bytes.
    """
    positions = np.arange(len(lcp))
    is_start = lcp < min_lcp
    last_paired = np.full(len(lcp), -1)
    while len(positions):
        interval_ids = np.cumsum(is_start) - 1
        by_left_rank = positions[np.lexsort((left_ranks[positions], interval_ids))]
        first = by_left_rank[:-1][~is_start[1:]]
        second = by_left_rank[1:][~is_start[1:]]
        is_new = last_paired[first] != second
        last_paired[first] = second
        yield first[is_new], second[is_new]

        inner_lcp = np.where(is_start, np.iinfo(np.int64).max, lcp[positions])
        is_start = is_start | (
            inner_lcp
            == np.minimum.reduceat(inner_lcp, np.flatnonzero(is_start))[interval_ids]
        )
        is_singleton = is_start & np.append(is_start[1:], True)
        positions = positions[~is_singleton]
        is_start = is_start[~is_singleton]
