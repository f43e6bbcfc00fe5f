"""Greedy string tiling with running Karp-Rabin matching.

The algorithm is from Wise, "String similarity via greedy string tiling and running Karp-Rabin
matching" (1993). Tiles may appear in any order, so reordered sentences are still detected.
"""

import bisect
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Tile(NamedTuple):
    """A match of ``length`` tokens at ``start`` in the text and ``item_start`` in the item."""

    start: int
    item_start: int
    length: int


@dataclass(frozen=True)
class _TokenSequence:
    tokens: list[int]
    free: np.ndarray

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start and rolling hash of every window of ``length`` unmarked tokens."""
        runs = np.flatnonzero(np.diff(self.free, prepend=False, append=False)).reshape(
            -1, 2
        )
        leading_power = pow(_BASE, length - 1, _MODULUS)
        for run_start, run_stop in runs[runs[:, 1] - runs[:, 0] >= length].tolist():
            rolling_hash = 0
            for end in range(run_start, run_stop):
                rolling_hash = (rolling_hash * _BASE + self.tokens[end]) % _MODULUS
                if (start := end - length + 1) >= run_start:
                    yield start, rolling_hash
                    rolling_hash -= self.tokens[start] * leading_power

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Earlier tiles are at least as long, so any overlapping tile must cover an endpoint.
        """
        return self.free[start] and self.free[start + length - 1]


def greedy_tiles(text: np.ndarray, item: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Ties are broken by earliest position in the text, then in the item.
    """
    sequences = _TokenSequence(text.tolist(), np.isin(text, item)), _TokenSequence(
        item.tolist(), np.isin(item, text)
    )
    tiles = []
    lengths = range(min_match, min(len(text), len(item)) + 1)
    while n_feasible := bisect.bisect(
        lengths, False, key=lambda n: not any(_iter_unmarked_matches(*sequences, n))
    ):
        for tile in _iter_unmarked_matches(*sequences, lengths[n_feasible - 1]):
            tiles.append(tile)
            for sequence, start in zip(sequences, (tile.start, tile.item_start)):
                sequence.free[start : start + tile.length] = False
        lengths = lengths[: n_feasible - 1]
    return tiles


def tiles_from_seeds(
    text_starts: np.ndarray, item_starts: np.ndarray, item: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile a text given only its seed matches of ``min_match`` tokens against ``item``.

    ``text_starts`` and ``item_starts`` give each seed's position in the text and the item. Gaps
    between seeds cannot be part of a tile, so each collapses to a single sentinel token of 0, which
    must not occur in the item.
    """
    positions = np.unique(text_starts[:, None] + np.arange(min_match + 1))
    text = np.zeros(len(positions), item.dtype)
    for offset in range(min_match):
        text[np.searchsorted(positions, text_starts + offset)] = item[
            item_starts + offset
        ]
    tiles = greedy_tiles(text, item, min_match)
    return [tile._replace(start=int(positions[tile.start])) for tile in tiles]


def _iter_unmarked_matches(
    text: _TokenSequence, item: _TokenSequence, length: int
) -> Iterator[Tile]:
    """Yield matches of ``length`` tokens that are still unmarked at the time they are yielded."""
    starts_by_hash = defaultdict(deque)
    for start, rolling_hash in item.windows(length):
        starts_by_hash[rolling_hash].append(start)
    for start, rolling_hash in text.windows(length) if starts_by_hash else ():
        candidates = starts_by_hash.get(rolling_hash)
        while candidates and not item.is_free(candidates[0], length):
            candidates.popleft()
        if not candidates or not text.is_free(start, length):
            continue
        tokens = text.tokens[start : start + length]
        for item_start in candidates:
            if (
                item.is_free(item_start, length)
                and item.tokens[item_start : item_start + length] == tokens
            ):
                yield Tile(start, item_start, length)
                break
