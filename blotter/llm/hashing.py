"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Translation tables for tokenisation. Each maps word delimiter bytes to a space.
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Return the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def positions(self, mask: np.ndarray) -> "Ragged":
        """Return the zero-based position within its row of each value selected by ``mask``."""
        indices = np.flatnonzero(mask)
        bounds = np.searchsorted(indices, self.bounds)
        return Ragged(indices - np.repeat(self.bounds[:-1], np.diff(bounds)), bounds)

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per row using this array's bounds. Empty rows reduce to 0."""
        result = np.zeros(len(self), values.dtype)
        non_empty = self.counts > 0
        result[non_empty] = operation.reduceat(values, self.bounds[:-1][non_empty])
        return result

    def to_arrow(self) -> pa.ListArray:
        """Convert the 64-bit values to an Arrow column of ``array<long>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> Ragged:
    """Hash every word of every text, eight bytes at a time."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    view = sliding_uint64_view(joined)

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

    hashes = hash_blocks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_ids,
        hash_blocks(starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets)
        * GOLDEN_RATIO_64,
    )
    return Ragged(
        hashes,
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_ngrams(words: Ragged, size: int, pad_short: bool = False) -> Ragged:
    """Hash every n-gram of ``size`` words within each text, in order.

    With ``pad_short``, a text with at least one but fewer than ``size`` words is zero-padded to
    produce a single hash.
    """
    if pad_short:
        pad_counts = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0)
        words = Ragged(padded, counts_to_offsets(words.counts + pad_counts))
    values = mix64(words.values)
    hashes = values[: max(len(values) - size + 1, 0)].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + len(hashes)]
    counts = np.maximum(words.counts - size + 1, 0)
    return Ragged(
        mix64(hashes[concat_ranges(words.bounds[:-1], counts)]),
        counts_to_offsets(counts),
    )


def distinct(hashes: Ragged) -> Ragged:
    """Deduplicate each text's values and return them in ascending order."""
    sorted_hashes = Ragged(hashes.values.copy(), hashes.bounds)
    for row in sorted_hashes:
        row.sort()
    is_first = np.ones(len(sorted_hashes.values), bool)
    is_first[1:] = sorted_hashes.values[1:] != sorted_hashes.values[:-1]
    is_first[sorted_hashes.bounds[:-1][sorted_hashes.counts > 0]] = True
    return sorted_hashes.where(is_first)
