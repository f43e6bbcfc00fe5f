"""A Bloom filter for pruning hashes that cannot match before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter uses about one 64-bit cell per hash, capped at 32 MiB.
_FEWEST_CELLS, _MOST_CELLS = 1 << 12, 1 << 22

# A hash's low bits select its cell. The 6-bit fields at these offsets select three bits in it.
_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter for hashes, with no false negatives and few false positives."""

    cells: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned 64-bit hashes that may be in the filter."""
        bit_masks = np.zeros_like(hashes)
        for shift in _SHIFTS:
            bit_masks |= np.uint64(1) << ((hashes >> shift) & 63)
        return (
            self.cells[hashes.view(np.int64) & (len(self.cells) - 1)] & bit_masks
            == bit_masks
        )


def build_bloom_filter(df: DataFrame, column: str) -> BloomFilter:
    """Build a Bloom filter from a hash column on the executors, collecting only its cells."""
    n_cells = min(max(1 << df.count().bit_length(), _FEWEST_CELLS), _MOST_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(({column} >>> {shift}) & 63))" for shift in _SHIFTS
    )
    nonzero_cells = (
        df.groupBy(F.col(column).bitwiseAND(n_cells - 1).alias("cell"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells.view(np.uint64))
