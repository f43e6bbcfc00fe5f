"""Detect hot keys, which have too many rows for one task, and process them separately."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.sketches import frequent_values
from blotter.settings import HOT_KEY_ROWS, get_setting, get_shuffle_partitions

# A key is hot when its share of rows exceeds that of an average shuffle partition. The threshold
# is clamped to this range; the lower bound limits the number of hot keys.
_LOWEST_SHARE, _HIGHEST_SHARE = 0.00005, 0.02

# An input of at most this multiple of the hot-key row threshold cannot overload a task.
_HARMLESS_KEYS = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of the key ``columns``. Falsy if there are none.

    A hash collision can mark a non-hot key as hot, which does not affect results.
    """

    columns: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], max_rows: float = math.inf
    ) -> Self:
        """Detect hot keys, including null, with a one-pass sketch unless ``max_rows`` is small."""
        spark = df.sparkSession
        if max_rows <= _HARMLESS_KEYS * get_setting(spark, HOT_KEY_ROWS):
            return cls(columns, [])
        min_share = min(
            max(1 / get_shuffle_partitions(spark), _LOWEST_SHARE), _HIGHEST_SHARE
        )
        frequent_df = frequent_values(
            df, F.xxhash64(*columns), min_share, error=min_share / 2
        )
        hot_df = frequent_df.where(
            F.col("estimated_count") >= get_setting(spark, HOT_KEY_ROWS)
        )
        return cls(columns, [row["value"] for row in hot_df.collect()])

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with hot keys and all other rows."""
        is_hot = F.xxhash64(*self.columns).isin(list(self.hashes))
        return df.where(is_hot), df.where(~is_hot)


def apply_with_skew_handling(
    df: DataFrame, keys: Sequence[str], hot_fn: Transform, default_fn: Transform
) -> DataFrame:
    """Apply ``hot_fn`` to rows with hot keys and the equivalent ``default_fn`` to the rest."""
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return default_fn(df)
    hot_df, other_df = hot_keys.split(df)
    return default_fn(other_df).unionByName(hot_fn(hot_df))


def reduce_per_key(df: DataFrame, keys: Sequence[str], agg_fn: Transform) -> DataFrame:
    """Run ``agg_fn``, a chain of progressively coarser aggregations that all group by ``keys``.

    Non-hot keys are repartitioned up front, so they are shuffled only once. Hot keys skip this:
    each step partially aggregates them and distributes them by its additional grouping columns.
    """
    return apply_with_skew_handling(
        df, keys, agg_fn, lambda other_df: agg_fn(other_df.repartition(*keys))
    )
