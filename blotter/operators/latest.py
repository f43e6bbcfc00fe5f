"""Deduplicate to one row per key, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row by ``order_cols`` for each key and optional ``within`` group.

    The last column in ``order_cols`` must be unique. Rows with a null key are not treated as
    duplicates and are all kept.
    """
    return _pick_per_key(df, key, order_cols, within, F.max_by)


def earliest_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Like ``latest_per_key``, but return the earliest row."""
    return _pick_per_key(df, key, order_cols, within, F.min_by)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``dropDuplicates``, but faster for wide rows as it avoids per-column aggregation."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def null_key_discriminator(key: str, unique_col: str) -> Column:
    """Return an extra grouping column that puts each null-key row in its own group."""
    return F.when(F.col(key).isNull(), F.col(unique_col))


def _pick_per_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    within: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    group_cols = [key, *within]
    value_cols = [name for name in df.columns if name not in group_cols]
    return (
        df.groupBy(*group_cols, null_key_discriminator(key, order_cols[-1]))
        .agg(agg_fn(F.struct(*value_cols), F.struct(*order_cols)).alias("_picked"))
        .select(
            *(name if name in group_cols else f"_picked.{name}" for name in df.columns)
        )
    )
