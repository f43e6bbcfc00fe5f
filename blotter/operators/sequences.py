"""Detect runs of consecutive equal values per key, including hot keys too large for one task."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.hot_keys import apply_with_skew_handling
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise
from blotter.settings import get_shuffle_partitions

_SLICE = "_slice"


def collapse_runs(
    rows: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the first row of each run of consecutive equal ``value_col`` values per key.

    The key must not be null, and ``order`` must be unique within it. Adds ``position``, the 1-based
    run number, and ``next``, a struct of the ``value_col`` and ``order`` columns at the start of
    the following run (null for the last run).

    Non-skewed keys use a window. Hot keys are range-partitioned into slices processed in parallel.
    """

    def find_runs(add_neighbours: Callable[..., DataFrame], df: DataFrame) -> DataFrame:
        previous = F.col("previous")
        run_starts = (
            add_neighbours(df, [key], order, [value_col])
            .where(
                previous.isNull() | ~previous[value_col].eqNullSafe(F.col(value_col))
            )
            .select(*rows.columns)
        )
        return add_neighbours(run_starts, [key], order, [value_col, *order]).drop(
            "previous"
        )

    return apply_with_skew_handling(
        rows,
        [key],
        partial(find_runs, _add_neighbours_by_slices),
        partial(find_runs, _add_neighbours_by_window),
    )


def _add_neighbours_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the row number per key as ``position``, and ``previous`` and ``next`` row ``columns``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "previous": F.lag(F.struct(*columns)).over(window),
            "next": F.lead(F.struct(*columns)).over(window),
        }
    )


def _add_neighbours_by_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``_add_neighbours_by_window``, but using a window and a summary per range partition."""
    num_slices = get_shuffle_partitions(rows.sparkSession)
    # Range boundaries come from sampling, so materialise the slices before reading them twice.
    sliced = materialise(
        rows.repartitionByRange(num_slices, *keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    slice_keys = [*keys, _SLICE]
    summaries = sliced.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"),
        F.min_by(F.struct(*columns), F.struct(*order)).alias("_first"),
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"),
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    boundaries = summaries.select(
        *slice_keys,
        (F.sum("_rows").over(cross_slice_window) - F.col("_rows")).alias("_offset"),
        F.lag("_last").over(cross_slice_window).alias("_before"),
        F.lead("_first").over(cross_slice_window).alias("_after"),
    )
    within_slices = _add_neighbours_by_window(
        sliced.repartitionById(num_slices, _SLICE), slice_keys, order, columns
    )
    return lookup_join(within_slices, boundaries, slice_keys).select(
        *rows.columns,
        (F.col("position") + F.col("_offset")).alias("position"),
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("next", "_after").alias("next"),
    )
