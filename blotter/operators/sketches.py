"""Single-pass heavy hitter detection in bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch with m counters has an error of at most 3.5 / m of the total row count.
_ERROR_FACTOR = 3.5

# Sketches are merged in two stages, so that no task has to merge one from every input split.
_MERGE_FAN_IN = 512


def frequent_values(
    df: DataFrame, column: Column, share: float, error: float
) -> DataFrame:
    """Find values of a non-null expression estimated to occur in at least ``share`` of the rows.

    Returns ``value``, ``estimated_count`` and the exact ``total_rows``. The estimation error is at
    most ``error`` times the total, so the result includes every value above ``share + error`` and
    none below ``share - error``. Only sketches are shuffled.
    """
    if not 0 < 2 * error <= share:
        raise ValueError("error must be positive and at most half of share")
    num_counters = math.ceil(_ERROR_FACTOR / error)
    top_k = math.ceil(1 / (share - error))
    partial_sketches = (
        df.select(
            column.alias("value"),
            F.floor(F.spark_partition_id() / _MERGE_FAN_IN).alias("branch"),
        )
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no row.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        merged_sketch.select(F.inline(estimates), "total_rows")
        .toDF("value", "estimated_count", "total_rows")
        .where(F.col("estimated_count") >= share * F.col("total_rows"))
    )
