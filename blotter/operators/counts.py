"""Row counts. Spark partially aggregates before the shuffle, so large groups cause no skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """Return one row with the ``count`` of ``df``, 0 if empty. Supports streaming DataFrames."""
    return df.groupBy().count()


def sort_descending(counts: DataFrame, sort_col: str = "count") -> DataFrame:
    """Sort by ``sort_col`` descending, breaking ties by the other columns."""
    return counts.orderBy(
        F.desc(sort_col), *(name for name in counts.columns if name != sort_col)
    )


def count_with_subtotals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count by every prefix of ``keys``; ``level`` is the number of keys a row is grouped by.

    Rows are pre-aggregated at the finest grain, so the rollup expands only those counts. The grand
    total is present even for empty input.
    """
    level = F.lit(len(keys)) - F.bit_count(F.grouping_id())
    base_counts = df.groupBy(*keys).count()
    totals = base_counts.rollup(*keys).agg(
        level.alias("level"), F.sum("count").alias("count")
    )
    zero_total = df.sparkSession.sql("SELECT 0 AS level, 0L AS count")
    return (
        totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(F.sum("count").alias("count"))
    )


def apply_count_deltas(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update a stored report's group counts without rescanning its source.

    ``counts`` has the group keys and ``count``. Each row of ``changes`` has two structs of those
    keys: ``before``, its old group, and ``after``, its new group; either may be null.
    Returns the keys, ``count_before``, ``removed``, ``added`` and the new ``count``, even if 0.
    """
    keys = [name for name in counts.columns if name != "count"]
    delta_structs = F.array(
        F.struct(
            F.col("before").alias("keys"),
            F.lit(1).alias("removed"),
            F.lit(0).alias("added"),
        ),
        F.struct(
            F.col("after").alias("keys"),
            F.lit(0).alias("removed"),
            F.lit(1).alias("added"),
        ),
    )
    deltas = changes.select(F.inline(delta_structs)).where(F.col("keys").isNotNull())
    count_cols = ("count_before", "removed", "added")
    return (
        counts.withColumnRenamed("count", "count_before")
        .unionByName(
            deltas.select("keys.*", "removed", "added"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .withColumn("count", F.col("count_before") - F.col("removed") + F.col("added"))
    )
