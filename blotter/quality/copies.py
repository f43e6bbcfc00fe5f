"""Detect incidents whose outcome was reverted by a redelivered duplicate of an older row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.hot_keys import reduce_per_key
from blotter.plans.cleanse import drop_missing_outcomes
from blotter.street import ARRIVAL_ORDER, STREET_FIELDS


def find_reverted_outcomes(feed: DataFrame) -> DataFrame:
    """Return the ids whose outcome would differ if exact duplicates of earlier rows were ignored.

    Merges are last-write-wins, so a resent file reverts any updates made since its first
    delivery. ``latest_outcome`` and ``source_file`` come from the winning duplicate, and
    ``lost_outcome`` and ``lost_file`` from the latest non-duplicate row.
    """
    keyed_df = drop_missing_outcomes(feed).where(F.isnotnull("crime_id"))
    return reduce_per_key(keyed_df, ["crime_id"], _find_reversals)


def _find_reversals(rows: DataFrame) -> DataFrame:
    outcome = F.col("last_outcome_category").alias("outcome")
    arrival = F.struct(*ARRIVAL_ORDER, outcome, "file_name")
    return (
        rows.groupBy(*STREET_FIELDS)
        .agg(F.min(arrival).alias("original"), F.max(arrival).alias("latest"))
        .groupBy("crime_id")
        .agg(F.max("original").alias("original"), F.max("latest").alias("latest"))
        .where(F.col("latest.outcome") != F.col("original.outcome"))
        .select(
            "crime_id",
            F.col("latest.outcome").alias("latest_outcome"),
            F.col("latest.file_name").alias("source_file"),
            F.col("original.outcome").alias("lost_outcome"),
            F.col("original.file_name").alias("lost_file"),
        )
    )
