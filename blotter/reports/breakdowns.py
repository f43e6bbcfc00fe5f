"""Counts broken down by force, borough, crime type and street."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.counts import count_with_subtotals
from blotter.plans.gold import in_boroughs
from blotter.street import REPORT_BOROUGHS


def rollup_counts(silver: DataFrame) -> DataFrame:
    """Count by force, borough and crime (``level`` 3), with subtotals up to the grand total (0)."""
    return count_with_subtotals(silver, ["force_area", "borough", "crime"])


def build_borough_crosstab(
    df: DataFrame, boroughs: Sequence[str] = REPORT_BOROUGHS
) -> DataFrame:
    """Count by year of ``month`` and crime, with one column per borough plus ``elsewhere``."""
    borough_counts = [
        F.count_if(F.col("borough") == borough).alias(borough.lower().replace(" ", "_"))
        for borough in boroughs
    ]
    other_count = F.count("*") - F.count_if(in_boroughs(boroughs))
    return df.groupBy(F.year("month").alias("offence_year"), "crime").agg(
        *borough_counts, other_count.alias("elsewhere")
    )


def compute_outcome_shares(incidents: DataFrame) -> DataFrame:
    """Compute each outcome's ``share`` per force and crime, and its ``overall_share`` per crime."""

    def sum_counts_over(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys))

    return (
        incidents.groupBy("force_area", "crime", "latest_outcome")
        .count()
        .repartition(
            "crime"
        )  # All three windows reuse this partitioning, so they share a shuffle.
        .withColumns(
            {
                "share": F.col("count") / sum_counts_over("crime", "force_area"),
                "overall_share": sum_counts_over("crime", "latest_outcome")
                / sum_counts_over("crime"),
            }
        )
    )


def find_top_streets(incidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each borough's ``top_n`` locations by incident count, with ties in location order."""
    rank_window = Window.partitionBy("borough").orderBy(F.desc("count"), "location")
    return (
        filter_known_locations(incidents)
        .groupBy("borough", "location")
        .count()
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select("borough", "position", "location", "count")
    )


def filter_known_locations(df: DataFrame) -> DataFrame:
    """Return the silver rows whose borough and location are neither null nor empty."""
    return df.where((F.col("borough") != "") & (F.col("location") != ""))
