"""Reconcile delivered row counts with reported counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.cleanse import extract_borough, cleanse_feed, incidents
from blotter.plans.gold import in_boroughs
from blotter.street import NO_OUTCOME_TEXT


def reconcile_layers(feed: DataFrame) -> DataFrame:
    """Reconcile each file's row counts across bronze, silver and the borough report.

    Bronze rows split into null outcomes, literal ``null`` string outcomes and silver rows. Silver
    rows split into those in the report boroughs, those with no area and those in other areas.
    """
    outcome = F.col("last_outcome_category")
    in_silver = outcome != NO_OUTCOME_TEXT
    return (
        feed.withColumn("borough", extract_borough("lsoa_name"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(outcome.isNull()).alias("null_outcome_rows"),
            F.count_if(outcome == NO_OUTCOME_TEXT).alias("null_text_rows"),
            F.count_if(in_silver).alias("silver_rows"),
            F.count_if(in_silver & in_boroughs()).alias("report_rows"),
            F.count_if(in_silver & F.col("borough").isNull()).alias("no_area_rows"),
            F.count_if(in_silver & ~in_boroughs()).alias("other_area_rows"),
        )
    )


def reconcile_jobs(feed: DataFrame) -> DataFrame:
    """Compare the counts from appending and from merging the same feed, per borough and outcome.

    ``overcount`` is the number of superseded rows that the append job retains.
    """
    keys = ("borough", "latest_outcome")
    appended_df = cleanse_feed(feed).select(*keys, F.lit(False).alias("merged"))
    merged_df = incidents(feed, *keys).withColumn("merged", F.lit(True))
    return (
        appended_df.unionByName(merged_df)
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("merged")).alias("appended_count"),
            F.count_if("merged").alias("merged_count"),
        )
        .withColumn("overcount", F.col("appended_count") - F.col("merged_count"))
    )
