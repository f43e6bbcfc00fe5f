"""Approximate reports that use sketches to avoid shuffling every id or location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.months import month_start
from blotter.operators.sketches import frequent_values
from blotter.reports.breakdowns import filter_known_locations

# 2^14 HyperLogLog registers: a sketch takes at most 8 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def build_monthly_sketches(df: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and an HLL sketch of the ids per borough and offence month.

    Sketches are mergeable, so summaries of new rows can be appended to the stored ones.
    """
    return (
        df.dropna(subset=["crime_id", "month"])
        .withColumn("id", F.xxhash64("crime_id"))
        .groupBy("borough", month_start("month").alias("offence_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("id", _SKETCH_BITS).alias("ids"),
        )
    )


def estimate_incidents(sketches: DataFrame) -> DataFrame:
    """Estimate distinct incidents per borough and ``period`` (``yyyy-MM``, ``yyyy``, ``all``)."""
    month, year = (
        F.date_format("offence_month", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("borough", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("incidents"),
        )
    )


def find_frequent_locations(silver: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find locations with at least ``min_share`` of the rows with a known location, in one pass.

    Every location at or above the threshold is returned, and none below half of it. The error in
    ``estimated_count`` is at most ``min_share / 4`` of ``total_rows``.
    """
    # Length-prefix the borough so the composite key can be decoded whatever characters it contains.
    location_key = F.concat(
        F.length("borough").cast("string"), F.lit(":"), "borough", "location"
    )
    frequent_df = frequent_values(
        filter_known_locations(silver),
        location_key,
        0.75 * min_share,
        error=0.25 * min_share,
    )
    parts = F.split("value", ":", 2)
    borough_length = parts[0].cast("int")
    key_text = parts[1]
    return frequent_df.select(
        F.left(key_text, borough_length).alias("borough"),
        F.substr(key_text, borough_length + 1).alias("location"),
        "estimated_count",
        "total_rows",
    )
