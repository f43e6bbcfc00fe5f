"""Incident time series. Window functions run over monthly aggregates, never individual incidents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.months import month_number, month_of_number
from blotter.scratch import materialise_measured

_MONTHS_PER_YEAR = 12


def count_by_month(incidents: DataFrame, *keys: str) -> DataFrame:
    """Count incidents by ``keys`` and ``month`` number, excluding null months."""
    dated_incidents = incidents.where(F.col("month").isNotNull())
    return dated_incidents.groupBy(*keys, month_number("month").alias("month")).count()


def compute_borough_trend(incidents: DataFrame) -> DataFrame:
    """Return monthly counts per borough with prior-month, year-ago and rolling 12-month counts."""

    def sum_over_months(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("borough")
            .orderBy("month")
            .rangeBetween(start_offset, end_offset)
        )
        return F.coalesce(F.sum("count").over(window), F.lit(0))

    return count_by_month(incidents, "borough").select(
        "borough",
        month_of_number("month").alias("offence_month"),
        "count",
        sum_over_months(-1, -1).alias("previous_month_count"),
        sum_over_months(-_MONTHS_PER_YEAR, -_MONTHS_PER_YEAR).alias(
            "previous_year_count"
        ),
        sum_over_months(1 - _MONTHS_PER_YEAR, 0).alias("rolling_year_count"),
    )


def find_spikes(
    incidents: DataFrame, z_threshold: int = 3, min_count: int = 5
) -> DataFrame:
    """Find monthly spikes above the trailing 12-month baseline, per borough and crime type.

    A spike has at least ``min_count`` incidents and is more than ``z_threshold`` standard
    deviations above the baseline mean. Months without incidents count as 0. The first year of data
    is excluded because it has no baseline.
    """
    counts, metrics = materialise_measured(
        count_by_month(
            incidents.dropna(subset=["borough", "crime"]), "borough", "crime"
        ),
        first_month=F.min("month"),
    )
    baseline_window = (
        Window.partitionBy("borough", "crime")
        .orderBy("month")
        .rangeBetween(-_MONTHS_PER_YEAR, -1)
    )
    count = F.col("count").cast("decimal(16)")
    baselines = counts.withColumns(
        {
            "total": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0)),
        }
    )
    # Scale by 12 and square both sides to compare integers, so rounding cannot make a tie a spike.
    scaled_deviation = _MONTHS_PER_YEAR * count - F.col("total")
    scaled_variance = _MONTHS_PER_YEAR * F.col("squares") - F.col("total") * F.col(
        "total"
    )
    return baselines.where(
        (F.col("month") - _MONTHS_PER_YEAR >= F.lit(metrics["first_month"]))
        & (count >= min_count)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
    ).select(
        "borough",
        "crime",
        month_of_number("month").alias("offence_month"),
        "count",
        (F.col("total").cast("double") / _MONTHS_PER_YEAR).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / _MONTHS_PER_YEAR).alias("baseline_sd"),
    )
