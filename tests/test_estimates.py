"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from blotter.reports import estimates, expected_sql, queries
from tests.helpers import run_sql


def query_exact_metrics(archive, statement):
    return {row[:2]: row[2:] for row in run_sql(archive, statement).fetchall()}


def test_distinct_incident_estimates_are_within_five_percent(spark, archive):
    exact_metrics = query_exact_metrics(archive, expected_sql.EXACT_DISTINCT_INCIDENTS)
    results = queries.approx_distinct_incidents(spark, archive).collect()
    assert len(results) == len(exact_metrics)
    for borough, period, row_count, estimated_incidents in results:
        exact_row_count, exact_incidents = exact_metrics[borough, period]
        assert row_count == exact_row_count
        assert abs(estimated_incidents - exact_incidents) <= max(
            2, 0.05 * exact_incidents
        )


def test_merged_sketches_count_overlapping_ids_once(spark):
    def build_sketches(first_id, month):
        df = spark.range(first_id, first_id + 200_000).select(
            F.col("id").cast("string").alias("crime_id"),
            F.lit("Luton").alias("borough"),
            F.lit(month).cast("date").alias("month"),
        )
        return estimates.build_monthly_sketches(df)

    sketches_df = build_sketches(0, "2022-12-01").union(
        build_sketches(100_000, "2023-01-15")
    )
    overall = estimates.estimate_incidents(sketches_df).where("period = 'all'").first()
    assert overall.row_count == 400_000 and abs(overall.incidents - 300_000) <= 15_000


def test_finds_all_frequent_locations_with_counts_within_tolerance(spark, archive):
    exact_metrics = query_exact_metrics(archive, expected_sql.EXACT_LOCATION_COUNTS)
    total = sum(count for (count,) in exact_metrics.values())
    results = queries.approx_frequent_locations(spark, archive).collect()
    frequent_locations = {
        key for key, (count,) in exact_metrics.items() if count >= 0.002 * total
    }
    assert frequent_locations <= {row[:2] for row in results}
    for borough, location, estimate, total_rows in results:
        (count,) = exact_metrics[borough, location]
        assert count >= 0.001 * total >= abs(estimate - count) and total_rows == total


def test_revision_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, archive
):
    exact_metrics = query_exact_metrics(archive, expected_sql.EXACT_REVISION_LAGS)
    results = queries.approx_revision_wait_quantiles(spark, archive).collect()
    assert len(results) == len(exact_metrics)
    for force, crime_type, incident_count, *quantiles in results:
        (lags,) = exact_metrics[force, crime_type]
        assert incident_count == len(lags) and quantiles == sorted(quantiles)
        tolerance = incident_count / 100 + 1
        for probability, lag_days in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lags, lag_days) + 1
            max_rank = bisect_right(lags, lag_days)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * incident_count
                <= max_rank + tolerance
            )
