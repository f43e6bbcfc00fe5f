"""Report entry points. Each reads the feed of the archive in ``sf_dir``.

Reports on *incidents* use the latest row per crime ID. Reports on *silver rows* include duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.cleanse import cleanse_feed, incidents
from blotter.reports import breakdowns, estimates, maps, near_repeats, outcomes, trends
from blotter.sources.archive import Archive
from blotter.tables.warehouse import Warehouse


def force_borough_crime_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the rollup of silver row counts by force, borough and crime type."""
    table = Warehouse.scratch(spark).table("gold", "crime_gold_totals")
    table.overwrite(
        breakdowns.rollup_counts(cleanse_feed(Archive(spark, sf_dir).feed()))
    )
    return table.read_by_name()


def crime_borough_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver rows per year and crime type, pivoted by report borough."""
    return breakdowns.build_borough_crosstab(
        cleanse_feed(Archive(spark, sf_dir).feed(), keep=["month"])
    )


def outcome_shares_by_force(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outcome shares per force and crime type, alongside the shares across all forces."""
    feed = Archive(spark, sf_dir).feed()
    return breakdowns.compute_outcome_shares(
        incidents(feed, "force_area", "crime", "latest_outcome")
    )


def top_streets_per_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten locations by incident count in each borough."""
    return breakdowns.find_top_streets(
        incidents(Archive(spark, sf_dir).feed(), "borough", "location")
    )


def borough_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incidents per borough and month, with prior-period and rolling 12-month counts."""
    return trends.compute_borough_trend(
        incidents(Archive(spark, sf_dir).feed(), "borough", "month")
    )


def monthly_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find monthly spikes above the trailing 12-month baseline, per borough and crime type."""
    return trends.find_spikes(
        incidents(Archive(spark, sf_dir).feed(), "borough", "crime", "month")
    )


def incident_outcome_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return each incident's outcome history, with validity intervals."""
    table = Warehouse.scratch(spark).table("silver", "outcome_history")
    table.overwrite(outcomes.outcome_history(Archive(spark, sf_dir).feed()))
    return table.read()


def outcome_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and mean elapsed days for each outcome transition."""
    return outcomes.count_transitions(Archive(spark, sf_dir).feed())


def outcome_report_at_month_ends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a month-end snapshot of the outcome report for each delivery month."""
    return outcomes.count_month_end_outcomes(Archive(spark, sf_dir).feed())


def approx_revision_wait_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of days to the first outcome change, per force and crime type."""
    return outcomes.estimate_revision_lags(Archive(spark, sf_dir).feed())


def incident_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the incident count and most frequent crime type per 0.01-degree grid cell."""
    feed = Archive(spark, sf_dir).feed()
    return maps.build_density_grid(incidents(feed, "longitude", "latitude", "crime"))


def hotspot_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return grid cells with at least twice the mean incident count, grouped into regions."""
    return maps.find_hotspots(
        incidents(Archive(spark, sf_dir).feed(), "longitude", "latitude")
    )


def near_repeat_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of incidents with the same crime type within 200 metres a month earlier."""
    columns = ("borough", "crime", "month", "longitude", "latitude")
    return near_repeats.compute_near_repeat_rates(
        incidents(Archive(spark, sf_dir).feed(), *columns)
    )


def approx_distinct_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct IDs per borough by month, year and overall from stored monthly sketches."""
    sketch_table = Warehouse.scratch(spark).table("gold", "monthly_id_sketches")
    silver = cleanse_feed(Archive(spark, sf_dir).feed(), keep=["month"])
    sketch_table.overwrite(estimates.build_monthly_sketches(silver))
    return estimates.estimate_incidents(sketch_table.read())


def approx_frequent_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use a sketch to find locations that account for at least 0.2% of silver rows."""
    return estimates.find_frequent_locations(
        cleanse_feed(Archive(spark, sf_dir).feed())
    )
