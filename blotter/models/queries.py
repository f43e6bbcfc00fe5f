"""Queries that train and run each model on the feed of the archive in ``sf_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.models.boroughs import backtest_boroughs
from blotter.models.forecast import backtest_forecast
from blotter.models.nowcast import nowcast_counts
from blotter.models.outcomes import FEATURES, backtest_outcomes
from blotter.models.zones import find_zones
from blotter.plans.cleanse import extract_borough, incidents, drop_missing_outcomes
from blotter.sources.archive import Archive
from blotter.tables.warehouse import Warehouse

# Train/test split: models train on data before this date and are evaluated on the rest.
CUTOFF = date(2023, 7, 1)


def outcome_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual outcomes for incidents with an ID, from the cutoff onwards."""
    warehouse = Warehouse.scratch(spark)
    feed = Archive(spark, sf_dir).feed().dropna(subset=["crime_id"])
    incidents_df = incidents(feed, "crime_id", "latest_outcome", "month", *FEATURES)
    evaluation = backtest_outcomes(
        incidents_df, warehouse.table("models", "outcome_model"), CUTOFF
    )
    evaluation.report(warehouse)
    return evaluation.predictions.drop("month", *FEATURES)


def borough_from_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict boroughs from coordinates for unlabelled rows and rows from the cutoff onwards."""
    warehouse = Warehouse.scratch(spark)
    feed = (
        Archive(spark, sf_dir)
        .feed()
        .withColumn("borough", extract_borough("lsoa_name"))
    )
    points = feed.select("record_id", "borough", "longitude", "latitude", "landed_at")
    evaluation = backtest_boroughs(
        points, warehouse.table("models", "borough_model"), CUTOFF
    )
    evaluation.report(warehouse)
    return evaluation.predictions.select("record_id", "borough", "predicted_borough")


def borough_count_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual incident counts per borough for the six months from the cutoff."""
    evaluation = backtest_forecast(
        incidents(Archive(spark, sf_dir).feed(), "borough", "month"), CUTOFF
    )
    evaluation.report(Warehouse.scratch(spark))
    return evaluation.predictions.drop("last_year")


def late_delivery_nowcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly incident counts per force, both to date and adjusted for late deliveries."""
    return nowcast_counts(Archive(spark, sf_dir).feed())


def incident_zone_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster silver rows into twenty geographic zones and return their centres and sizes."""
    return find_zones(drop_missing_outcomes(Archive(spark, sf_dir).feed()))
