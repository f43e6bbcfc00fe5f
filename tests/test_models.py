"""Tests for held-out model accuracy against baselines, and k-means against a NumPy reference."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.models import expected_sql, queries
from blotter.models.boroughs import predict_boroughs, train_borough_model
from blotter.models.forecast import backtest_forecast, forecast_counts
from blotter.models.outcomes import backtest_outcomes, predict_outcomes
from blotter.plans.cleanse import incidents
from blotter.sources.archive import Archive
from blotter.street import OPEN_OUTCOME
from blotter.tables.versioned import VersionedTable
from tests.helpers import to_multiset, create_df, run_sql


def assert_matches_or_beats_baseline(predictions, baseline, unknown):
    """Assert that accuracy is no more than two percentage points below the baseline.

    Rows are (key, label, prediction). Rows labelled ``unknown`` are not scored, and accuracy
    is only compared when there are at least 1,000 scored rows.
    """
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        row[:2] for row in baseline
    )
    assert all(row[2] is not None for row in predictions)
    scored_count = sum(row[1] != unknown for row in predictions)
    correct_counts = [
        sum(unknown != row[1] == row[2] for row in rows)
        for rows in (predictions, baseline)
    ]
    assert (
        scored_count < 1000
        or correct_counts[0] >= correct_counts[1] - 0.02 * scored_count
    )


def reference_zones(points):
    cells = defaultdict(list)
    for point in points:
        cells[math.floor(point[0] * 10), math.floor(point[1] * 10)].append(point)
    densest_cells = sorted(cells, key=lambda cell: (-len(cells[cell]), cell))[:20]
    if not densest_cells:
        return []
    points = np.array(points)
    centres = np.array([np.mean(cells[cell], 0) for cell in densest_cells])
    for _ in range(10):
        assignments = (((points[:, None] - centres) * [0.6, 1]) ** 2).sum(2).argmin(1)
        for zone in set(assignments):
            centres[zone] = points[assignments == zone].mean(0)
    return [
        (zone + 1, *centre, (assignments == zone).sum())
        for zone, centre in enumerate(centres)
    ]


def test_outcome_model_matches_or_beats_crime_type_baseline(spark, archive):
    predictions = queries.outcome_prediction(spark, archive).collect()
    baseline = run_sql(archive, expected_sql.TOP_OUTCOME_BY_CRIME).fetchall()
    assert_matches_or_beats_baseline(predictions, baseline, unknown=OPEN_OUTCOME)
    assert all(
        0 < row.probability < 1 and row.predicted_outcome != OPEN_OUTCOME
        for row in predictions
    )


def test_saved_outcome_model_backs_off_for_rare_and_unseen_features(spark, warehouse):
    feature_schema = "crime string, force_area string, borough string"
    train_date = date(2023, 6, 30)
    cutoff = date(2023, 7, 1)
    rows = [
        *[("Theft", "North", "Ely", train_date, "Closed")] * 60,
        *[("Theft", "South", "Rye", train_date, "Fined")] * 20,
        ("Theft", "West", "Bude", train_date, "Convicted"),
        *[("Drugs", None, None, train_date, "Warned")] * 3,
        *[("Drugs", None, None, train_date, OPEN_OUTCOME)] * 9,
        *[
            ("Drugs", None, None, cutoff, outcome)
            for outcome in ("Warned", "Leaked", OPEN_OUTCOME)
        ],
    ]
    model = warehouse.table("models", "outcomes")
    examples_df = create_df(
        spark, f"{feature_schema}, month date, latest_outcome string", rows
    )
    backtest_outcomes(examples_df, model, cutoff).report(warehouse)
    scores_df = (
        warehouse.table("models", "model_scores").read().select("score", "value")
    )
    assert dict(scores_df.collect()) == {"checked_rows": 2, "accuracy": 0.5}

    expected = [
        ("Theft", "South", "Unseen", "Fined"),
        ("Theft", "West", "Bude", "Closed"),
        ("Drugs", "North", "Ely", "Warned"),
        (None, None, None, "Closed"),
    ]
    features_df = create_df(spark, feature_schema, [row[:3] for row in expected])
    predictions_df = predict_outcomes(features_df, VersionedTable(spark, model.folder))
    assert to_multiset(predictions_df.drop("probability")) == to_multiset(expected)


def test_borough_model_matches_or_beats_grid_cell_baseline(spark, archive):
    predictions = queries.borough_from_coordinates(spark, archive).collect()
    baseline = run_sql(archive, expected_sql.TOP_BOROUGH_BY_CELL).fetchall()
    assert_matches_or_beats_baseline(predictions, baseline, unknown=None)


def test_model_without_training_examples_preserves_rows_and_predicts_null(
    spark, warehouse
):
    model = warehouse.table("models", "boroughs")
    points = [(None, -0.4, 51.9), ("Luton", 0.0, 0.0), ("Luton", math.nan, 51.9)]
    df = create_df(spark, "borough string, longitude double, latitude double", points)
    train_borough_model(df, model)
    assert predict_boroughs(df, model).collect() == [(None, -0.4, 51.9, None)]


def test_forecast_beats_seasonal_naive_baseline(spark, archive):
    predictions = queries.borough_count_forecast(spark, archive).collect()
    baseline = run_sql(archive, expected_sql.PRIOR_YEAR_COUNTS).fetchall()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        row[:3] for row in baseline
    )
    assert all(0 <= row.forecast < math.inf for row in predictions)
    errors = [
        sum(abs(row[3] - row[2]) for row in rows) for rows in (predictions, baseline)
    ]
    assert sum(row.actual for row in predictions) < 1000 or errors[0] < errors[1]


def test_forecast_does_not_leak_data_past_cutoff(spark, awkward_archive):
    incidents_df = incidents(Archive(spark, awkward_archive).feed(), "borough", "month")
    train_df = incidents_df.where(F.col("month") < queries.CUTOFF)
    full_forecast, train_only_forecast = (
        backtest_forecast(df, queries.CUTOFF).predictions
        for df in (incidents_df, train_df)
    )
    assert to_multiset(full_forecast.drop("actual")) == to_multiset(
        train_only_forecast.drop("actual")
    )


def test_forecast_fits_trend_and_seasonality_despite_outliers_and_gaps(spark):
    def expected_count(growth, month):
        return (
            10_000
            * (1 + growth * month)
            * (1 + 0.15 * math.sin(2 * math.pi * month / 12))
        )

    growth_rates = {"rising": 0.02, "steady": 0.0, "falling": -0.005}
    anomaly_factors = {
        ("rising", 26): 5,
        ("steady", 19): 0,
        ("steady", 20): 0,
        ("falling", 4): 0,
    }
    history = [
        (
            borough,
            month,
            round(
                expected_count(growth, month) * anomaly_factors.get((borough, month), 1)
            ),
        )
        for borough, growth in growth_rates.items()
        for month in range(30)
    ]
    counts_df = create_df(
        spark, "borough string, month int, count long", history
    ).where("count > 0")
    forecasts = forecast_counts(counts_df, range(30, 36)).collect()
    assert len(forecasts) == 18
    for borough, month, forecast in forecasts:
        assert forecast == pytest.approx(
            expected_count(growth_rates[borough], month), rel=0.05
        )


def test_forecast_downweights_old_counts_without_dropping_them(spark):
    history = [("old", month, 100) for month in range(24)]
    old_df = create_df(spark, "borough string, month int, count long", history)
    assert forecast_counts(old_df, [100]).first().forecast == pytest.approx(
        100, rel=0.01
    )
    recent_df = old_df.selectExpr(
        "borough", "month + 76 AS month", "count DIV 2 AS count"
    )
    assert forecast_counts(recent_df, [100]).first().forecast == pytest.approx(
        50, rel=0.01
    )
    assert 25 < forecast_counts(old_df.union(recent_df), [100]).first().forecast < 48


def test_zones_match_reference_kmeans(spark, archive):
    expected = reference_zones(run_sql(archive, expected_sql.ZONE_POINTS).fetchall())
    actual = sorted(queries.incident_zone_centres(spark, archive).collect())
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)
