"""Top-down forecast of monthly incident counts per borough.

A single borough's counts are too noisy to estimate seasonality, so trend and seasonality are fitted
to the total across boroughs. That total is then allocated by each borough's share, with a drift
term that is shrunk towards zero when the borough has little data.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.months import month_number_of, month_of_number
from blotter.models.scoring import Evaluation, evaluate
from blotter.reports.trends import count_by_month
from blotter.scratch import materialise

_MONTHS_PER_YEAR = 12

# A month is an outlier if it differs from the centred rolling median by more than this
# fraction of the median plus this many standard deviations of Poisson noise.
_NEIGHBOUR_MONTHS = 3
_TYPICAL_VARIATION = 0.25
_NOISE_DEVIATIONS = 3

# Typical relative change in a borough's share per month.
_TYPICAL_DRIFT = 0.01

# Shrinks trend and seasonality towards zero when there are too few months to separate them.
_RIDGE_PENALTY = 0.3

Months = Column | np.ndarray
Weighting = Callable[[Months], Months]


def forecast_counts(
    history: DataFrame, months: Sequence[int], half_life: float = 60
) -> DataFrame:
    """Return a ``forecast`` per ``borough`` for the consecutive ``months`` following ``history``.

    ``history`` has a ``count`` per borough and ``month`` number; missing months count as 0. The
    full history is used, with exponentially decaying weights that halve every ``half_life`` months.
    """
    smoothed = materialise(
        _smooth_outliers(_fill_missing_months(history, end=months[0]))
    )
    totals = dict(
        smoothed.where(F.col("count") > 0).groupBy("month").sum("count").collect()
    )
    future = (
        history.select("borough")
        .distinct()
        .withColumn("month", F.explode(F.lit([*months])))
    )
    if not totals:
        return future.withColumn("forecast", F.lit(0.0))
    latest_month = max(totals)

    def recency_weight(month: Months) -> Months:
        return 0.5 ** ((latest_month - month) / half_life)

    expected_totals = F.lit(_forecast_totals(totals, months, recency_weight))
    expected_total = F.get(expected_totals, F.col("month") - months[0])
    share = F.col("share") + F.col("drift") * (F.col("month") - F.col("centre"))
    return future.join(
        _fit_borough_shares(smoothed, totals, recency_weight), "borough", "left"
    ).select(
        "borough",
        "month",
        F.greatest(expected_total * share, F.lit(0.0)).alias("forecast"),
    )


def backtest_forecast(
    incidents: DataFrame, cutoff: date, horizon: int = 6
) -> Evaluation:
    """Forecast ``horizon`` months starting at ``cutoff`` and compare with the ``actual`` counts.

    The scores are the total absolute errors of the forecast and of a seasonal naive baseline
    that repeats the previous year.
    """
    counts = materialise(
        count_by_month(incidents.dropna(subset=["borough"]), "borough")
    )
    start = month_number_of(cutoff)
    forecasts = forecast_counts(
        counts.where(F.col("month") < start), range(start, start + horizon)
    )
    prior_year = counts.withColumn("month", F.col("month") + _MONTHS_PER_YEAR)
    comparison = (
        forecasts.join(
            counts.withColumnRenamed("count", "actual"), ["borough", "month"], "left"
        )
        .join(
            prior_year.withColumnRenamed("count", "last_year"),
            ["borough", "month"],
            "left",
        )
        .fillna(0, ["actual", "last_year"])
        .withColumn("offence_month", month_of_number("month"))
        .select("borough", "offence_month", "actual", "forecast", "last_year")
    )
    errors = {
        "forecast_error": _total_absolute_error("forecast"),
        "last_year_error": _total_absolute_error("last_year"),
    }
    return evaluate("borough forecast", comparison, **errors)


def _fill_missing_months(history: DataFrame, end: int) -> DataFrame:
    """Zero-fill missing months from each borough's first month up to ``end`` (exclusive)."""
    next_month = F.lead("month", default=end).over(
        Window.partitionBy("borough").orderBy("month")
    )
    months = history.withColumn("until", next_month - 1).select(
        "borough",
        "count",
        F.posexplode(F.sequence("month", "until")).alias("offset", "month"),
    )
    count = F.when(F.col("offset") == 0, F.col("count")).otherwise(0)
    return months.select("borough", "month", count.alias("count"))


def _smooth_outliers(history: DataFrame) -> DataFrame:
    """Replace outliers with the rolling median; spikes and missed deliveries are not predictive."""
    borough_window = Window.partitionBy("borough").orderBy("month")
    rolling_window = borough_window.rangeBetween(-_NEIGHBOUR_MONTHS, _NEIGHBOUR_MONTHS)
    median = F.percentile("count", 0.5).over(rolling_window)
    count = F.col("count")
    tolerance = _TYPICAL_VARIATION * median + _NOISE_DEVIATIONS * F.sqrt(median + 1)
    is_outlier = F.abs(count - median) > tolerance
    return history.withColumn("count", F.when(is_outlier, median).otherwise(count))


def _forecast_totals(
    totals: Mapping[int, float], months: Sequence[int], weight_fn: Weighting
) -> list[float]:
    """Predict ``months`` by ridge regression of log totals on trend and annual seasonality."""
    train_months, values = np.array(sorted(totals.items())).T

    def build_features(month: np.ndarray) -> np.ndarray:
        years = (month - months[0]) / _MONTHS_PER_YEAR
        angle = 2 * np.pi * years
        return np.column_stack(
            [np.ones_like(years), years, np.sin(angle), np.cos(angle)]
        )

    weights = values * weight_fn(train_months)
    weighted = build_features(train_months).T * weights / weights.max()
    penalty = np.diag([0, _RIDGE_PENALTY, _RIDGE_PENALTY, _RIDGE_PENALTY])
    coefficients = np.linalg.solve(
        weighted @ build_features(train_months) + penalty, weighted @ np.log(values)
    )
    return np.exp(build_features(np.array(months)) @ coefficients).tolist()


def _fit_borough_shares(
    history: DataFrame, totals: Mapping[int, float], weight_fn: Weighting
) -> DataFrame:
    """Fit each borough's ``share`` of the total at month ``centre``, and its monthly ``drift``."""
    train_months, values = np.array(sorted(totals.items())).T
    values = values * weight_fn(train_months)
    centre = float(np.average(train_months, weights=values))
    variance = float(np.average((train_months - centre) ** 2, weights=values))
    weighted_count = F.when(
        F.col("count") > 0, F.col("count") * weight_fn(F.col("month"))
    )
    weighted_total = F.sum(weighted_count)
    # Least-squares slope, with stronger shrinkage for boroughs that have fewer incidents.
    relative_drift = F.sum(weighted_count * (F.col("month") - centre)) / (
        weighted_total * variance + 1 / _TYPICAL_DRIFT**2
    )
    share = weighted_total / float(values.sum())
    return history.groupBy("borough").agg(
        share.alias("share"),
        (share * relative_drift).alias("drift"),
        F.lit(centre).alias("centre"),
    )


def _total_absolute_error(prediction_col: str) -> Column:
    return F.sum(F.abs(F.col(prediction_col) - F.col("actual")))
