"""Reports on outcome changes across deliveries, a history that merging does not retain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.months import days_between, month_number, month_of_number
from blotter.operators.hot_keys import reduce_per_key
from blotter.operators.latest import (
    earliest_per_key,
    null_key_discriminator,
    latest_per_key,
)
from blotter.operators.sequences import collapse_runs
from blotter.plans.cleanse import cleanse_feed, get_rows_with_id
from blotter.plans.gold import OUTCOME_GROUP_COLUMNS
from blotter.scratch import materialise_measured
from blotter.street import ARRIVAL_ORDER

_LAG_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def outcome_history(feed: DataFrame) -> DataFrame:
    """Return the SCD Type 2 outcome history for each crime ID, with versions starting at 1.

    Consecutive identical outcomes share one version. ``valid_to`` is null for the current version.
    """
    return _get_outcome_runs(feed, "source_file").select(
        "crime_id",
        F.col("position").cast("int").alias("version"),
        F.col("latest_outcome").alias("outcome"),
        F.col("landed_at").alias("valid_from"),
        F.col("next.landed_at").alias("valid_to"),
        "source_file",
    )


def count_transitions(feed: DataFrame) -> DataFrame:
    """Return the count, distinct incidents and mean elapsed days for each outcome transition."""
    return (
        _get_outcome_runs(feed)
        .where(F.col("next").isNotNull())
        .groupBy(
            F.col("latest_outcome").alias("from_outcome"),
            F.col("next.latest_outcome").alias("to_outcome"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("crime_id").alias("incidents"),
            F.avg(days_between("landed_at", "next.landed_at")).alias("mean_days"),
        )
    )


def count_month_end_outcomes(feed: DataFrame) -> DataFrame:
    """Return a month-end snapshot of the merged outcome report for each delivery month.

    Counts are running sums of deltas, which avoids rebuilding each month's state. An incident
    contributes +1 in the month it enters a group and -1 in the month it leaves.
    """
    deltas, metrics = materialise_measured(
        _compute_monthly_deltas(feed), months=F.collect_set("month")
    )
    group_window = Window.partitionBy(*OUTCOME_GROUP_COLUMNS).orderBy("month")
    running_counts = deltas.withColumns(
        {
            "count": F.sum("change").over(group_window),
            "until": F.lead("month").over(group_window),
        }
    )

    def is_in_interval(month: Column) -> Column:
        return (month >= F.col("month")) & (
            F.col("until").isNull() | (month < F.col("until"))
        )

    delivery_months = F.lit(list(metrics["months"])).cast("array<int>")
    return (
        running_counts.where(F.col("count") > 0)
        .withColumn("as_of", F.explode(F.filter(delivery_months, is_in_interval)))
        .select(
            month_of_number("as_of").alias("as_of_month"),
            *OUTCOME_GROUP_COLUMNS,
            "count",
        )
    )


def estimate_revision_lags(feed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of days to the first outcome change, by initial force and crime type.

    Each quantile is an observed lag with a relative rank error of at most ``1 / accuracy``.
    """
    rows = get_rows_with_id(feed).select(
        "crime_id", "force_area", *OUTCOME_GROUP_COLUMNS, *ARRIVAL_ORDER
    )
    lags = reduce_per_key(rows, ["crime_id"], _compute_first_revision_lags)
    quantiles = F.percentile_approx("days", list(_LAG_QUANTILES.values()), accuracy)
    return lags.groupBy("force_area", "crime").agg(
        F.count("*").alias("incidents"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
    )


def _compute_first_revision_lags(rows: DataFrame) -> DataFrame:
    """Return the first row of each crime ID whose outcome changes, with ``days`` to that change."""
    # The first change is to the second distinct outcome, so one row per ID and outcome is enough.
    first_occurrences = earliest_per_key(
        rows, "crime_id", ARRIVAL_ORDER, within=["latest_outcome"]
    )
    arrival_window = Window.partitionBy("crime_id").orderBy(*ARRIVAL_ORDER)
    return (
        first_occurrences.withColumn("position", F.row_number().over(arrival_window))
        .where(F.col("position") <= 2)
        .withColumn(
            "days", days_between("landed_at", F.lead("landed_at").over(arrival_window))
        )
        .where(F.col("days").isNotNull())
    )


def _get_outcome_runs(feed: DataFrame, *extra_columns: str) -> DataFrame:
    rows = get_rows_with_id(feed).select(
        "crime_id", "latest_outcome", *ARRIVAL_ORDER, *extra_columns
    )
    return collapse_runs(rows, "crime_id", ARRIVAL_ORDER, "latest_outcome")


def _compute_monthly_deltas(feed: DataFrame) -> DataFrame:
    """Return the net ``change`` in count per outcome group and landing ``month``."""
    rows = cleanse_feed(feed, ARRIVAL_ORDER).select(
        "crime_id",
        month_number("landed_at").alias("month"),
        *OUTCOME_GROUP_COLUMNS,
        *ARRIVAL_ORDER,
    )
    return (
        reduce_per_key(rows, ["crime_id"], _get_outcome_intervals)
        .unpivot(list(OUTCOME_GROUP_COLUMNS), None, "event", "month")
        .where(F.col("month").isNotNull())
        .groupBy(*OUTCOME_GROUP_COLUMNS, "month")
        .agg(F.sum(F.when(F.col("event") == "enters", 1).otherwise(-1)).alias("change"))
    )


def _get_outcome_intervals(rows: DataFrame) -> DataFrame:
    """Return each incident's month-end outcome groups, with the months it enters and leaves."""
    month_end_states = latest_per_key(rows, "crime_id", ARRIVAL_ORDER, within=["month"])
    incident_window = Window.partitionBy(
        "crime_id", null_key_discriminator("crime_id", "record_id")
    )
    return month_end_states.select(
        *OUTCOME_GROUP_COLUMNS,
        F.col("month").alias("enters"),
        F.lead("month").over(incident_window.orderBy("month")).alias("leaves"),
    )
