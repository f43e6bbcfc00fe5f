"""Delivery-level checks: merge previews, reissue diffs, missing months and arrival lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.months import month_number, month_of_number
from blotter.functions.text import is_missing
from blotter.operators.joins import lookup_join
from blotter.operators.latest import earliest_per_key
from blotter.scratch import materialise_measured
from blotter.street import ARRIVAL_ORDER, NO_OUTCOME_TEXT, STREET_FIELDS


def preview_merge(silver: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count each delivered file's rows by the action a merge into ``silver`` would take.

    Each row falls under ``dropped_rows`` (no outcome), ``null_id_inserts``, ``new_id_inserts``,
    ``update_rows`` or ``conflict_rows``. Any conflict makes the merge reject the whole delivery.
    Both sides are reduced to their ids before the join.
    """
    is_dropped = is_missing("last_outcome_category", NO_OUTCOME_TEXT)
    id_file_counts = raw_df.groupBy(
        F.col("source_file").alias("file_name"),
        is_dropped.alias("dropped"),
        F.when(~is_dropped, F.col("crime_id")).alias("crime_id"),
    ).count()
    existing_ids = (
        silver.select("crime_id").distinct().withColumn("stored", F.lit(True))
    )
    rows_per_id = F.sum("count").over(Window.partitionBy("crime_id"))
    merge_action = (
        F.when(F.col("dropped"), "dropped_rows")
        .when(F.col("crime_id").isNull(), "null_id_inserts")
        .when(F.col("stored").isNull(), "new_id_inserts")
        .when(rows_per_id == 1, "update_rows")
        .otherwise("conflict_rows")
    )
    actions = (
        "dropped_rows",
        "null_id_inserts",
        "new_id_inserts",
        "update_rows",
        "conflict_rows",
    )
    return (
        id_file_counts.join(existing_ids, "crime_id", "left")
        .withColumn("fate", merge_action)
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("raw_rows"),
            *(
                _sum_where(F.col("fate") == action, "count").alias(action)
                for action in actions
            ),
        )
    )


def compare_reissue(original: DataFrame, reissue: DataFrame) -> DataFrame:
    """Count each reissued file's unchanged, removed and added rows, and its withdrawn and new ids.

    Both inputs need the street fields and ``file_name``. Rows match exactly and duplicates count.
    """
    reissued_files = reissue.select("file_name").distinct()
    replaced_df = lookup_join(original, reissued_files, ["file_name"], "left_semi")
    combined_df = replaced_df.withColumn("is_new", F.lit(False)).unionByName(
        reissue.withColumn("is_new", F.lit(True))
    )
    counts_by_row = combined_df.groupBy("file_name", *STREET_FIELDS).agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    counts_by_id = counts_by_row.groupBy("file_name", "crime_id").agg(
        F.sum("old").alias("old"),
        F.sum("new").alias("new"),
        F.sum(F.least("old", "new")).alias("same"),
    )
    has_id = F.col("crime_id").isNotNull()
    return counts_by_id.groupBy("file_name").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum("same").alias("same_rows"),
        (F.sum("old") - F.sum("same")).alias("removed_rows"),
        (F.sum("new") - F.sum("same")).alias("added_rows"),
        F.count_if(has_id & (F.col("new") == 0)).alias("withdrawn_ids"),
        F.count_if(has_id & (F.col("old") == 0)).alias("new_ids"),
    )


def find_missing_months(feed: DataFrame) -> DataFrame:
    """Return each force's ranges of consecutive missing months, within the span of all forces."""
    delivered_months, bounds = materialise_measured(
        feed.select("reported_by", month_number("month").alias("month"))
        .dropna()
        .distinct(),
        first=F.min("month"),
        last=F.max("month"),
    )
    month = F.col("month")
    window = Window.partitionBy("reported_by").orderBy("month")
    min_month, max_month = (F.lit(bounds[key]).cast("int") for key in ("first", "last"))
    # Build a candidate gap after every delivered month, plus one before each force's first month.
    gap_before = F.when(
        F.lag(month).over(window).isNull(), _month_range(min_month, month - 1)
    )
    gap_after = _month_range(
        month + 1, F.coalesce(F.lead(month).over(window) - 1, max_month)
    )
    return (
        delivered_months.withColumn("gaps", F.array(gap_before, gap_after))
        .select("reported_by", F.inline("gaps"))
        .where(F.col("first") <= F.col("last"))
        .select(
            "reported_by",
            month_of_number("first").alias("first_month"),
            month_of_number("last").alias("last_month"),
            (F.col("last") - F.col("first") + 1).alias("months"),
        )
    )


def measure_arrival_lag(feed: DataFrame) -> DataFrame:
    """Count each force's incidents by the lag in months from offence to first delivery.

    ``cumulative_share`` shows how complete a month's counts are at that lag.
    """
    lag_months = (month_number("landed_at") - month_number("month")).alias("lag_months")
    lag_df = feed.select("crime_id", "reported_by", lag_months, *ARRIVAL_ORDER)
    force_window = Window.partitionBy("reported_by")
    running_total = F.sum("incidents").over(force_window.orderBy("lag_months"))
    return (
        earliest_per_key(lag_df, "crime_id", ARRIVAL_ORDER)
        .where(F.col("lag_months").isNotNull())
        .groupBy("reported_by", "lag_months")
        .agg(F.count("*").alias("incidents"))
        .withColumn(
            "cumulative_share", running_total / F.sum("incidents").over(force_window)
        )
    )


def _sum_where(condition: Column, measure: str) -> Column:
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))


def _month_range(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))
