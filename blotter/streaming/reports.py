"""Live reports computed as stateful streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.months import month_number, month_start
from blotter.functions.text import is_missing
from blotter.operators.counts import count_rows
from blotter.plans.cleanse import extract_borough, drop_missing_outcomes
from blotter.plans.gold import in_boroughs
from blotter.streaming.sinks import publish_complete_report
from blotter.street import NO_OUTCOME_TEXT, REPORT_BOROUGHS
from blotter.tables.versioned import VersionedTable

# A month's rows are due the following month, so a lag of at least this many months is late.
_LATE_THRESHOLD_MONTHS = 2


def publish_running_count(
    stream: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a running ``count`` of input rows as a single row in ``table``, starting from 0."""
    if table.head() is None:
        table.create(stream.sparkSession.sql("SELECT 0L AS count"))
    return publish_complete_report(count_rows(stream), table, checkpoint, interval)


def publish_borough_months(
    feed: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
    boroughs: Sequence[str] = REPORT_BOROUGHS,
) -> StreamingQuery:
    """Maintain counts by borough and offence month; late rows update their offence month."""
    report_df = (
        drop_missing_outcomes(feed)
        .withColumn("borough", extract_borough("lsoa_name"))
        .where(in_boroughs(boroughs))
        .groupBy("borough", month_start("month").alias("offence_month"))
        .agg(F.count("*").alias("count"), F.max("landed_at").alias("last_landed_at"))
    )
    return publish_complete_report(report_df, table, checkpoint, interval)


def publish_arrival_windows(
    feed: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
    length: str = "28 days",
    step: str = "7 days",
) -> StreamingQuery:
    """Maintain volume and data quality metrics per force and sliding arrival-time window.

    Windows that are still open are included.
    """
    lag_months = month_number("landed_at") - month_number("month")
    metrics = {
        "row_count": F.count("*"),
        "no_id_rows": F.count_if(F.col("crime_id").isNull()),
        "no_outcome_rows": F.count_if(
            is_missing("last_outcome_category", NO_OUTCOME_TEXT)
        ),
        "late_rows": F.count_if(lag_months >= _LATE_THRESHOLD_MONTHS),
    }
    report_df = (
        feed.groupBy(F.window("landed_at", length, step), "reported_by")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "reported_by",
            *metrics,
        )
    )
    return publish_complete_report(report_df, table, checkpoint, interval)
