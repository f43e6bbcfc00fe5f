"""Nowcast final monthly incident counts by adjusting for late-arriving data.

Recent months are undercounted because some of their incidents have not been delivered yet. The
correction follows Lawless, "Adjustments for reporting delays and the prediction of occurred but
not reported events" (Canadian Journal of Statistics, 1994).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.months import month_number, month_of_number
from blotter.operators.latest import earliest_per_key
from blotter.scratch import materialise_measured
from blotter.street import ARRIVAL_ORDER


def nowcast_counts(feed: DataFrame) -> DataFrame:
    """Return the ``delivered`` and final ``expected`` incident counts per force and offence month.

    ``completeness`` is the fraction of the force's incidents that arrive within the month's current
    age. Each delay is estimated only from months old enough for it to be observed. ``expected``
    is null if no older month had any deliveries by the same age.
    """
    counts, metrics = materialise_measured(
        _count_first_deliveries(feed), now=F.max("landed")
    )
    as_of_month = F.lit(metrics["now"]).cast("int")
    delay_asc_window = Window.partitionBy("reported_by").orderBy("delay")
    delay_desc_window = Window.partitionBy("reported_by").orderBy(F.desc("delay"))
    # Count incidents with at most this delay, excluding months too recent for it to be observed.
    risk_set_size = F.sum(F.col("arrived") - F.col("delivered")).over(delay_asc_window)
    shorter_delay_prob = 1 - F.zeroifnull(F.try_divide("arrived", risk_set_size))
    return (
        _aggregate_by_delay(counts, as_of_month)
        .withColumn("came_sooner", shorter_delay_prob)
        .withColumn("completeness", F.product("came_sooner").over(delay_desc_window))
        .where(F.col("delivered") > 0)
        .select(
            "reported_by",
            month_of_number(as_of_month + 1 - F.col("delay")).alias("offence_month"),
            "delivered",
            "completeness",
            F.try_divide("delivered", "completeness").alias("expected"),
        )
    )


def _count_first_deliveries(feed: DataFrame) -> DataFrame:
    """Count incidents by force, offence ``month`` and the month they first ``landed``."""
    deliveries = feed.select("crime_id", "reported_by", "month", *ARRIVAL_ORDER)
    month_cols = month_number("month").alias("month"), month_number("landed_at").alias(
        "landed"
    )
    earliest_df = earliest_per_key(deliveries, "crime_id", ARRIVAL_ORDER).where(
        F.isnotnull("month")
    )
    return earliest_df.groupBy("reported_by", *month_cols).count()


def _aggregate_by_delay(counts: DataFrame, as_of_month: Column) -> DataFrame:
    """Sum the incidents that ``arrived`` by force and reporting ``delay`` in months.

    ``delivered`` is the total so far for the offence month that will reach that delay next month.
    """
    delays = counts.select(
        "reported_by",
        "count",
        (F.col("landed") - F.col("month")).alias("arrived"),
        (as_of_month + 1 - F.col("month")).alias("delivered"),
    )
    agg_exprs = (
        F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(kind)
        for kind in ("arrived", "delivered")
    )
    unpivoted = delays.unpivot(["reported_by", "count"], None, "kind", "delay")
    return unpivoted.groupBy("reported_by", "delay").agg(*agg_exprs)
