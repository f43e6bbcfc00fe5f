"""Streaming report of stale cases: open incidents with no recent updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.months import days_between
from blotter.operators.latest import latest_per_key
from blotter.plans.cleanse import rename_fields, drop_missing_outcomes
from blotter.streaming.ledger import IdBucketedTable, IncidentStateStore
from blotter.streaming.sinks import for_each_batch
from blotter.street import ARRIVAL_ORDER, OPEN_OUTCOME
from blotter.tables.versioned import VersionedTable

_CASE_COLUMNS = ("crime_id", "force_area", "crime")


def publish_stale_cases(
    feed: DataFrame,
    ledger: IncidentStateStore,
    open_cases: IdBucketedTable,
    clock: VersionedTable,
    stale_cases: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
    days: int = 90,
) -> StreamingQuery:
    """Maintain open incidents in ``open_cases`` and those inactive for ``days`` in ``stale_cases``.

    Inactivity is measured in event time: ``clock`` stores the latest arrival date of any row with
    an id and an outcome. Each batch shuffles only the rows for its own ids.
    """

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        recorded_batch = ledger.record(batch_df, label)
        history_df = recorded_batch.rows.unionByName(recorded_batch.earlier)
        latest_df = latest_per_key(history_df, "crime_id", ARRIVAL_ORDER).where(
            "is_open"
        )
        open_df = latest_df.select(
            *_CASE_COLUMNS, F.col("landed_at").alias("last_landed_at")
        )
        open_cases.replace_ids(recorded_batch, open_df, label)

        arrival_dates = recorded_batch.rows.select(
            F.to_date("landed_at").alias("today")
        )
        arrival_dates = (
            arrival_dates.union(clock.read()) if clock.head() else arrival_dates
        )
        clock.overwrite(arrival_dates.agg(F.max("today").alias("today")), label)

        days_inactive = days_between("last_landed_at", clock.read().scalar()).alias(
            "silent_days"
        )
        cases = open_cases.read().select(*open_df.columns, days_inactive)
        stale_cases.overwrite(cases.where(F.col("silent_days") >= days), label)

    is_open = (F.col("latest_outcome") == OPEN_OUTCOME).alias("is_open")
    stream_df = rename_fields(drop_missing_outcomes(feed)).select(
        *_CASE_COLUMNS, is_open, *ARRIVAL_ORDER
    )
    return for_each_batch(stream_df, apply_batch, checkpoint, interval)
