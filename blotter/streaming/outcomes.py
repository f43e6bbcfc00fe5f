"""Streaming incident counts by crime and outcome, where revisions move incidents between groups.

Streaming aggregations do not support retractions, so each batch is appended to a state table and
the report is updated with count deltas for each incident's old and new group. Shuffle and write
volume scale with the batch size, not with the total number of incidents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.counts import apply_count_deltas
from blotter.operators.stacking import union_with_label
from blotter.plans.change_feed import non_empty_groups
from blotter.plans.cleanse import rename_fields, drop_missing_outcomes
from blotter.plans.gold import OUTCOME_GROUP_COLUMNS, outcome_counts
from blotter.streaming.ledger import IncidentStateStore, RecordedBatch
from blotter.streaming.sinks import for_each_batch
from blotter.street import ARRIVAL_ORDER
from blotter.tables.versioned import VersionedTable


def publish_outcome_counts(
    feed: DataFrame,
    ledger: IncidentStateStore,
    report: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain incident counts per crime and latest outcome in ``report``."""

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        null_id_inserts = batch_df.where("crime_id IS NULL").select(
            F.struct(*OUTCOME_GROUP_COLUMNS).alias("after")
        )
        transitions = _get_group_transitions(ledger.record(batch_df, label))
        changes = transitions.unionByName(null_id_inserts, allowMissingColumns=True)
        counts = (
            report.read() if report.head() else outcome_counts(ledger.read().limit(0))
        )
        report.overwrite(non_empty_groups(apply_count_deltas(counts, changes)), label)

    stream_df = rename_fields(drop_missing_outcomes(feed)).select(
        "crime_id", *OUTCOME_GROUP_COLUMNS, *ARRIVAL_ORDER
    )
    return for_each_batch(stream_df, apply_batch, checkpoint, interval)


def _get_group_transitions(batch: RecordedBatch) -> DataFrame:
    """Return each incident's group ``before`` and ``after`` the batch. Equal groups net to zero."""
    group_key = F.struct(*OUTCOME_GROUP_COLUMNS)
    arrival_order = F.struct(*ARRIVAL_ORDER)
    return (
        union_with_label("is_earlier", {True: batch.earlier, False: batch.rows})
        .groupBy("crime_id")
        .agg(
            F.max_by(group_key, F.when(F.col("is_earlier"), arrival_order)).alias(
                "before"
            ),
            F.max_by(group_key, arrival_order).alias("after"),
        )
    )
