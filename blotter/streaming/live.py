"""Definitions of the tables streamed from the feed, with their state and checkpoint locations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.cleanse import SILVER_NAMES
from blotter.streaming.bronze import ingest_without_resent_rows
from blotter.streaming.ledger import IdBucketedTable, IncidentStateStore
from blotter.streaming.open_cases import publish_stale_cases
from blotter.streaming.outcomes import publish_outcome_counts
from blotter.streaming.reports import publish_arrival_windows, publish_borough_months
from blotter.streaming.silver import merge_to_silver
from blotter.street import ARRIVAL_ORDER, STREET_FIELDS
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse

# Feed columns needed to build silver rows, and those needed to determine a case's state.
SILVER_FIELDS = (*SILVER_NAMES, "month", "file_name")
_CASE_FIELDS = ("crime_id", "crime_type", "last_outcome_category", *ARRIVAL_ORDER)


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a single streaming query.

    Attributes:
        fields: The feed columns that the query needs.
        publish: Starts the query, given the feed, the ``state`` tables, the target table, a
            checkpoint folder and a trigger interval.
        state: The names and classes of the tables that hold the query's state between batches.
    """

    layer: str
    name: str
    fields: Sequence[str]
    publish: Callable[..., StreamingQuery]
    state: Mapping[str, type[VersionedTable]] = field(default_factory=dict)
    partition_by: str | None = None

    def open(self, warehouse: Warehouse) -> VersionedTable:
        """Return the target table in ``warehouse``."""
        return warehouse.table(self.layer, self.name, self.partition_by)

    def start(
        self, feed: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream. Without ``interval``, it stops once it has caught up."""
        state_tables = [
            warehouse.table("state", name, kind=kind)
            for name, kind in self.state.items()
        ]
        stream_df = feed.select(*self.fields)
        checkpoint = warehouse.path("checkpoints", self.name)
        return self.publish(
            stream_df, *state_tables, self.open(warehouse), checkpoint, interval
        )


DEDUPLICATED_BRONZE = LiveTable(
    layer="bronze",
    name="street_without_copies",
    fields=STREET_FIELDS,
    publish=ingest_without_resent_rows,
    partition_by="offence_date",
)
MERGED_SILVER = LiveTable(
    layer="silver",
    name="live_crime_silver",
    fields=(*SILVER_FIELDS, *ARRIVAL_ORDER),
    publish=merge_to_silver,
    partition_by="offence_date",
)
BOROUGH_MONTHS = LiveTable(
    layer="gold",
    name="borough_months",
    fields=("month", "lsoa_name", "last_outcome_category", "landed_at"),
    publish=publish_borough_months,
)
ARRIVAL_WINDOWS = LiveTable(
    layer="gold",
    name="arrival_windows",
    fields=("crime_id", "month", "reported_by", "last_outcome_category", "landed_at"),
    publish=publish_arrival_windows,
)
OUTCOME_COUNTS = LiveTable(
    layer="gold",
    name="live_outcomes",
    fields=_CASE_FIELDS,
    publish=publish_outcome_counts,
    state={"outcome_ledger": IncidentStateStore},
)
STALE_CASES = LiveTable(
    layer="gold",
    name="stale_cases",
    fields=(*_CASE_FIELDS, "falls_within"),
    publish=publish_stale_cases,
    state={
        "case_ledger": IncidentStateStore,
        "open_cases": IdBucketedTable,
        "case_clock": VersionedTable,
    },
)

LIVE_TABLES = {
    table.name: table
    for table in (
        DEDUPLICATED_BRONZE,
        MERGED_SILVER,
        BOROUGH_MONTHS,
        ARRIVAL_WINDOWS,
        OUTCOME_COUNTS,
        STALE_CASES,
    )
}
