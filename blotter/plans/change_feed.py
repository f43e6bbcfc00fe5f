"""Change data feed for merges, so that downstream tables can update without rescanning silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import apply_count_deltas
from blotter.operators.merge import BEFORE
from blotter.plans.cleanse import SILVER_COLUMNS
from blotter.plans.gold import OUTCOME_GROUP_COLUMNS
from blotter.plans.silver import is_same_incident
from blotter.scratch import materialise
from blotter.tables.changes import read_changes_between
from blotter.tables.history import Commit
from blotter.tables.versioned import VersionedTable


def publish_changes(
    silver: VersionedTable, since_version: int, feed: VersionedTable
) -> Commit:
    """Idempotently append to ``feed`` the inserts and updates of merges after ``since_version``.

    ``change`` is ``insert`` for a new row. An updated row appears twice, as its ``before`` and
    ``after`` images. Updates that changed only lineage columns are excluded.
    """
    version = silver.commit().version
    before = F.col(BEFORE)
    after = F.struct(*SILVER_COLUMNS)

    def build_image(change_type: str, row: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change"), row.alias("row"))

    row_images = F.when(before.isNull(), F.array(build_image("insert", after))).when(
        ~is_same_incident(before, after),
        F.array(build_image("before", before), build_image("after", after)),
    )
    changes = read_changes_between(silver, since_version, version).select(
        F.inline(row_images)
    )
    return feed.append(changes.select("change", "row.*"), silver.content_label(version))


def update_outcome_counts(
    silver: VersionedTable, since_version: int, report: VersionedTable
) -> DataFrame:
    """Incrementally update the outcome report from ``since_version`` of silver to the latest.

    Only rows changed by merges are counted. Groups whose count reaches 0 are removed from the
    table. Returns every group with ``count_before``, ``removed``, ``added`` and ``count``.
    """
    if report.commit().label != silver.content_label(since_version):
        raise ValueError(
            f"The report does not reflect version {since_version} of {silver.folder}"
        )
    version = silver.commit().version
    transitions = _outcome_transitions(
        read_changes_between(silver, since_version, version)
    )
    updated_counts = materialise(apply_count_deltas(report.read(), transitions))
    report.overwrite(non_empty_groups(updated_counts), silver.content_label(version))
    return updated_counts


def non_empty_groups(counts: DataFrame) -> DataFrame:
    """Return the outcome groups with a positive count from an ``apply_count_deltas`` result."""
    return counts.where(F.col("count") > 0).select(*OUTCOME_GROUP_COLUMNS, "count")


def _outcome_transitions(changes: DataFrame) -> DataFrame:
    """Return each row's outcome group ``before`` (null for inserts) and ``after`` the change."""
    old_group = F.struct(*(f"{BEFORE}.{name}" for name in OUTCOME_GROUP_COLUMNS))
    return changes.select(
        F.when(F.isnotnull(BEFORE), old_group).alias("before"),
        F.struct(*OUTCOME_GROUP_COLUMNS).alias("after"),
    )
