"""Create the silver table, merge deliveries into it, and rebuild it."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.lineage import load_timestamp
from blotter.functions.months import month_of_label
from blotter.operators.joins import lookup_join
from blotter.operators.merge import MergeConflict, MergeRules, build_source_assignments
from blotter.operators.partitions import repartition_for_write
from blotter.plans.cleanse import INCIDENT_COLUMNS, SILVER_COLUMNS, cleanse, incidents
from blotter.scratch import persisted
from blotter.sources.deliveries import read_bronze
from blotter.street import ARRIVAL_ORDER
from blotter.tables.changes import insert_unmatched, merge_into, replace_matching
from blotter.tables.history import Commit
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

MERGE_KEYS = ("crime_id",)
CONFLICT_SCHEMA = (
    "crime_id string, stored_rows long, batch_rows long, batch_outcomes long"
)


def get_merged_silver_table(warehouse: Warehouse) -> VersionedTable:
    """Return the silver table that deliveries are merged into.

    It is partitioned by offence month, so a merge rewrites only the affected partitions.
    """
    return warehouse.table("silver", "crime_silver", partition_by="offence_date")


def get_rebuilt_silver_table(warehouse: Warehouse) -> VersionedTable:
    """Return the silver table that is always fully overwritten and so needs no partitioning."""
    return warehouse.table("silver", "stream_crime_silver")


def overwrite_rules(merged_at: datetime | None = None) -> MergeRules:
    """Return the monthly upsert rules: write all source values, even nulls, with a new timestamp."""
    assignments = build_source_assignments(
        SILVER_COLUMNS, timestamp=load_timestamp(merged_at)
    )
    return MergeRules(MERGE_KEYS, update=assignments, insert=assignments)


def outcome_only_rules() -> MergeRules:
    """Return rules that update only the outcome and lineage of matched rows, with no inserts."""
    return MergeRules(
        MERGE_KEYS,
        build_source_assignments(
            ["latest_outcome", "source_file"], timestamp=load_timestamp()
        ),
    )


def guarded_rules() -> MergeRules:
    """Return the monthly upsert rules, skipping ``stale`` and ``unchanged`` matches.

    A match is stale if the source offence month is earlier than the target's.
    """
    is_stale = month_of_label("src.offence_date") < month_of_label("tgt.offence_date")
    is_unchanged = is_same_incident(F.col("src"), F.col("tgt"))
    return replace(
        overwrite_rules(), skip={"stale": is_stale, "unchanged": is_unchanged}
    )


def is_same_incident(left: Column, right: Column) -> Column:
    """Compare two structs of silver columns with null-safe equality, ignoring lineage columns."""
    return F.struct(*(left[name] for name in INCIDENT_COLUMNS)) == F.struct(
        *(right[name] for name in INCIDENT_COLUMNS)
    )


def insert_new_incidents(
    silver_table: VersionedTable, batch_df: DataFrame, label: str | None = None
) -> Commit:
    """Insert cleansed rows with a null or new ID. Existing rows are never updated."""
    return insert_unmatched(silver_table, batch_df, MERGE_KEYS, label)


def describe_conflicts(error: MergeConflict, batch_df: DataFrame) -> DataFrame:
    """Summarise the IDs that caused the merge of ``batch_df`` to fail.

    Returns ``crime_id``, ``stored_rows``, ``batch_rows`` and ``batch_outcomes``, the number of
    distinct outcomes for that ID in the batch.
    """
    outcome_counts_df = batch_df.groupBy(*MERGE_KEYS).agg(
        F.count_distinct("latest_outcome").alias("batch_outcomes")
    )
    return error.conflicts.withColumnRenamed("key", "crime_id").join(
        outcome_counts_df, "crime_id"
    )


def merge_with_quarantine(
    silver_table: VersionedTable,
    quarantine_table: VersionedTable,
    batch_df: DataFrame,
    label: str | None = None,
) -> Commit:
    """Merge a cleansed batch, tolerating multiple source rows for an existing ID.

    Identical rows for an existing ID are deduplicated. If conflicting rows remain, they all go to
    ``quarantine_table`` and the target row is unchanged. The quarantine is written first, so a run
    that fails between the two writes loses no data and can be retried with the same ``label``.
    """
    if existing_commit := silver_table.find(label):
        return existing_commit
    with persisted(batch_df):
        flagged_df = lookup_join(
            batch_df,
            _find_duplicate_matched_ids(silver_table.read(), batch_df),
            MERGE_KEYS,
            "left",
        )

        def filter_batch(condition: str) -> DataFrame:
            return flagged_df.where(condition).select(*batch_df.columns)

        quarantine_table.append(filter_batch("NOT agreed").distinct(), label)
        valid_df = (
            filter_batch("agreed")
            .distinct()
            .unionByName(filter_batch("agreed IS NULL"))
        )
        return merge_into(silver_table, valid_df, overwrite_rules(), label)


def replace_files(
    silver_table: VersionedTable, reissue_df: DataFrame, label: str | None = None
) -> Commit:
    """Replace all rows loaded from the files in ``reissue_df``, deleting withdrawn incidents.

    ``reissue_df`` holds raw rows, since a file counts as reissued even if cleansing empties it.
    """
    return replace_matching(
        silver_table, reissue_df.select("source_file"), cleanse(reissue_df), label
    )


def rebuild_from_bronze(silver_table: VersionedTable, bronze_location: str) -> Commit:
    """Overwrite silver with all cleansed bronze rows, without deduplicating by ID."""
    commit = silver_table.overwrite(
        cleanse(read_bronze(silver_table.spark, bronze_location))
    )
    logger.info("Rebuilt %s with %d rows", silver_table.folder, commit.table_rows)
    return commit


def backfill(silver_table: VersionedTable, feed_df: DataFrame) -> Commit:
    """Overwrite silver with the most recently delivered row for each incident in ``feed_df``.

    A single aggregation avoids one merge per delivery. The arrival columns are also stored so
    that ``blotter.streaming.silver.merge_to_silver`` can continue incrementally.
    """
    latest_df = incidents(feed_df, *SILVER_COLUMNS, *ARRIVAL_ORDER)
    return silver_table.overwrite(
        repartition_for_write(latest_df, silver_table.partition_by)
    )


def extract_period(
    silver_df: DataFrame, first_month: date, last_month: date, boroughs: Sequence[str]
) -> DataFrame:
    """Filter by borough and an inclusive range of months, each given as its first day.

    On a table partitioned by offence month, partition pruning limits the scan to those months.
    """
    in_period = month_of_label("offence_date").between(first_month, last_month)
    return silver_df.where(in_period & F.col("borough").isin(*boroughs))


def _find_duplicate_matched_ids(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return target IDs duplicated in ``batch_df``; ``agreed`` flags those with identical rows."""
    non_key_struct = F.struct(
        *(name for name in batch_df.columns if name not in MERGE_KEYS)
    )
    duplicates_df = (
        batch_df.groupBy(*MERGE_KEYS)
        .agg(
            F.count("crime_id").alias("rows"),
            (F.min(non_key_struct) == F.max(non_key_struct)).alias("agreed"),
        )
        .where(F.col("rows") > 1)
    )
    return lookup_join(
        target_df.select(*MERGE_KEYS), duplicates_df.drop("rows"), MERGE_KEYS
    ).distinct()
