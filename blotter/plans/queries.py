"""Queries that run the silver and gold jobs on the ``sf_dir`` archive in a temporary warehouse."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.merge import (
    ACTION,
    INSERTED,
    KEPT,
    UPDATED,
    MergeConflict,
    MergeRules,
)
from blotter.operators.stacking import create_literal_df, union_with_label
from blotter.plans import gold, silver
from blotter.plans.change_feed import publish_changes, update_outcome_counts
from blotter.plans.cleanse import INCIDENT_COLUMNS, cleanse, cleanse_feed
from blotter.plans.landing_job import LandingJob, run_landing_job
from blotter.plans.merge_job import MergeJob, run_merge_job
from blotter.plans.sync_job import SYNCED_SCHEMA, sync_folder, get_synced_silver_table
from blotter.sources.archive import FEED, INITIAL, REISSUE, UPDATE, Archive
from blotter.sources.deliveries import read_delivery
from blotter.sources.replay import replaying
from blotter.street import REPORT_BOROUGHS
from blotter.tables.changes import compare_versions, merge_into
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

_LANDING_BATCH_SCHEMA = (
    "wave_month date, new_files long, new_rows long, bronze_rows long, silver_rows long"
)
_PUBLISHED_REPORT_SCHEMA = (
    "wave_month date, report string, "
    "borough string, crime string, latest_outcome string, count long"
)


def monthly_merge_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold reports and silver row count after the initial load and the update."""
    return _replay_merge_job(spark, sf_dir, UPDATE)


def merge_job_with_reissue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batch job's reports after submitting the reissued files as another delivery."""
    return _replay_merge_job(spark, sf_dir, UPDATE, REISSUE)


def landing_stream_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the landing directory and return the gold reports and bronze and silver row counts."""
    warehouse = Warehouse.scratch(spark)
    with replaying(spark, sf_dir) as replay:
        landing_dir = replay.full_landing().folder
        return run_landing_job(spark, landing_dir, warehouse.root, warehouse.database)


def landing_job_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start the streaming job on an empty directory, resume it monthly, and return its reports."""
    with replaying(spark, sf_dir) as replay:
        landing = replay.empty_landing()
        job = LandingJob(Warehouse.scratch(spark))
        job.ingest(landing.folder)
        for month in landing.months:
            landing.land([month])
            job.ingest(landing.folder)
    return job.rebuild()


def stream_restart_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ingested files and rows per month, restarting the stream and rebuilding silver.

    The last month is counted after an extra restart that finds no new files.
    """
    status_by_month = {}
    with replaying(spark, sf_dir) as replay:
        landing = replay.empty_landing()
        job = LandingJob(Warehouse.scratch(spark))
        for month in [*landing.months, *landing.months[-1:]]:
            landing.land([month])
            job.ingest(landing.folder)
            job.rebuild_silver()
            status_by_month[month] = job.status()
    if not status_by_month:
        return create_literal_df(spark, _LANDING_BATCH_SCHEMA)

    def monthly_delta(total_col: str) -> Column:
        return F.col(total_col) - F.lag(total_col, default=0).over(
            Window.orderBy("wave_month")
        )

    return union_with_label("wave_month", status_by_month).select(
        "wave_month",
        monthly_delta("files").alias("new_files"),
        monthly_delta("bronze_rows").alias("new_rows"),
        "bronze_rows",
        "silver_rows",
    )


def follow_landing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total and reports published by the running job after each month's files.

    Files arrive while the job is running. The job is restarted after the first month.
    """
    warehouse = Warehouse.scratch(spark)
    reports_by_month = {}
    with replaying(spark, sf_dir) as replay:
        landing = replay.empty_landing()
        for months in filter(None, (landing.months[:1], landing.months[1:])):
            job = LandingJob(warehouse)
            query = job.follow(landing.folder, "1 second")
            try:
                for month in months:
                    landing.land([month])
                    job.catch_up(query, landing.folder)
                    reports_by_month[month] = job.published()
            finally:
                query.stop()
    return (
        union_with_label("wave_month", reports_by_month)
        if reports_by_month
        else create_literal_df(spark, _PUBLISHED_REPORT_SCHEMA)
    )


def folder_sync_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after daily syncs of a directory receiving late, resent and corrected files."""
    table = get_synced_silver_table(Warehouse.scratch(spark))
    with replaying(spark, sf_dir) as replay:
        for day, landing in replay.delivery_days():
            sync_folder(table, landing, day)
    return table.read() if table.head() else create_literal_df(spark, SYNCED_SCHEMA)


def merge_job_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate failure recovery and return the batch job's status after each of three runs.

    The first run stops with the merge staged but uncommitted, the second stops before publishing
    gold, and the third completes. Each run starts from storage alone, without catalog entries.
    """
    warehouse = Warehouse.scratch(spark)
    status_by_run = {}
    with replaying(spark, sf_dir) as replay:
        initial = replay.delivery(INITIAL)
        update = replay.delivery(UPDATE)
        for run, last_step in ((1, MergeJob.stage_merge), (2, MergeJob.merge)):
            job = MergeJob(warehouse)
            job.load(initial)
            last_step(job, update)
            status_by_run[run] = job.status()
            job.silver.unregister()
        run_merge_job(spark, initial, [update], warehouse.root, warehouse.database)
    return union_with_label("run", status_by_run | {3: MergeJob(warehouse).status()})


def initial_silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create silver from the initial delivery's CSV files and return its rows."""
    job = MergeJob(Warehouse.scratch(spark))
    with replaying(spark, sf_dir) as replay:
        job.create(replay.delivery(INITIAL))
    return job.silver.read_by_name()


def monthly_silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver, opened by path, after upserting the update's CSV files by crime ID."""
    table = VersionedTable(spark, create_initial_silver(Archive(spark, sf_dir)).folder)
    with replaying(spark, sf_dir) as replay:
        batch_df = cleanse(read_delivery(spark, replay.delivery(UPDATE)))
        _try_merge(table, batch_df, silver.overwrite_rules())
    return table.read()


def silver_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver's commit history after the initial load, the update and the reissue."""
    archive = Archive(spark, sf_dir)
    table = create_initial_silver(archive)
    for delivery in (UPDATE, REISSUE):
        _try_merge(
            table, read_cleansed_delivery(archive, delivery), silver.overwrite_rules()
        )
    return table.history().drop("rows_deleted", "label")


def update_matched_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after merging only the update's outcomes, with an ``updated`` flag."""
    actions_df = _get_merge_actions(Archive(spark, sf_dir), silver.outcome_only_rules())
    return actions_df.withColumn("updated", F.col("action") == UPDATED).drop("action")


def upsert_skip_stale_unchanged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert, skipping stale and unchanged matches, and return silver with each row's ``action``."""
    return _get_merge_actions(Archive(spark, sf_dir), silver.guarded_rules())


def insert_unseen_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after inserting only the update's new incidents, with an ``inserted`` flag."""
    archive = Archive(spark, sf_dir)
    table = create_initial_silver(archive)
    silver.insert_new_incidents(table, read_cleansed_delivery(archive, UPDATE))
    is_inserted = (F.col(ACTION) == INSERTED).alias("inserted")
    return table.read_actions().select(*INCIDENT_COLUMNS, "source_file", is_inserted)


def merge_conflict_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the conflicting IDs from merging the reissued files; empty if the merge succeeds."""
    archive = Archive(spark, sf_dir)
    batch_df = read_cleansed_delivery(archive, REISSUE)
    if conflict := _try_merge(
        create_initial_silver(archive), batch_df, silver.overwrite_rules()
    ):
        return silver.describe_conflicts(conflict, batch_df)
    return create_literal_df(spark, silver.CONFLICT_SCHEMA)


def upsert_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver and quarantined rows after merging the reissue, each with its ``status``."""
    archive = Archive(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    table = create_initial_silver(archive, warehouse)
    quarantine_table = warehouse.table("quarantine", "conflicts")
    silver.merge_with_quarantine(
        table, quarantine_table, read_cleansed_delivery(archive, REISSUE)
    )
    quarantined_df = quarantine_table.read().withColumn(ACTION, F.lit("quarantined"))
    combined_df = table.read_actions().unionByName(
        quarantined_df, allowMissingColumns=True
    )
    return combined_df.select(
        *INCIDENT_COLUMNS, "source_file", F.col(ACTION).alias("status")
    )


def merge_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change data feed produced by merging the update."""
    archive = Archive(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    table = create_initial_silver(archive, warehouse)
    changes_table = warehouse.table("silver", "crime_changes")
    _try_merge(table, read_cleansed_delivery(archive, UPDATE), silver.overwrite_rules())
    publish_changes(table, 0, changes_table)
    return changes_table.read().drop("timestamp")


def gold_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the update incrementally to the outcome report and return the change per group."""
    archive = Archive(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    table = create_initial_silver(archive, warehouse)
    gold_tables = gold.GoldTables.open(warehouse)
    gold_tables.refresh_outcomes(table)
    _try_merge(table, read_cleansed_delivery(archive, UPDATE), silver.overwrite_rules())
    return update_outcome_counts(table, 0, gold_tables.outcomes)


def replace_reissued_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after replacing the original files' rows with their reissued versions."""
    archive = Archive(spark, sf_dir)
    table = create_initial_silver(archive)
    silver.replace_files(table, archive.delivery_rows(REISSUE))
    return table.read().drop("timestamp")


def silver_version_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows added and removed by the reissue, by diffing the two silver versions."""
    archive = Archive(spark, sf_dir)
    table = create_initial_silver(archive)
    reissue_commit = silver.replace_files(table, archive.delivery_rows(REISSUE))
    return compare_versions(
        table, 0, reissue_commit.version, [*INCIDENT_COLUMNS, "source_file"]
    )


def silver_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per file and outcome at the ``loaded``, ``merged`` and ``restored`` stages."""
    archive = Archive(spark, sf_dir)
    table = create_initial_silver(archive)
    versions = {"loaded": table.commit().version}
    _try_merge(table, read_cleansed_delivery(archive, UPDATE), silver.overwrite_rules())
    versions["merged"] = table.commit().version
    versions["restored"] = table.restore(versions["loaded"]).version
    stages_df = union_with_label(
        "stage", {stage: table.read(version) for stage, version in versions.items()}
    )
    return stages_df.groupBy("stage", "source_file", "latest_outcome").count()


def backfill_all_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the merged silver table after backfilling it from the full feed in one run."""
    table = silver.get_merged_silver_table(Warehouse.scratch(spark))
    silver.backfill(table, Archive(spark, sf_dir).feed())
    return table.read_by_name().select("record_id", *INCIDENT_COLUMNS, "source_file")


def silver_rebuild_from_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after rebuilding it with the feed as the bronze source."""
    return create_silver_from_feed(Archive(spark, sf_dir)).read_by_name()


def silver_period_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the report boroughs' November 2022 to February 2023 rows from month-partitioned silver."""
    table = Warehouse.scratch(spark).table(
        "silver", "crime_by_month", partition_by="offence_date"
    )
    table.overwrite(cleanse_feed(Archive(spark, sf_dir).feed()))
    first_month = date(2022, 11, 1)
    last_month = date(2023, 2, 1)
    period_df = silver.extract_period(
        table.read(), first_month, last_month, REPORT_BOROUGHS
    )
    return period_df.select(*INCIDENT_COLUMNS)


def gold_borough_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the feed, then refresh and return the gold borough table."""
    warehouse = Warehouse.scratch(spark)
    gold_tables = gold.GoldTables.open(warehouse)
    gold_tables.refresh_borough(
        create_silver_from_feed(Archive(spark, sf_dir), warehouse)
    )
    return gold_tables.borough.read_by_name()


def gold_outcomes_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the feed, then refresh and return the gold outcomes table."""
    warehouse = Warehouse.scratch(spark)
    gold_tables = gold.GoldTables.open(warehouse)
    gold_tables.refresh_outcomes(
        create_silver_from_feed(Archive(spark, sf_dir), warehouse)
    )
    return gold_tables.outcomes.read_by_name()


def gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the feed, then refresh both gold tables and return their union."""
    warehouse = Warehouse.scratch(spark)
    gold_tables = gold.GoldTables.open(warehouse)
    gold_tables.refresh(create_silver_from_feed(Archive(spark, sf_dir), warehouse))
    return gold_tables.stacked()


def sql_borough_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the feed and query the ranked borough report with SQL."""
    return gold.query_borough_report(
        spark, create_silver_from_feed(Archive(spark, sf_dir)).name
    )


def sql_outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the feed and query the ranked outcome report with SQL."""
    return gold.query_outcome_report(
        spark, create_silver_from_feed(Archive(spark, sf_dir)).name
    )


def read_cleansed_delivery(archive: Archive, delivery: str) -> DataFrame:
    """Read an archived delivery and cleanse it into silver rows."""
    return cleanse(archive.delivery_rows(delivery))


def create_initial_silver(
    archive: Archive, warehouse: Warehouse | None = None
) -> VersionedTable:
    """Create a silver table from the archive's initial delivery."""
    table = silver.get_merged_silver_table(
        warehouse or Warehouse.scratch(archive.spark)
    )
    table.create(read_cleansed_delivery(archive, INITIAL))
    return table


def create_silver_from_feed(
    archive: Archive, warehouse: Warehouse | None = None
) -> VersionedTable:
    """Create a silver table from the archive's feed."""
    table = silver.get_rebuilt_silver_table(
        warehouse or Warehouse.scratch(archive.spark)
    )
    silver.rebuild_from_bronze(table, archive.location(FEED))
    return table


def _replay_merge_job(
    spark: SparkSession, sf_dir: str, *update_names: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    with replaying(spark, sf_dir) as replay:
        initial, *updates = map(replay.delivery, (INITIAL, *update_names))
        return run_merge_job(
            spark, initial, updates, warehouse.root, warehouse.database
        ).reports


def _try_merge(
    table: VersionedTable, batch_df: DataFrame, rules: MergeRules
) -> MergeConflict | None:
    """Merge ``batch_df``, or log and return the conflict if the merge is rejected."""
    try:
        merge_into(table, batch_df, rules)
    except MergeConflict as conflict:
        logger.warning("Refusing a merge into %s: %s", table.name, conflict)
        return conflict
    return None


def _get_merge_actions(archive: Archive, rules: MergeRules) -> DataFrame:
    table = create_initial_silver(archive)
    conflict = _try_merge(table, read_cleansed_delivery(archive, UPDATE), rules)
    action = F.lit(KEPT) if conflict else F.col(ACTION)
    return table.read_actions().select(
        *INCIDENT_COLUMNS, "source_file", action.alias("action")
    )
