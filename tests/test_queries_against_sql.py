"""Compare each deterministic query with its DuckDB SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from blotter.plans import expected_sql as plans_sql
from blotter.plans import queries as plans
from blotter.plans import step_queries as steps
from blotter.quality import expected_sql as quality_sql
from blotter.quality import queries as quality
from blotter.reports import expected_sql as reports_sql
from blotter.reports import queries as reports
from blotter.sources import expected_sql as sources_sql
from blotter.sources import queries as sources
from blotter.streaming import expected_sql as streaming_sql
from blotter.streaming import queries as streaming
from tests.conftest import ARCHIVE_SETTINGS
from tests.helpers import assert_matches_sql

UPDATE_MERGE_SQL = {
    plans.monthly_merge_job: plans_sql.MERGE_JOB_REPORTS,
    plans.merge_job_restart: plans_sql.RESTART_STATES,
    plans.monthly_silver_upsert: plans_sql.MERGED_SILVER,
    plans.silver_load_history: plans_sql.MERGE_HISTORY,
    plans.update_matched_outcomes: plans_sql.SILVER_WITH_NEW_OUTCOMES,
    plans.insert_unseen_incidents: plans_sql.SILVER_AFTER_INSERT_ONLY,
    plans.upsert_skip_stale_unchanged: plans_sql.GUARDED_MERGE_ACTIONS,
    plans.merge_change_feed: plans_sql.MERGE_CHANGES,
    plans.gold_incremental_update: plans_sql.OUTCOME_COUNT_CHANGES,
    plans.silver_rollback: plans_sql.ROLLBACK_STAGES,
    steps.merged_rows: plans_sql.MERGED_SILVER_WITH_UPDATE_FLAG,
    steps.revised_rows: plans_sql.REVISED_SILVER,
}

EXPECTED_SQL = UPDATE_MERGE_SQL | {
    sources.read_street_csv: sources_sql.LENIENTLY_TYPED_ROWS,
    sources.read_first_delivery: sources_sql.FIRST_DELIVERY_ROWS,
    sources.converted_fields: sources_sql.CONVERTED_FIELDS,
    sources.rows_per_source_file: sources_sql.ROWS_PER_SOURCE_FILE,
    sources.landing_file_inventory: sources_sql.FILE_INVENTORY,
    sources.ingest_by_header_names: sources_sql.ROWS_BY_HEADER,
    sources.feed_from_landing: sources_sql.NUMBERED_FEED,
    plans.merge_job_with_reissue: plans_sql.REISSUE_JOB_REPORTS,
    plans.landing_stream_job: plans_sql.LANDING_JOB_REPORTS,
    plans.landing_job_by_month: plans_sql.LANDING_JOB_REPORTS,
    plans.follow_landing_job: plans_sql.REPORTS_BY_LANDING_BATCH,
    plans.folder_sync_job: plans_sql.SYNCED_SILVER,
    plans.stream_restart_resume: plans_sql.LANDING_BATCH_COUNTS,
    plans.initial_silver_load: plans_sql.LOADED_SILVER,
    plans.merge_conflict_check: plans_sql.REISSUE_CONFLICTS,
    plans.upsert_with_quarantine: plans_sql.SILVER_AND_QUARANTINE,
    plans.replace_reissued_files: plans_sql.SILVER_AFTER_REISSUE,
    plans.silver_version_diff: plans_sql.REISSUE_ROW_DIFF,
    plans.backfill_all_deliveries: plans_sql.LATEST_INCIDENTS,
    plans.silver_rebuild_from_bronze: plans_sql.REBUILT_SILVER,
    plans.silver_period_extract: plans_sql.WINTER_EXTRACT,
    plans.gold_borough_refresh: plans_sql.BOROUGH_COUNTS,
    plans.gold_outcomes_refresh: plans_sql.OUTCOME_COUNTS,
    plans.gold_refresh: plans_sql.BOTH_GOLD_REPORTS,
    plans.sql_borough_report: plans_sql.RANKED_BOROUGHS,
    plans.sql_outcome_report: plans_sql.RANKED_OUTCOMES,
    steps.rows_with_outcome: plans_sql.ROWS_WITH_OUTCOME,
    steps.selected_fields: plans_sql.SELECTED_FIELDS,
    steps.renamed_fields: plans_sql.RENAMED_FIELDS,
    steps.dated_rows: plans_sql.DATED_ROWS,
    steps.cut_rows: plans_sql.TRIMMED_ROWS,
    steps.rows_without_month: plans_sql.ROWS_WITHOUT_MONTH,
    steps.cleansed_feed: plans_sql.FEED_AS_SILVER,
    steps.month_labels: plans_sql.MONTH_LABELS,
    steps.boroughs_of_areas: plans_sql.EXTRACTED_BOROUGHS,
    steps.streets_of_locations: plans_sql.EXTRACTED_STREETS,
    steps.lengths_after_cuts: plans_sql.TRIMMED_LENGTHS,
    steps.load_times: plans_sql.ARRIVAL_TIMES,
    steps.unmatched_rows: plans_sql.UNMATCHED_UPDATES,
    steps.created_table: plans_sql.CREATION_HISTORY,
    steps.table_by_folder: plans_sql.LOADED_SILVER,
    steps.table_by_name: plans_sql.LOADED_SILVER,
    steps.tables_in_database: plans_sql.TABLE_SIZES,
    steps.overwritten_table: plans_sql.UPDATE_AS_SILVER,
    steps.history_of_writes: plans_sql.WRITE_HISTORY,
    steps.silver_size: plans_sql.SILVER_SIZE,
    steps.report_borough_rows: plans_sql.REPORT_BOROUGH_ROWS,
    steps.report_borough_groups: plans_sql.REPORT_BOROUGH_GROUPS,
    steps.borough_report: plans_sql.BOROUGH_COUNTS,
    steps.outcome_report: plans_sql.OUTCOME_COUNTS,
    steps.boroughs_largest_first: plans_sql.ALL_BOROUGH_COUNTS,
    steps.first_borough_report_sql: plans_sql.INITIAL_BOROUGH_COUNTS,
    steps.first_outcome_report_sql: plans_sql.INITIAL_OUTCOME_COUNTS,
    steps.first_outcome_ranking_sql: plans_sql.INITIAL_RANKED_OUTCOMES,
    quality.header_drift_check: quality_sql.HEADER_STATUS,
    quality.resent_file_detection: quality_sql.DUPLICATE_FILES,
    quality.quarantine_malformed_lines: quality_sql.MALFORMED_LINES,
    quality.quarantine_invalid_records: quality_sql.INVALID_RECORDS,
    quality.cut_damage_audit: quality_sql.TRIM_ERRORS,
    quality.bronze_column_profile: quality_sql.COLUMN_PROFILE,
    quality.repeated_id_audit: quality_sql.DUPLICATE_IDS,
    quality.area_borough_conflicts: quality_sql.BOROUGH_CONFLICTS,
    quality.spelling_variant_audit: quality_sql.SPELLING_VARIANTS,
    quality.corrected_borough_counts: quality_sql.CORRECTED_BOROUGHS,
    quality.reverted_outcome_audit: quality_sql.REVERTED_OUTCOMES,
    quality.misplaced_point_audit: quality_sql.MISPLACED_POINTS,
    quality.merge_preview: quality_sql.MERGE_PREVIEW,
    quality.reissue_diff: quality_sql.REISSUE_DIFFERENCES,
    quality.missing_force_months: quality_sql.MISSING_MONTHS,
    quality.arrival_lag_by_force: quality_sql.ARRIVAL_LAGS,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    quality.merge_append_reconciliation: quality_sql.JOB_RECONCILIATION,
    reports.force_borough_crime_totals: reports_sql.ROLLUP_COUNTS,
    reports.crime_borough_crosstab: reports_sql.BOROUGH_CROSSTAB,
    reports.outcome_shares_by_force: reports_sql.OUTCOME_SHARES,
    reports.top_streets_per_borough: reports_sql.TOP_STREETS,
    reports.borough_monthly_trend: reports_sql.BOROUGH_TREND,
    reports.monthly_spike_alerts: reports_sql.SPIKES,
    reports.incident_outcome_history: reports_sql.OUTCOME_HISTORY,
    reports.outcome_transitions: reports_sql.OUTCOME_TRANSITIONS,
    reports.outcome_report_at_month_ends: reports_sql.MONTH_END_OUTCOMES,
    reports.incident_density_grid: reports_sql.DENSITY_GRID,
    reports.near_repeat_rates: reports_sql.NEAR_REPEAT_RATES,
    reports.hotspot_regions: reports_sql.HOTSPOTS,
    streaming.stream_bronze_ingest: streaming_sql.LANDED_BRONZE,
    streaming.committed_rows_per_force: streaming_sql.LANDED_ROWS_PER_FORCE,
    streaming.stream_running_count: streaming_sql.LANDED_ROW_COUNT,
    streaming.streamed_rows_per_file: streaming_sql.LANDED_ROWS_PER_FILE,
    streaming.files_taken_per_restart: streaming_sql.FILE_BATCH_IDS,
    streaming.stream_feed_to_bronze: streaming_sql.FEED_AS_BRONZE,
    streaming.stream_drop_resent_rows: streaming_sql.DEDUPLICATED_FEED,
    streaming.stream_silver_append: plans_sql.FEED_AS_SILVER,
    streaming.stream_silver_upsert: plans_sql.LATEST_INCIDENTS,
    streaming.stream_borough_month_counts: streaming_sql.BOROUGH_MONTH_COUNTS,
    streaming.stream_arrival_windows: streaming_sql.ARRIVAL_WINDOWS,
    streaming.stream_current_outcome_counts: streaming_sql.CURRENT_OUTCOME_COUNTS,
    streaming.stream_stale_open_cases: streaming_sql.STALE_OPEN_CASES,
}

# Columns that depend on the current time or on file paths. They are only checked for nulls.
NONDETERMINISTIC_COLUMNS = {
    sources.landing_file_inventory: ["path"],
    plans.folder_sync_job: ["source_file"],
    plans.initial_silver_load: ["timestamp"],
    plans.monthly_silver_upsert: ["timestamp"],
    plans.silver_load_history: ["timestamp"],
    plans.silver_rebuild_from_bronze: ["timestamp", "source_file"],
    steps.dated_rows: ["timestamp"],
    steps.rows_without_month: ["timestamp"],
    steps.cleansed_feed: ["timestamp"],
    steps.load_times: ["timestamp"],
    streaming.stream_silver_append: ["timestamp"],
}

CASES = [
    (query, kind) for kind in ("sample", "awkward", "empty") for query in EXPECTED_SQL
]
CASES += [(query, "conflicting") for query in UPDATE_MERGE_SQL]


def check(spark, query, archive, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    result_df = query(session, archive)
    excluded_columns = NONDETERMINISTIC_COLUMNS.get(query, [])
    assert_matches_sql(result_df.drop(*excluded_columns), archive, EXPECTED_SQL[query])
    for column in excluded_columns:
        assert result_df.where(result_df[column].isNull()).isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, because one small query leaves most cores idle."""
    # PySpark starts the foreachBatch callback server lazily, and that startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            query = item.callspec.params["query"]
            kind = item.callspec.params["kind"]
            archive = request.getfixturevalue(f"{kind}_archive")
            settings = ARCHIVE_SETTINGS.get(kind, {})
            futures[query, kind] = pool.submit(check, spark, query, archive, settings)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "kind"), CASES)
def test_result_matches_expected_sql(checks, query, kind):
    checks[query, kind].result()
