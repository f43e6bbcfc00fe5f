"""Tests for the batch and streaming jobs, using real files and hand-computed expected results."""

from datetime import date

import pytest

from blotter.plans import gold, silver
from blotter.plans.change_feed import publish_changes, update_outcome_counts
from blotter.plans.cleanse import cleanse
from blotter.plans.landing_job import LandingJob, run_landing_job
from blotter.plans.merge_job import MergeJob, run_merge_job
from blotter.plans.sync_job import sync_folder, get_synced_silver_table
from blotter.settings import COMPACT_AFTER, overridden
from blotter.sources.archive import archive_landing
from blotter.sources.deliveries import Delivery, read_delivery
from blotter.streaming.bronze import ingest_landing
from blotter.tables.catalog import TableExists
from blotter.tables.changes import merge_into
from tests.deliveries import JUNE, MAY, remove_last_batch_log_entry, land
from tests.helpers import to_multiset


@pytest.fixture
def may(tmp_path):
    return land(tmp_path / "deliveries/may.csv", MAY)


@pytest.fixture
def june(tmp_path):
    return land(tmp_path / "deliveries/june.csv", JUNE)


@pytest.fixture
def job(warehouse, may):
    job = MergeJob(warehouse)
    job.load(may)
    return job


def collect_borough_counts(reports):
    return dict(
        reports.where("report = 'borough'").select("borough", "count").collect()
    )


def test_merge_upserts_june_delivery_into_silver(job, june):
    job.merge(june)
    silver_df = job.silver.read_by_name()
    assert to_multiset(silver_df.drop("force_area", "timestamp")) == to_multiset(
        [
            ("a1", " Mill Lane", "Luton", "Burglary", "Closed", "06-2023", "june.csv"),
            ("a2", " Hall, East", "Luton", "Burglary", "Open", "05-2023", "may.csv"),
            ("a3", " Oak Road", "Bedford", "Theft", "Closed", "05-2023", "may.csv"),
            (
                "a4",
                " Elm Way",
                "Central Bedfordshire",
                "Theft",
                "Open",
                "05-2023",
                "may.csv",
            ),
            ("a5", "n", None, "Drugs", "Open", "05-2023", "may.csv"),
            ("a6", "", "", "Theft", "Closed", "05-2023", "may.csv"),
            ("b1", " Fen Drove", "Bedford", "Theft", "Open", "06-2023", "june.csv"),
            ("b2", " Ash Row", "Outer District", "Theft", "NULL", None, "june.csv"),
            (None, " Kiln Yard", "Luton", "Drugs", "Open", "06-2023", "june.csv"),
        ]
    )
    file_timestamps = sorted(
        silver_df.select("timestamp", "source_file").distinct().collect()
    )
    assert [file for _, file in file_timestamps] == ["may.csv", "june.csv"]


def test_merge_job_is_idempotent(warehouse, may, june):
    for _ in range(2):
        result = run_merge_job(
            warehouse.spark, may, [june], warehouse.root, warehouse.database
        )
    assert collect_borough_counts(result.reports) == {
        "Luton": 3,
        "Bedford": 2,
        "Central Bedfordshire": 1,
    }
    job = MergeJob(warehouse)
    assert job.status().first() == (9, 1, 2, 9)
    assert job.gold.borough.commit().version == job.gold.outcomes.commit().version == 0
    with pytest.raises(TableExists):
        job.load(june)


def test_create_fails_if_silver_exists_even_with_same_files(job, may):
    with pytest.raises(TableExists):
        job.create(may)
    assert job.status().first() == (6, 0, 1, None)


def test_late_and_modified_files_are_merged_incrementally(job, tmp_path):
    land(tmp_path / "06/north.csv", JUNE, days_old=2)
    job.merge(str(tmp_path / "06"))
    for days_old, outcome in ((1, "Fined"), (0, "Freed")):
        land(tmp_path / "06/late.csv", [MAY[1].replace("Open", outcome)], days_old)
        job.merge(str(tmp_path / "06"))
        assert (
            job.silver.read().where("crime_id = 'a2'").first().latest_outcome == outcome
        )
    assert job.status().first() == (9, 1, 4, None)


def test_reissue_rejects_file_name_loaded_from_multiple_folders(job, tmp_path):
    job.merge(land(tmp_path / "south/may.csv", JUNE))
    with pytest.raises(ValueError, match="Cannot reissue may.csv"):
        job.reissue(land(tmp_path / "again/may.csv", MAY[:1]))
    assert job.status().first() == (9, 1, 2, None)


def test_gold_refreshes_after_silver_is_recreated(job, warehouse, june, tmp_path):
    job.publish_gold()
    (tmp_path / "warehouse/silver").rename(tmp_path / "discarded")
    new_job = MergeJob(warehouse)
    new_job.load(june)
    new_job.publish_gold()
    assert collect_borough_counts(new_job.reports()) == {"Luton": 2, "Bedford": 1}


def test_merge_job_reports_rejected_delivery_and_continues(
    warehouse, tmp_path, may, june
):
    conflicting_path = land(tmp_path / "faulty.csv", JUNE + MAY[:1])
    result = run_merge_job(
        warehouse.spark,
        may,
        [conflicting_path, june],
        warehouse.root,
        warehouse.database,
    )
    (rejection,) = result.refusals
    assert rejection.delivery == conflicting_path and rejection.conflicts.collect() == [
        ("a1", 1, 2, 2)
    ]
    assert MergeJob(warehouse).status().first() == (9, 1, 2, 9)


def test_gold_reflects_rollback_and_reverted_delivery_is_not_reapplied(job, june):
    job.merge(june)
    job.publish_gold()
    job.silver.restore(0)
    job.merge(june)
    job.publish_gold()
    assert collect_borough_counts(job.reports()) == {
        "Luton": 2,
        "Bedford": 1,
        "Central Bedfordshire": 1,
    }


def test_sql_reports_sort_descending_and_rank_ties_equally(job):
    assert gold.query_borough_report(job.spark, job.silver.name).collect() == [
        ("Luton", 2, 1),
        ("Bedford", 1, 2),
        ("Central Bedfordshire", 1, 2),
    ]
    outcomes = gold.query_outcome_report(job.spark, job.silver.name).collect()
    assert [row[2:] for row in outcomes] == [(2, 1), (2, 1), (1, 3), (1, 3)]


def test_guarded_merge_updates_timestamp_only_for_changed_rows(job, tmp_path):
    stale_line = MAY[2].replace("2023-05", "2022-12").replace("Closed", "Open")
    delivery = land(tmp_path / "mixed.csv", [JUNE[0], JUNE[2], MAY[1], stale_line])
    loaded_at = job.silver.read().first().timestamp
    merge_into(
        job.silver, cleanse(read_delivery(job.spark, delivery)), silver.guarded_rules()
    )
    changed_ids = {
        row.crime_id for row in job.silver.read().collect() if row.timestamp > loaded_at
    }
    assert changed_ids == {"a1", "b1"}


def test_reissue_deletes_omitted_incidents_and_is_idempotent(job, june, tmp_path):
    job.merge(june)
    reissue_df = read_delivery(job.spark, land(tmp_path / "again/may.csv", MAY[1:3]))
    for _ in range(2):
        silver.replace_files(job.silver, reissue_df)
    ids = [row.crime_id for row in job.silver.read().collect()]
    assert sorted(ids, key=str) == [None, "a1", "a2", "a3", "b1", "b2"]


def test_merge_job_resumes_after_backfill(warehouse, may, tmp_path):
    archive = archive_landing(warehouse.spark, may, str(tmp_path / "archive"))
    job = MergeJob(warehouse)
    silver.backfill(job.silver, archive.feed())
    job.merge(land(tmp_path / "june.csv", JUNE))
    job.reissue(land(tmp_path / "again/may.csv", MAY[1:3]))
    assert job.status().first() == (6, 1, 3, None)


def test_gold_and_change_feed_update_incrementally(job, june, warehouse, tmp_path):
    job.publish_gold()
    job.merge(june)
    job.merge(land(tmp_path / "july.csv", [MAY[1].replace("Open", "Closed"), MAY[2]]))
    reconciliation_df = update_outcome_counts(job.silver, 0, job.gold.outcomes)
    assert ("Burglary", "Open", 2, 2, 0, 0) in reconciliation_df.collect()
    assert to_multiset(job.gold.outcomes.read_by_name()) == to_multiset(
        gold.outcome_counts(job.silver.read())
    )
    with pytest.raises(ValueError, match="does not reflect"):
        update_outcome_counts(job.silver, 0, job.gold.outcomes)

    change_feed = warehouse.table("silver", "changes")
    for _ in range(2):
        publish_changes(job.silver, 0, change_feed)
    assert to_multiset(change_feed.read().select("change")) == {
        ("insert",): 3,
        ("before",): 2,
        ("after",): 2,
    }


def test_extract_period_prunes_month_partitions(job, tmp_path):
    months = ["2022-01", "2022-10", "2022-11", "2023-02-28", "2023-03", "2023-12"]
    lines = [MAY[0].replace("a1,2023-05", f"{month},{month}") for month in months]
    job.merge(land(tmp_path / "late.csv", lines))
    # Truncate the files in all other partitions so that an unpruned scan fails.
    for path in tmp_path.glob("warehouse/silver/*/data/*/*/*.parquet"):
        if not path.parent.name.endswith(("11-2022", "02-2023")):
            path.write_bytes(b"")
    period = date(2022, 11, 1), date(2023, 2, 1)
    for silver_df in (job.silver.read(), job.silver.read_by_name()):
        period_df = silver.extract_period(silver_df, *period, ["Luton"])
        assert {row.crime_id for row in period_df.collect()} == {
            "2022-11",
            "2023-02-28",
        }


def test_landing_job_ingests_each_file_name_once(warehouse, tmp_path):
    landing = tmp_path / "landing"
    steps = [
        (("may.csv", MAY, 0), 8),
        (("june.csv", JUNE, 0), 13),
        (("june.csv", JUNE + MAY, 0), 13),
        (("header only.csv", [], 0), 13),
        (("june again.csv", JUNE, 0), 18),
        (("old copy of may.csv", MAY, 60), 26),
    ]
    for (name, lines, days_old), expected_count in steps:
        land(landing / name, lines, days_old)
        job = LandingJob(warehouse)
        job.ingest(str(landing))
        assert job.bronze.read().count() == expected_count


def test_landing_job_double_counts_revisions_and_recovers_from_crash(
    warehouse, tmp_path
):
    job = LandingJob(warehouse)
    landing = str(tmp_path / "landing")
    land(tmp_path / "landing/may.csv", MAY)
    land(tmp_path / "landing/june.csv", JUNE)
    run_landing_job(
        job.spark, landing, warehouse.root, warehouse.database, files_per_batch=1
    )
    remove_last_batch_log_entry(job.checkpoint)
    reports = run_landing_job(job.spark, landing, warehouse.root, warehouse.database)
    assert collect_borough_counts(reports) == {
        "Luton": 4,
        "Bedford": 2,
        "Central Bedfordshire": 1,
    }
    assert job.status().first() == (2, 13, 10)
    assert job.silver.commit().version == 0


def test_uncommitted_batch_is_invisible_to_readers_and_reprocessed(warehouse, tmp_path):
    job, landing = LandingJob(warehouse), str(tmp_path / "landing")
    land(tmp_path / "landing/may.csv", MAY, days_old=1)
    land(tmp_path / "landing/june.csv", JUNE)
    job.ingest(landing, files_per_batch=1)
    remove_last_batch_log_entry(job.checkpoint)
    (tmp_path / "warehouse/bronze/street/history/0000000001.json").unlink()
    job = LandingJob(warehouse)
    assert job.bronze.read().count() == 8
    assert [row.file_name for row in job.backlog(landing).collect()] == ["june.csv"]
    job.ingest(landing)
    assert job.bronze.read().count() == 13 and job.backlog(landing).isEmpty()


def test_files_are_counted_once_after_spark_log_compaction(warehouse, tmp_path):
    job = LandingJob(warehouse)
    landing = tmp_path / "landing"
    for index in range(12):
        land(landing / f"{index}.csv", JUNE)
    job.ingest(str(landing), files_per_batch=1)
    job.rebuild_silver()
    assert job.status().first() == (12, 60, 48) and job.backlog(str(landing)).isEmpty()


def test_ingest_rejects_new_checkpoint_for_existing_bronze_table(
    warehouse, tmp_path, may
):
    landing = str(tmp_path / "deliveries")
    bronze = warehouse.table("bronze", "street")
    ingest_landing(landing, bronze, str(tmp_path / "first")).awaitTermination()
    (tmp_path / "empty").mkdir()
    for checkpoint in ("absent", "empty"):
        with pytest.raises(FileExistsError):
            ingest_landing(landing, bronze, str(tmp_path / checkpoint))


def test_follow_publishes_and_logs_each_batch_exactly_once_after_crash(
    warehouse, tmp_path
):
    job = LandingJob(warehouse)
    landing = tmp_path / "landing"
    land(landing / "north/a+b %é.csv", MAY, days_old=2)
    land(landing / "south/a+b %é.csv", JUNE, days_old=1)
    land(landing / "empty.csv", [])
    short_retention_conf = {
        "spark.sql.streaming.numRecentProgressUpdates": "2",
        COMPACT_AFTER: "3",
    }
    with overridden(job.spark, short_retention_conf):
        job.follow(str(landing), None, files_per_batch=1).awaitTermination()
        remove_last_batch_log_entry(job.checkpoint)
        land(landing / "again.csv", JUNE)
        LandingJob(warehouse).follow(str(landing), None).awaitTermination()
    progress_df = job.progress.read().select(
        "batch_id", "files", "rows", "backlog_files"
    )
    assert sorted(progress_df.collect()) == [
        (0, 1, 8, 2),
        (1, 1, 5, 1),
        (2, 1, 0, 0),
        (3, 1, 5, 0),
    ]
    assert [job.total.read(version).first()["count"] for version in range(5)] == [
        0,
        8,
        13,
        13,
        18,
    ]
    assert collect_borough_counts(job.published()) == {
        "Luton": 6,
        "Bedford": 3,
        "Central Bedfordshire": 1,
    }
    assert to_multiset(job.gold.outcomes.read_by_name()) == to_multiset(
        gold.outcome_counts(job.silver.read())
    )
    assert (
        job.silver.history().where("operation = 'OVERWRITE' AND version > 0").isEmpty()
    )


def test_sync_processes_only_late_and_modified_files(warehouse, tmp_path):
    table = get_synced_silver_table(warehouse)
    folder = tmp_path / "in"

    def sync(day):
        return sync_folder(table, Delivery(str(folder)), date(2023, 7, day))

    for force in ("north", "south", "west"):
        land(folder / force / "may.csv", MAY, days_old=1)
    sync(1)
    assert sync(2) is None
    south_files = {path for path in table.read().inputFiles() if "south" in path}
    land(folder / "north/may.csv", MAY[:2])
    land(folder / "west/may.csv", [])
    land(folder / "east/may.csv", JUNE, days_old=90)
    commit = sync(3)
    assert (commit.version, commit.rows_deleted, commit.table_rows) == (1, 12, 12)
    assert south_files < set(table.read().inputFiles())
    counts_df = (
        table.read_by_name().groupBy("source_file", "file_path", "loaded_on").count()
    )
    assert to_multiset(counts_df) == to_multiset(
        (
            f"file:{folder}/{force}/may.csv",
            f"{force}/may.csv",
            date(2023, 7, day),
            row_count,
        )
        for force, day, row_count in (("south", 1, 6), ("north", 3, 2), ("east", 3, 4))
    )
    with pytest.raises(ValueError, match="another folder"):
        sync_folder(table, Delivery(str(folder / "north")), date(2023, 7, 4))
