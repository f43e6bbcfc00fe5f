"""End-to-end CLI tests, from file ingestion to reports."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from blotter.cli import main
from blotter.commands import FAILED, FAULTY_DATA, OK
from tests.deliveries import JUNE, MAY, land
from tests.helpers import create_df

ARRIVALS_SCHEMA = "file_name string, landed_at timestamp_ntz"


@pytest.fixture
def blotter(spark, capsys):
    """Provide a CLI runner that returns the exit code and output with spaces removed."""

    def run(*args):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, "".join((captured.out + captured.err).split(" "))

    return run


@pytest.fixture
def target(warehouse):
    return "--root", warehouse.root, "--database", warehouse.database


def test_merge_duplicate_rejection_and_restore(blotter, target, warehouse, tmp_path):
    may_path = land(tmp_path / "may.csv", MAY)
    june_path = land(tmp_path / "june.csv", JUNE)
    exit_code, output = blotter("merge", *target, may_path, june_path)
    assert exit_code == OK and "|borough|Luton|NULL|NULL|3|" in output

    exit_code, output = blotter(
        "merge", *target, may_path, june_path, land(tmp_path / "twice.csv", JUNE * 2)
    )
    assert exit_code == FAULTY_DATA and "|a1|1|2|1|" in output

    exit_code, output = blotter("restore", warehouse.path("silver", "crime_silver"), 0)
    assert (
        exit_code == OK
        and "|RESTORE|0|0|0|6|" in output
        and "|UPSERT|1|3|0|9|" in output
    )


def test_preview_update_and_diff(blotter, target, warehouse, tmp_path):
    june_path = land(tmp_path / "june.csv", JUNE)
    duplicates_path = land(tmp_path / "twice.csv", JUNE * 2)
    assert blotter("update", *target, june_path)[0] == FAILED
    assert blotter("merge", *target, land(tmp_path / "may.csv", MAY))[0] == OK

    exit_code, output = blotter("preview", *target, june_path, duplicates_path)
    assert exit_code == FAULTY_DATA
    assert "|june.csv|5|1|1|2|1|0|" in output and "|twice.csv|10|2|2|4|0|2|" in output

    exit_code, output = blotter(
        "update", *target, "--borough", "Outer District", june_path
    )
    assert (
        exit_code == OK
        and "|borough|OuterDistrict|NULL|NULL|1|" in output
        and "Luton" not in output
    )

    output = blotter("diff", warehouse.path("silver", "crime_silver"), 0, 1)[1]
    assert (
        "|Open|05-2023|may.csv|-1|" in output
        and "|Closed|06-2023|june.csv|1|" in output
    )


def test_live_table_resumes_and_matches_backfill(blotter, target, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    for name, lines, days_old, expected_open in (
        ("05/may", MAY, 30, 2),
        ("06/june", JUNE, 0, 1),
    ):
        land(landing_dir / f"{name}.csv", lines, days_old)
        blotter("archive", landing_dir, archive_dir)
        exit_code, output = blotter("live", *target, "live_outcomes", archive_dir)
        assert exit_code == OK and f"|Burglary|Open|{expected_open}|" in output
    exit_code, output = blotter("backfill", *target, archive_dir)
    assert (
        exit_code == OK
        and "|Burglary|Open|1|" in output
        and "|silver|NULL|NULL|NULL|9|" in output
    )


def test_live_table_supports_single_file_source(blotter, target, sample_archive):
    exit_code, output = blotter(
        "live", *target, "--show", 200, "borough_months", sample_archive
    )
    assert exit_code == OK and "|Luton|2022-06-01|" in output


def test_quarantine_reissue_and_sql(blotter, target, warehouse, tmp_path):
    may_path = land(tmp_path / "may.csv", MAY)
    conflicting_path = land(tmp_path / "faulty.csv", JUNE + MAY[:1])
    assert (
        blotter("merge", "--quarantine", *target, may_path, conflicting_path)[0] == OK
    )
    exit_code, output = blotter(
        "reissue", *target, land(tmp_path / "corrected/may.csv", MAY[:2])
    )
    assert exit_code == OK and "|silver|NULL|NULL|NULL|5|" in output

    warehouse.spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    statement = f"""
        SELECT crime_id, count(*) FROM {warehouse.database}.crime_conflicts GROUP BY ALL
        UNION SELECT operation, rows_deleted FROM crime_silver_history"""
    exit_code, output = blotter("sql", *target, statement)
    assert exit_code == OK and "|a1|2|" in output and "|REPLACE|6|" in output


def test_rebuild_while_stream_is_active(blotter, target, spark, tmp_path):
    land(tmp_path / "landing/may.csv", MAY)
    with ThreadPoolExecutor() as pool:
        args = ["follow", *target, "--every", "1 second", str(tmp_path / "landing")]
        follow_future = pool.submit(main, args)
        while not (spark.streams.active or follow_future.done()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            stream.processAllAvailable()
            exit_code, output = blotter("rebuild", *target)
        finally:
            stream.stop()
    assert (
        exit_code == follow_future.result() == OK
        and "|silver|NULL|NULL|NULL|6|" in output
    )
    statement = f"SELECT files, rows, backlog_files FROM {target[-1]}.ingest_progress"
    assert "|1|8|0|" in blotter("sql", *target, statement)[1]


def test_check_and_ingest(blotter, target, tmp_path):
    landing_dir = tmp_path / "landing"
    land(landing_dir / "may.csv", MAY, days_old=1)
    assert blotter("check", landing_dir) == (OK, "")

    land(landing_dir / "copy.csv", MAY)
    land(landing_dir / "june.csv", JUNE)
    exit_code, output = blotter("check", landing_dir)
    assert exit_code == FAULTY_DATA
    assert "|copy.csv|may.csv|8|" in output and "|june.csv|bad_month|1|" in output

    assert "|copy.csv|" in blotter("backlog", *target, landing_dir)[1]
    exit_code, output = blotter("ingest", *target, landing_dir)
    assert exit_code == OK and "|bronze|NULL|NULL|NULL|21|" in output
    output = blotter("rebuild", *target, "--borough", "Bedford")[1]
    assert "|borough|Bedford|NULL|NULL|3|" in output and "Luton" not in output


def test_check_identifies_duplicate_file_by_arrival_time_not_mtime(
    blotter, spark, tmp_path
):
    land(tmp_path / "landing/may.csv", MAY)
    land(tmp_path / "landing/copy.csv", MAY, days_old=300)
    create_df(
        spark, ARRIVALS_SCHEMA, [("may.csv", datetime(2023, 6, 1))]
    ).write.parquet(f"{tmp_path}/seen")
    exit_code, output = blotter(
        "check", tmp_path / "landing", "--arrivals", tmp_path / "seen"
    )
    assert exit_code == FAULTY_DATA and "|copy.csv|may.csv|8|" in output


def test_sync(blotter, target, tmp_path):
    for force, expected_luton_rows in (("north", 2), ("south", 4)):
        land(tmp_path / "landing" / force / "may.csv", MAY)
        exit_code, output = blotter("sync", *target, tmp_path / "landing")
        assert (
            exit_code == OK
            and f"|borough|Luton|NULL|NULL|{expected_luton_rows}|" in output
        )


def test_archive_and_query(blotter, spark, tmp_path):
    land(tmp_path / "landing/may.csv", MAY)
    land(tmp_path / "landing/june.csv", JUNE, days_old=400)
    arrivals = [("may.csv", datetime(2023, 6, 1)), ("june.csv", datetime(2023, 7, 1))]
    create_df(spark, ARRIVALS_SCHEMA, arrivals).write.parquet(
        str(tmp_path / "arrivals")
    )
    directories = tmp_path / "landing", tmp_path / "archive"
    assert (
        blotter("archive", *directories, "--arrivals", tmp_path / "arrivals")[0] == OK
    )
    blotter(
        "query",
        "outcome_transitions",
        tmp_path / "archive",
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        ("Open", "Closed", 1, 1, 30)
    ]
    assert "outcome_transitions" in blotter("queries")[1]


def test_reports_user_errors_without_traceback(blotter, target, tmp_path):
    for args in (
        ("history", tmp_path / "absent"),
        ("query", "absent", tmp_path),
        ("merge", *target, tmp_path / "absent"),
        ("live", *target, "stale_cases", tmp_path / "absent"),
    ):
        exit_code, output = blotter(*args)
        assert exit_code == FAILED and "absent" in output
