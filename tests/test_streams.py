"""Streaming tests for out-of-order data, reprocessed micro-batches and compaction."""

import math
import os
import time
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.functions.fields import row_hash
from blotter.plans.cleanse import cleanse_feed
from blotter.plans.silver import backfill, get_merged_silver_table
from blotter.settings import COMPACT_AFTER, overridden
from blotter.sources.archive import FEED_SCHEMA, archive_landing
from blotter.sources.deliveries import stream_landing
from blotter.sources.expected_sql import FILE_INVENTORY
from blotter.streaming import bronze, queries, reports, silver
from blotter.streaming.ledger import IdBucketedTable, IncidentStateStore
from blotter.streaming.live import LIVE_TABLES, STALE_CASES
from blotter.streaming.open_cases import publish_stale_cases
from blotter.streaming.outcomes import publish_outcome_counts
from blotter.street import ARRIVAL_ORDER
from blotter.street import OPEN_OUTCOME as OPEN
from tests.conftest import JOIN_STRATEGIES
from tests.deliveries import JUNE, MAY, remove_last_batch_log_entry, land
from tests.helpers import (
    NO_COALESCING,
    to_multiset,
    create_df,
    get_physical_plan,
    run_sql,
)

# Batches of (crime id, outcome, arrival day). The records for "late" are out of order: its closed
# record is read before its earlier open record.
BATCHES = [
    [
        ("late", "Closed", 50),
        ("silent", OPEN, 10),
        ("revised", OPEN, 1),
        (None, OPEN, 1),
    ],
    [("ignored", None, 300)],
    [
        ("revised", "Closed", 100),
        ("repeated", OPEN, 2),
        (None, OPEN, 1),
        ("silent", "null", 90),
    ],
    [("late", OPEN, 3), ("repeated", OPEN, 11)],
]


@pytest.fixture
def play(spark, tmp_path):
    """Return a function that runs a stream once per batch, simulating a crash before each commit."""

    def run_with_restarts(start_query, *outputs):
        feed_dir = tmp_path / "feed"
        checkpoint = str(tmp_path / "checkpoint")
        feed_dir.mkdir()
        stream = spark.readStream.schema(FEED_SCHEMA).parquet(str(feed_dir))
        for batch_id in range(len(BATCHES)):
            pq.write_table(make_feed_batch(batch_id), feed_dir / f"{batch_id}.parquet")
            with overridden(
                spark, {COMPACT_AFTER: "2", "spark.sql.shuffle.partitions": "2"}
            ):
                start_query(stream, *outputs, checkpoint).awaitTermination()
            remove_last_batch_log_entry(checkpoint)

    return run_with_restarts


def make_feed_batch(batch_id, batches=BATCHES, month=1):
    rows = [
        {
            "record_id": 10 * batch_id + row_index,
            "crime_id": crime_id,
            "month": date(2023, month, 1),
            "lsoa_name": "Luton 001A",
            "last_outcome_category": outcome,
            "file_name": f"{batch_id}.csv",
            "landed_at": datetime(2023, 1, 1) + timedelta(days=day),
        }
        for row_index, (crime_id, outcome, day) in enumerate(batches[batch_id])
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMA))


def test_silver_merge_keeps_latest_record_by_arrival_time(play, warehouse):
    table = get_merged_silver_table(warehouse)
    play(silver.merge_to_silver, table)
    assert sorted(row.record_id for row in table.read().collect()) == [
        0,
        1,
        3,
        20,
        22,
        31,
    ]
    assert table.commit().version == len(BATCHES) - 1


def test_stream_after_backfill_does_not_duplicate_rows(play, warehouse):
    table = get_merged_silver_table(warehouse)
    backfill(table, warehouse.spark.createDataFrame(make_feed_batch(0), FEED_SCHEMA))
    play(silver.merge_to_silver, table)
    assert sorted(row.record_id for row in table.read().collect()) == [
        0,
        1,
        3,
        20,
        22,
        31,
    ]


def test_stream_ingests_incrementally_archived_landing_files(
    spark, warehouse, tmp_path
):
    table = get_merged_silver_table(warehouse)
    landing_dir = tmp_path / "landing"
    # May is archived after June but has an earlier arrival time. The June file is then overwritten.
    arrivals_df = create_df(
        spark, "file_name string, landed_at date", [("may.csv", date(2023, 6, 1))]
    )
    for name, lines in (("june %.csv", JUNE), ("may.csv", MAY), ("june %.csv", MAY)):
        land(landing_dir / name, lines)
        archive = archive_landing(
            spark, str(landing_dir), str(tmp_path / "archive"), arrivals_df
        )
        stream = archive.feed_stream()
        silver.merge_to_silver(
            stream, table, str(tmp_path / "checkpoint")
        ).awaitTermination()
    record_ids = [row.record_id for row in archive.feed().collect()]
    assert len(record_ids) == len(set(record_ids)) == 13 and table.read().count() == 9
    assert table.read().where("crime_id = 'a1'").first().latest_outcome == "Closed"


def test_silver_append_writes_each_row_exactly_once(play, spark, tmp_path):
    play(silver.append_to_silver, str(tmp_path / "silver"))
    df = silver.read_appended_silver(spark, str(tmp_path / "silver"))
    assert to_multiset(df.select("source_file")) == {
        ("0.csv",): 4,
        ("2.csv",): 3,
        ("3.csv",): 2,
    }


def test_bronze_ingest_deduplicates_across_restarts(play, warehouse):
    table = warehouse.table("bronze", "street", partition_by="offence_date")
    play(bronze.ingest_without_resent_rows, table)
    counts_df = table.read_by_name().groupBy("crime_id").count()
    expected = {
        "late": 2,
        "silent": 2,
        "revised": 2,
        None: 2,
        "ignored": 1,
        "repeated": 1,
    }
    assert dict(counts_df.collect()) == expected


def test_row_hashes_match_if_and_only_if_rows_are_equal(spark):
    texts = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    rows = [
        (*pair, x) for pair in texts for x in (0.0, -0.0, math.nan, -math.nan, None)
    ]
    df = create_df(spark, "one string, other string, x double", rows)
    hashed_df = df.withColumn("hash", row_hash(df.columns, seed=0))
    assert (
        hashed_df.distinct().count()
        == hashed_df.select("hash").distinct().count()
        == 3 * len(texts)
    )


def test_outcome_counts_are_published_for_each_batch(play, warehouse):
    state_store = warehouse.table("state", "ledger", kind=IncidentStateStore)
    report = warehouse.table("gold", "report")
    play(publish_outcome_counts, state_store, report)
    counts_by_version = [
        dict(report.read(version).drop("crime").collect()) for version in range(4)
    ]
    assert (
        counts_by_version == [{OPEN: 3, "Closed": 1}] * 2 + [{OPEN: 4, "Closed": 2}] * 2
    )
    assert report.commit().version == 3 and len(state_store.commit().folders) == 2


def test_id_lookup_does_not_shuffle_state_store(spark, warehouse, join_route):
    state_store = warehouse.table("state", "ledger", kind=IncidentStateStore)
    df = spark.range(100).selectExpr(
        "string(id DIV 2) crime_id", "0 landed_at", "id record_id"
    )
    state_store.record(df, "first")
    with overridden(spark, {"spark.sql.shuffle.partitions": "13"}):
        reopened_store = warehouse.table("state", "ledger", kind=IncidentStateStore)
        previous_df = reopened_store.record(
            df.where("record_id IN (6, 9)"), "second"
        ).earlier
        plan = get_physical_plan(previous_df)
        assert to_multiset(previous_df) == to_multiset([("3", 0, 7), ("4", 0, 9)])
    assert (
        "Bucketed: true" in plan
        and plan.count(") Exchange") == 1
        and "Broadcast" not in plan
    )


def test_replace_ids_keeps_unmatched_cases_without_shuffle(spark, warehouse):
    state_store = warehouse.table("state", "ledger", kind=IncidentStateStore)
    cases = warehouse.table("state", "cases", kind=IdBucketedTable)
    df = spark.range(100).selectExpr(
        "string(id) crime_id", "0 landed_at", "id record_id"
    )
    cases.replace_ids(state_store.record(df, "first"), df, "first")
    batch = state_store.record(df.where("record_id < 10"), "second")
    with patch.object(cases, "overwrite", wraps=cases.overwrite) as overwrite_spy:
        cases.replace_ids(batch, df.where("record_id < 3"), "second")
    assert "Bucketed: true" in get_physical_plan(overwrite_spy.call_args.args[0])
    assert to_multiset(cases.read()) == to_multiset(
        df.where("record_id NOT BETWEEN 3 AND 9")
    )


def test_merge_rewrites_only_changed_month_partitions(spark, warehouse, join_route):
    table = get_merged_silver_table(warehouse)
    batches = [
        [("a", OPEN, 5)],
        [("b", OPEN, 5)],
        [("a", "Closed", 1), ("b", "Closed", 9)],
    ]
    with patch.object(
        silver, "materialise_measured", wraps=silver.materialise_measured
    ) as spy:
        for batch_id in range(3):
            df = spark.createDataFrame(
                make_feed_batch(batch_id, batches, batch_id + 1), FEED_SCHEMA
            )
            commit = silver.merge_latest(table, cleanse_feed(df, ARRIVAL_ORDER))
    assert [folder[-7:] for folder in commit.folders] == ["01-2023", "03-2023"]
    assert commit.folders[0] == table.commit(0).folders[0]
    assert table.read_changes().select("record_id", "_before.record_id").collect() == [
        (21, 10)
    ]
    assert get_physical_plan(spy.call_args.args[0]).count(") Scan parquet") == 1


def test_deduplication_scans_only_month_partitions_in_batch(spark, warehouse, tmp_path):
    live_table = LIVE_TABLES["street_without_copies"]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    stream = spark.readStream.schema(FEED_SCHEMA).parquet(str(feed_dir))
    for month in (1, 2):
        pq.write_table(make_feed_batch(3, month=month), feed_dir / f"{month}.parquet")
    live_table.start(stream, warehouse).awaitTermination()
    # Corrupt the January partition so that any attempt to read it fails.
    for path in tmp_path.glob("warehouse/bronze/*/data/*/*01-2023/*.parquet"):
        path.write_bytes(b"damaged for the test")
    pq.write_table(make_feed_batch(3, month=2), feed_dir / "resent.parquet")
    with overridden(spark, JOIN_STRATEGIES["shuffle"]):
        live_table.start(stream, warehouse).awaitTermination()
    commit = live_table.open(warehouse).commit()
    assert (commit.version, commit.table_rows, len(commit.folders)) == (1, 4, 2)


def test_batch_row_count_and_months_are_computed_in_same_pass(
    spark, warehouse, tmp_path
):
    live_table = LIVE_TABLES["street_without_copies"]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for name in ("first", "resent"):
        pq.write_table(make_feed_batch(0), feed_dir / f"{name}.parquet")
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
    query = live_table.start(reader.parquet(str(feed_dir)), warehouse)
    query.awaitTermination()
    # numInputRows counts a batch's rows again each time the batch is scanned.
    assert [batch.numInputRows for batch in query.recentProgress] == [
        3 * len(BATCHES[0])
    ] * 2
    assert live_table.open(warehouse).commit().table_rows == 5


def test_null_id_rows_are_counted_but_excluded_from_digest_lookup(spark, join_route):
    key_schema = "reported_by string, month date, offence_date string"
    may = (date(2023, 5, 1), "05-2023")
    june = (date(2023, 6, 1), "06-2023")
    keys = [("North", *may), (None, None, None), ("South", *may), ("North", *june)]
    digests = [(*key, i, i) for i, key in enumerate(keys)]
    stored_df = create_df(
        spark, f"{key_schema}, digest_high long, digest_low long", digests
    )
    id_rows = [(*key, "a") for key in keys[:2]] * 2
    null_id_rows = [(*key, None) for key in keys]
    for rows, expected in (
        (id_rows + null_id_rows, [(0, 0), (1, 1)]),
        (null_id_rows, []),
        ([], []),
    ):
        candidates_df, row_count = bronze.get_candidate_digests(
            stored_df, create_df(spark, f"{key_schema}, crime_id string", rows)
        )
        assert (to_multiset(candidates_df), row_count) == (
            to_multiset(expected),
            len(rows),
        )


def test_case_is_stale_at_90_days_and_not_reopened_by_late_data(play, warehouse):
    state = [
        warehouse.table("state", name, kind=kind)
        for name, kind in STALE_CASES.state.items()
    ]
    stale_table = warehouse.table("gold", "stale")
    play(publish_stale_cases, *state, stale_table)
    snapshots = [
        stale_table.read(version).select("crime_id", "silent_days")
        for version in range(4)
    ]
    expected = [{}, {}, {"silent": 90, "repeated": 98}, {"silent": 90}]
    assert [dict(df.collect()) for df in snapshots] == expected


def follow(live_table, warehouse, feed_dir, batches):
    """Stream the batches into a live table in order, one file each, and return the table."""
    feed_dir.mkdir()
    for batch_id in range(len(batches)):
        pq.write_table(
            make_feed_batch(batch_id, batches), feed_dir / f"{batch_id}.parquet"
        )
        os.utime(feed_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    reader = warehouse.spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )
    with overridden(warehouse.spark, {"spark.sql.shuffle.partitions": "2"}):
        live_table.start(reader.parquet(str(feed_dir)), warehouse).awaitTermination()
    return live_table.open(warehouse)


@pytest.mark.parametrize("order", ["abc", "acb", "bac", "bca", "cab", "cba"])
def test_stale_cases_are_independent_of_file_order(warehouse, tmp_path, order):
    files = {
        "a": [("open", OPEN, 0)],
        "b": [("closed", "Closed", 200)],
        "c": [(None, None, 300)],
    }
    stale_table = follow(
        STALE_CASES, warehouse, tmp_path / "feed", [files[name] for name in order]
    )
    assert stale_table.read().select("crime_id", "silent_days").collect() == [
        ("open", 200)
    ]


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_fully_filtered_final_batch_leaves_live_table_unchanged(
    warehouse, tmp_path, name
):
    first_batch = [("open", OPEN, 0), ("closed", "Closed", 200), ("unknown", None, 300)]
    dropped_batch = [] if name == "arrival_windows" else first_batch[-1:]
    table = follow(
        LIVE_TABLES[name], warehouse, tmp_path / "feed", [first_batch, dropped_batch]
    )
    assert to_multiset(table.read(0)) == to_multiset(table.read(1)) != to_multiset([])


@pytest.mark.parametrize("name", ["street_without_copies", "live_crime_silver"])
def test_small_batch_writes_one_file_per_month_partition(
    spark, warehouse, tmp_path, name
):
    live_table = LIVE_TABLES[name]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    batches = [
        [(crime_id, OPEN, 1) for crime_id in (*ids, None)]
        for ids in ("abcdef", "ghijkl")
    ]
    for batch_id in range(2):
        pq.write_table(
            make_feed_batch(batch_id, batches), feed_dir / f"{batch_id}.parquet"
        )
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
    with overridden(spark, NO_COALESCING):
        live_table.start(reader.parquet(str(feed_dir)), warehouse).awaitTermination()
    df = live_table.open(warehouse).read()
    assert (df.count(), len(df.inputFiles())) == (14, 2)


def test_live_report_counts_reprocessed_batch_once(play, warehouse):
    table = warehouse.table("gold", "borough_months")
    play(reports.publish_borough_months, table)
    assert [table.read(version).first()["count"] for version in range(4)] == [
        4,
        4,
        7,
        9,
    ]


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    table = warehouse.table("gold", "rows_landed")
    land(tmp_path / "landing/may.csv", MAY)
    stream = stream_landing(spark, str(tmp_path / "landing"))
    query = reports.publish_running_count(
        stream, table, str(tmp_path / "checkpoint"), "0.2 seconds"
    )
    try:
        query.processAllAvailable()
        land(tmp_path / "june.csv", JUNE)
        (tmp_path / "june.csv").rename(tmp_path / "landing/june.csv")
        deadline = time.monotonic() + 60
        while table.commit().version < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert [table.read(version).first()["count"] for version in range(3)] == [0, 8, 13]


def test_progress_log_reconciles_with_landing_file_inventory(spark, archive):
    inventory = run_sql(archive, FILE_INVENTORY).fetchall()
    pending_files = len(inventory)
    pending_bytes = sum(size_bytes for _, size_bytes, _ in inventory)
    for batch in sorted(queries.stream_progress_log(spark, archive).collect()):
        pending_files = pending_files - batch.files
        pending_bytes = pending_bytes - batch.bytes
        assert (batch.backlog_files, batch.backlog_bytes) == (
            pending_files,
            pending_bytes,
        )
        assert batch.duration_ms > 0 and batch.started_at
    assert pending_files == pending_bytes == 0
