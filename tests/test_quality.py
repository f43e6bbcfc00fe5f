"""Tests for data quality checks on handwritten cases, and for silver and quarantine outputs."""

import math
from datetime import datetime

import pytest

from blotter.quality import consistency, copies, files, records
from blotter.quality.expected_sql import MALFORMED_LINES, VALID_RECORDS, WELLFORMED_ROWS
from blotter.sources.archive import FEED_SCHEMA, Archive
from tests.helpers import assert_matches_sql, to_multiset, create_df


@pytest.fixture
def tables(warehouse):
    return warehouse.table("silver", "loaded"), warehouse.table(
        "quarantine", "set_aside"
    )


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, archive, tables):
    for _ in range(2):
        files.load_wellformed_lines(
            Archive(spark, archive).lines(), *tables, label="june"
        )
    assert_matches_sql(tables[0].read(), archive, WELLFORMED_ROWS)
    assert_matches_sql(tables[1].read(), archive, MALFORMED_LINES)


def test_each_record_is_cleansed_or_quarantined_unchanged(spark, archive, tables):
    feed_df, (silver, quarantine) = Archive(spark, archive).feed(), tables
    records.load_valid_records(feed_df, silver, quarantine)
    assert_matches_sql(silver.read().drop("timestamp"), archive, VALID_RECORDS)
    assert quarantine.read().drop("reasons").exceptAll(feed_df).isEmpty()
    assert silver.read().count() + quarantine.read().count() == feed_df.count()


def test_misplaced_points_are_classified_by_fault(spark):
    points = [
        *[(-0.41, 51.88)] * 2,
        (-0.1, 52.0),
        (51.88, -0.41),
        (2.35, 48.85),
        (0.0, 0.0),
    ]
    points += [(431250.0, 287400.0), (math.nan, 51.88), (None, 51.88)]
    schema = "record_id long, lsoa_code string, longitude double, latitude double"
    feed_df = create_df(
        spark, schema, [(n, "E1", *point) for n, point in enumerate(points)]
    )
    faults = dict(
        consistency.find_misplaced_points(feed_df)
        .select("record_id", "fault")
        .collect()
    )
    assert faults == {
        3: "swapped",
        4: "distant",
        5: "unusable",
        6: "unusable",
        7: "unusable",
    }


def test_spelling_variants_map_to_most_frequent_form(spark):
    feed_df = create_df(
        spark,
        "crime_id string",
        [(id_,) for id_ in ("a1", "a1", "A1", " a1", "b", None)],
    )
    other_columns = ("falls_within", "lsoa_name", "crime_type", "last_outcome_category")
    feed_df = feed_df.selectExpr("*", *(f"'A1' AS {name}" for name in other_columns))
    expected = [("crime_id", "A1", 1, "a1", 2), ("crime_id", " a1", 1, "a1", 2)]
    assert to_multiset(consistency.find_spelling_variants(feed_df)) == to_multiset(
        expected
    )


def test_only_exact_duplicates_are_flagged_as_reverted_outcomes(spark):
    deliveries = {
        "may.csv": [
            ("resent", "Open", None),
            ("reopened", "Open", None),
            (None, "Open", None),
        ],
        "june.csv": [("resent", "Closed", None), ("reopened", "Closed", None)],
        "again.csv": [("resent", "Open", None), ("reopened", "Open", "New witness")],
    }
    rows = [
        (10 * day + index, *row, file_name, datetime(2023, 7, day))
        for day, (file_name, file_rows) in enumerate(deliveries.items(), start=1)
        for index, row in enumerate(file_rows)
    ]
    schema = """record_id long, crime_id string, last_outcome_category string, context string,
        file_name string, landed_at timestamp_ntz"""
    empty_df = create_df(spark, FEED_SCHEMA.toDDL(), [])
    feed_df = empty_df.unionByName(
        create_df(spark, schema, rows), allowMissingColumns=True
    )
    reverted = copies.find_reverted_outcomes(feed_df).collect()
    assert reverted == [("resent", "Open", "again.csv", "Closed", "june.csv")]
