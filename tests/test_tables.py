"""Tests for versioned tables: atomic writes, history, partition reuse and catalog registration."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.filesystem import FileSystem
from blotter.operators.merge import MergeConflict, MergeRules, build_source_assignments
from blotter.settings import COMPACT_AFTER, overridden
from blotter.tables import changes
from blotter.tables.catalog import TableExists, quote_identifier
from blotter.tables.history import format_batch_label
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse
from tests.helpers import to_multiset, create_df, get_physical_plan

ROWS = [(1, "may"), (2, "may"), (3, "june"), (4, None)]
ALL_VALUES = build_source_assignments(["key", "part"])
OVERWRITE = MergeRules(["key"], ALL_VALUES, ALL_VALUES)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key int, part string", values)


@pytest.fixture(params=[None, "part"], ids=["plain", "partitioned"])
def table(request, warehouse, rows):
    table = warehouse.table("silver", "things", partition_by=request.param)
    table.create(rows(*ROWS))
    return table


@pytest.fixture
def partitioned(warehouse, rows):
    table = warehouse.table("silver", "by_part", partition_by="part")
    table.create(rows(*ROWS))
    return table


def assert_table_rows(table, expected):
    assert (
        to_multiset(table.read())
        == to_multiset(table.read_by_name())
        == to_multiset(expected)
    )
    assert table.commit().table_rows == len(expected)


def test_create_fails_and_preserves_data_if_table_exists(table, rows):
    with pytest.raises(TableExists):
        table.create(rows((9, "july")))
    assert_table_rows(table, ROWS)


def test_self_overwrite_supports_schema_change(table):
    table.overwrite(
        table.read().where("key > 2").select(F.lit("x").alias("extra"), "part")
    )
    assert_table_rows(table, [("x", "june"), ("x", None)])


def test_failed_or_rejected_write_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException):
        table.overwrite(table.read().withColumn("key", F.expr("1 DIV (key - 3)")))
    with pytest.raises(MergeConflict):
        changes.merge_into(table, rows((1, "a"), (1, "b"), (9, "c")), OVERWRITE)
    with pytest.raises(ValueError, match="Cannot add"):
        table.append(rows((9, "july")).withColumn("key", F.lit("text")))
    assert_table_rows(table, ROWS)
    assert table.commit().version == 0


def test_staged_write_is_isolated_and_conflicts_with_concurrent_commit(table, rows):
    staged = changes.stage_merge(table, rows((1, "july")), OVERWRITE)
    assert_table_rows(table, ROWS)
    VersionedTable(table.spark, table.folder).append(rows((5, "may")))
    with pytest.raises(FileExistsError):
        table.publish(staged)
    assert_table_rows(table, [*ROWS, (5, "may")])


def test_history_records_operation_metrics_and_retains_old_versions(table, rows):
    changes.merge_into(table, rows((3, "july"), (4, "may"), (5, None)), OVERWRITE)
    changes.replace_matching(
        table, rows((1, ""), (5, "")).select("key"), rows((6, "july"))
    )
    assert_table_rows(table, [(2, "may"), (3, "july"), (4, "may"), (6, "july")])
    table.restore(0)
    history = VersionedTable(table.spark.newSession(), table.folder).history()
    assert history.drop("timestamp", "label").collect() == [
        (3, "RESTORE", 0, 0, 0, 4),
        (2, "REPLACE", 0, 1, 2, 4),
        (1, "UPSERT", 2, 1, 0, 5),
        (0, "CREATE", 0, 4, 0, 4),
    ]
    timestamps = [row.timestamp for row in history.collect()]
    assert timestamps == sorted(timestamps, reverse=True)
    assert_table_rows(table, ROWS)
    assert table.read(1).count() == 5


def test_labelled_writes_are_idempotent(table, rows):
    for _ in range(2):
        table.append(rows((5, "may")), "first")
        changes.merge_into(table, rows((None, "may")), OVERWRITE, "second")
        changes.insert_unmatched(
            table, rows((None, "june"), (1, "june")), ["key"], "third"
        )
    assert_table_rows(table, [*ROWS, (5, "may"), (None, "may"), (None, "june")])


def test_change_feed_spans_merges_but_not_overwrites(table, rows):
    changes.merge_into(table, rows((1, "june")), OVERWRITE)
    table.append(rows((5, "may")))
    expected = [(1, "june", "updated", (1, "may")), (5, "may", "inserted", None)]
    assert to_multiset(changes.read_changes_between(table, 0, 2)) == to_multiset(
        expected
    )
    table.overwrite(rows())
    assert_table_rows(table, [])
    with pytest.raises(ValueError, match="OVERWRITE"):
        changes.read_changes_between(table, 0, 3)


def test_merge_reuses_files_of_unmatched_partitions(partitioned, rows):
    files_before = set(partitioned.read().inputFiles())
    changes.merge_into(partitioned, rows((3, "july"), (5, "may")), OVERWRITE)
    removed_files = files_before - set(partitioned.read().inputFiles())
    assert removed_files and all("part=june" in path for path in removed_files)


def test_upserts_small_batch_into_large_table(table, rows):
    extra_rows = [(key, ("may", "june", None)[key % 3]) for key in range(10, 100)]
    table.append(rows(*extra_rows))
    commit = changes.merge_into(
        table, rows((1, "june"), (4, "july"), (None, "may")), OVERWRITE
    )
    assert (commit.rows_updated, commit.rows_inserted) == (2, 1)
    assert_table_rows(
        table,
        [(1, "june"), (2, "may"), (3, "june"), (4, "july"), (None, "may"), *extra_rows],
    )


def test_compare_versions_skips_shared_folders(partitioned, rows):
    changes.merge_into(partitioned, rows((3, "july"), (4, None)), OVERWRITE)
    partitioned.restore(0)
    diff_df = changes.compare_versions(partitioned, 1, 2, ["key", "part"])
    assert to_multiset(diff_df) == to_multiset([(3, "july", -1), (3, "june", 1)])
    assert not any("part=may" in path for path in diff_df.inputFiles())
    assert changes.compare_versions(partitioned, 0, 2, ["key"]).isEmpty()


def test_partition_pruning_applies_to_path_and_catalog_reads(partitioned):
    for df in (partitioned.read(), partitioned.read_by_name()):
        plan = get_physical_plan(df.where("part = 'may'"))
        assert "= may" in next(
            line for line in plan.splitlines() if "PartitionFilters" in line
        )


def test_catalog_entry_is_never_dropped_and_prunes_with_simple_predicates(table, rows):
    with patch.object(table.spark, "sql", wraps=table.spark.sql) as sql_spy:
        table.append(rows((5, "may")))
        table.overwrite(table.read().withColumn("extra", F.lit(1)))
    assert not any(call.args[0].startswith("DROP") for call in sql_spy.call_args_list)
    assert "concat" not in get_physical_plan(table.read_by_name())


def test_catalog_drops_stale_partitions_but_retains_data_files(table, rows):
    for key in range(3):
        table.overwrite(rows((key, "may")))
    database = table.name.partition(".")[0]
    (files_table,) = table.spark.sql(
        f"SHOW TABLES IN {database} LIKE '*__files'"
    ).collect()
    assert (
        table.spark.sql(f"SHOW PARTITIONS {database}.{files_table.tableName}").count()
        == 2
    )
    table.restore(0)
    assert_table_rows(table, ROWS)


def test_partition_values_and_paths_support_special_characters(
    spark, tmp_path, warehouse, rows
):
    special_rows = list(
        enumerate(["a/b", "50%", "x=1, y", "it's\\", "{*}", "007", " "])
    )
    other_warehouse = Warehouse(
        spark, str(tmp_path / "hourly token's"), warehouse.database
    )
    table = other_warehouse.table("silver", "odd", partition_by="part")
    table.create(rows(*special_rows))
    changes.merge_into(table, rows((0, "50%"), (4, "{*}")), OVERWRITE)
    assert_table_rows(table, [(0, "50%"), *special_rows[1:]])


def test_missing_catalog_entry_is_recreated(table, warehouse):
    table.unregister()
    assert not table.spark.catalog.tableExists(table.name)
    assert_table_rows(warehouse.table("silver", "things"), ROWS)


def test_write_by_path_succeeds_when_database_is_missing(table, warehouse, rows):
    table.spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    VersionedTable(table.spark, table.folder).append(rows((5, "may")))
    assert table.read().count() == 5


def test_rejects_table_name_registered_to_another_location(table, tmp_path, rows):
    conflicting_table = VersionedTable(table.spark, str(tmp_path / "other"), table.name)
    with pytest.raises(TableExists):
        conflicting_table.overwrite(rows((9, "july")))
    assert conflicting_table.head() is None
    assert_table_rows(table, ROWS)


def test_repeated_appends_trigger_compaction(warehouse, rows):
    table = warehouse.table("gold", "log")
    with overridden(warehouse.spark, {COMPACT_AFTER: "2"}):
        folder_counts = [
            len(changes.append_compacting(table, rows(row)).folders) for row in ROWS
        ]
    assert folder_counts == [1, 2, 2, 2]
    assert_table_rows(table, ROWS)


def test_compaction_skips_large_existing_folder(warehouse, rows):
    table = warehouse.table("gold", "log")
    initial_rows = [(key, "april") for key in range(10, 30)]
    (large_folder,) = table.create(rows(*initial_rows)).folders
    with overridden(warehouse.spark, {COMPACT_AFTER: "4"}):
        for batch in (ROWS[:2], [], ROWS[:3], ROWS[3:]):
            changes.append_compacting(
                table, rows(*batch), still_needed=lambda df: df.distinct()
            )
    assert (
        len(table.commit().folders) == 3 and table.commit().folders[0] == large_folder
    )
    assert_table_rows(table, [*initial_rows, *ROWS])


def test_stream_resumes_without_scanning_full_history(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    first_commit = table.create(rows(*ROWS), "load")
    for batch_id in range(1, 40):
        table.publish(
            replace(
                first_commit,
                version=batch_id,
                label=format_batch_label("north", batch_id),
            )
        )
    table.publish(
        replace(first_commit, version=40, label=format_batch_label("south", 0))
    )
    with patch.object(
        FileSystem, "read_text", autospec=True, side_effect=FileSystem.read_text
    ) as read_text_spy:
        reopened = VersionedTable(spark, str(tmp_path))
        assert reopened.find(format_batch_label("north", 40)) is None
        assert reopened.commit().version == 40 and read_text_spy.call_count == 2
    assert reopened.find(format_batch_label("north", 9)).version == 9
    assert reopened.find("load").version == 0


def test_errors_identify_missing_table_or_version(partitioned, warehouse):
    with pytest.raises(FileNotFoundError, match="nothing"):
        warehouse.table("silver", "nothing").history()
    with pytest.raises(ValueError, match="no version 1"):
        partitioned.restore(1)


@pytest.mark.parametrize("name", ["a; DROP TABLE b", "a.b.c", "`a`", ""])
def test_quote_identifier_rejects_sql_injection_and_invalid_names(name):
    with pytest.raises(ValueError):
        quote_identifier(name)
