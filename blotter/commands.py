"""CLI command handlers. A handler takes a SparkSession and options and returns an exit code."""

import importlib
import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import silver
from blotter.plans.gold import GoldTables
from blotter.plans.landing_job import LandingJob
from blotter.plans.merge_job import MergeJob, MergeJobResult
from blotter.plans.sync_job import sync_folder, get_synced_silver_table
from blotter.quality.files import (
    check_headers,
    find_duplicate_files,
    split_malformed_lines,
)
from blotter.scratch import materialise_measured
from blotter.sources.archive import Archive, archive_landing
from blotter.sources.deliveries import Delivery
from blotter.sources.landing import read_lines, with_arrival_times
from blotter.streaming.live import LIVE_TABLES
from blotter.street import REPORT_BOROUGHS
from blotter.tables.changes import compare_versions
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse

# Distinct exit codes let a scheduler tell bad data, which needs manual review, from a job failure.
OK, FAILED, FAULTY_DATA = 0, 1, 3

_QUERY_MODULES = (
    "blotter.sources.queries",
    "blotter.plans.queries",
    "blotter.plans.step_queries",
    "blotter.streaming.queries",
    "blotter.quality.queries",
    "blotter.reports.queries",
    "blotter.models.queries",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all archive query functions in the ``queries`` modules, keyed by name."""
    return {
        name: query_fn
        for module in map(importlib.import_module, _QUERY_MODULES)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(query_fn).parameters) == ["spark", "sf_dir"]
    }


def merge(spark: SparkSession, options: Namespace) -> int:
    """Load the initial delivery, merge later ones by crime ID, and publish the reports."""
    job, (initial_delivery, *later_deliveries) = _create_merge_job(
        spark, options
    ), _get_deliveries(options)
    job.load(initial_delivery)
    return _show_merges(job.update(later_deliveries, options.quarantine), options)


def update(spark: SparkSession, options: Namespace) -> int:
    """Merge new deliveries into the existing silver table, and publish the reports."""
    result = _create_merge_job(spark, options).update(
        _get_deliveries(options), options.quarantine
    )
    return _show_merges(result, options)


def preview(spark: SparkSession, options: Namespace) -> int:
    """Dry-run the merge of each delivery independently, without modifying any table."""
    job = MergeJob(_create_warehouse(spark, options))
    conflict_count = 0
    for delivery in _get_deliveries(options):
        preview_df, metrics = materialise_measured(
            job.preview(delivery), rows=F.sum("conflict_rows")
        )
        _show(
            f"Preview of {delivery}",
            preview_df.orderBy(F.desc("conflict_rows")),
            options,
        )
        conflict_count += metrics["rows"] or 0
    return FAULTY_DATA if conflict_count else OK


def reissue(spark: SparkSession, options: Namespace) -> int:
    """Replace rows previously merged from files with the same names, and publish the reports."""
    job = _create_merge_job(spark, options)
    for delivery in _get_deliveries(options):
        job.reissue(delivery)
    job.publish_gold()
    _show_reports(job.reports(), options)
    return OK


def backfill(spark: SparkSession, options: Namespace) -> int:
    """Overwrite silver with the latest row of each archived incident, and publish the reports."""
    job = _create_merge_job(spark, options)
    silver.backfill(job.silver, Archive(spark, options.archive).feed())
    job.publish_gold()
    _show_reports(job.reports(), options)
    return OK


def ingest(spark: SparkSession, options: Namespace) -> int:
    """Stream newly landed files into bronze, then rebuild silver and the reports."""
    LandingJob(_create_warehouse(spark, options)).ingest(
        options.landing, options.files_per_batch
    )
    return rebuild(spark, options)


def follow(spark: SparkSession, options: Namespace) -> int:
    """Stream landed files continuously, publishing the row count and reports after each batch."""
    job = LandingJob(
        _create_warehouse(spark, options), options.boroughs or REPORT_BOROUGHS
    )
    job.follow(
        options.landing, options.every, options.files_per_batch
    ).awaitTermination()
    return OK


def sync(spark: SparkSession, options: Namespace) -> int:
    """Load a folder's new and modified files, tracked by full path, and publish the reports."""
    warehouse = _create_warehouse(spark, options)
    silver_table = get_synced_silver_table(warehouse)
    sync_folder(
        silver_table,
        Delivery(options.landing, options.multiline),
        datetime.now(UTC).date(),
    )
    gold_tables = GoldTables.open(
        warehouse, "synced", options.boroughs or REPORT_BOROUGHS
    )
    gold_tables.refresh(silver_table)
    _show_reports(gold_tables.stacked(), options)
    return OK


def backlog(spark: SparkSession, options: Namespace) -> int:
    """List the landed files not yet ingested into bronze, oldest first."""
    pending_df = LandingJob(_create_warehouse(spark, options)).backlog(options.landing)
    _show("Waiting files", pending_df.orderBy("modified_at"), options)
    return OK


def rebuild(spark: SparkSession, options: Namespace) -> int:
    """Rebuild silver and the reports from bronze, unless they are up to date."""
    job = LandingJob(
        _create_warehouse(spark, options), options.boroughs or REPORT_BOROUGHS
    )
    _show_reports(job.rebuild(), options)
    return OK


def live(spark: SparkSession, options: Namespace) -> int:
    """Update a live table with new archive rows, once or on a trigger interval."""
    feed_df = Archive(spark, options.archive).feed_stream()
    warehouse = _create_warehouse(spark, options)
    table = LIVE_TABLES[options.name]
    table.start(feed_df, warehouse, options.every).awaitTermination()
    _show(table.name, table.open(warehouse).read(), options)
    return OK


def sql(spark: SparkSession, options: Namespace) -> int:
    """Run SQL against the tables. Each table's history is exposed as the view <name>_history."""
    for name, table in _create_warehouse(spark, options).open_all().items():
        table.history().createOrReplaceTempView(f"{name}_history")
    _show("Result", spark.sql(options.statement), options)
    return OK


def check(spark: SparkSession, options: Namespace) -> int:
    """Check for changed headers, duplicate files and malformed lines, without loading any data."""
    lines_df = read_lines(spark, options.landing)
    if options.arrivals:
        lines_df = with_arrival_times(lines_df, spark.read.parquet(options.arrivals))
    else:
        lines_df = lines_df.withColumn("landed_at", F.col("modified_at"))
    _, malformed_df = split_malformed_lines(lines_df)
    duplicates_title = (
        "Resent files" if options.arrivals else "Equal files, by modification time"
    )
    checks = {
        "Changed headers": check_headers(lines_df).where(F.col("status") != "ok"),
        duplicates_title: find_duplicate_files(lines_df),
        "Malformed lines": malformed_df.groupBy("file_name", "reason").count(),
    }
    failed_checks = {title: df for title, df in checks.items() if not df.isEmpty()}
    for title, df in failed_checks.items():
        _show(title, df, options)
    return FAULTY_DATA if failed_checks else OK


def archive(spark: SparkSession, options: Namespace) -> int:
    """Add newly landed files to an archive for use by reports, checks and models."""
    arrivals_df = spark.read.parquet(options.arrivals) if options.arrivals else None
    feed_df = archive_landing(
        spark, options.landing, options.archive, arrivals_df
    ).feed()
    print(f"The archive holds {feed_df.count()} rows")
    return OK


def history(spark: SparkSession, options: Namespace) -> int:
    """Show a table's commit history."""
    _show(
        "History", VersionedTable(spark, options.table).history().drop("label"), options
    )
    return OK


def diff(spark: SparkSession, options: Namespace) -> int:
    """Show the rows added and removed between two table versions, ignoring load timestamps."""
    table = VersionedTable(spark, options.table)
    columns = table.read(options.new).drop("timestamp").columns
    _show(
        "Differences",
        compare_versions(table, options.old, options.new, columns),
        options,
    )
    return OK


def restore(spark: SparkSession, options: Namespace) -> int:
    """Restore a table to an earlier version."""
    VersionedTable(spark, options.table).restore(options.version)
    return history(spark, options)


def query(spark: SparkSession, options: Namespace) -> int:
    """Run a named query against an archive, and show or save the result."""
    query_fn = discover_queries().get(options.name)
    if query_fn is None:
        raise ValueError(
            f"There is no query {options.name}; 'blotter queries' lists them"
        )
    result_df = query_fn(spark, options.archive)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(options.name, result_df, options)
    return OK


def list_queries() -> int:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
    return OK


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.root, options.database)


def _create_merge_job(spark: SparkSession, options: Namespace) -> MergeJob:
    return MergeJob(
        _create_warehouse(spark, options), options.boroughs or REPORT_BOROUGHS
    )


def _get_deliveries(options: Namespace) -> list[Delivery]:
    return [Delivery(path, options.multiline) for path in options.deliveries]


def _show_merges(result: MergeJobResult, options: Namespace) -> int:
    """Show the reports and each rejected delivery's conflicts, and return the exit code."""
    _show_reports(result.reports, options)
    for rejection in result.refusals:
        _show(f"Refused {rejection.delivery}", rejection.conflicts, options)
    return FAULTY_DATA if result.refusals else OK


def _show_reports(reports_df: DataFrame, options: Namespace) -> None:
    """Show totals and boroughs before the long list of outcomes."""
    _show(
        "Reports",
        reports_df.orderBy(F.col("report") == "outcomes", F.desc("count")),
        options,
    )


def _show(title: str, df: DataFrame, options: Namespace) -> None:
    print(title)
    df.show(options.show, truncate=False)
