"""Streaming queries, each run to completion over a replay of the archive in ``sf_dir``.

The input arrives in several micro-batches, and the stream is stopped and restarted from its
checkpoint partway through.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.cleanse import INCIDENT_COLUMNS
from blotter.plans.landing_job import LandingJob
from blotter.scratch import new_scratch_path
from blotter.sources.deliveries import read_bronze, stream_landing
from blotter.sources.replay import replaying
from blotter.streaming import live, reports, silver
from blotter.streaming.sinks import append_to_folder
from blotter.street import STREET_FIELDS
from blotter.tables.warehouse import Warehouse


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the initial CSV files, then the later arrivals, and return the bronze table."""
    job = LandingJob(Warehouse.scratch(spark))
    with replaying(spark, sf_dir) as replay:
        landing = replay.empty_landing()
        for months in (landing.months[:1], landing.months[1:]):
            landing.land(months)
            job.ingest(landing.folder)
    return job.bronze.read()


def committed_rows_per_force(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bronze stream's committed rows per reporting force, using a batch query."""
    return stream_bronze_ingest(spark, sf_dir).groupBy("reported_by").count()


def stream_running_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final running count of rows read from the landing folder."""
    table = Warehouse.scratch(spark).table("gold", "rows_landed")
    with replaying(spark, sf_dir) as replay:
        landing = replay.full_landing()
        stream = stream_landing(spark, landing.folder, landing.files_per_batch)
        reports.publish_running_count(
            stream, table, _new_checkpoint(spark)
        ).awaitTermination()
    return table.read()


def streamed_rows_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that the landing stream read from each source file."""
    folder = new_scratch_path(spark, "lineage")
    with replaying(spark, sf_dir) as replay:
        stream = stream_landing(spark, replay.full_landing().folder).select(
            "source_file"
        )
        append_to_folder(stream, folder, _new_checkpoint(spark)).awaitTermination()
    return (
        spark.read.schema(stream.schema).parquet(folder).groupBy("source_file").count()
    )


def files_taken_per_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the single batch that ingested each file, restarting after every month's files."""
    job = LandingJob(Warehouse.scratch(spark))
    with replaying(spark, sf_dir) as replay:
        landing = replay.empty_landing()
        for month in landing.months:
            landing.land([month])
            job.ingest(landing.folder)
    return job.taken_files().drop("path")


def stream_progress_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return files, bytes, rows, duration and backlog for each batch of the landing stream."""
    job = LandingJob(Warehouse.scratch(spark))
    with replaying(spark, sf_dir) as replay:
        landing = replay.full_landing()
        job.follow(landing.folder, None, landing.files_per_batch).awaitTermination()
    return job.progress.read()


def stream_feed_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append every batch of the feed unchanged and return the bronze table."""
    folder = _run_append_stream_with_restart(
        spark, sf_dir, STREET_FIELDS, append_to_folder
    )
    return read_bronze(spark, folder).select(*STREET_FIELDS)


def stream_drop_resent_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed, dropping exact duplicates, and return the bronze table."""
    return _run_live_table_with_restart(spark, sf_dir, live.DEDUPLICATED_BRONZE).select(
        *STREET_FIELDS
    )


def stream_silver_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleanse and append every batch of the feed and return the silver table."""
    folder = _run_append_stream_with_restart(
        spark, sf_dir, live.SILVER_FIELDS, silver.append_to_silver
    )
    return silver.read_appended_silver(spark, folder)


def stream_silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert every batch of the feed and return the silver table, with one row per incident."""
    silver_df = _run_live_table_with_restart(spark, sf_dir, live.MERGED_SILVER)
    return silver_df.select("record_id", *INCIDENT_COLUMNS, "source_file")


def stream_borough_month_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live borough report by offence month after processing the whole feed."""
    return _run_live_table_with_restart(spark, sf_dir, live.BOROUGH_MONTHS)


def stream_arrival_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return volume and data quality metrics per force and sliding arrival-time window (28 days)."""
    return _run_live_table_with_restart(spark, sf_dir, live.ARRIVAL_WINDOWS)


def stream_current_outcome_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live incident counts by crime and latest outcome after processing the whole feed."""
    return _run_live_table_with_restart(spark, sf_dir, live.OUTCOME_COUNTS)


def stream_stale_open_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the open incidents with no update for 90 days as of the feed's last arrival."""
    return _run_live_table_with_restart(spark, sf_dir, live.STALE_CASES)


def _run_live_table_with_restart(
    spark: SparkSession, sf_dir: str, table: live.LiveTable
) -> DataFrame:
    """Stream into a new live table, restarting after the first batch, and return its rows."""
    warehouse = Warehouse.scratch(spark)
    with replaying(spark, sf_dir) as replay:
        for stream in replay.feed_streams(table.fields):
            table.start(stream, warehouse).awaitTermination()
    return table.open(warehouse).read()


def _run_append_stream_with_restart(
    spark: SparkSession,
    sf_dir: str,
    fields: Sequence[str],
    start_query: Callable[[DataFrame, str, str], StreamingQuery],
) -> str:
    """Run ``start_query(stream, folder, checkpoint)`` with a restart and return the new folder."""
    folder = new_scratch_path(spark, "appended")
    checkpoint = _new_checkpoint(spark)
    with replaying(spark, sf_dir) as replay:
        for stream in replay.feed_streams(fields):
            start_query(stream, folder, checkpoint).awaitTermination()
    return folder


def _new_checkpoint(spark: SparkSession) -> str:
    return new_scratch_path(spark, "checkpoint")
