"""Per-batch progress metrics for the landing stream, used to detect stalled ingestion."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.filesystem import FileSystem
from blotter.functions.lineage import decode_file_path
from blotter.sources.landing import list_files
from blotter.tables.history import Commit, parse_batch_id

PROGRESS_SCHEMA = (
    "batch_id long, started_at timestamp, duration_ms long, rows long, "
    "files long, bytes long, backlog_files long, backlog_bytes long"
)


def taken_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return ``file_name``, ``path`` and ``batch_id`` for each file in the stream's source log."""
    source_log = f"{checkpoint}/sources/0"
    # Pass explicit file paths so Spark does not reuse a stale listing of the directory.
    entries = FileSystem(spark, source_log).names(source_log)
    path = decode_file_path(F.col("path"))
    return (
        spark.read.option("ignoreMissingFiles", True)
        .json(
            [f"{source_log}/{entry}" for entry in entries], "path string, batchId long"
        )
        .where(F.col("path").isNotNull())
        .distinct()
        .select(
            F.substring_index(path, "/", -1).alias("file_name"),
            path.alias("path"),
            F.col("batchId").alias("batch_id"),
        )
    )


def list_pending_files(
    spark: SparkSession, landing_folder: str, checkpoint: str
) -> DataFrame:
    """Return the landing files not yet in a committed batch, with the ``list_files`` schema.

    A hung or failed stream logs no progress, so pending files distinguish it from an idle one.
    """
    commit_log = f"{checkpoint}/commits"
    last_committed_id = max(
        map(int, FileSystem(spark, commit_log).names(commit_log)), default=-1
    )
    ingested_df = taken_files(spark, checkpoint).where(
        F.col("batch_id") <= last_committed_id
    )
    landing_df = list_files(spark, landing_folder)
    return landing_df.join(ingested_df, "path", "left_anti").select(*landing_df.columns)


def describe_batch(
    spark: SparkSession,
    commit: Commit,
    started_at: datetime,
    landing_folder: str,
    checkpoint: str,
) -> DataFrame:
    """Return one ``PROGRESS_SCHEMA`` row for the batch that just wrote ``commit``.

    Duration is measured up to now. The backlog is the files currently in the landing folder that
    neither this batch nor an earlier one picked up.
    """
    batch_id = parse_batch_id(commit.label)
    duration = datetime.now(UTC) - started_at

    def build_file_metrics(prefix: str, condition: Column) -> tuple[Column, Column]:
        total_bytes = F.zeroifnull(F.sum(F.when(condition, F.col("size_bytes"))))
        return F.count_if(condition).alias(f"{prefix}files"), total_bytes.alias(
            f"{prefix}bytes"
        )

    file_batch_id = F.coalesce("batch_id", F.lit(batch_id + 1))
    files_df = list_files(spark, landing_folder).join(
        taken_files(spark, checkpoint), "path", "full"
    )
    return files_df.agg(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(started_at).alias("started_at"),
        F.lit(duration // timedelta(milliseconds=1)).cast("long").alias("duration_ms"),
        F.lit(commit.rows_inserted).cast("long").alias("rows"),
        *build_file_metrics("", file_batch_id == batch_id),
        *build_file_metrics("backlog_", file_batch_id > batch_id),
    )
