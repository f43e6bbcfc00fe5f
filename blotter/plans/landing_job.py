"""Streaming job that ingests new landing files into bronze and updates silver and gold."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.lineage import scanned_file_name
from blotter.operators.counts import count_rows
from blotter.operators.stacking import create_literal_df
from blotter.plans.cleanse import cleanse
from blotter.plans.gold import GoldTables, union_reports
from blotter.plans.silver import get_rebuilt_silver_table
from blotter.streaming.bronze import ingest_landing
from blotter.streaming.progress import (
    PROGRESS_SCHEMA,
    describe_batch,
    taken_files,
    list_pending_files,
)
from blotter.street import REPORT_BOROUGHS, STREET_SCHEMA
from blotter.tables.changes import (
    append_compacting,
    compact_if_due,
    overwrite_unless_current,
)
from blotter.tables.history import Commit
from blotter.tables.warehouse import Warehouse


def run_landing_job(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    database: str,
    files_per_batch: int | None = None,
    boroughs: Sequence[str] = REPORT_BOROUGHS,
) -> DataFrame:
    """Run the job and return the union of the gold reports and the bronze and silver row counts.

    Rerun it whenever new files arrive; each file is ingested once. Rows are not deduplicated by
    ID, so an incident delivered twice is counted twice, whereas the merge job counts it once.
    """
    job = LandingJob(Warehouse(spark, root, database), boroughs)
    job.ingest(landing_dir, files_per_batch)
    return job.rebuild()


class LandingJob:
    """Steps of the streaming job. Each warehouse ingests from a single landing directory."""

    def __init__(self, warehouse: Warehouse, boroughs: Sequence[str] = REPORT_BOROUGHS):
        self.spark = warehouse.spark
        self.checkpoint = warehouse.path("checkpoints", "street")
        self.bronze = warehouse.table("bronze", "street")
        self.silver = get_rebuilt_silver_table(warehouse)
        self.gold = GoldTables.open(warehouse, prefix="stream", boroughs=boroughs)
        self.total = warehouse.table("gold", "rows_landed")
        self.progress = warehouse.table("gold", "ingest_progress")

    def ingest(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Resume the stream, append all unprocessed files to bronze, and stop."""
        ingest_landing(
            landing_dir, self.bronze, self.checkpoint, files_per_batch
        ).awaitTermination()
        self._ensure_bronze()

    def follow(
        self,
        landing_dir: str,
        trigger_interval: str | None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream, polling for new files every ``trigger_interval``.

        Each micro-batch updates the running ``total``, silver and gold, and is logged in
        ``progress``. Each step takes effect exactly once, regardless of where the stream stopped.
        """
        self._publish(self._ensure_bronze())
        if self.progress.head() is None:
            self.progress.create(create_literal_df(self.spark, PROGRESS_SCHEMA))

        def after_batch(bronze_commit: Commit, started_at: datetime) -> None:
            self._publish(bronze_commit)
            progress_df = describe_batch(
                self.spark, bronze_commit, started_at, landing_dir, self.checkpoint
            )
            append_compacting(self.progress, progress_df, bronze_commit.label)

        return ingest_landing(
            landing_dir,
            self.bronze,
            self.checkpoint,
            files_per_batch,
            trigger_interval,
            after_batch,
        )

    def catch_up(self, query: StreamingQuery, landing_dir: str) -> None:
        """Block until the query returned by ``follow`` has processed all landing files."""
        query.processAllAvailable()
        # processAllAvailable() may return based on a directory listing from just before the call.
        while query.isActive and not self.backlog(landing_dir).isEmpty():
            query.processAllAvailable()

    def published(self) -> DataFrame:
        """Return a snapshot of the unioned reports and running total, unaffected by later writes."""
        tables = {
            "borough": self.gold.borough,
            "outcomes": self.gold.outcomes,
            "total": self.total,
        }
        return union_reports({name: table.read() for name, table in tables.items()})

    def rebuild(self) -> DataFrame:
        """Refresh silver and gold from the latest bronze commit and return the reports."""
        self.rebuild_silver()
        self.gold.refresh(self.silver)
        return self.reports()

    def taken_files(self) -> DataFrame:
        """Return the files ingested so far, each with its micro-batch."""
        return taken_files(self.spark, self.checkpoint)

    def backlog(self, landing_dir: str) -> DataFrame:
        """Return the landing files that are not part of a completed micro-batch."""
        return list_pending_files(self.spark, landing_dir, self.checkpoint)

    def rebuild_silver(self) -> Commit:
        """Overwrite silver with the cleansed rows of the latest bronze commit, unless up to date."""
        version = self.bronze.commit().version
        cleansed_df = _cleanse_bronze(self.bronze.read(version))
        return overwrite_unless_current(
            self.silver, cleansed_df, self.bronze.content_label(version)
        )

    def reports(self) -> DataFrame:
        """Return both reports, read by table name, and the bronze and silver row counts."""
        return self.gold.stacked(
            bronze=count_rows(self.bronze.read()),
            silver=count_rows(self.silver.read_by_name()),
        )

    def status(self) -> DataFrame:
        """Return one row of counts: ingested ``files``, ``bronze_rows`` and ``silver_rows``."""
        return count_rows(self.taken_files()).select(
            F.col("count").alias("files"),
            count_rows(self.bronze.read()).scalar().alias("bronze_rows"),
            count_rows(self.silver.read()).scalar().alias("silver_rows"),
        )

    def _ensure_bronze(self) -> Commit:
        return self.bronze.head() or self.bronze.create(
            create_literal_df(self.spark, STREET_SCHEMA.toDDL())
        )

    def _publish(self, bronze_commit: Commit) -> None:
        """Update the total, silver and gold from bronze, incrementally where possible."""
        label = self.bronze.content_label(bronze_commit.version)
        silver_commit = self.silver.head()
        total_df = create_literal_df(
            self.spark, "count long", [(bronze_commit.table_rows,)]
        )
        overwrite_unless_current(self.total, total_df, label)
        is_append = bronze_commit.operation == "APPEND" and bronze_commit.version > 0
        if (
            is_append
            and silver_commit
            and silver_commit.label
            == self.bronze.content_label(bronze_commit.version - 1)
        ):
            appended_df = self.bronze.read_unshared(
                bronze_commit.version, bronze_commit.version - 1
            )
            base_commit = compact_if_due(self.silver)
            self.silver.publish(
                self.silver.stage(
                    _cleanse_bronze(appended_df), "APPEND", label, base_commit
                )
            )
        self.rebuild_silver()
        self.gold.refresh(self.silver)


def _cleanse_bronze(bronze_df: DataFrame) -> DataFrame:
    return cleanse(bronze_df.withColumn("source_file", scanned_file_name()))
