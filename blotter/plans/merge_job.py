"""Batch job that loads an initial delivery, upserts later ones by crime ID, and publishes gold."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.counts import count_rows
from blotter.operators.merge import MergeConflict
from blotter.plans.cleanse import cleanse
from blotter.plans.gold import GoldTables
from blotter.plans.silver import (
    describe_conflicts,
    merge_with_quarantine,
    get_merged_silver_table,
    overwrite_rules,
    replace_files,
)
from blotter.quality.deliveries import preview_merge
from blotter.sources.deliveries import Delivery, read_delivery, read_files
from blotter.street import REPORT_BOROUGHS
from blotter.tables.catalog import TableExists
from blotter.tables.changes import stage_merge
from blotter.tables.history import Commit
from blotter.tables.loaded_files import FileManifest, NewFiles
from blotter.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RejectedDelivery:
    """A delivery that was not merged, with its conflicting IDs (see ``describe_conflicts``)."""

    delivery: Delivery | str
    conflicts: DataFrame


@dataclass(frozen=True)
class MergeJobResult:
    """The unioned gold reports with the silver row count, and any rejected deliveries."""

    reports: DataFrame
    refusals: Sequence[RejectedDelivery]


def run_merge_job(
    spark: SparkSession,
    initial: Delivery | str,
    updates: Sequence[Delivery | str],
    root: str,
    database: str,
    quarantine: bool = False,
    boroughs: Sequence[str] = REPORT_BOROUGHS,
) -> MergeJobResult:
    """Run the job, or resume an incomplete run with the same ``root``.

    A delivery with multiple rows for an existing incident is rejected in full; later deliveries
    are still processed. With ``quarantine``, only the conflicting rows are quarantined instead.
    """
    job = MergeJob(Warehouse(spark, root, database), boroughs)
    job.load(initial)
    return job.update(updates, quarantine)


class MergeJob:
    """Steps of the batch job. Each is skipped if the commit history shows it has completed.

    Only new or modified files in a delivery are loaded.
    """

    def __init__(self, warehouse: Warehouse, boroughs: Sequence[str] = REPORT_BOROUGHS):
        self.spark = warehouse.spark
        self.silver = get_merged_silver_table(warehouse)
        self.loaded = FileManifest(self.silver)
        self.quarantine = warehouse.table("quarantine", "crime_conflicts")
        self.gold = GoldTables.open(warehouse, boroughs=boroughs)
        self.refusals: list[RejectedDelivery] = []

    def create(self, delivery: Delivery | str) -> None:
        """Create silver, or raise ``TableExists`` without making changes if it exists."""
        if self.silver.head():
            raise TableExists(f"There is a table in {self.silver.folder} already")
        raw_df, label = self._read(delivery, self.loaded.find_new(str(delivery)))
        self.silver.create(cleanse(raw_df), label)

    def load(self, delivery: Delivery | str) -> None:
        """Create silver, or merge late-arriving files if it was created from this delivery."""
        if self.silver.head() and self.loaded.created_from(str(delivery)):
            self.merge(delivery)
        else:
            self.create(delivery)

    def update(
        self, deliveries: Sequence[Delivery | str], quarantine: bool = False
    ) -> MergeJobResult:
        """Merge deliveries, given oldest first, into the existing silver table and publish gold."""
        merge = self.merge_leniently if quarantine else self.merge
        for delivery in deliveries:
            merge(delivery)
        self.publish_gold()
        return MergeJobResult(self.reports(), self.refusals)

    def preview(self, delivery: Delivery | str) -> DataFrame:
        """Return a per-file dry run of merging a delivery. Nothing is written."""
        return preview_merge(self.silver.read(), read_delivery(self.spark, delivery))

    def merge(self, delivery: Delivery | str) -> None:
        """Merge a delivery into silver in one commit, or add it to ``refusals`` on conflict."""
        if staged_commit := self.stage_merge(delivery):
            self.silver.publish(staged_commit)

    def stage_merge(self, delivery: Delivery | str) -> Commit | None:
        """Write a merge's files without committing. Return None if rejected or already merged."""
        if (new_files := self.loaded.find_new(str(delivery))) is None:
            logger.info("Skipping %s, which is in silver already", delivery)
            return None
        raw_df, label = self._read(delivery, new_files)
        batch_df = cleanse(raw_df)
        try:
            return stage_merge(self.silver, batch_df, overwrite_rules(), label)
        except MergeConflict as conflict:
            logger.warning("Refusing %s: %s", delivery, conflict)
            self.refusals.append(
                RejectedDelivery(delivery, describe_conflicts(conflict, batch_df))
            )
            return None

    def merge_leniently(self, delivery: Delivery | str) -> None:
        """Merge a delivery, routing conflicting rows to ``quarantine``."""
        if new_files := self.loaded.find_new(str(delivery)):
            raw_df, label = self._read(delivery, new_files)
            merge_with_quarantine(self.silver, self.quarantine, cleanse(raw_df), label)

    def reissue(self, delivery: Delivery | str) -> None:
        """Replace all rows whose source file name matches a file in ``delivery``.

        Raises ``ValueError`` if a file name was delivered in multiple directories, since silver
        cannot distinguish them. ``blotter.plans.sync_job`` supports that case.
        """
        if new_files := self.loaded.find_new(str(delivery), is_reissue=True):
            _reject_ambiguous_file_names(new_files)
            replace_files(self.silver, *self._read(delivery, new_files))

    def publish_gold(self) -> None:
        """Overwrite both gold tables with counts from the current silver table."""
        self.gold.refresh(self.silver)

    def reports(self) -> DataFrame:
        """Return both reports and the silver row count, all read by table name."""
        return self.gold.stacked(silver=count_rows(self.silver.read_by_name()))

    def status(self) -> DataFrame:
        """Return one row of table metrics. ``gold_total`` is null until gold is published."""
        gold_total = F.lit(None).cast("long")
        if self.gold.outcomes.head():
            gold_total = (
                self.gold.outcomes.read().agg(F.zeroifnull(F.sum("count"))).scalar()
            )
        counts_df = self.silver.read().agg(
            F.count("*").alias("silver_rows"),
            F.count_if(F.col("crime_id").isNull()).alias("null_id_rows"),
        )
        silver_writes = F.lit(self.silver.commit().version + 1).cast("long")
        return counts_df.withColumns(
            {"silver_writes": silver_writes, "gold_total": gold_total}
        )

    def _read(
        self, delivery: Delivery | str, new_files: NewFiles
    ) -> tuple[DataFrame, str]:
        """Read the new files and stage them in the manifest. Return the rows and commit label."""
        raw_df = read_files(
            self.spark, new_files.paths, Delivery.of(delivery).multiline
        )
        return raw_df, self.loaded.stage(new_files)


def _reject_ambiguous_file_names(reissue: NewFiles) -> None:
    ambiguous_df = (
        reissue.files.where(F.col("size_bytes") > 0)
        .groupBy(F.substring_index("path", "/", -1).alias("name"))
        .agg(
            (F.some("is_new") & (F.count_if(~F.col("is_reissue")) > 1)).alias(
                "ambiguous"
            )
        )
        .where("ambiguous")
    )
    if file := ambiguous_df.first():
        raise ValueError(
            f"Cannot reissue {file.name}: several folders delivered such a file"
        )
