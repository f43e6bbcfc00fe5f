"""Entry points that run each data quality check on the archive in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.stacking import union_with_label
from blotter.plans.cleanse import cleanse
from blotter.quality import (
    consistency,
    copies,
    deliveries,
    files,
    reconciliation,
    records,
)
from blotter.sources.archive import INITIAL, REISSUE, UPDATE, Archive
from blotter.tables.warehouse import Warehouse


def header_drift_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each landed file's header with the schema fields."""
    return files.check_headers(Archive(spark, sf_dir).lines())


def resent_file_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier file under a new name."""
    return files.find_duplicate_files(Archive(spark, sf_dir).lines())


def quarantine_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landing folder's well-formed lines into bronze and return the quarantined lines."""
    warehouse = Warehouse.scratch(spark)
    bronze = warehouse.table("bronze", "street")
    quarantine = warehouse.table("quarantine", "lines")
    files.load_wellformed_lines(Archive(spark, sf_dir).lines(), bronze, quarantine)
    return quarantine.read()


def quarantine_invalid_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed's valid records into silver and return the quarantined ones with reasons."""
    warehouse = Warehouse.scratch(spark)
    silver = warehouse.table("silver", "valid_records")
    quarantine = warehouse.table("quarantine", "invalid_records")
    records.load_valid_records(Archive(spark, sf_dir).feed(), silver, quarantine)
    return quarantine.read().select("record_id", "file_name", "reasons")


def cut_damage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find locations and LSOA names in the feed that fixed-position trimming corrupts."""
    return records.find_trim_errors(Archive(spark, sf_dir).feed())


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the null count, distinct count and maximum length of each feed field, per force."""
    return records.profile_columns(Archive(spark, sf_dir).feed())


def repeated_id_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ids that appear more than once in the feed, as exact duplicates or as revisions."""
    return records.find_duplicate_ids(Archive(spark, sf_dir).feed())


def reverted_outcome_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incidents whose revised outcome was overwritten by a duplicate of an older row."""
    return copies.find_reverted_outcomes(Archive(spark, sf_dir).feed())


def area_borough_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find LSOAs that the feed maps to more than one borough."""
    return consistency.find_borough_conflicts(Archive(spark, sf_dir).feed())


def corrected_borough_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows each borough gains and loses when LSOA codes override incorrect LSOA names."""
    return consistency.correct_borough_counts(Archive(spark, sf_dir).feed())


def spelling_variant_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ids and names whose case or padding breaks a match or splits a report group."""
    return consistency.find_spelling_variants(Archive(spark, sf_dir).feed())


def misplaced_point_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records located far from their LSOA, flagging those with swapped coordinates."""
    return consistency.find_misplaced_points(Archive(spark, sf_dir).feed())


def merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview merging the ``update`` or ``reissue`` batch into the initial load, per file."""
    archive = Archive(spark, sf_dir)
    silver = cleanse(archive.delivery_rows(INITIAL))
    previews = {
        batch: deliveries.preview_merge(silver, archive.delivery_rows(table))
        for batch, table in (("update", UPDATE), ("reissue", REISSUE))
    }
    return union_with_label("batch", previews)


def reissue_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each reissued file with the version in the initial load."""
    archive = Archive(spark, sf_dir)
    original = archive.delivery_text(INITIAL)
    reissue = archive.delivery_text(REISSUE)
    return deliveries.compare_reissue(original, reissue)


def missing_force_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ranges of months for which a force delivered no data."""
    return deliveries.find_missing_months(Archive(spark, sf_dir).feed())


def arrival_lag_by_force(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the lag in months from offence to first delivery, per force."""
    return deliveries.measure_arrival_lag(Archive(spark, sf_dir).feed())


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each file's row counts from bronze to the borough report."""
    return reconciliation.reconcile_layers(Archive(spark, sf_dir).feed())


def merge_append_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the counts that the append job and the merge job publish for the feed."""
    return reconciliation.reconcile_jobs(Archive(spark, sf_dir).feed())
