"""Queries that run individual pipeline steps on the ``sf_dir`` archive to inspect their output."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.lineage import load_timestamp
from blotter.functions.months import month_label
from blotter.functions.text import length_without
from blotter.operators.counts import count_rows, sort_descending
from blotter.operators.joins import anti_join
from blotter.operators.merge import MergeConflict, MergeRules, upsert
from blotter.plans import cleanse, gold, silver
from blotter.plans.queries import read_cleansed_delivery, create_initial_silver
from blotter.sources.archive import INITIAL, REISSUE, UPDATE, Archive
from blotter.street import AREA_SUFFIX_LENGTH, LOCATION_PREFIX_LENGTH
from blotter.tables.catalog import ensure_database
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Fixed load timestamps keep results deterministic and show which rows a merge writes.
LOADED_AT = datetime(2023, 6, 1, tzinfo=UTC)
MERGED_AT = datetime(2023, 7, 1, tzinfo=UTC)


# Cleansing


def rows_with_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop feed rows with a missing outcome."""
    return cleanse.drop_missing_outcomes(Archive(spark, sf_dir).feed())


def selected_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the feed columns used to build silver."""
    feed_df = Archive(spark, sf_dir).feed()
    return cleanse.select_fields(feed_df.withColumnRenamed("file_name", "source_file"))


def renamed_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename the selected columns to match the silver schema."""
    return cleanse.rename_fields(selected_fields(spark, sf_dir))


def dated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the renamed columns with the formatted offence month and the load timestamp."""
    return cleanse.add_dates(renamed_fields(spark, sf_dir))


def cut_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the renamed columns with location and borough normalised."""
    return cleanse.normalise_locations(renamed_fields(spark, sf_dir))


def rows_without_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ``dated_rows`` without ``month``, which ``offence_date`` replaces."""
    return dated_rows(spark, sf_dir).drop("month")


def cleansed_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all cleansing steps to the feed and return the silver rows without writing them."""
    return cleanse.cleanse_feed(Archive(spark, sf_dir).feed())


def month_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's month and its formatted label."""
    feed_df = Archive(spark, sf_dir).feed()
    return feed_df.select(
        "record_id", "month", month_label("month").alias("offence_date")
    )


def boroughs_of_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's LSOA name and the borough extracted from it."""
    feed_df = Archive(spark, sf_dir).feed()
    return feed_df.select(
        "record_id", "lsoa_name", cleanse.extract_borough("lsoa_name").alias("borough")
    )


def streets_of_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's location and the street extracted from it."""
    feed_df = Archive(spark, sf_dir).feed()
    return feed_df.select(
        "record_id", "location", cleanse.extract_street("location").alias("street")
    )


def lengths_after_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return string lengths after prefix or suffix removal; negative if the input is too short."""
    feed_df = Archive(spark, sf_dir).feed()
    return feed_df.select(
        "record_id",
        length_without("location", LOCATION_PREFIX_LENGTH).alias("street_length"),
        length_without("lsoa_name", AREA_SUFFIX_LENGTH).alias("borough_length"),
    )


def load_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's arrival time and the load timestamp, which is constant per query."""
    feed_df = Archive(spark, sf_dir).feed()
    return feed_df.select("record_id", "landed_at", load_timestamp().alias("timestamp"))


# Merging


def merged_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the update into the initial delivery without writing either to a table."""
    return _merge_update(Archive(spark, sf_dir), silver.overwrite_rules(MERGED_AT))


def revised_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the initial delivery after an update-only merge that overwrites matched rows."""
    rules = silver.overwrite_rules(MERGED_AT)
    return _merge_update(Archive(spark, sf_dir), MergeRules(rules.keys, rules.update))


def unmatched_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the update's unmatched rows, which a merge would insert."""
    archive = Archive(spark, sf_dir)
    unmatched_df = anti_join(
        read_cleansed_delivery(archive, UPDATE),
        read_cleansed_delivery(archive, INITIAL),
        silver.MERGE_KEYS,
    )
    return unmatched_df.drop("timestamp")


# Table storage


def created_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create silver from the initial delivery and return its commit history."""
    return _get_write_history(create_initial_silver(Archive(spark, sf_dir)))


def table_by_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a silver table and read it back by path."""
    table_path = create_initial_silver(Archive(spark, sf_dir)).folder
    return VersionedTable(spark, table_path).read().drop("timestamp")


def table_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a silver table and query it by name with SQL."""
    table_name = create_initial_silver(Archive(spark, sf_dir)).name
    return spark.sql(
        "SELECT * EXCEPT (timestamp) FROM IDENTIFIER(:silver)", {"silver": table_name}
    )


def tables_in_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun ``ensure_database`` and return the name and size of the table it preserves."""
    warehouse = Warehouse.scratch(spark)
    create_initial_silver(Archive(spark, sf_dir), warehouse)
    ensure_database(spark, warehouse.database)
    return warehouse.table_sizes()


def overwritten_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver after fully overwriting the initial delivery with the update."""
    archive = Archive(spark, sf_dir)
    table = create_initial_silver(archive)
    table.overwrite(read_cleansed_delivery(archive, UPDATE))
    return table.read_by_name().drop("timestamp")


def history_of_writes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver's commit history after an initial load, append, overwrite and restore."""
    archive = Archive(spark, sf_dir)
    table = create_initial_silver(archive)
    append_commit = table.append(read_cleansed_delivery(archive, UPDATE))
    table.overwrite(read_cleansed_delivery(archive, REISSUE))
    table.restore(append_commit.version)
    return _get_write_history(table)


# Aggregation


def silver_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in the cleansed feed."""
    return count_rows(cleansed_feed(spark, sf_dir))


def report_borough_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the cleansed feed to the report boroughs."""
    return cleansed_feed(spark, sf_dir).where(gold.in_boroughs()).drop("timestamp")


def report_borough_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per borough and crime, then filter to the report boroughs."""
    counts_df = cleansed_feed(spark, sf_dir).groupBy("borough", "crime").count()
    return counts_df.where(gold.in_boroughs())


def borough_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's borough report, sorted by descending count, without writing it."""
    return sort_descending(gold.borough_counts(cleansed_feed(spark, sf_dir)))


def outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's outcome report, sorted by descending count, without writing it."""
    return sort_descending(gold.outcome_counts(cleansed_feed(spark, sf_dir)))


def boroughs_largest_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cleansed rows for every borough in the feed, sorted by descending count."""
    return sort_descending(cleansed_feed(spark, sf_dir).groupBy("borough").count())


def first_borough_report_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the initial delivery's borough report with SQL."""
    return gold.query_borough_report(
        spark, create_initial_silver(Archive(spark, sf_dir)).name
    ).drop("rank")


def first_outcome_report_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the initial delivery's outcome report with SQL."""
    return first_outcome_ranking_sql(spark, sf_dir).drop("rank")


def first_outcome_ranking_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the initial delivery's ranked outcome report with SQL, sorted by its third column."""
    return gold.query_outcome_report(
        spark, create_initial_silver(Archive(spark, sf_dir)).name
    )


def _merge_update(archive: Archive, rules: MergeRules) -> DataFrame:
    """Return the merged rows, or the initial rows on conflict, with a ``restamped`` flag."""
    silver_df = cleanse.cleanse(archive.delivery_rows(INITIAL), loaded_at=LOADED_AT)
    try:
        silver_df = upsert(silver_df, read_cleansed_delivery(archive, UPDATE), rules)
    except MergeConflict as conflict:
        logger.warning("Refusing the update: %s", conflict)
    return silver_df.withColumn("restamped", F.col("timestamp") == MERGED_AT).drop(
        "timestamp"
    )


def _get_write_history(table: VersionedTable) -> DataFrame:
    return table.history().drop("timestamp", "label")
