"""Archive of past deliveries, stored as Parquet tables in a single folder.

``street_feed``
    Typed rows from all deliveries, with ``record_id``, ``file_name`` and ``landed_at``.
``street_initial``, ``street_update``, ``street_reissue``
    The initial load, the next month's update and reissued corrections, as string columns.
``street_deliveries``
    Later deliveries as string columns, with ``file_path`` and ``delivered_on``.
``landing_lines``
    Raw contents of a landing folder, one row per line of each file.

Reports and checks read these tables directly. Jobs that need files or streams as input get them
from ``blotter.sources.replay``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from blotter.filesystem import FileSystem
from blotter.functions.fields import (
    build_column_casts,
    parse_csv_line,
    to_string_schema,
)
from blotter.operators.joins import lookup_join
from blotter.sources.csv_files import UNLIMITED_FILE_AGE_OPTIONS
from blotter.sources.landing import (
    data_lines,
    list_file_fingerprints,
    name_within,
    read_lines,
    with_arrival_times,
)
from blotter.street import STREET_FIELDS, STREET_SCHEMA

FEED = "street_feed"
LINES = "landing_lines"
DELIVERIES = "street_deliveries"
INITIAL = "street_initial"
UPDATE = "street_update"
REISSUE = "street_reissue"

_RECORD_ID = StructField("record_id", LongType())
_FILE_NAME = StructField("file_name", StringType())
_LANDED_AT = StructField("landed_at", TimestampNTZType())

FEED_SCHEMA = StructType([_RECORD_ID, *STREET_SCHEMA, _FILE_NAME, _LANDED_AT])
DELIVERY_SCHEMA = StructType([*to_string_schema(STREET_SCHEMA), _FILE_NAME])
DELIVERIES_SCHEMA = StructType(
    [
        _RECORD_ID,
        *to_string_schema(STREET_SCHEMA),
        StructField("file_path", StringType()),
        StructField("delivered_on", DateType()),
    ]
)
LINES_SCHEMA = StructType(
    [
        _FILE_NAME,
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        _LANDED_AT,
        StructField("modified_at", TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Archive:
    """Reader for the archive tables in ``folder``."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the path to ``table``."""
        return f"{self.folder}/{table}.parquet"

    def feed(self) -> DataFrame:
        """Read all delivered rows with typed columns and arrival metadata."""
        return self.spark.read.schema(FEED_SCHEMA).parquet(self.location(FEED))

    def feed_stream(self) -> DataFrame:
        """Read the feed as a stream, including rows archived after it starts."""
        reader = self.spark.readStream.schema(self.feed().schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        # Spark can only stream a single-file table if its path is a glob pattern.
        return reader.parquet(self.location(f"{{{FEED}}}"))

    def lines(self) -> DataFrame:
        """Read the raw lines archived from the landing folder."""
        return self.spark.read.schema(LINES_SCHEMA).parquet(self.location(LINES))

    def later_deliveries(self) -> DataFrame:
        """Read the raw string fields of the deliveries that landed in nested folders."""
        return self.spark.read.schema(DELIVERIES_SCHEMA).parquet(
            self.location(DELIVERIES)
        )

    def delivery_text(self, table: str) -> DataFrame:
        """Read a delivery as string columns plus ``file_name``, converting empty fields to null."""
        raw_df = self.spark.read.schema(DELIVERY_SCHEMA).parquet(self.location(table))
        return raw_df.replace("", None, list(STREET_FIELDS))

    def delivery_rows(self, table: str) -> DataFrame:
        """Read a delivery as typed rows, matching the result of reading its CSV files."""
        typed_df = self.delivery_text(table).withColumns(
            build_column_casts(STREET_SCHEMA)
        )
        return typed_df.withColumnRenamed("file_name", "source_file")


def archive_landing(
    spark: SparkSession,
    landing_folder: str,
    archive_folder: str,
    arrivals: DataFrame | None = None,
) -> Archive:
    """Append new files in ``landing_folder`` to the lines and feed tables in ``archive_folder``.

    Arrival times come from ``arrivals`` (``file_name``, ``landed_at``), defaulting to when a file
    is first seen. The feed is loaded from the stored lines, so if a run fails between the two
    writes, the next run backfills the missing records.
    """
    archive = Archive(spark, archive_folder)
    for table in (LINES, FEED):
        FileSystem(spark, archive_folder).make_folder(archive.location(table))
    landing_files = list_file_fingerprints(spark, landing_folder).select(
        "path", name_within(spark, landing_folder, F.col("path"))
    )
    archived_files = archive.lines().select("file_name").distinct()
    new_files = landing_files.toDF("path", "file_name").join(
        archived_files, "file_name", "left_anti"
    )
    new_lines = read_lines(
        spark, landing_folder, only=[row.path for row in new_files.collect()]
    )
    timestamped_lines = with_arrival_times(new_lines, arrivals).select(
        *LINES_SCHEMA.names
    )
    timestamped_lines.write.parquet(archive.location(LINES), mode="append")
    new_records = _get_unarchived_records(archive.lines(), archive.feed())
    new_records.write.parquet(archive.location(FEED), mode="append")
    return archive


def _get_unarchived_records(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Parse files missing from ``feed``, continuing its record ID sequence, oldest file first."""
    ingested_files = feed.select("file_name").distinct()
    file_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("count"), F.max("modified_at").alias("modified_at")
    )
    new_files = file_stats.join(ingested_files, "file_name", "left_anti")
    max_record_id = feed.agg(F.zeroifnull(F.max("record_id"))).scalar()
    preceding_line_count = F.sum("count").over(
        Window.orderBy("modified_at", "file_name")
    ) - F.col("count")
    offsets = new_files.select(
        "file_name", (max_record_id + preceding_line_count).alias("offset")
    )
    record_id = (F.col("offset") + F.col("line_no")).alias("record_id")
    return (
        data_lines(lookup_join(lines, offsets, ["file_name"]))
        .select(
            record_id, parse_csv_line("line", STREET_SCHEMA), "file_name", "landed_at"
        )
        .withColumns(build_column_casts(STREET_SCHEMA))
    )
