"""Queries that replay an archive's deliveries as CSV files and read them back.

As in every ``queries`` module, each function takes a Spark session and ``sf_dir``, the folder of a
street-feed archive (see ``blotter.sources.archive``), and writes only to new scratch folders.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.scratch import new_scratch_path
from blotter.sources.archive import INITIAL, UPDATE, archive_landing
from blotter.sources.csv_files import read_csv
from blotter.sources.deliveries import read_delivery
from blotter.sources.headers import read_by_header
from blotter.sources.landing import list_files
from blotter.sources.replay import create_persistent_replay, replaying
from blotter.street import STREET_SCHEMA
from blotter.tables.warehouse import Warehouse


def read_street_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all landed rows with their source file, mapping by position and casting leniently."""
    landing = create_persistent_replay(spark, sf_dir).full_landing()
    return read_csv(spark, landing.folder, STREET_SCHEMA, lenient=True)


def read_first_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the initial delivery's CSV files as typed rows with their source file."""
    return read_delivery(
        spark, create_persistent_replay(spark, sf_dir).delivery(INITIAL)
    )


def converted_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the update delivery's ids, months and coordinates, with unparseable values as null."""
    df = read_delivery(spark, create_persistent_replay(spark, sf_dir).delivery(UPDATE))
    return df.select("crime_id", "month", "longitude", "latitude")


def rows_per_source_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each file of the update delivery."""
    df = read_delivery(spark, create_persistent_replay(spark, sf_dir).delivery(UPDATE))
    return df.groupBy("source_file").count()


def landing_file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the name, path, size and modification time of every file in the landing folder."""
    return list_files(
        spark, create_persistent_replay(spark, sf_dir).full_landing().folder
    )


def ingest_by_header_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landing folder into bronze, mapping columns by header name, and return the table."""
    bronze = Warehouse.scratch(spark).table("bronze", "street_by_header")
    with replaying(spark, sf_dir) as replay:
        bronze.append(
            read_by_header(spark, replay.full_landing().folder, STREET_SCHEMA)
        )
    return bronze.read()


def feed_from_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the landing folder and return the resulting feed with record ids and arrival times."""
    with replaying(spark, sf_dir) as replay:
        landing_dir = replay.full_landing().folder
        arrivals = replay.archive.lines()
        return archive_landing(
            spark, landing_dir, new_scratch_path(spark, "archive"), arrivals
        ).feed()
