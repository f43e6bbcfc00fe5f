"""Readers for street records in a delivery, a landing folder or a bronze table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.filesystem import escape_pattern
from blotter.functions.lineage import scanned_file_name
from blotter.sources.csv_files import read_csv, stream_csv
from blotter.street import STREET_SCHEMA


@dataclass(frozen=True)
class Delivery:
    """A folder of street CSV files. Set ``multiline`` if quoted fields contain line breaks."""

    folder: str
    multiline: bool = False

    def __str__(self) -> str:
        return self.folder

    @classmethod
    def of(cls, delivery: "Delivery | str") -> "Delivery":
        """Convert a path to a non-multiline ``Delivery``, or return an existing one unchanged."""
        return cls(delivery) if isinstance(delivery, str) else delivery


def read_delivery(spark: SparkSession, delivery: Delivery | str) -> DataFrame:
    """Read the twelve typed street columns and ``source_file`` from a ``Delivery`` or path."""
    delivery = Delivery.of(delivery)
    return read_csv(spark, delivery.folder, STREET_SCHEMA, delivery.multiline)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    multiline: bool = False,
    full_paths: bool = False,
) -> DataFrame:
    """Read the street columns and ``source_file`` from ``paths``, without glob expansion."""
    escaped_paths = list(map(escape_pattern, paths))
    return read_csv(
        spark, escaped_paths, STREET_SCHEMA, multiline, full_paths=full_paths
    )


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the street columns and ``source_file`` from files that land in ``folder``."""
    return stream_csv(spark, folder, STREET_SCHEMA, files_per_batch)


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the street columns from a bronze table, with ``source_file`` set to the bronze data file.

    If the table is a streaming sink, only committed micro-batches are read.
    """
    bronze_df = spark.read.schema(STREET_SCHEMA).parquet(table_path)
    return bronze_df.withColumn("source_file", scanned_file_name())
