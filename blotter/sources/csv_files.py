"""Batch and streaming readers for CSV files with a header row and an explicit schema.

Fields are mapped by position, ignoring header names. Empty and space-only lines are skipped, then
the first remaining line of each file is dropped as the header. Empty, missing and unparseable
fields become null, extra fields are ignored, and no line is rejected. Every row includes a
``source_file`` column identifying its input file.

Spark's CSV source drops tab-only lines and fails on lines with too many fields, so files are read
as splittable text and each line is passed to the same CSV parser.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.fields import (
    CSV_DIALECT,
    build_column_casts,
    is_blank,
    parse_csv_line,
    to_string_schema,
)
from blotter.functions.lineage import scanned_file_name, scanned_file_path

CSV_OPTIONS = {"header": "true", **CSV_DIALECT}

# By default, a stream silently skips files over a week older than the newest it has seen. Backfills
# and copies preserve old modification times, so the limit is effectively disabled.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    multiline: bool = False,
    lenient: bool = False,
    full_paths: bool = False,
) -> DataFrame:
    """Read CSV files from ``paths``, searching folders recursively.

    Set ``multiline`` only if quoted fields contain line breaks, since Spark cannot split such files
    across tasks. ``lenient`` accepts additional date and number formats (see ``parse_field``).
    ``source_file`` is the file name, or the full path if ``full_paths`` is set.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", True)
    source_file = scanned_file_path() if full_paths else scanned_file_name()
    if multiline:
        records = reader.options(**CSV_OPTIONS).csv(
            paths, to_string_schema(schema), multiLine=True
        )
        records = records.withColumn("source_file", source_file)
    else:
        records = _parse_records(reader.text(paths), schema, source_file)
    return records.withColumns(build_column_casts(schema, lenient))


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new CSV files under ``folder``, processing each path once."""
    # Without recursiveFileLookup, a file name such as "copy [2].csv" makes Spark 4.1 read all other
    # files in the same micro-batch twice.
    reader = spark.readStream.options(
        **UNLIMITED_FILE_AGE_OPTIONS, recursiveFileLookup=True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = _parse_records(reader.text(folder), schema, scanned_file_name())
    return records.withColumns(build_column_casts(schema))


def filled_lines(text_df: DataFrame, source_file: Column) -> DataFrame:
    """Return each non-blank ``line`` of a text scan, with ``source_file`` and ``is_first``."""
    non_blank_lines = text_df.where(~is_blank("value")).select(
        "value", source_file, _is_first_row_in_file()
    )
    return non_blank_lines.toDF("line", "source_file", "is_first")


def _parse_records(
    text_df: DataFrame, schema: StructType, source_file: Column
) -> DataFrame:
    data_lines = filled_lines(text_df, source_file).where("NOT is_first")
    return data_lines.select(parse_csv_line("line", schema), "source_file")


def _is_first_row_in_file() -> Column:
    """Flag the first row that the scan emits for each file.

    Uses a UDF because no built-in function can access the previous row without a shuffle. Only
    8 bytes per row are sent to Python.
    """

    def flag_file_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = [0]
        for batch in batches:
            hashes = np.concatenate([previous_hash, batch.to_numpy()])
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))
            previous_hash = hashes[-1:]

    is_first_split = F.col("_metadata.file_block_start") == 0
    file_hash = F.when(is_first_split, F.xxhash64("_metadata.file_path")).otherwise(0)
    # Mark the UDF non-deterministic so predicate pushdown cannot remove rows before it sees them.
    return F.arrow_udf(flag_file_starts, "boolean").asNondeterministic()(file_hash)
