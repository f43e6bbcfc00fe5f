"""Read a landing folder as a DataFrame of file metadata or of numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.filesystem import FileSystem, escape_pattern
from blotter.functions.fields import is_blank
from blotter.functions.lineage import relative_path, scanned_file_path
from blotter.functions.months import utc_wall_time
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``path``, ``size_bytes`` and ``modified_at`` (UTC) for each file.

    File contents are not read. Folders and hidden or empty files are excluded.
    """
    return _listing(spark, folder).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        "path",
        F.col("length").alias("size_bytes"),
        utc_wall_time("modificationTime").alias("modified_at"),
    )


def list_file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``size_bytes`` and ``modified_ms`` for detecting rewritten files."""
    fingerprints = _listing(spark, folder).select(
        "path", "length", F.unix_millis("modificationTime")
    )
    return fingerprints.toDF("path", "size_bytes", "modified_ms")


def name_within(spark: SparkSession, folder: str, path: Column) -> Column:
    """Return ``path`` relative to ``folder``, which identifies a file across subfolders."""
    return relative_path(FileSystem(spark, folder).qualified(folder), path)


def read_lines(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read a folder as ``file_name``, ``line_no`` (1-based), ``line`` and ``modified_at``.

    ``file_name`` is the path relative to ``folder``. Pass full paths in ``only`` to read just
    those files.

    Large files are read in parallel blocks. Only per-block counts are shuffled to convert
    positions within blocks to line numbers.
    """
    lines = materialise(_scan_lines(spark, folder, only)).select("*", "place.*")
    block_stats = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = block_stats.select(
        "file_name", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return lookup_join(lines, block_offsets, ["file_name", "block"]).select(
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "line",
        "modified_at",
    )


def with_arrival_times(lines: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """Add ``landed_at``: the file's earliest time in ``arrivals``, defaulting to the current time.

    The filesystem does not record arrival times, and copied files keep their modification times.
    """
    now = utc_wall_time(F.current_timestamp())
    if arrivals is None:
        return lines.withColumn("landed_at", now)
    first_arrivals = arrivals.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at")
    )
    joined_df = lookup_join(lines, first_arrivals, ["file_name"], "left")
    return joined_df.withColumn(
        "landed_at", F.coalesce(F.col("landed_at").cast("timestamp_ntz"), now)
    )


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first non-blank ``line`` for each ``file_name``, or null if there is none."""
    non_blank_line_no = F.when(~is_blank("line"), F.col("line_no"))
    return lines.groupBy("file_name").agg(
        F.min_by("line", non_blank_line_no).alias("line")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header (its first non-blank line), as a CSV reader does."""
    non_blank_lines = lines.where(~is_blank("line"))
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    return lookup_join(non_blank_lines, headers, ["file_name", "line_no"], "left_anti")


def _scan_lines(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read each ``line`` with ``file_name``, ``modified_at`` and a per-file sort key, ``place``."""
    paths = [folder] if only is None else list(map(escape_pattern, only))
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(paths, recursiveFileLookup=True).select(
        name_within(spark, folder, scanned_file_path()).alias("file_name"),
        position.alias("place"),
        F.col("value").alias("line"),
        utc_wall_time("_metadata.file_modification_time").alias("modified_at"),
    )


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
