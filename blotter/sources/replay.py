"""Replay an archive's rows, complete and unmodified, in their original delivery format.

This lets file-based and streaming jobs be rerun over past deliveries, for a backfill or to test a
change.
"""

import math
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.filesystem import FileSystem, escape_pattern
from blotter.functions.fields import CSV_DIALECT
from blotter.functions.months import month_start, utc_seconds
from blotter.scratch import materialise, new_scratch_path, temporary_folder
from blotter.sources.archive import FEED, Archive
from blotter.sources.csv_files import UNLIMITED_FILE_AGE_OPTIONS
from blotter.sources.deliveries import Delivery
from blotter.sources.export import require_readable, write_csv_files, write_text_files
from blotter.street import STREET_FIELDS

# Number of micro-batches used to stream a replayed feed or landing folder.
NUM_BATCHES = 3

# Small row groups let a batch with few files be split across many tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


class LandingReplay:
    """Replays the files in ``lines`` into an initially empty landing ``folder``, month by month.

    Files are written once to a staging folder, so landing one is only a rename. ``months`` holds
    the sorted start dates of the months in which files first arrived. ``files_per_batch`` is the
    per-trigger limit at which a stream reads the full folder in ``NUM_BATCHES`` batches.
    """

    def __init__(self, lines: DataFrame, root: str):
        self.folder = f"{root}/landed"
        self._waiting = f"{root}/waiting"
        self._files = FileSystem(lines.sparkSession, root)
        self._files.make_folder(self.folder)
        write_text_files(lines, self._waiting)

        # Collects one row per file, comparable to the file index Spark keeps when reading a folder.
        manifest = lines.groupBy("file_name").agg(
            month_start(F.min("landed_at")), utc_seconds(F.max("modified_at"))
        )
        self._due: dict[date, dict[str, int]] = {}
        for name, month, mtime in manifest.collect():
            self._due.setdefault(month, {})[name] = mtime
        self.months = sorted(self._due)
        self.files_per_batch = max(
            math.ceil(sum(map(len, self._due.values())) / NUM_BATCHES), 1
        )

    def land(self, months: Iterable[date]) -> None:
        """Land the pending files for ``months``, restoring their archived modification times."""
        for month in months:
            for name, mtime in self._due.pop(month, {}).items():
                self._files.set_modified(f"{self._waiting}/{name}", mtime)
                self._files.move(f"{self._waiting}/{name}", f"{self.folder}/{name}")


@dataclass(frozen=True)
class Replay:
    """Replays the deliveries in ``archive`` as files and streams, writing under ``folder``."""

    archive: Archive
    folder: str

    def delivery(self, table: str) -> Delivery:
        """Write a delivery as CSV files with headers. Large files split into same-named parts."""
        folder = f"{self.folder}/{table}"
        df = self.archive.delivery_text(table)
        return Delivery(folder, multiline=write_csv_files(df, folder))

    def delivery_days(self) -> Iterator[tuple[date, Delivery]]:
        """Land later deliveries day by day in one folder, replacing any file at the same path."""
        landing_dir = f"{self.folder}/landed"
        staging_dir = f"{self.folder}/waiting"
        lines, manifest = _build_delivery_files(self.archive.later_deliveries())
        write_text_files(lines, staging_dir)
        fs = FileSystem(self.archive.spark, self.folder)
        for day, mtime, multiline, names_by_path in manifest.collect():
            for path, name in names_by_path.items():
                target = (
                    f"{landing_dir}/{'/'.join(map(require_readable, path.split('/')))}"
                )
                fs.make_folder(posixpath.dirname(target))
                if fs.exists(target):
                    fs.move(target, f"{staging_dir}/before-{name}")
                fs.set_modified(f"{staging_dir}/{name}", mtime)
                fs.move(f"{staging_dir}/{name}", target)
            yield day, Delivery(landing_dir, multiline)

    def empty_landing(self) -> LandingReplay:
        """Return a landing replay with no files landed yet."""
        return LandingReplay(self.archive.lines(), self.folder)

    def full_landing(self) -> LandingReplay:
        """Return a landing replay with all files landed."""
        landing = self.empty_landing()
        landing.land(landing.months)
        return landing

    def feed_streams(self, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return two streams of the feed's ``columns``: one over its first file and one over all.

        A job can run on the first, stop, and resume on the second from the same checkpoint. The
        feed is read in place, unless it has too few files for ``NUM_BATCHES`` batches.
        """
        spark, location = self.archive.spark, self.archive.location(FEED)
        feed = self.archive.feed().select(*columns)
        if len(feed.inputFiles()) < NUM_BATCHES:
            location = f"{self.folder}/{FEED}"
            writer = feed.write.option(
                "maxRecordsPerFile", math.ceil(feed.count() / NUM_BATCHES)
            )
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(location)
        files = spark.read.schema(feed.schema).parquet(location).inputFiles()
        first_file_name = unquote(min(files).rpartition("/")[2])

        def read_stream(**options: str | int) -> DataFrame:
            reader = spark.readStream.schema(feed.schema).options(
                **UNLIMITED_FILE_AGE_OPTIONS, **options
            )
            return reader.parquet(location)

        return (
            read_stream(pathGlobFilter=escape_pattern(first_file_name)),
            read_stream(
                maxFilesPerTrigger=max(
                    math.ceil((len(files) - 1) / (NUM_BATCHES - 1)), 1
                )
            ),
        )


@contextmanager
def replaying(spark: SparkSession, archive_folder: str) -> Iterator[Replay]:
    """Yield a temporary replay whose files are deleted on exit."""
    with temporary_folder(spark) as folder:
        yield Replay(Archive(spark, archive_folder), folder)


def create_persistent_replay(spark: SparkSession, archive_folder: str) -> Replay:
    """Create a replay whose files stay in the shared scratch folder for lazily evaluated results."""
    return Replay(Archive(spark, archive_folder), new_scratch_path(spark, "replay"))


def _build_delivery_files(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's lines under a unique name, and a manifest of names by day and path."""
    df = df.withColumn(
        "file_name", F.md5(F.concat_ws("/", "delivered_on", "file_path"))
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    df = df.withColumn(
        "line", F.to_csv(F.struct(*STREET_FIELDS), CSV_DIALECT | no_trim_options)
    )
    files = materialise(
        df.groupBy("delivered_on", "file_path", "file_name").agg(
            (F.min("record_id") - 1).alias("line_no"),
            F.some(F.concat_ws("", *STREET_FIELDS).rlike("[\\r\\n]")).alias(
                "multiline"
            ),
        )
    )
    headers = files.select(
        "file_name", "line_no", F.lit(",".join(STREET_FIELDS)).alias("line")
    )
    manifest = files.groupBy("delivered_on").agg(
        utc_seconds(F.col("delivered_on").cast("timestamp_ntz")),
        F.some("multiline"),
        F.map_from_entries(F.collect_list(F.struct("file_path", "file_name"))),
    )
    lines = headers.union(df.select("file_name", "record_id", "line"))
    return lines, manifest.orderBy("delivered_on")
