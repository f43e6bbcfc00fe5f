"""Write DataFrames to files with explicit names, which Spark's writers do not support.

Executors write to a hidden staging folder, with large files split across tasks. Completed files
are then renamed into place, so readers never see a partially written file.
"""

import fcntl
import os
import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.filesystem import FileSystem
from blotter.sources.csv_files import CSV_OPTIONS

_NAME_PREFIX = "file_name="


def write_csv_files(df: DataFrame, folder: str) -> bool:
    """Write rows to CSV files with headers, named by the ``file_name`` column, without a shuffle.

    A file whose rows span several tasks is written as several part files. These share the file name
    and go in numbered subfolders, which ``read_csv`` reads together. Returns whether any field
    contains a line break, in which case the files must be read as ``multiline``.
    """
    fs = FileSystem(df.sparkSession, folder)
    row_text = F.concat_ws("", *df.columns)
    observation = Observation()
    multiline_count = F.count_if(
        row_text.contains("\n") | row_text.contains("\r")
    ).alias("rows")
    writer = _partitioned_writer(df.observe(observation, multiline_count)).options(
        **CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    with fs.staging_folder(folder) as staging:
        writer.csv(staging)
        for name, parts in _iter_staged_files(fs, staging):
            for index, part in enumerate(parts):
                fs.make_folder(f"{folder}/{index}")
                fs.move(part, f"{folder}/{index}/{name}")
    return observation.get["rows"] > 0


def write_text_files(
    lines: DataFrame, folder: str, lines_per_piece: int = 100_000
) -> None:
    """Write one file per ``file_name``, with each ``line`` LF-terminated in ``line_no`` order.

    Lines are range-partitioned across tasks. A file longer than ``lines_per_piece`` may span
    several partitions, and its part files are concatenated afterwards. On storage that does not
    support concatenation, such as an object store, each file must be written by a single task.
    """
    spark = lines.sparkSession
    fs = FileSystem(spark, folder)
    part_index = F.floor(F.col("line_no") / lines_per_piece)
    partition_cols = (
        ["file_name", part_index] if fs.can_join_files(folder) else ["file_name"]
    )
    sorted_lines = lines.repartitionByRange(*partition_cols).sortWithinPartitions(
        "file_name", "line_no"
    )
    with fs.staging_folder(folder) as staging:
        _partitioned_writer(sorted_lines.select("file_name", "line")).text(
            staging, lineSep="\n"
        )
        staged_files = dict(_iter_staged_files(fs, staging))
        merged_paths = {name: parts[0] for name, parts in staged_files.items()}
        multipart_files = {
            name: parts for name, parts in staged_files.items() if len(parts) > 1
        }
        if fs.mounted_path(folder):
            _concatenate_part_files(
                spark,
                [[*map(fs.mounted_path, parts)] for parts in multipart_files.values()],
            )
        else:
            merged_paths |= {
                name: fs.join_files(parts) for name, parts in multipart_files.items()
            }
        for name, path in merged_paths.items():
            fs.move(path, f"{folder}/{name}")


def require_readable(name: str) -> str:
    """Return the name of a file or folder, or raise ``ValueError`` if Spark would not list it."""
    if not name or name.startswith(("_", ".")) or "/" in name or ":" in name:
        raise ValueError(f"Spark could not read a file named {name!r}")
    return name


def _concatenate_part_files(
    spark: SparkSession, multipart_files: Sequence[Sequence[str]]
) -> None:
    """Concatenate each file's parts into its first part, using one task per copied part.

    On a mounted filesystem, concatenating through Hadoop would route all data through the driver.
    """

    def copy_part(source: str, target: str, offset: int) -> None:
        with open(source, "rb") as source_file, open(target, "r+b") as target_file:
            # Lock the byte range so network filesystems don't extend the write into adjacent parts.
            fcntl.lockf(target_file, fcntl.LOCK_EX, os.path.getsize(source), offset)
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file)

    copy_tasks = [
        (part, parts[0], offset)
        for parts in multipart_files
        for part, offset in zip(
            parts[1:], accumulate(map(os.path.getsize, parts)), strict=False
        )
    ]
    if copy_tasks:
        spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(
            lambda task: copy_part(*task)
        )


def _partitioned_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.mode("append").partitionBy("file_name")
    return writer.options(maxRecordsPerFile=0, compression="none")


def _iter_staged_files(fs: FileSystem, staging: str) -> Iterator[tuple[str, list[str]]]:
    """Yield each staged file name with the paths of its part files, ordered by task number."""
    for entry in fs.names(staging, _NAME_PREFIX):
        name = require_readable(unquote(entry.removeprefix(_NAME_PREFIX)))
        parts = sorted(fs.names(f"{staging}/{entry}", "part-"), key=_parse_task_number)
        yield name, [f"{staging}/{entry}/{part}" for part in parts]


def _parse_task_number(piece: str) -> int:
    return int(piece.split("-")[1])
