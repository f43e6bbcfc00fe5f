"""File operations missing from the DataFrame API, for any storage that Spark can read."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark reads ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the Hadoop file system of ``folder``. For paths and metadata, not table data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        # Bypass the local file system's checksum layer, which writes a .crc file for every file.
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._fs = self._fs.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """List the sorted, non-hidden names starting with ``prefix`` in ``folder``, if it exists."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(
            name for name in entry_names if name.startswith(prefix) and name[0] != "."
        )

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents unless they exist."""
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def mounted_path(self, path: str) -> str | None:
        """Return the local path for Python's ``open``, or None if the scheme is not ``file``."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def can_join_files(self, folder: str) -> bool:
        """Return whether the file system supports concatenation, as HDFS and local disks do."""
        return self._fs.hasPathCapability(
            self._path(folder), "fs.capability.paths.concat"
        )

    def join_files(self, part_paths: Sequence[str]) -> str:
        """Concatenate files in the same folder (zero-copy on HDFS) and return the output path."""
        output_path = f"{posixpath.dirname(part_paths[0])}/joined-{uuid.uuid4().hex}"
        sources = self._gateway.new_array(self._path, len(part_paths))
        for index, part_path in enumerate(part_paths):
            sources[index] = self._path(part_path)
        self._fs.createNewFile(self._path(output_path))
        self._fs.concat(self._path(output_path), sources)
        return output_path

    def set_modified(self, path: str, epoch_seconds: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._path(path), epoch_seconds * 1000, -1)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging folder in ``parent`` and delete it on exit."""
        staging_path = f"{parent}/.staging-{uuid.uuid4().hex}"
        self.make_folder(staging_path)
        try:
            yield staging_path
        finally:
            self._fs.delete(self._path(staging_path), True)
