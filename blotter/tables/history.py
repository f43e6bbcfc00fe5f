"""A table's commit log: one small JSON file per commit, stored in a subfolder of the table."""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.filesystem import FileSystem

_HISTORY_SCHEMA = (
    "version bigint, timestamp timestamp, operation string, rows_updated bigint, "
    "rows_inserted bigint, rows_deleted bigint, table_rows bigint, label string"
)

_BATCH_LABEL_PATTERN = re.compile(r"stream (?P<stream>\S+) batch (?P<batch>\d+)")


@dataclass(frozen=True)
class Commit:
    """One entry in a table's commit log.

    ``label`` is an idempotency key that lets a restarted job detect an already committed write.
    ``folders`` contain the version's data; ``write_id`` identifies those written by this commit.
    """

    version: int
    operation: str
    label: str | None
    rows_updated: int
    rows_inserted: int
    rows_deleted: int
    table_rows: int
    write_id: str
    folders: Sequence[str]
    schema: dict
    partition_by: str | None
    name: str | None
    timestamp: str = ""


class History:
    """The commit log in ``folder``, read lazily because a stream adds a commit with every batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._read_text = lru_cache(self._files.read_text)
        self._size = 0

    def size(self) -> int:
        """Return the number of commits, including any just added by another session."""
        # Versions are contiguous, so an exponential search finds the end of the log.
        size, stride = self._size, 1
        while stride:
            if self._files.exists(self._path(size + stride - 1)):
                size, stride = size + stride, stride * 2
            else:
                stride //= 2
        self._size = size
        return size

    def entry(self, version: int) -> Commit:
        """Return the commit that created ``version``."""
        return Commit(**json.loads(self._read_text(self._path(version))))

    def newest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        size = self.size()
        return self.entry(size - 1) if size else None

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with ``label``, or None if there is no match.

        A stream commits its batches in order, so the search for a batch label stops at an earlier
        batch of the same stream.
        """
        for commit in map(self.entry, reversed(range(self.size()))):
            if commit.label == label:
                return commit
            if _is_earlier_batch(commit.label or "", than=label):
                break
        return None

    def add(self, commit: Commit) -> Commit:
        """Timestamp and write a commit; raise ``FileExistsError`` if its version already exists."""
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        previous = self.newest()
        commit = replace(
            commit, timestamp=max(now, previous.timestamp) if previous else now
        )
        self._files.write_new_text(
            self._path(commit.version), json.dumps(asdict(commit))
        )
        return commit

    def rows(self) -> DataFrame:
        """Return the commit log as a DataFrame, latest version first."""
        return self._spark.read.json(self._folder, _HISTORY_SCHEMA).orderBy(
            F.desc("version")
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


def format_batch_label(stream_id: str, batch_id: int) -> str:
    """Build the commit label for one micro-batch of a stream."""
    return f"stream {stream_id} batch {batch_id}"


def parse_batch_id(label: str) -> int:
    """Extract the batch ID from a label built by ``format_batch_label``."""
    return int(_BATCH_LABEL_PATTERN.fullmatch(label)["batch"])


def _is_earlier_batch(label: str, than: str) -> bool:
    label_match = _BATCH_LABEL_PATTERN.fullmatch(label)
    other_match = _BATCH_LABEL_PATTERN.fullmatch(than)
    if not (label_match and other_match):
        return False
    return label_match["stream"] == other_match["stream"] and int(
        label_match["batch"]
    ) < int(other_match["batch"])
