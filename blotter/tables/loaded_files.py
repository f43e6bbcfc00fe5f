"""Track a table's source files so that incremental loads read only new and modified ones.

Each load writes the full manifest as a small Parquet table alongside the data and references it in
the commit label, so the manifest and the rows are committed atomically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.filesystem import FileSystem
from blotter.operators.stacking import create_literal_df, union_with_label
from blotter.scratch import materialise_measured
from blotter.sources.landing import list_file_fingerprints
from blotter.tables.history import Commit
from blotter.tables.versioned import VersionedTable

_LABEL_PREFIX = "files "
_FINGERPRINT_COLUMNS = ["path", "size_bytes", "modified_ms"]
_MANIFEST_SCHEMA = "path string, size_bytes long, modified_ms long, is_reissue boolean"


@dataclass(frozen=True)
class NewFiles:
    """The ``paths`` to load and the ``label`` to commit them with.

    ``files`` is the full manifest after the load, with an ``is_new`` flag on each entry.
    """

    paths: list[str]
    label: str
    files: DataFrame


@dataclass(frozen=True)
class FileManifest:
    """The source files of ``table``, fingerprinted by full path, size and modification time."""

    table: VersionedTable

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the manifest as of ``commit``, which defaults to the latest load.

        Restoring the table does not roll back the manifest.
        """
        commit = commit or self._last_load()
        if not _is_load_commit(commit):
            return create_literal_df(self.table.spark, _MANIFEST_SCHEMA)
        return self.table.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            self._folder(commit.label)
        )

    def find_new(self, location: str, is_reissue: bool = False) -> NewFiles | None:
        """Return the new or modified files in ``location``, or None. No source file is opened.

        The location itself counts as a new entry the first time, so an empty load is recorded too.
        """
        is_file_to_load = F.col("is_new") & (F.col("size_bytes") > 0)
        manifest_df, metrics = materialise_measured(
            _with_new_files(self.read(), self._listing(location), is_reissue),
            changes=F.count_if("is_new"),
            paths=F.collect_list(F.when(is_file_to_load, F.col("path"))),
            digest=F.hex(F.bit_xor(F.xxhash64(*_FINGERPRINT_COLUMNS, "is_reissue"))),
        )
        if not metrics["changes"]:
            return None
        head = self.table.head()
        label = f"{_LABEL_PREFIX}{head.version + 1 if head else 0}-{metrics['digest']}"
        return NewFiles(sorted(metrics["paths"]), label, manifest_df)

    def created_from(self, location: str) -> bool:
        """Return whether the table's first version was loaded from ``location``."""
        initial_manifest_df = self.read(self.table.commit(0))
        return not initial_manifest_df.where(
            F.col("path") == self._mark(location)
        ).isEmpty()

    def stage(self, new_files: NewFiles) -> str:
        """Write the manifest, which takes effect once the table commits with the returned label."""
        folder = self._folder(new_files.label)
        fs = FileSystem(self.table.spark, self.table.folder)
        if not fs.exists(folder):
            with fs.staging_folder(f"{self.table.folder}/files") as staging:
                new_files.files.coalesce(1).write.parquet(f"{staging}/list")
                fs.move(f"{staging}/list", folder)
        return new_files.label

    def _listing(self, location: str) -> DataFrame:
        fingerprint = map(F.lit, (self._mark(location), 0, 0))
        location_marker_df = self.table.spark.range(1, numPartitions=1).select(
            *fingerprint
        )
        return list_file_fingerprints(self.table.spark, location).union(
            location_marker_df
        )

    def _mark(self, location: str) -> str:
        return FileSystem(self.table.spark, location).qualified(location) + "/"

    def _last_load(self) -> Commit | None:
        head = self.table.head()
        commits = map(self.table.commit, range(head.version, -1, -1)) if head else ()
        return next(filter(_is_load_commit, commits), None)

    def _folder(self, label: str) -> str:
        return f"{self.table.folder}/files/{label.removeprefix(_LABEL_PREFIX)}"


def _with_new_files(
    manifest_df: DataFrame, listing_df: DataFrame, is_reissue: bool
) -> DataFrame:
    """Upsert listed files with unseen fingerprints into the manifest, flagging them ``is_new``.

    A path has at most one delivery entry and one reissue entry, and a new fingerprint replaces the
    entry of the same kind. Entries are compared in a window by path, so each input is scanned once.
    """
    dfs_by_is_new = {
        True: listing_df.withColumn("is_reissue", F.lit(is_reissue)),
        False: manifest_df,
    }
    is_new = F.col("is_new")
    fingerprint = F.struct(*_FINGERPRINT_COLUMNS)
    path_window = Window.partitionBy("path")
    known_fingerprints = F.collect_list(F.when(~is_new, fingerprint)).over(path_window)
    return (
        union_with_label("is_new", dfs_by_is_new)
        .withColumn(
            "unchanged", is_new & F.array_contains(known_fingerprints, fingerprint)
        )
        .where("NOT unchanged")
        .withColumn(
            "renewed",
            F.some(is_new).over(path_window) & (F.col("is_reissue") == is_reissue),
        )
        .where("is_new OR NOT renewed")
        .drop("unchanged", "renewed")
    )


def _is_load_commit(commit: Commit | None) -> bool:
    return commit is not None and (commit.label or "").startswith(_LABEL_PREFIX)
