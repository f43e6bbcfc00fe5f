"""Versioned tables backed by immutable Parquet folders and a commit log.

Each write stores its rows in a new folder under ``data/``. It is committed when an entry listing
the new version's folders is added under ``history/``. Until then readers see the previous version,
so a failed write has no effect. Folders are immutable, so every version stays readable, and
partitions that a write does not touch are shared with the previous version.

A table is designed for a single writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.filesystem import FileSystem
from blotter.operators.merge import ACTION, BEFORE, INSERTED, KEPT, UPDATED
from blotter.operators.partitions import repartition_for_write
from blotter.tables.catalog import CatalogEntry, TableExists, quote_identifier
from blotter.tables.history import Commit, History

# The top-level partition column under data/, and Spark's placeholder for a null partition value.
_WRITE_ID_COLUMN = "_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Skip _SUCCESS markers: only the commit log determines whether a write is committed.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class VersionedTable:
    """A versioned table stored in ``folder``. The table does not have to exist yet.

    ``name`` is the ``database.table`` catalog name that tracks the latest version. ``partition_by``
    is a string column whose values may be null but never empty; filters on it prune partitions, and
    changes rewrite only the affected partitions. Both are persisted in the commit log.

    Rows are written without a shuffle (see ``blotter.operators.partitions.repartition_for_write``).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.qualified(folder)
        self._data = f"{self.folder}/data"
        self._history = History(spark, f"{self.folder}/history")
        head = self.head()
        self.name = name or (head.name if head else None)
        self.partition_by = head.partition_by if head else partition_by

    def head(self) -> Commit | None:
        """Return the latest commit, or None if the table does not exist."""
        return self._history.newest()

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version`` (default: latest)."""
        num_versions = self._history.size()
        if not num_versions:
            raise FileNotFoundError(f"There is no table in {self.folder}")
        if version is not None and not 0 <= version < num_versions:
            raise ValueError(f"The table in {self.folder} has no version {version}")
        return self._history.entry(num_versions - 1 if version is None else version)

    def find(self, label: str | None) -> Commit | None:
        """Return the commit with the idempotency key ``label``, or None if there is none."""
        return None if label is None else self._history.find(label)

    def content_label(self, version: int) -> str:
        """Return an idempotency label for writes derived from this version.

        A recreated table gets different labels. Compaction does not change the content, so it
        reuses the previous version's label.
        """
        commit = self.commit(version)
        if commit.operation == "COMPACT":
            return self.content_label(version - 1)
        return f"{self.folder} version {version} write {commit.write_id}"

    def history(self) -> DataFrame:
        """Return one row per commit, newest first."""
        latest_version = self.commit().version
        return self._history.rows().where(F.col("version") <= latest_version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        commit = self.commit(version)
        return self._scan(commit, commit.folders)

    def read_unshared(self, version: int, other_version: int) -> DataFrame:
        """Read ``version``, excluding the folders it shares with ``other_version``."""
        commit = self.commit(version)
        shared = set(self.commit(other_version).folders)
        return self._scan(
            commit, [folder for folder in commit.folders if folder not in shared]
        )

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        return self.spark.table(quote_identifier(self.name))

    def read_actions(self, version: int | None = None) -> DataFrame:
        """Read a version with the ``ACTION`` and ``BEFORE`` change columns from its commit."""
        commit = self.commit(version)
        return self._scan_actions(commit, commit.folders)

    def read_changes(self, version: int | None = None) -> DataFrame:
        """Like ``read_actions``, but return only the rows that the commit inserted or updated."""
        commit = self.commit(version)
        new_folders = [folder for folder in commit.folders if commit.write_id in folder]
        return self._scan_actions(commit, new_folders).where(
            F.col(ACTION).isin(INSERTED, UPDATED)
        )

    def create(self, df: DataFrame, label: str | None = None) -> Commit:
        """Create the table. If it already exists, raise ``TableExists`` without writing."""
        if self.head():
            raise TableExists(f"There is a table in {self.folder} already")
        return self.publish(self.stage(df, "CREATE", label))

    def overwrite(self, df: DataFrame, label: str | None = None) -> Commit:
        """Create or fully overwrite the table. ``df`` may be derived from the table itself."""
        return self.find(label) or self.publish(self.stage(df, "OVERWRITE", label))

    def append(self, df: DataFrame, label: str | None = None) -> Commit:
        """Append rows without rewriting existing data, creating the table if needed."""
        return self.find(label) or self.publish(
            self.stage(df, "APPEND", label, self.head())
        )

    def restore(self, version: int) -> Commit:
        """Restore an earlier version as a new commit, without copying data.

        Labels of the reverted writes still count as committed, so jobs do not replay them.
        """
        return self.publish(
            replace(
                self.commit(version),
                version=self.commit().version + 1,
                operation="RESTORE",
                label=None,
                rows_updated=0,
                rows_inserted=0,
                rows_deleted=0,
                write_id=uuid.uuid4().hex,
                name=self.name,
            )
        )

    def compact(self, retain_rows: Callable[[DataFrame], DataFrame]) -> Commit:
        """Compact the most recent writes into one, keeping the rows that ``retain_rows`` returns.

        An older write is skipped while it has more rows than all later writes combined, so each
        row is rewritten only a logarithmic number of times as the table grows.
        """
        head = self.commit()
        current_df = self._read_folders(head.folders, StructType.fromJson(head.schema))
        counts = dict(current_df.groupBy(_WRITE_ID_COLUMN).count().collect())
        sizes = [counts.get(write_id, 0) for write_id in get_write_ids(head)]
        cutoff = 0
        while cutoff < len(sizes) - 2 and sizes[cutoff] > sum(sizes[cutoff + 1 :]):
            cutoff += 1
        skipped_ids = get_write_ids(head)[:cutoff]
        skipped = [
            folder
            for folder in head.folders
            if _parse_partition_values(folder)[0] in skipped_ids
        ]
        df = repartition_for_write(
            retain_rows(self._scan(head, head.folders[len(skipped) :])),
            self.partition_by,
        )
        base = replace(head, folders=skipped)
        return self.publish(
            self.stage(df, "COMPACT", base=base, rows_deleted=sum(sizes[cutoff:]))
        )

    def stage(
        self,
        df: DataFrame,
        operation: str,
        label: str | None = None,
        base: Commit | None = None,
        replacing: Collection[str | None] = (),
        rows_deleted: int = 0,
    ) -> Commit:
        """Write the next version's data files, which are invisible to readers until published.

        Without ``base``, ``df`` is the entire new version. With ``base``, ``df`` is added to that
        version and overwrites the partitions in ``replacing``; ``rows_deleted`` is the number of
        rows from those partitions that ``df`` omits. An unpartitioned table is treated as the
        single partition None. Rows without an ``ACTION`` are inserts.
        """
        previous = base or self.head()
        schema = df.drop(ACTION, BEFORE).schema.toNullable()
        self._check_writable(schema, base)
        write_id = uuid.uuid4().hex
        new_folders, counts = self._write_files(df, f"{_WRITE_ID_COLUMN}={write_id}")

        old_row_count = previous.table_rows if previous else 0
        rows_deleted = rows_deleted if base else old_row_count
        base_folders = base.folders if base else []
        shared = [
            folder
            for folder in base_folders
            if self._partition_of(folder) not in replacing
        ]
        return Commit(
            version=previous.version + 1 if previous else 0,
            operation=operation,
            label=label,
            rows_updated=counts[UPDATED],
            rows_inserted=counts[INSERTED],
            rows_deleted=rows_deleted,
            table_rows=old_row_count - rows_deleted + counts[INSERTED],
            write_id=write_id,
            folders=[*shared, *new_folders],
            schema=schema.jsonValue(),
            partition_by=self.partition_by,
            name=self.name,
        )

    def publish(self, staged: Commit) -> Commit:
        """Commit a staged version. Raise ``FileExistsError`` if another writer committed first."""
        commit = self._history.add(staged)
        self.register()
        return commit

    def register(self) -> None:
        """Point the catalog entry at the latest version, creating the entry if it is missing.

        This is a no-op if the table's database does not exist in the catalog.
        """
        head = self.head()
        if self.name and head and self._catalog_name().has_database():
            self._catalog_name().point_at(self._selection(head))

    def unregister(self) -> None:
        """Remove the table from the catalog, keeping its data files and history."""
        self._catalog_name().forget()

    def _catalog_name(self) -> CatalogEntry:
        return CatalogEntry(self.spark, self.name, self.folder)

    def _selection(self, commit: Commit, clustering: str = "") -> str:
        """Return SQL that reads a version through the catalog.

        The previous version's partitions also stay registered.
        """
        partition_cols = (
            [_WRITE_ID_COLUMN, self.partition_by]
            if self.partition_by
            else [_WRITE_ID_COLUMN]
        )
        unused = set()
        if commit.version >= 2:
            older, previous = (
                self.commit(commit.version - offset).folders for offset in (2, 1)
            )
            unused = {*older} - {*previous, *commit.folders}
        partitions, obsolete = (
            [*map(_parse_partition_values, folders)]
            for folders in (commit.folders, unused)
        )
        return self._catalog_name().select_partitions(
            self._data,
            StructType.fromJson(commit.schema),
            partition_cols,
            partitions,
            obsolete,
            clustering,
        )

    def _partition_of(self, folder: str) -> str | None:
        return _parse_partition_values(folder)[-1] if self.partition_by else None

    def _check_writable(self, schema: StructType, base: Commit | None) -> None:
        if self.name:
            self._catalog_name().check_available()
        if self.partition_by and schema[self.partition_by].dataType != StringType():
            raise ValueError(f"The partition column {self.partition_by} must hold text")
        base_schema = StructType.fromJson(base.schema) if base else schema
        if schema.simpleString() != base_schema.simpleString():
            raise ValueError(
                f"Cannot add {schema.simpleString()} to {base_schema.simpleString()}"
            )

    def _write_files(
        self, df: DataFrame, folder: str
    ) -> tuple[list[str], dict[str, int]]:
        """Write ``df`` under ``folder`` and return the new folders and row counts by action."""
        # Counting in the final stage keeps the counts exact when lost tasks are retried.
        action = F.col(ACTION) if ACTION in df.columns else F.lit(INSERTED)
        observation = Observation()
        metrics = [
            F.count_if(action == name).alias(name) for name in (INSERTED, UPDATED)
        ]
        writer = df.observe(observation, *metrics).write
        path = f"{self._data}/{folder}"
        self._save(writer.options(**_NO_SUCCESS_MARKER), path)
        if not self.partition_by:
            return [folder], observation.get
        partition_folders = self._files.names(path, f"{self.partition_by}=")
        return [f"{folder}/{name}" for name in partition_folders], observation.get

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path, partitionBy=self.partition_by)

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_WRITE_ID_COLUMN, StringType())])
        )
        paths = (f"{self._data}/{folder}" for folder in folders)
        return reader.option("basePath", self._data).parquet(*paths)

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        return self._read_folders(folders, schema).select(*schema.names)

    def _scan_actions(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        change_fields = [StructField(ACTION, StringType()), StructField(BEFORE, schema)]
        is_current_write = F.col(_WRITE_ID_COLUMN) == commit.write_id
        return self._read_folders(
            folders, StructType([*schema, *change_fields])
        ).select(
            *schema.names,
            F.when(is_current_write, F.coalesce(ACTION, F.lit(INSERTED)))
            .otherwise(KEPT)
            .alias(ACTION),
            F.when(is_current_write, F.col(BEFORE)).alias(BEFORE),
        )


def get_write_ids(commit: Commit) -> list[str]:
    """Return the distinct write IDs of a commit's folders, oldest first."""
    return list(
        dict.fromkeys(_parse_partition_values(folder)[0] for folder in commit.folders)
    )


def _parse_partition_values(folder: str) -> list[str | None]:
    """Parse the partition values from a path such as ``_write=3f/offence_date=05-2023``."""
    values = (segment.partition("=")[2] for segment in folder.split("/"))
    return [None if value == _NULL_PARTITION else unquote(value) for value in values]
