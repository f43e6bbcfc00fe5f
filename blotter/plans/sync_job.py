"""Sync job that keeps a silver table up to date with a folder whose files may be rewritten.

Rows are tracked by their source file's full path, never matched by id. The table is partitioned by
file, so a late or rewritten file affects only its own partition and no stored row is read or copied.
"""

from datetime import date

from pyspark.sql import functions as F

from blotter.filesystem import FileSystem
from blotter.functions.lineage import relative_path
from blotter.plans.cleanse import INCIDENT_COLUMNS, cleanse
from blotter.sources.deliveries import Delivery, read_files
from blotter.tables.history import Commit
from blotter.tables.loaded_files import FileManifest
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse

SYNCED_SCHEMA = " string, ".join(
    [*INCIDENT_COLUMNS, "source_file", "file_path", "loaded_on date"]
)


def get_synced_silver_table(warehouse: Warehouse) -> VersionedTable:
    """Return the silver table that mirrors a single landing folder."""
    return warehouse.table("silver", "synced_crime_silver", partition_by="file_path")


def sync_folder(
    silver: VersionedTable, landing: Delivery, load_date: date
) -> Commit | None:
    """Load new and rewritten files in one commit, or do nothing and return None if there are none.

    A rewritten file overwrites its partition, even if it now has no data rows. Existing rows are
    retained if their file was deleted or is empty (no header either). Each row gets its file's full
    path as ``source_file``, the path relative to the folder as ``file_path``, and ``load_date`` as
    ``loaded_on``.
    """
    manifest = FileManifest(silver)
    base = silver.head()
    if base and not manifest.created_from(landing.folder):
        raise ValueError(
            f"The table in {silver.folder} follows another folder than {landing}"
        )
    if (batch := manifest.find_new(landing.folder)) is None:
        return None

    root = FileSystem(silver.spark, landing.folder).qualified(landing.folder)
    raw_df = read_files(silver.spark, batch.paths, landing.multiline, full_paths=True)
    lineage = {
        "file_path": relative_path(root, F.col("source_file")),
        "loaded_on": F.lit(load_date),
    }
    cleansed_df = cleanse(raw_df).drop("timestamp").withColumns(lineage)

    replaced_counts = {}
    if base:
        is_rewritten = F.col("file_path").isin(
            [path.removeprefix(f"{root}/") for path in batch.paths]
        )
        stale_df = silver.read().where(is_rewritten)
        replaced_counts = dict(stale_df.groupBy("file_path").count().collect())
    staged = silver.stage(
        cleansed_df,
        "SYNC",
        manifest.stage(batch),
        base,
        replaced_counts,
        sum(replaced_counts.values()),
    )
    return silver.publish(staged)
