"""Row-level changes to a versioned table, each applied as one atomic commit.

A ``label`` is an idempotency key. It is recorded in the history so a write is not applied twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join, anti_join
from blotter.operators.merge import ACTION, INSERTED, KEPT, MergeRules, merge
from blotter.operators.partitions import repartition_for_write, null_safe_isin
from blotter.operators.stacking import union_with_label
from blotter.scratch import persisted
from blotter.settings import COMPACT_AFTER, get_setting
from blotter.tables.history import Commit
from blotter.tables.versioned import VersionedTable, get_write_ids


def merge_into(
    table: VersionedTable,
    source_df: DataFrame,
    rules: MergeRules,
    label: str | None = None,
) -> Commit:
    """Merge ``source_df`` into ``table``, rewriting only the partitions with matched rows.

    A merge conflict raises an error before anything is written.
    """
    return table.find(label) or table.publish(
        stage_merge(table, source_df, rules, label)
    )


def stage_merge(
    table: VersionedTable,
    source_df: DataFrame,
    rules: MergeRules,
    label: str | None = None,
) -> Commit:
    """Write the data files for a merge without publishing the commit."""
    base = table.commit()
    with persisted(source_df):
        result = merge(
            table.read(base.version),
            source_df,
            rules,
            table.partition_by,
            base.table_rows,
        )
        return table.stage(
            result.rows, "UPSERT", label, base, replacing=result.partitions
        )


def insert_unmatched(
    table: VersionedTable,
    source_df: DataFrame,
    keys: Sequence[str],
    label: str | None = None,
) -> Commit:
    """Append source rows whose key is null or not in the table, without rewriting any files."""
    if existing_commit := table.find(label):
        return existing_commit
    return table.append(
        repartition_for_write(
            anti_join(source_df, table.read(), keys), table.partition_by
        ),
        label,
    )


def replace_matching(
    table: VersionedTable,
    delete_keys_df: DataFrame,
    inserts_df: DataFrame,
    label: str | None = None,
) -> Commit:
    """Delete the rows that match ``delete_keys_df`` on all its columns, and insert ``inserts_df``.

    Only partitions with deleted rows are rewritten. Columns missing from ``inserts_df`` are null.
    """
    if existing_commit := table.find(label):
        return existing_commit
    base = table.commit()
    target_df = table.read(base.version)
    delete_flags_df = delete_keys_df.distinct().withColumn("_gone", F.lit(True))
    flagged_df = lookup_join(target_df, delete_flags_df, delete_keys_df.columns, "left")
    partition_col = (
        F.col(table.partition_by) if table.partition_by else F.lit(None).cast("string")
    )
    deletes_by_partition = dict(
        flagged_df.where("_gone").groupBy(partition_col).count().collect()
    )
    unchanged_df = flagged_df.where(
        null_safe_isin(partition_col, deletes_by_partition) & F.isnull("_gone")
    )
    replacement_df = unchanged_df.select(
        *target_df.columns, F.lit(KEPT).alias(ACTION)
    ).unionByName(
        inserts_df.withColumn(ACTION, F.lit(INSERTED)), allowMissingColumns=True
    )
    rows_deleted = sum(deletes_by_partition.values())
    return table.publish(
        table.stage(
            replacement_df, "REPLACE", label, base, deletes_by_partition, rows_deleted
        )
    )


def overwrite_unless_current(
    table: VersionedTable, df: DataFrame, label: str
) -> Commit:
    """Create or overwrite a derived table, unless its latest commit already has ``label``."""
    head = table.head()
    if head and head.label == label:
        return head
    return table.publish(table.stage(df, "OVERWRITE", label))


def append_compacting(
    table: VersionedTable,
    df: DataFrame,
    label: str | None = None,
    still_needed: Callable[[DataFrame], DataFrame] = lambda existing_df: existing_df,
) -> Commit:
    """Append to a table that receives many small writes, compacting it as needed.

    Once the compaction threshold is reached, the small writes are first compacted into one,
    retaining only the rows that ``still_needed`` selects from them.
    """
    if existing_commit := table.find(label):
        return existing_commit
    compact_if_due(table, still_needed)
    return table.append(df, label)


def compact_if_due(
    table: VersionedTable,
    still_needed: Callable[[DataFrame], DataFrame] = lambda existing_df: existing_df,
) -> Commit | None:
    """Compact small writes if the ``COMPACT_AFTER`` threshold is met; return the latest commit."""
    head = table.head()
    if head and len(get_write_ids(head)) >= get_setting(table.spark, COMPACT_AFTER):
        return table.compact(still_needed)
    return head


def read_changes_between(
    table: VersionedTable, since_version: int, until_version: int
) -> DataFrame:
    """Return the inserts and updates after ``since_version``, up to and including ``until_version``.

    The schema matches ``read_changes``. Only merges and appends record complete change data, so any
    other operation in the range raises ``ValueError``.
    """
    changes_df = table.read_changes(until_version).limit(0)
    for version in range(since_version + 1, until_version + 1):
        operation = table.commit(version).operation
        if operation not in ("UPSERT", "APPEND"):
            raise ValueError(
                f"Version {version} of {table.folder} was made by {operation}"
            )
        changes_df = changes_df.unionByName(table.read_changes(version))
    return changes_df


def compare_versions(
    table: VersionedTable, old_version: int, new_version: int, columns: Sequence[str]
) -> DataFrame:
    """Return the values of ``columns`` whose row counts differ between two versions.

    ``difference`` is the new count minus the old count, regardless of the operations in between.
    Folders shared by both versions are not read.
    """
    dfs_by_sign = {
        -1: table.read_unshared(old_version, new_version),
        1: table.read_unshared(new_version, old_version),
    }
    diff_df = (
        union_with_label("_sign", dfs_by_sign)
        .groupBy(*columns)
        .agg(F.sum("_sign").alias("difference"))
    )
    return diff_df.where(F.col("difference") != 0)
