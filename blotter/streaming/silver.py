"""Streaming jobs that update silver incrementally, avoiding a full rebuild after every file."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.joins import fits_broadcast_limit, prefilter_by_keys
from blotter.operators.latest import latest_per_key
from blotter.operators.merge import ACTION, BEFORE, INSERTED, KEPT, UPDATED
from blotter.operators.partitions import repartition_for_write, null_safe_isin
from blotter.operators.stacking import union_with_label
from blotter.plans.cleanse import SILVER_SCHEMA, arrived_after, cleanse_feed
from blotter.scratch import materialise_measured
from blotter.streaming.sinks import append_to_folder, for_each_batch
from blotter.street import ARRIVAL_ORDER
from blotter.tables.history import Commit
from blotter.tables.versioned import VersionedTable


def append_to_silver(
    feed: DataFrame, silver_folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Cleanse incoming rows and append each exactly once, with its micro-batch timestamp."""
    return append_to_folder(cleanse_feed(feed), silver_folder, checkpoint, interval)


def read_appended_silver(spark: SparkSession, silver_folder: str) -> DataFrame:
    """Read the rows that ``append_to_silver`` has committed so far."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_folder)


def merge_to_silver(
    feed: DataFrame,
    silver: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into ``silver``, keeping the last row to arrive for each incident."""
    cleansed_df = cleanse_feed(feed, keep=ARRIVAL_ORDER)
    return for_each_batch(
        cleansed_df, partial(merge_latest, silver), checkpoint, interval
    )


def merge_latest(
    silver: VersionedTable, batch: DataFrame, label: str | None = None
) -> Commit:
    """Upsert cleansed rows, using their arrival order columns to handle out-of-order batches.

    A row never overwrites one that arrived after it. A row without a ``crime_id`` is matched on
    ``record_id``, so replaying it does not insert a duplicate.

    Both join sides have one row per incident, so there are no merge conflicts or hot keys. A single
    column-pruned scan of silver finds the rows that change; only their partitions are rewritten.
    """
    if existing_commit := silver.find(label):
        return existing_commit
    batch_size = batch.count()
    if (base_commit := silver.head()) is None:
        latest_df = latest_per_key(batch, "crime_id", ARRIVAL_ORDER)
        return silver.create(
            repartition_for_write(latest_df, silver.partition_by, batch_size), label
        )

    target_df = silver.read(base_commit.version)
    partition_col = (
        F.col(silver.partition_by)
        if silver.partition_by
        else F.lit(None).cast("string")
    )
    upserts_df, metrics = materialise_measured(
        _select_upserts(
            target_df, base_commit.table_rows, batch, batch_size, partition_col
        ),
        rows=F.count("*"),
        updates=F.count("replaces"),
        touched=F.collect_set(F.when(F.isnotnull("replaces"), F.struct("partition"))),
    )
    affected_partitions = [value for (value,) in metrics["touched"]]
    affected_df = target_df.where(null_safe_isin(partition_col, affected_partitions))
    merged_df = _apply_upserts(
        affected_df,
        upserts_df,
        metrics["rows"],
        metrics["updates"],
        silver.partition_by,
    )
    return silver.publish(
        silver.stage(
            merged_df, "UPSERT", label, base_commit, replacing=affected_partitions
        )
    )


def _select_upserts(
    target_df: DataFrame,
    size: int,
    batch: DataFrame,
    batch_size: int,
    partition_col: Column,
) -> DataFrame:
    """Return the deduplicated batch rows that are new or arrived after their match in the target.

    For updates, the ``replaces`` and ``partition`` columns hold the target row's ``record_id`` and
    partition value. Both are null for inserts. ``size`` is the row count of ``target_df``.
    """
    # The "#" suffix prevents an all-digit crime_id from colliding with a record_id.
    join_key = F.coalesce(
        F.concat("crime_id", F.lit("#")), F.col("record_id").cast("string")
    )
    target_metadata = F.struct(*ARRIVAL_ORDER, partition_col.alias("partition"))
    target_keys_df = target_df.select(
        join_key.alias("id"), target_metadata.alias("old")
    )
    batch_keys_df = batch.select(join_key.alias("id"))
    return (
        latest_per_key(batch, "crime_id", ARRIVAL_ORDER)
        .withColumn("id", join_key)
        .join(
            prefilter_by_keys(target_keys_df, size, batch_keys_df, batch_size).hint(
                "merge"
            ),
            "id",
            "left",
        )
        .where(F.isnull("old") | arrived_after(F.struct(*ARRIVAL_ORDER), F.col("old")))
        .select(
            *batch.columns, F.col("old.record_id").alias("replaces"), "old.partition"
        )
    )


def _apply_upserts(
    target_df: DataFrame,
    upserts_df: DataFrame,
    size: int,
    updates: int,
    partition_by: str | None,
) -> DataFrame:
    """Union the upserts with the unchanged target rows, adding ``ACTION`` and ``BEFORE`` columns.

    ``size`` is the row count of ``upserts_df``; ``updates`` is how many replace a target row.
    """
    replaced_ids_df = upserts_df.select(F.col("replaces").alias("record_id")).dropna()
    can_broadcast = fits_broadcast_limit(target_df.sparkSession, updates)
    replaced_ids_df = replaced_ids_df.hint("broadcast" if can_broadcast else "merge")
    unchanged_df, replaced_df = (
        target_df.join(replaced_ids_df, "record_id", how)
        for how in ("left_anti", "left_semi")
    )
    before_df = replaced_df.select("record_id", F.struct(*target_df.columns)).toDF(
        "replaces", BEFORE
    )
    updated_df = upserts_df.join(before_df, "replaces")
    inserted_df = upserts_df.where(F.isnull("replaces"))
    changed_df = union_with_label(ACTION, {UPDATED: updated_df, INSERTED: inserted_df})
    merged_df = repartition_for_write(changed_df, partition_by, size).unionByName(
        unchanged_df.withColumn(ACTION, F.lit(KEPT)), allowMissingColumns=True
    )
    return merged_df.select(*target_df.columns, ACTION, BEFORE)
