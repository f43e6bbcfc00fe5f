"""Streaming jobs that append to bronze tables."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.filesystem import FileSystem
from blotter.functions.fields import row_hash
from blotter.functions.months import month_label
from blotter.operators.joins import choose_join_strategy, total_bytes
from blotter.operators.latest import deduplicate_by_key
from blotter.operators.partitions import repartition_for_write, null_safe_isin
from blotter.scratch import materialise_measured
from blotter.sources.deliveries import stream_landing
from blotter.streaming.sinks import for_each_batch
from blotter.street import STREET_FIELDS
from blotter.tables.changes import append_compacting
from blotter.tables.history import Commit
from blotter.tables.versioned import VersionedTable

# Rows are identified by two 64-bit hashes, since one would collide across billions of rows.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def ingest_landing(
    landing_dir: str,
    bronze: VersionedTable,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    after_batch: Callable[[Commit, datetime], None] | None = None,
) -> StreamingQuery:
    """Append the typed rows of each new CSV file to bronze. Each path is ingested only once.

    ``after_batch`` is called with each batch's commit and start time, including on retries.
    """
    head = bronze.head()
    if (
        head
        and head.table_rows
        and not FileSystem(bronze.spark, checkpoint).names(checkpoint)
    ):
        # Without the checkpoint, every file would be ingested again.
        raise FileExistsError(
            f"{bronze.folder} is in use, but {checkpoint} holds no checkpoint"
        )

    def append_batch(batch_df: DataFrame, label: str) -> None:
        started_at = datetime.now(UTC)
        commit = append_compacting(bronze, batch_df, label)
        if after_batch:
            after_batch(commit, started_at)

    stream_df = stream_landing(bronze.spark, landing_dir, files_per_batch).select(
        *STREET_FIELDS
    )
    return for_each_batch(stream_df, append_batch, checkpoint, interval)


def ingest_without_resent_rows(
    stream: DataFrame,
    bronze: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append street rows to bronze, dropping exact duplicates of rows that have an id.

    Revisions are kept, as are all rows without an id, which may be distinct incidents. Duplicates
    can arrive years apart, so bronze holds the deduplication state as a digest on each row.
    Partition it by ``offence_date`` so that each batch scans only the months it contains.
    """
    digest_exprs = {
        name: row_hash(STREET_FIELDS, seed) for seed, name in enumerate(_DIGEST_COLUMNS)
    }

    # Streaming dropDuplicates would shuffle all duplicates of a row to one task. In a batch, each
    # task deduplicates locally before the shuffle.
    def append_new_rows(batch_df: DataFrame, label: str) -> None:
        rows_with_id = batch_df.where(F.isnotnull("crime_id"))
        new_rows = deduplicate_by_key(
            rows_with_id.withColumns(digest_exprs), _DIGEST_COLUMNS
        )
        if bronze.head():
            existing_digests, batch_size = get_candidate_digests(
                bronze.read(), batch_df
            )
            new_rows = new_rows.join(
                existing_digests.hint("merge"), _DIGEST_COLUMNS, "left_anti"
            )
        else:
            batch_size = batch_df.count()
        output_df = batch_df.where(F.isnull("crime_id")).unionByName(
            new_rows, allowMissingColumns=True
        )
        append_compacting(
            bronze,
            repartition_for_write(output_df, bronze.partition_by, batch_size),
            label,
        )

    stream_df = stream.select(
        *STREET_FIELDS, month_label("month").alias("offence_date")
    )
    return for_each_batch(stream_df, append_new_rows, checkpoint, interval)


def get_candidate_digests(
    stored_df: DataFrame, batch_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the stored digests that could match the batch, and the batch's row count.

    Candidates are limited to the forces and months in which the batch has ids, which are few for
    any batch size. Every scan of a micro-batch rereads all its columns, so the same scan also
    counts the rows.
    """
    force_month_key = F.xxhash64("reported_by", "month").alias("origin")
    groups = batch_df.groupBy(force_month_key, "offence_date").agg(
        F.count("*").alias("rows"), F.some(F.isnotnull("crime_id")).alias("has_ids")
    )
    groups, metrics = materialise_measured(
        groups,
        months=F.collect_set(F.when(F.col("has_ids"), F.struct("offence_date"))),
        size=total_bytes(groups),
        rows=F.zeroifnull(F.sum("rows")),
    )
    groups_with_ids = groups.where("has_ids")
    months = [month for (month,) in metrics["months"]]
    pruned_df = stored_df.where(null_safe_isin(F.col("offence_date"), months))
    digests = pruned_df.select(force_month_key, *_DIGEST_COLUMNS).dropna()
    strategy = choose_join_strategy(digests.select("origin"), metrics["size"])
    return (
        strategy.join(digests, groups_with_ids, ["origin"], "left_semi").drop("origin"),
        metrics["rows"],
    )
