"""Per-incident streaming state, stored in a narrow table to which each batch is appended.

Revisions can arrive years later, so state must never expire. A table stores that much state cheaply
as Parquet and can be queried with SQL. It is bucketed by id, so joins shuffle only the batch,
whatever its size, and never the state table.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter

from blotter.operators.joins import fits_broadcast_limit
from blotter.operators.latest import latest_per_key
from blotter.settings import get_shuffle_partitions
from blotter.street import ARRIVAL_ORDER
from blotter.tables.catalog import quote_identifier
from blotter.tables.changes import append_compacting
from blotter.tables.history import Commit
from blotter.tables.versioned import VersionedTable


@dataclass(frozen=True)
class RecordedBatch:
    """A batch's latest row per id, their count (``size``), and ``earlier`` rows for the same ids.

    ``earlier`` includes each id's latest row before the batch and may include superseded rows.
    """

    rows: DataFrame
    size: int
    earlier: DataFrame


class IdBucketedTable(VersionedTable):
    """A named table bucketed by ``crime_id``, so it joins to a batch without being shuffled."""

    def replace_ids(self, batch: RecordedBatch, df: DataFrame, label: str) -> None:
        """Replace the rows whose id is in ``batch`` with ``df``. Idempotent per ``label``."""
        df = self._dealt(df)
        if head := self.head():
            df = df.unionByName(self._joined(head, batch.rows, batch.size, "left_anti"))
        self.overwrite(df, label)

    def _joined(
        self, commit: Commit, batch_df: DataFrame, batch_size: int, how: str
    ) -> DataFrame:
        """Semi- or anti-join the table as of ``commit`` with ``batch_df`` on ``crime_id``."""
        bucket_clause = f"CLUSTERED BY (crime_id) INTO {self._buckets} BUCKETS"
        stored_df = batch_df.sparkSession.sql(self._selection(commit, bucket_clause))
        join_hint = (
            "shuffle_hash"
            if fits_broadcast_limit(self.spark, batch_size / self._buckets)
            else "merge"
        )
        return stored_df.join(
            self._dealt(batch_df.select("crime_id")).hint(join_hint), "crime_id", how
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, "crime_id")

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, fixed at table creation to the session's shuffle partition count."""
        metadata_path = f"{self.folder}/buckets"
        if not self._files.exists(metadata_path):
            self._files.write_new_text(
                metadata_path, str(get_shuffle_partitions(self.spark))
            )
        return int(self._files.read_text(metadata_path))

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        # Bucketed writes require saveAsTable. Dropping an external table keeps its files.
        temp_table = quote_identifier(f"{self.name}_{uuid.uuid4().hex}")
        writer.bucketBy(self._buckets, "crime_id").saveAsTable(
            temp_table, "parquet", path=path
        )
        self.spark.sql(f"DROP TABLE {temp_table}")


class IncidentStateStore(IdBucketedTable):
    """Stores rows for every id seen so far, along with their arrival order."""

    def record(self, batch_df: DataFrame, label: str) -> RecordedBatch:
        """Append the batch's latest row for each id. Idempotent per ``label``."""
        latest_df = self._latest_of_each_id(batch_df.where("crime_id IS NOT NULL"))
        commit = append_compacting(
            self, latest_df, label, still_needed=self._latest_of_each_id
        )
        inserted_df = self.read_changes(commit.version).select(*batch_df.columns)
        row_count = commit.rows_inserted
        if commit.version == 0:
            return RecordedBatch(inserted_df, row_count, inserted_df.limit(0))
        previous_df = self._joined(
            self.commit(commit.version - 1), inserted_df, row_count, "left_semi"
        )
        return RecordedBatch(inserted_df, row_count, previous_df)

    def _latest_of_each_id(self, df: DataFrame) -> DataFrame:
        return self._dealt(latest_per_key(df, "crime_id", ARRIVAL_ORDER))
