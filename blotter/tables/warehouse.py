"""Storage layout for the tables and streaming checkpoints of a set of jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.filesystem import FileSystem
from blotter.operators.counts import count_rows
from blotter.operators.stacking import create_literal_df, union_with_label
from blotter.scratch import new_scratch_path
from blotter.tables.catalog import ensure_database, quote_identifier, list_table_names
from blotter.tables.versioned import VersionedTable


class Warehouse:
    """Tables under ``root/<layer>/<name>``, registered in ``database`` (created if missing)."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        ensure_database(spark, database, location=self.path("databases", database))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with its own database in the shared scratch folder."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"blotter_{uuid.uuid4().hex}"
        )

    def path(self, layer: str, name: str) -> str:
        """Return the path for ``name`` in a layer such as bronze, silver, gold or checkpoints."""
        return f"{self.root}/{layer}/{name}"

    def table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        kind: type[VersionedTable] = VersionedTable,
    ) -> VersionedTable:
        """Open a table and, if it exists, create or refresh its catalog entry."""
        table = kind(
            self.spark, self.path(layer, name), f"{self.database}.{name}", partition_by
        )
        table.register()
        return table

    def open_all(self) -> dict[str, VersionedTable]:
        """Open every table under the root, which also registers them in a new session's catalog."""
        fs = FileSystem(self.spark, self.root)
        return {
            name: self.table(layer, name)
            for layer in fs.names(self.root)
            for name in fs.names(f"{self.root}/{layer}")
            if VersionedTable(self.spark, self.path(layer, name)).head()
        }

    def table_sizes(self) -> DataFrame:
        """Return the ``table_name`` and row ``count`` of every table registered in the database."""
        row_counts = {
            name: count_rows(
                self.spark.table(quote_identifier(f"{self.database}.{name}"))
            )
            for name in list_table_names(self.spark, self.database)
        }
        if not row_counts:
            return create_literal_df(self.spark, "table_name string, count long")
        return union_with_label("table_name", row_counts)
