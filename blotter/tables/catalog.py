"""Catalog registration for external tables.

Each table is exposed as a view over selected partitions of an external table. A single statement
switches the view to the next version, so SQL users never see a missing view or a mix of versions.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The view property that stores a hash of the owning table's folder path. The catalog would redact
# a plain path that happened to contain a word such as "url".
_OWNER_PROPERTY = "blotter.owner"

# The name suffix of a view's backing table, which holds the partitions of recent versions.
_FILES_SUFFIX = "__files"


class TableExists(Exception):
    """Raised when the folder or catalog name for a new table is already in use."""


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry that exposes the table in ``folder`` as ``name`` (``database.table``)."""

    spark: SparkSession
    name: str
    folder: str

    def has_database(self) -> bool:
        """Return whether the entry's database exists in the catalog."""
        database = self.name.rpartition(".")[0]
        return not database or self.spark.catalog.databaseExists(database)

    def check_available(self) -> None:
        """Raise ``TableExists`` if the name belongs to a different table or view."""
        if self.spark.catalog.tableExists(quote_identifier(self.name)):
            properties = dict(
                self.spark.sql(
                    f"SHOW TBLPROPERTIES {quote_identifier(self.name)}"
                ).collect()
            )
            if properties.get(_OWNER_PROPERTY) != _digest(self.folder):
                raise TableExists(
                    f"The name {self.name} belongs to a table outside {self.folder}"
                )

    def select_partitions(
        self,
        location: str,
        schema: StructType,
        partition_cols: Sequence[str],
        partitions: Sequence[Sequence[str | None]],
        obsolete_partitions: Sequence[Sequence[str | None]],
        bucket_clause: str = "",
    ) -> str:
        """Register ``partitions`` under ``location`` and return a SQL query that reads them.

        ``partition_cols`` are the string partition columns in directory order, and each of
        ``partitions`` has one value per column. ``obsolete_partitions`` are dropped from the
        catalog without deleting their files. ``bucket_clause`` is the DDL clause for bucketed files.
        """
        extra_fields = [
            StructField(column, StringType())
            for column in partition_cols
            if column not in schema.names
        ]
        definition = (
            f"({StructType([*schema, *extra_fields]).toDDL()}) USING parquet "
            f"PARTITIONED BY ({_column_list(partition_cols)}) {bucket_clause} LOCATION {_sql_literal(location)}"
        )
        # Each definition gets its own backing table, so one that a view uses is never dropped.
        backing_table = quote_identifier(
            f"{self.name}_{_digest(definition)[:12]}{_FILES_SUFFIX}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {backing_table} {definition}")
        if partitions:
            clauses = " ".join(
                _partition_clause(partition_cols, values) for values in partitions
            )
            self.spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {clauses}")
        if obsolete_partitions:
            clauses = ", ".join(
                _partition_clause(partition_cols, values)
                for values in obsolete_partitions
            )
            self.spark.sql(f"ALTER TABLE {backing_table} DROP IF EXISTS {clauses}")
        predicate = _partition_filter(partition_cols, partitions)
        return f"SELECT {_column_list(schema.names)} FROM {backing_table} WHERE {predicate}"

    def point_at(self, query: str) -> None:
        """Create or replace the view with ``query`` as its definition."""
        self.check_available()
        properties = f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_digest(self.folder)}')"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(self.name)} {properties} AS {query}"
        )

    def forget(self) -> None:
        """Drop the view from the catalog without deleting the table's files."""
        self.check_available()
        self.spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(self.name)}")


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create ``database`` if it does not exist."""
    clause = f"LOCATION {_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {clause}")


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    """List the tables and views in ``database``, excluding temporary views and backing tables."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    names = (row.tableName for row in tables if not row.isTemporary)
    return [name for name in names if not name.endswith(_FILES_SUFFIX)]


def quote_identifier(name: str) -> str:
    """Validate a database or ``database.table`` name and quote it for use in SQL."""
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"Not a valid catalog name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def _column_list(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _partition_clause(
    partition_cols: Sequence[str], values: Sequence[str | None]
) -> str:
    pairs = (
        f"`{column}` = {_sql_literal(value)}"
        for column, value in zip(partition_cols, values, strict=True)
    )
    return f"PARTITION ({', '.join(pairs)})"


def _partition_filter(
    partition_cols: Sequence[str], partitions: Sequence[Sequence[str | None]]
) -> str:
    """Build a predicate from simple comparisons that the metastore can use for partition pruning."""
    column, *remaining_cols = partition_cols
    subpartitions = defaultdict(list)
    for value, *rest in partitions:
        subpartitions[value].append(rest)
    if remaining_cols:
        predicates = [
            f"`{column}` = {_sql_literal(value)} AND ({_partition_filter(remaining_cols, rest)})"
            for value, rest in subpartitions.items()
        ]
    else:
        in_list = ", ".join(
            _sql_literal(value) for value in subpartitions if value is not None
        )
        predicates = [f"`{column}` IN ({in_list})"] if in_list else []
        predicates += [f"`{column}` IS NULL"] if None in subpartitions else []
    return " OR ".join(predicates) or "false"


def _sql_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"([\\'])", r"\\\1", text) + "'"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
