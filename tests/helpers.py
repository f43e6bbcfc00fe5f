"""Test helpers to build inputs, compare results ignoring row order, and inspect query plans."""

import contextlib
import io
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Disable AQE partition coalescing so small shuffles span several tasks, as large ones do.
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset. Floats are rounded to 11 significant digits; NaNs are equal."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            f"{value + 0.0:.11g}" if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(archive_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(archive_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(query)


def assert_matches_sql(result_df: DataFrame, archive_dir: str, query: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(archive_dir, query)
    types = [
        _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not extra and not missing
    ), f"unexpected: {extra!r:.900}, missing: {missing!r:.900}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
