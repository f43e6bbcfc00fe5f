"""Read CSV files, mapping columns by header name instead of by position."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.functions.fields import build_column_casts, parse_csv_line
from blotter.functions.lineage import scanned_file_path
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise_measured
from blotter.sources.csv_files import filled_lines

# Names are compared case-insensitively, ignoring everything but ASCII letters and digits.
_IGNORED_CHARS_PATTERN = "[^A-Za-z0-9]"

# Matches a comma and the following field. Double quotes escape commas anywhere in the field.
_HEADER_FIELD_PATTERN = r',((?:"[^"]*+"?|[^,"]++)*+)'


def parse_header_names(line: Column | str) -> Column:
    """Split a header line into names, normalised so that ``"Crime ID"`` matches ``crime_id``."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_HEADER_FIELD_PATTERN)
    )
    return F.transform(
        fields, lambda name: F.lower(F.regexp_replace(name, _IGNORED_CHARS_PATTERN, ""))
    )


def normalise_declared_names(column_names: Sequence[str]) -> Column:
    """Normalise column names the same way as ``parse_header_names``."""
    return F.lit(
        [re.sub(_IGNORED_CHARS_PATTERN, "", name).lower() for name in column_names]
    )


def read_by_header(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the files in ``folder`` into ``schema`` plus ``source_file``, regardless of layout.

    Each column maps to the leftmost field with a matching name, or null if there is none. A file
    whose first line matches no column is treated as headerless: that line is data, and columns map
    by position. Takes two scans, one for headers and one for rows, for any number of layouts.
    """
    lines = filled_lines(
        spark.read.text(folder, recursiveFileLookup=True), scanned_file_path()
    )
    layouts, metrics = materialise_measured(
        _detect_file_layouts(lines.where("is_first"), schema.names),
        last_index=F.max(F.array_max("indexes")),
    )
    num_fields = (metrics["last_index"] or 0) + 1
    raw_schema = StructType(
        [StructField(f"field_{index}", StringType()) for index in range(num_fields)]
    )
    indexes = F.col("indexes")
    file_name = F.substring_index("source_file", "/", -1)
    mapped_cols = [
        F.get("fields", indexes[position]).alias(name)
        for position, name in enumerate(schema.names)
    ]
    return (
        lookup_join(lines, layouts, ["source_file"])
        .where("NOT (is_first AND headed)")
        .select("source_file", "indexes", parse_csv_line("line", raw_schema))
        .withColumn("fields", F.array(*raw_schema.names))
        .select(*mapped_cols, file_name.alias("source_file"))
        .withColumns(build_column_casts(schema))
    )


def _detect_file_layouts(
    first_lines: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return each file's header flag (``headed``) and column ``indexes`` (-1 if missing)."""
    expected_names = normalise_declared_names(column_names)
    by_name = F.transform(
        expected_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    by_position = F.lit(list(range(len(column_names))))
    return (
        first_lines.withColumn("names", parse_header_names("line"))
        .withColumn("headed", F.arrays_overlap("names", expected_names))
        .withColumn("indexes", F.when(F.col("headed"), by_name).otherwise(by_position))
        .select("source_file", "headed", "indexes")
    )
