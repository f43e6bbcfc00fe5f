"""Checks on landed files, read as numbered lines (see ``blotter.sources.landing.read_lines``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.fields import (
    build_column_casts,
    count_fields,
    is_blank,
    parse_csv_line,
)
from blotter.sources.headers import normalise_declared_names, parse_header_names
from blotter.sources.landing import data_lines, get_first_lines
from blotter.street import STREET_FIELDS, STREET_SCHEMA
from blotter.tables.versioned import VersionedTable

_EXPECTED_FIELD_COUNT = len(STREET_FIELDS)
_QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "field_count", "reason")

# Each line's SHA-256 digest is rehashed into this many 64-bit values so they can be summed.
_DIGEST_WORDS = 3


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the schema fields, which are read by position.

    ``status`` is ``ok``, ``no_header`` (no expected name is present), ``reordered`` or ``changed``.
    ``first_mismatch`` is the 1-based position of the first difference.
    """
    expected_names = normalise_declared_names(STREET_FIELDS)
    header_names = F.col("names")
    matches = F.zip_with(header_names, expected_names, lambda x, y: x.eqNullSafe(y))
    status = (
        F.when(F.col("first_mismatch").isNull(), "ok")
        .when(F.col("missing_fields") == _EXPECTED_FIELD_COUNT, "no_header")
        .when(
            (F.col("missing_fields") == 0)
            & (F.col("field_count") == _EXPECTED_FIELD_COUNT),
            "reordered",
        )
        .otherwise("changed")
    )
    return (
        get_first_lines(lines)
        .withColumn("names", F.coalesce(parse_header_names("line"), F.array()))
        .select(
            "file_name",
            F.size(header_names).alias("field_count"),
            F.size(F.array_except(expected_names, header_names)).alias(
                "missing_fields"
            ),
            F.nullifzero(F.array_position(matches, False))
            .cast("int")
            .alias("first_mismatch"),
        )
        .withColumn("status", status)
    )


def split_malformed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the data lines into typed street rows and malformed lines.

    A line is malformed if the standard reader would silently pad it, truncate it or parse its month
    or a coordinate as null. It is kept intact, with its ``field_count`` and the first ``reason``.
    """
    casts = build_column_casts(STREET_SCHEMA)

    def fails_cast(name: str) -> Column:
        return F.isnotnull(name) & casts[name].isNull()

    reason = (
        F.when(F.col("field_count") < _EXPECTED_FIELD_COUNT, "too_few_fields")
        .when(F.col("field_count") > _EXPECTED_FIELD_COUNT, "too_many_fields")
        .when(fails_cast("month"), "bad_month")
        .when(fails_cast("longitude") | fails_cast("latitude"), "bad_coordinate")
    )
    checked_df = (
        data_lines(lines)
        .withColumn("field_count", count_fields("line"))
        .select("*", parse_csv_line("line", STREET_SCHEMA))
        .withColumn("reason", reason)
    )
    return (
        checked_df.where(F.isnull("reason")).select(*STREET_FIELDS).withColumns(casts),
        checked_df.where(F.isnotnull("reason")).select(*_QUARANTINE_COLUMNS),
    )


def load_wellformed_lines(
    lines: DataFrame,
    bronze: VersionedTable,
    quarantine: VersionedTable,
    label: str | None = None,
) -> None:
    """Append well-formed data lines to ``bronze`` as typed rows, and the rest to ``quarantine``."""
    valid_df, malformed_df = split_malformed_lines(lines)
    quarantine.append(malformed_df, label)
    bronze.append(valid_df, label)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same multiset of data lines as a file that landed earlier.

    Returns ``file_name``, ``original_file`` and ``data_lines``. A single pass fingerprints each
    file by its line count and the sum of its line hashes, which ignores line order and avoids
    shuffling lines or comparing files pairwise.
    """
    line_hashes = [F.xxhash64(F.lit(seed), "digest") for seed in range(_DIGEST_WORDS)]
    is_non_blank = ~is_blank("line")

    def sum_excluding_header(line_hash: Column) -> Column:
        header_hash = F.min_by(line_hash, F.when(is_non_blank, F.col("line_no")))
        return F.sum(F.when(is_non_blank, line_hash.cast("decimal(28)"))) - header_hash

    fingerprints = (
        lines.withColumn("digest", F.sha2("line", 256))
        .groupBy("file_name")
        .agg(
            F.min("landed_at").alias("landed_at"),
            (F.count_if(is_non_blank) - 1).alias("data_lines"),
            F.array(*map(sum_excluding_header, line_hashes)).alias("content"),
        )
    )
    window = Window.partitionBy("data_lines", "content").orderBy(
        "landed_at", "file_name"
    )
    return (
        fingerprints.where(F.col("data_lines") > 0)
        .select(
            "file_name",
            F.first("file_name").over(window).alias("original_file"),
            "data_lines",
        )
        .where(F.col("file_name") != F.col("original_file"))
    )
