"""Record-level validation and profiling for a feed of typed street rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.functions.fields import canonical
from blotter.functions.geo import has_usable_coordinates
from blotter.functions.text import is_missing
from blotter.operators.hot_keys import reduce_per_key
from blotter.plans.cleanse import (
    extract_borough,
    cleanse_feed,
    extract_street,
    drop_missing_outcomes,
)
from blotter.street import NO_OUTCOME_TEXT, STREET_FIELDS, STREET_SCHEMA
from blotter.tables.versioned import VersionedTable

# The location prefix and LSOA name suffix that fixed-position trimming assumes.
_LOCATION_PREFIX = "On or near "
_AREA_SUFFIX = r" [0-9]{3}[A-Z]\z"


def build_validation_checks() -> dict[str, Column]:
    """Return each validation check's failure condition, keyed by name in reporting order."""
    return {
        "missing_id": is_missing("crime_id"),
        "missing_month": F.col("month").isNull(),
        "missing_area": is_missing("lsoa_name"),
        "bad_coordinates": ~has_usable_coordinates(),
        "missing_outcome": is_missing("last_outcome_category", NO_OUTCOME_TEXT),
    }


def load_valid_records(
    feed: DataFrame,
    silver: VersionedTable,
    quarantine: VersionedTable,
    label: str | None = None,
) -> None:
    """Cleanse and append valid records to ``silver``, and append invalid ones to ``quarantine``.

    Quarantined records get ``reasons``, a comma-separated list of all the checks they failed.
    """
    reasons = [
        F.when(condition, name) for name, condition in build_validation_checks().items()
    ]
    checked_df = feed.withColumn("reasons", F.concat_ws(",", *reasons))
    quarantine.append(checked_df.where(F.col("reasons") != ""), label)
    silver.append(cleanse_feed(checked_df.where(F.col("reasons") == "")), label)


def find_trim_errors(feed: DataFrame) -> DataFrame:
    """Find locations and LSOA names without the expected prefix or suffix, which trimming corrupts.

    Returns ``field``, ``raw_value``, ``cut_value`` and the ``row_count`` of silver rows affected.
    """
    location = F.col("location")
    lsoa_name = F.col("lsoa_name")
    mismatches_df = drop_missing_outcomes(feed).select(
        F.when(~location.startswith(_LOCATION_PREFIX), location).alias("location"),
        F.when(~lsoa_name.rlike(_AREA_SUFFIX), lsoa_name).alias("lsoa_name"),
    )
    is_location = F.col("field") == "location"
    trimmed_value = F.when(is_location, extract_street("raw_value")).otherwise(
        extract_borough("raw_value")
    )
    return (
        mismatches_df.unpivot([], None, "field", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("field", "raw_value")
        .agg(trimmed_value.alias("cut_value"), F.count("*").alias("row_count"))
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum length per field and reporting force.

    Pre-aggregating by value distributes each force across tasks, avoiding skew from large forces.
    """
    string_fields = [
        field.name for field in STREET_SCHEMA if field.dataType == StringType()
    ]
    string_casts = [
        canonical(field).cast("string").alias(field.name) for field in STREET_SCHEMA
    ]
    values_df = feed.select(F.col("reported_by").alias("force"), *string_casts)
    value = F.col("value")
    value_count = F.col("count")
    return (
        values_df.unpivot("force", None, "field", "value")
        .groupBy("force", "field", "value")
        .count()
        .groupBy(F.col("force").alias("reported_by"), "field")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(value.isNull(), value_count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(F.col("field").isin(string_fields), F.max(F.length(value))).alias(
                "max_length"
            ),
        )
    )


def find_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Find ids that were delivered more than once.

    Returns ``row_count``, ``file_count``, ``version_count`` (distinct rows; 1 means exact
    duplicates) and ``most_in_one_file``.
    """
    return reduce_per_key(
        feed.where(F.isnotnull("crime_id")), ["crime_id"], _count_duplicates
    )


def _count_duplicates(rows: DataFrame) -> DataFrame:
    duplicate_counts = (
        rows.groupBy("crime_id", "file_name")
        .count()
        .groupBy("crime_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.max("count").alias("most_in_one_file"),
        )
        .where(F.col("row_count") > 1)
    )
    version_counts = (
        rows.select(*STREET_FIELDS)
        .distinct()
        .groupBy("crime_id")
        .agg(F.count("*").alias("version_count"))
    )
    return duplicate_counts.join(version_counts, "crime_id").select(
        "crime_id", "row_count", "file_count", "version_count", "most_in_one_file"
    )
