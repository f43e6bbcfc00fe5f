"""Cleansing transformations from raw rows to silver rows.

Each step is a plain projection or filter that works on both batch and streaming DataFrames. Spark
fuses them into one pass, pushes the filter down to the scan and prunes unused columns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.lineage import load_timestamp
from blotter.functions.months import month_label
from blotter.functions.text import strip_prefix, strip_suffix
from blotter.operators.latest import latest_per_key
from blotter.street import (
    AREA_SUFFIX_LENGTH,
    ARRIVAL_ORDER,
    LOCATION_PREFIX_LENGTH,
    NO_OUTCOME_TEXT,
)

# Source columns retained in silver, mapped to their silver names.
SILVER_NAMES = {
    "crime_id": "crime_id",
    "falls_within": "force_area",
    "location": "location",
    "lsoa_name": "borough",
    "crime_type": "crime",
    "last_outcome_category": "latest_outcome",
}

# An incident's business columns, and the full silver row including lineage columns.
INCIDENT_COLUMNS = (*SILVER_NAMES.values(), "offence_date")
SILVER_COLUMNS = (*INCIDENT_COLUMNS, "timestamp", "source_file")
SILVER_SCHEMA = ", ".join(
    f"{name} {'timestamp' if name == 'timestamp' else 'string'}"
    for name in SILVER_COLUMNS
)


def cleanse(
    raw: DataFrame, keep: Sequence[str] = (), loaded_at: datetime | None = None
) -> DataFrame:
    """Transform raw street rows with ``source_file`` into the silver columns, then ``keep``."""
    df = rename_fields(select_fields(drop_missing_outcomes(raw), keep))
    return normalise_locations(add_dates(df, loaded_at)).select(*SILVER_COLUMNS, *keep)


def drop_missing_outcomes(raw: DataFrame) -> DataFrame:
    """Drop rows whose outcome is null or the exact string ``null``; keep ``NULL`` and whitespace."""
    return raw.where(F.col("last_outcome_category") != NO_OUTCOME_TEXT)


def select_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the seven source columns that silver needs, plus ``source_file`` and ``keep``."""
    return raw.select(*dict.fromkeys([*SILVER_NAMES, "month", "source_file", *keep]))


def rename_fields(df: DataFrame) -> DataFrame:
    """Rename source columns to their silver names."""
    return df.withColumnsRenamed(SILVER_NAMES)


def add_dates(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``offence_date`` (the month as a string) and ``timestamp`` (the load time)."""
    date_columns = {
        "offence_date": month_label("month"),
        "timestamp": load_timestamp(loaded_at),
    }
    return df.withColumns(date_columns)


def normalise_locations(df: DataFrame) -> DataFrame:
    """Trim ``location`` to the street name and ``borough`` from the LSOA name to the borough."""
    return df.withColumns(
        {"location": extract_street("location"), "borough": extract_borough("borough")}
    )


def extract_street(location: Column | str) -> Column:
    """``On or near Mill Lane`` becomes `` Mill Lane``: cut by position, leading space and all."""
    return strip_prefix(location, LOCATION_PREFIX_LENGTH)


def extract_borough(area_name: Column | str) -> Column:
    """Strip the fixed-length suffix: ``Luton 001A`` becomes ``Luton``."""
    return strip_suffix(area_name, AREA_SUFFIX_LENGTH)


def cleanse_feed(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleanse a feed without deduplicating it, using ``file_name`` as ``source_file``."""
    return cleanse(feed.withColumnRenamed("file_name", "source_file"), keep)


def get_rows_with_id(feed: DataFrame) -> DataFrame:
    """Return cleansed feed rows with a non-null ``crime_id``, plus the arrival order columns."""
    return cleanse_feed(feed, ARRIVAL_ORDER).where(F.col("crime_id").isNotNull())


def incidents(feed: DataFrame, *columns: str) -> DataFrame:
    """Return silver or feed ``columns`` for the latest row per id and for all rows with a null id.

    Rows without an outcome are dropped before deduplication, so they never supersede earlier rows.
    Only the required columns are shuffled.
    """
    required_columns = list(dict.fromkeys(["crime_id", *ARRIVAL_ORDER, *columns]))
    cleansed = cleanse_feed(
        feed, keep=[name for name in required_columns if name not in SILVER_COLUMNS]
    )
    return latest_per_key(
        cleansed.select(*required_columns), "crime_id", ARRIVAL_ORDER
    ).select(*columns)


def arrived_after(row: Column, other: Column) -> Column:
    """Return whether struct ``row`` arrived after ``other``, by their arrival order fields."""
    return F.struct(*(row[name] for name in ARRIVAL_ORDER)) > F.struct(
        *(other[name] for name in ARRIVAL_ORDER)
    )
