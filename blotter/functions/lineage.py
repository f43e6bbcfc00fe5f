"""Lineage columns: load timestamp and source file."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_timestamp(fixed_time: datetime | None = None) -> Column:
    """Return one timestamp for all rows: ``fixed_time`` if given, else the query start time."""
    return F.current_timestamp() if fixed_time is None else F.lit(fixed_time)


def scanned_file_name() -> Column:
    """Return the base name of the row's source file.

    This uses the scan's ``_metadata`` because ``input_file_name()`` is non-deterministic
    and would block predicate pushdown.
    """
    return decode_file_name(F.col("_metadata.file_name"))


def scanned_file_path() -> Column:
    """Return the full path of the row's source file."""
    return decode_file_path(F.col("_metadata.file_path"))


def relative_path(folder: str, path: Column) -> Column:
    """Return ``path`` relative to ``folder``, or the file name if it is outside ``folder``."""
    prefix = folder.rstrip("/") + "/"
    subpath = F.substr(path, F.lit(len(prefix) + 1))
    return F.when(path.startswith(prefix), subpath).otherwise(
        F.substring_index(path, "/", -1)
    )


def decode_file_path(uri: Column) -> Column:
    """Decode a URI to match file listings, e.g. ``file:///a%20b`` becomes ``file:/a b``."""
    return F.replace(decode_file_name(uri), F.lit(":///"), F.lit(":/"))


def decode_file_name(encoded: Column) -> Column:
    """Percent-decode a file name from a URI, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
