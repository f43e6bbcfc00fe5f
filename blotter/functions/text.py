"""Positional substring helpers. Lengths are in code points, and whitespace is not trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_without(text: Column | str, num_chars: int) -> Column:
    """Return the length of ``text`` minus ``num_chars``; negative if the text is shorter."""
    return F.length(text) - num_chars


def strip_prefix(text: Column | str, num_chars: int) -> Column:
    """Drop the first ``num_chars`` characters. Shorter text becomes empty, and null stays null."""
    return F.substring(text, num_chars + 1, length_without(text, num_chars))


def strip_suffix(text: Column | str, num_chars: int) -> Column:
    """Drop the last ``num_chars`` characters. Shorter text becomes empty, and null stays null."""
    return F.substring(text, 1, length_without(text, num_chars))


def is_missing(text: Column | str, placeholder: str = "") -> Column:
    """Return whether ``text`` is null or equals ``placeholder``. The result is never null."""
    return F.isnull(text) | F.equal_null(text, F.lit(placeholder))
