"""Column expressions shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"

_DRAW_BITS = 53


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII strings use Spark's much faster ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{WHITESPACE}]+")).cast(
        "long"
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a value in [0, 1), deterministic across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _DRAW_BITS)
        / 2.0**_DRAW_BITS
    )
