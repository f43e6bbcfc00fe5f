"""CSV line parsing and field type casting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is a literal character.
CSV_DIALECT = {"escape": '"'}

_DECIMAL = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"

# Spark's casts also accept strings such as "2023", "2023-5", "NaN" and "1d". In a delivery these
# usually come from truncated lines or shifted columns, so they are cast only in lenient mode.
_STRICT_PATTERNS = {DateType(): r"\d{4}-\d{2}(-\d{2})?", DoubleType(): _DECIMAL}
_LENIENT_PATTERNS = {
    DateType(): r" *+\d{4}(-\d\d?){0,2} *+",
    DoubleType(): rf" *+{_DECIMAL}[dDfF]? *+|NaN|-?Inf(inity)?",
}

# Matches a comma and the next field: any quoted segments, then everything up to the next comma.
_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'

# Spark's CSV parser fails on lines with more fields than this.
_MAX_PARSER_FIELDS = 20_480


def parse_field(text: Column, data_type: DataType, lenient: bool = False) -> Column:
    """Cast a string field to ``data_type``, returning null for invalid values.

    Dates are ``yyyy-MM-dd``, or ``yyyy-MM`` for the first of the month. ``lenient`` also accepts
    bare years, single-digit months and days, surrounding spaces, numeric type suffixes, NaN and
    infinities.
    """
    if data_type == StringType():
        return text
    value = text.try_cast(data_type)
    pattern = (_LENIENT_PATTERNS if lenient else _STRICT_PATTERNS).get(data_type)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value) if pattern else value


def build_column_casts(schema: StructType, lenient: bool = False) -> dict[str, Column]:
    """Return expressions that cast string columns to their ``schema`` types, keyed by name."""
    non_string_fields = (field for field in schema if field.dataType != StringType())
    return {
        field.name: parse_field(F.col(field.name), field.dataType, lenient)
        for field in non_string_fields
    }


def canonical(field: StructField) -> Column:
    """Normalise a column so equal values format identically: adding zero turns -0.0 into 0.0."""
    value = F.col(field.name)
    return (value + 0.0).alias(field.name) if field.dataType == DoubleType() else value


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since Spark's hashes skip nulls."""
    return F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns)


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return StructType([StructField(field.name, StringType()) for field in schema])


def parse_csv_line(line: str, schema: StructType) -> Column:
    """Parse a CSV line into one string column per ``schema`` field, null if empty or missing.

    A generator expression parses the line once, however many downstream expressions use the fields.
    """
    truncated_line = F.array_join(F.slice(_split_fields(line), 1, len(schema)), ",")
    text = F.when(F.octet_length(line) < _MAX_PARSER_FIELDS, F.col(line)).otherwise(
        truncated_line
    )
    options = CSV_DIALECT | {"maxColumns": str(_MAX_PARSER_FIELDS + len(schema))}
    return F.inline(
        F.array(F.from_csv(text, to_string_schema(schema).toDDL(), options))
    )


def count_fields(line: Column | str) -> Column:
    """Count the fields in a CSV line."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(F.contains(line, F.lit('"')), F.size(_split_fields(line))).otherwise(
        comma_count + 1
    )


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def _split_fields(line: Column | str) -> Column:
    """Split a CSV line on unquoted commas, preserving quotes, with no limit on the field count."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD))
