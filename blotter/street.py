"""The street-incident file schema and the constants shared by the jobs."""

from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

# The twelve fields of a source file, in column order.
STREET_SCHEMA = StructType(
    [
        StructField("crime_id", StringType()),
        StructField("month", DateType()),
        StructField("reported_by", StringType()),
        StructField("falls_within", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("location", StringType()),
        StructField("lsoa_code", StringType()),
        StructField("lsoa_name", StringType()),
        StructField("crime_type", StringType()),
        StructField("last_outcome_category", StringType()),
        StructField("context", StringType()),
    ]
)
STREET_FIELDS = tuple(STREET_SCHEMA.fieldNames())

# The boroughs that the borough report covers.
REPORT_BOROUGHS = ("Bedford", "Luton", "Central Bedfordshire")

# The sentinel string that some forces send for a missing outcome.
NO_OUTCOME_TEXT = "null"

# The outcome of a case that is still open.
OPEN_OUTCOME = "Enquiries ongoing"

# Lengths of the location prefix ("On or near") and area name suffix (" 001A") to strip.
LOCATION_PREFIX_LENGTH = 10
AREA_SUFFIX_LENGTH = 5

# The columns that sort feed rows by arrival. Together they form a unique key.
ARRIVAL_ORDER = ("landed_at", "record_id")
