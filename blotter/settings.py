"""Library-specific Spark session settings and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Maximum measured size, in bytes, for one side of a join to be broadcast in full.
BROADCAST_BYTES = "spark.blotter.broadcastBytes"

# Minimum row count for a key to be treated as a hot key.
HOT_KEY_ROWS = "spark.blotter.hotKeyRows"

# Number of writes that triggers compaction of small writes in a streaming sink table.
COMPACT_AFTER = "spark.blotter.compactAfter"

_DEFAULTS = {BROADCAST_BYTES: 64 * 1024 * 1024, HOT_KEY_ROWS: 25_000, COMPACT_AFTER: 30}


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for a library setting, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. Streams started within the context keep them after exit."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
