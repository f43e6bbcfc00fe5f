"""Helpers for partition filtering and for repartitioning before a write."""

import math
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.settings import get_shuffle_partitions

# Deliveries are skewed towards a single month, so unless the total row count is small, even a
# moderately sized partition is split across several writer tasks.
SMALL_ROW_COUNT = 200_000
_WRITER_TASKS = 8


def null_safe_isin(column: Column, values: Collection[Any]) -> Column:
    """Like ``isin``, except that ``None`` in ``values`` matches null."""
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values


def repartition_for_write(
    df: DataFrame, partition_by: str | None, max_rows: float = math.inf
) -> DataFrame:
    """Rebalance each table partition onto a few writer tasks, or more if its size requires.

    After a shuffle by key, every task would write a small file to every partition, which is only a
    problem with many tasks. Rows read directly from monthly files or from a partitioned table are
    already clustered by partition.
    """
    num_writers = 1 if max_rows <= SMALL_ROW_COUNT else _WRITER_TASKS
    if partition_by is None or get_shuffle_partitions(df.sparkSession) <= num_writers:
        return df
    salted = df.withColumn("_salt", F.spark_partition_id() % num_writers)
    return salted.hint("rebalance", partition_by, "_salt").drop("_salt")
