"""Helpers for labelled unions and small literal DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_with_label(
    label_col: str, dfs_by_label: Mapping[Any, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, with labels in a leading ``label_col``. Missing columns are null."""
    labelled = [
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def create_literal_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame without the Python workers that ``createDataFrame`` starts."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.tvf.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
