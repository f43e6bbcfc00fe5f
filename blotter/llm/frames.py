"""Helpers to materialise intermediate tables and join narrow results back to their source rows."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import total_bytes
from blotter.scratch import materialise_measured, new_scratch_path, temporary_folder
from blotter.settings import BROADCAST_BYTES, get_setting

Materialiser = Callable[[DataFrame], DataFrame]


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet, by default in the shared scratch directory, and read it back.

    Unlike a checkpoint, the files are compressed and support column pruning.
    """
    path = path or new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits.

    The tables survive executor loss, but results that depend on them must be materialised before
    the context exits.
    """
    with temporary_folder(spark) as temp_dir:
        yield lambda df: stored(df, f"{temp_dir}/{uuid.uuid4().hex}")


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and ``text``."""
    return docs.select(document_key().alias("key"), "text")


def join_by_document_key(
    df: DataFrame, results: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join the wide ``df`` to narrow ``results`` on a key that identifies a document.

    The results are materialised once and broadcast if small enough, which avoids shuffling text.
    """
    results, metrics = materialise_measured(results, size=total_bytes(results))
    can_broadcast = metrics["size"] <= get_setting(df.sparkSession, BROADCAST_BYTES)
    return df.join(results.hint("broadcast" if can_broadcast else "merge"), key, how)


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))
