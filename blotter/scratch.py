"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from blotter.filesystem import FileSystem


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster such a
    folder would not be shared, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="blotter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/blotter/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder under the scratch root and remove it on exit."""
    parent = f"{get_scratch_root(spark)}/blotter"
    with FileSystem(spark, parent).staging_folder(parent) as folder:
        yield folder


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to scratch storage, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialise_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    return materialise(observed), observation.get


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
