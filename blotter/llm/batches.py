"""Vectorised text processing over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.settings import overridden

# Small enough for one slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 256 * 1024


def map_texts(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    output_ddl: str,
    reads: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``batch_fn`` to replace the ``reads`` columns with those declared in ``output_ddl``.

    The first column in ``reads`` must contain text. ``batch_fn`` takes one Arrow array per input
    column and returns one sequence per output column.
    """
    passthrough_cols = [name for name in df.columns if name not in reads]
    added_schema = StructType.fromDDL(output_ddl)
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *added_schema]
    )
    names = schema.names
    types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch, reads[0]):
                outputs = batch_fn(*(chunk[name] for name in reads))
                arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(outputs, types, strict=True)
                ]
                yield pa.record_batch(
                    [*(chunk[name] for name in passthrough_cols), *arrays], names=names
                )

    return df.mapInArrow(process_batches, schema)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to 4 MB to reduce both JVM and Python memory usage."""
    return overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def slices(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of roughly ``_SLICE_BYTES`` of text."""
    sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
    offsets = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
    )
    for offset, length in zip(offsets, np.diff(offsets, append=len(batch))):
        yield batch.slice(offset, length)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
