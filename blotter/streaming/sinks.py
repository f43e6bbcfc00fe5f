"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.filesystem import FileSystem
from blotter.settings import overridden
from blotter.tables.history import format_batch_label
from blotter.tables.versioned import VersionedTable

# Report state is only a few rows per group after map-side partial aggregation. Every state
# partition writes a checkpoint file per batch, so a cluster-sized partition count only adds overhead.
_REPORT_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

BatchHandler = Callable[[DataFrame, str], object]


def append_to_folder(
    stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to ``folder`` as Parquet; readers of the folder see only committed batches."""
    spark = stream.sparkSession
    existing_files = FileSystem(spark, folder).names(folder)
    if existing_files and not FileSystem(spark, checkpoint).names(checkpoint):
        # Batch IDs would restart at 0, and the sink silently skips IDs it has already committed.
        raise FileExistsError(
            f"{folder} is in use, but {checkpoint} holds no checkpoint"
        )
    writer = (
        stream.writeStream.format("parquet").outputMode("append").option("path", folder)
    )
    return _start_query(writer, checkpoint, interval)


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch, label)`` for every micro-batch.

    A batch replayed after a restart gets the same label, so table writes that use it are
    idempotent. The label includes the query ID, so labels from different checkpoints never collide.
    """
    spark_context = stream.sparkSession.sparkContext

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark_context.getLocalProperty("sql.streaming.queryId")
        handler(batch, format_batch_label(query_id, batch_id))

    return _start_query(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def publish_complete_report(
    report_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite ``table`` with the complete result of a streaming aggregation after every batch.

    There is no watermark, so late data is never dropped.
    """

    def publish_batch(batch: DataFrame, label: str) -> None:
        if table.find(label):
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch.write.format("noop").mode("overwrite").save()
        else:
            table.overwrite(batch, label)

    with overridden(report_df.sparkSession, _REPORT_STATE_CONF):
        return for_each_batch(
            report_df, publish_batch, checkpoint, interval, mode="complete"
        )


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
