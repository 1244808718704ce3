"""Stream incoming files from an inbox directory and write each micro-batch to a sink."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Takes a micro-batch and its name, which is unique across streams and stable across retries.
Sink = Callable[[DataFrame, str], None]

MAX_FILES_PER_BATCH = 10_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 1


class LateRowsError(RuntimeError):
    """Rows arrived after the watermark had passed their month and were dropped from the result."""


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from a directory. Files must be complete when they appear.

    Files are processed oldest first. The stream uses its own copy of the session, so the
    configuration it is started with does not affect other queries.
    """
    stream_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(name, value)
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_batch}
    return stream_session.readStream.schema(schema).options(**options).parquet(inbox)


def start(
    stream: DataFrame,
    sink: Sink,
    progress_dir: str,
    mode: str = "append",
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start writing micro-batches to a sink, which must tolerate a retry of its last batch.

    ``progress_dir`` is the checkpoint location; restarting with the same one resumes the query.
    ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the query
    processes the available data and then stops.

    Spark keeps one state store per shuffle partition and commits each of them in every batch.
    Set ``state_partitions`` so that a small state does not use the thousands of partitions that a
    large cluster is configured for.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark stores the query ID in the checkpoint directory, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        sink(batch_df, f"stream-{uuid.UUID(query_id).hex}-{batch_id}")

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", progress_dir
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = stream.sparkSession.conf
    # A query copies the session config on start, so the original can be restored immediately.
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
    try:
        return triggered_writer.foreachBatch(process_batch).start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def supervise(query: StreamingQuery) -> None:
    """Await termination. Stop the query and raise ``LateRowsError`` if a watermark drops a row."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if any(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                query.stop()
                raise LateRowsError(
                    f"batch {progress.batchId} had rows behind the watermark"
                )
