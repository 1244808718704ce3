"""Streaming ingestion of trips into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.streaming import runner
from tripmart.warehouse.batch import TripBatch
from tripmart.warehouse.store import Warehouse


def start_trip_load(
    raw: DataFrame, progress_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream raw trips into an unsampled warehouse exactly once, regardless of arrival order.

    Each micro-batch is a separate delivery, named after the stream and the batch ID. A batch
    replayed after a failure overwrites its own partitions and adds no duplicate date pairs.
    """
    if warehouse.sampling().drop:
        raise ValueError(
            "only whole files can be sampled, so a sampled warehouse takes no stream"
        )

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        TripBatch.prepare(warehouse, batch_df, delivery=batch_name).add()

    return runner.start(raw, load_batch, progress_dir, every=every)
