"""Replay a stored table through a streaming job to backfill the job's tables."""

import re
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tripmart.sources.layout import repartition_for_write, small_splits
from tripmart.sources.scratch import Scratch
from tripmart.streaming.runner import MAX_FILES_PER_BATCH, read_inbox, supervise

# The (wave, turn) partition values of a group of files; turn is the sequence number in the wave.
FileGroup = tuple[int, int]


def replay_in_waves(
    df: DataFrame,
    wave: Column,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    sequence: Column | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> None:
    """Deliver all rows to an inbox directory in waves, ordered by the non-null integer ``wave``.

    After each delivery, ``start_job`` is called with the stream and its checkpoint directory. The
    job runs until it has caught up, as it would under a scheduler, so every run after the first
    is a restart from the checkpoint.

    Within a wave, a row never arrives in an earlier micro-batch than a row with a lower
    ``sequence``, regardless of the number of files.
    """
    spark = df.sparkSession
    partition_cols = {"wave": wave, "turn": lit(0) if sequence is None else sequence}
    with Scratch(spark, "replay") as scratch:
        with small_splits(spark):
            repartition_col = "wave" if sequence is None else "turn"
            partitioned_df = repartition_for_write(
                df.withColumns(partition_cols), repartition_col
            )
            partitioned_df.write.partitionBy(*partition_cols).parquet(
                scratch / "pending"
            )
        paths = scratch.glob("pending/wave=*/turn=*/*.parquet")
        file_counts = Counter(
            tuple(map(int, re.findall(r"=(-?\d+)/", path))) for path in paths
        )
        for delivery in _group_deliveries(file_counts, max_files_per_batch):
            for file_group in delivery:
                pending_dir = "pending/wave={}/turn={}".format(*file_group)
                scratch.move(pending_dir, "inbox/wave{}-turn{}".format(*file_group))
            # The stream's session copy retains the small split size, for jobs that sort.
            with small_splits(spark):
                stream = read_inbox(
                    spark, scratch / "inbox", df.schema, max_files_per_batch
                )
            supervise(start_job(stream, scratch / "progress"))


def _group_deliveries(
    file_counts: Counter[FileGroup], max_files: int
) -> Iterator[list[FileGroup]]:
    """Yield consecutive file groups of one wave that fit in a micro-batch, or a single group."""
    delivery, total_files = [], 0
    for file_group, count in sorted(file_counts.items()):
        if delivery and (
            file_group[0] != delivery[0][0] or total_files + count > max_files
        ):
            yield delivery
            delivery, total_files = [], 0
        delivery.append(file_group)
        total_files += count
    if delivery:
        yield delivery
