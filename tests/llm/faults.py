"""Fault injection helpers that simulate executor loss within a single process."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import numpy as np
from pyspark.sql import DataFrame, SparkSession

_POLL_SECONDS = 0.01
# Use far more tasks than cores so a failure occurs mid-stage, with some tasks still pending.
_MANY_TASKS = {
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def with_nondeterministic_order(df: DataFrame) -> DataFrame:
    """Randomize row order within partitions on every evaluation, to mimic a shuffle read."""
    return df.mapInArrow(
        lambda batches: (
            x.take(np.random.default_rng().permutation(len(x))) for x in batches
        ),
        df.schema,
    )


@contextmanager
def many_tasks(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _MANY_TASKS}
    for key, value in _MANY_TASKS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession, after_tasks: int = 0) -> Iterator[None]:
    """Drop all shuffle output once per job, after its last stage finishes ``after_tasks`` tasks."""
    output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_jobs = set()
    stop_event = Event()

    def should_inject(job_id: int) -> bool:
        stage_ids = list(getattr(status_tracker.getJobInfo(job_id), "stageIds", []))
        last_stage = (
            status_tracker.getStageInfo(max(stage_ids)) if len(stage_ids) > 1 else None
        )
        return last_stage is not None and last_stage.numCompletedTasks >= after_tasks

    def inject_faults() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            for job_id in filter(
                should_inject, set(status_tracker.getActiveJobsIds()) - affected_jobs
            ):
                output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.add(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_jobs, "no job lost anything"
