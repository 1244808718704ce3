"""Collect input and shuffle-write record counts for Spark jobs run inside a `with` block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Per-stage record counts, populated when the `measured_work` block exits."""

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[StageMetrics]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = StageMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Spark evicts skipped stages early in long sessions. They ran no tasks, so they are safe to omit.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(status_store.lastStageAttempt, stage_ids):
        metrics.read.append(stage.inputRecords())
        metrics.shuffled.append(stage.shuffleWriteRecords())
