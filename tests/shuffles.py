"""Helpers for collecting shuffle write metrics from Spark jobs."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run `action` and return the total shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        job_stages = {}
        for stage_id in job.stageIds:
            # In a long-running session, the status store evicts skipped stages immediately.
            # Every completed stage must still be counted.
            with suppress(Py4JJavaError):
                job_stages[stage_id] = store.lastStageAttempt(stage_id)
        num_completed = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert num_completed >= store.job(job.jobId).numCompletedStages()
        stages |= job_stages
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages.values()),
        sum(stage.shuffleWriteBytes() for stage in stages.values()),
    )
