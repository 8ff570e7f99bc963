"""Collect shuffle and driver result size metrics for a block of Spark code."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def traffic(spark):
    """Yield a counter populated on exit with the block's ``shuffled_rows``, ``shuffled_bytes`` and ``driver_bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setJobGroup(job_group, "")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage):
            metrics = jvm_sc.statusStore().lastStageAttempt(stage)
            totals["shuffled_rows"] += metrics.shuffleWriteRecords()
            totals["shuffled_bytes"] += metrics.shuffleWriteBytes()
            totals["driver_bytes"] += metrics.resultSize()
