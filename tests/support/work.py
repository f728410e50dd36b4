"""Collect Spark job and stage metrics for a block of code."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def work_of(spark):
    """Yield metrics populated on exit: the number of ``jobs`` and of rows ``read``, ``shuffled`` and ``written``.

    ``disk_bytes`` is the sum of shuffle write, disk spill and output bytes.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = [
        stage_id
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
        if tracker.getStageInfo(stage_id)
    ]
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.jobs = len(jobs)
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
    metrics.disk_bytes = sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )
