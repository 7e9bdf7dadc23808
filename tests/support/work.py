"""Collect input, shuffle and output record counts from Spark's application status store."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured_work(spark: SparkSession):
    """Yield record counts that are populated on exit. `largest_task` is the maximum shuffle read of any task."""
    sc = spark.sparkContext
    metrics = Counter()
    job_group = uuid4().hex
    jvm_sc = sc._jsc.sc()
    status_store = sc._jsc.sc().statusStore()

    def run_marker_stage() -> int:
        sc.setJobGroup(job_group, "marks the stages so far")
        spark.range(1).collect()
        jvm_sc.clearJobGroup()
        jvm_sc.listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
        )

    start_marker_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_marker_id + 1, run_marker_stage()):
        if sc.statusTracker().getStageInfo(stage_id) is None:
            # Spark evicts skipped stages first, then the oldest, so no executed stage is lost while the marker remains.
            assert sc.statusTracker().getStageInfo(start_marker_id) is not None
            continue
        stage = status_store.lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        if stage.shuffleReadRecords() > metrics["largest_task"]:
            tasks = status_store.taskList(stage_id, stage.attemptId(), stage.numTasks())
            shuffle_read_counts = (
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
                for i in range(tasks.size())
            )
            metrics["largest_task"] = max(metrics["largest_task"], *shuffle_read_counts)
