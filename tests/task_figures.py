"""Capture Spark shuffle metrics, output metrics and physical plans for a block of code."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Metrics summed over all tasks, plus the physical plans of jobs that wrote files."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    writes: list[str] = field(default_factory=list)
    shuffle_stages: list[int] = field(default_factory=list)

    def most_rows_in_a_task(self, spark: SparkSession) -> int:
        """Return the maximum number of rows read by a single task on either side of a shuffle."""
        status_store = spark.sparkContext._jsc.sc().statusStore()
        task_lists = (
            status_store.taskList(stage_id, 0, 10_000)
            for stage_id in self.shuffle_stages
        )
        task_metrics = (
            tasks.apply(i).taskMetrics().get()
            for tasks in task_lists
            for i in range(tasks.size())
        )
        return max(
            task.inputMetrics().recordsRead() + task.shuffleReadMetrics().recordsRead()
            for task in task_metrics
        )

    def sorts_by(self, column: str) -> bool:
        """Return whether any write plan sorts ascending by the column. Requires at least one write."""
        assert self.writes
        return any(re.search(rf"{column}#\d+L? ASC", plan) for plan in self.writes)


def _next_stage_id(spark: SparkSession) -> int:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    spark.range(1, numPartitions=1).collect()
    sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    return max(sc.statusTracker().getJobInfo(job_id).stageIds) + 1


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield a TaskMetrics object that is populated when the block exits."""
    sc = spark.sparkContext
    metrics = TaskMetrics()
    first_stage_id = _next_stage_id(spark)
    sql_store = spark._jsparkSession.sharedState().statusStore()
    first_execution_id = sql_store.executionsList().last().executionId()
    yield metrics
    for stage_id in filter(
        sc.statusTracker().getStageInfo, range(first_stage_id, _next_stage_id(spark))
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_bytes += stage.outputBytes()
        if stage.shuffleWriteRecords() or stage.shuffleReadRecords():
            metrics.shuffle_stages.append(stage_id)
    executions = map(
        sql_store.execution,
        range(first_execution_id, sql_store.executionsList().last().executionId()),
    )
    plans = (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    metrics.writes = [plan for plan in plans if "WriteFiles" in plan]
