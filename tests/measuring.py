"""Helpers for measuring the cost of an action from the Spark session's stage metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object], metric_name: str
) -> list[int]:
    """Return a metric such as 'inputRecords' for each stage that starts while `action` runs."""
    scala_context = spark._jsc.sc()
    start_marker_id = _run_marker_stage(spark)
    action()
    end_marker_id = _run_marker_stage(spark)
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_marker_id + 1, end_marker_id),
    )
    stages = map(scala_context.statusStore().lastStageAttempt, stage_ids)
    return [getattr(stage, metric_name)() for stage in stages]


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that `action` reads from input files, checkpoints and saved tables."""
    return sum(collect_stage_metrics(spark, action, "inputRecords"))


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a single-stage job, wait for the listener bus to drain, and return the stage ID."""
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "marker")
    spark.range(1, numPartitions=1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup("marker"))).stageIds)
