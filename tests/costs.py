"""Measures the cost of an action using stage metrics from Spark's status store."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics of its stages. No other jobs may run concurrently."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    # In a long-running session, the status store evicts skipped stages first.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return list(map(sc.statusStore().lastStageAttempt, retained_stage_ids))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of input records across its scans."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
