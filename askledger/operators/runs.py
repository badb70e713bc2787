"""Sessionize each collector's attempts into runs separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askledger.functions.dates import floor_minutes
from askledger.functions.outcomes import is_collected

MAX_PAUSE_MINUTES = 10
_SUM_COLUMNS = ("attempt_count", "failure_count", "busy_ms")


def build_partial_runs(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate attempts by collector and time bucket; a bucket is too short to span two runs."""
    time_bucket = floor_minutes("started_at", MAX_PAUSE_MINUTES).alias("slot")
    return (
        attempts.groupBy("collector_id", time_bucket)
        .agg(
            F.min("started_at").alias("run_start"),
            F.max("started_at").alias("run_end"),
            F.count("*").alias("attempt_count"),
            F.count_if(~is_collected()).alias("failure_count"),
            F.zeroifnull(F.sum("duration_ms")).alias("busy_ms"),
        )
        .drop("slot")
    )


def merge_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge partial and existing runs that overlap or are at most `MAX_PAUSE_MINUTES` apart.

    Each collector's window partition is bounded by the time range, regardless of attempt volume.
    """
    window = Window.partitionBy("collector_id").orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.col("run_start") > max_previous_end + F.expr(
        f"interval {MAX_PAUSE_MINUTES} minutes"
    )
    return (
        partial_runs.withColumn("after_pause", is_new_run)
        .withColumn("run", F.count_if("after_pause").over(window))
        .groupBy("collector_id", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *(F.sum(column).alias(column) for column in _SUM_COLUMNS),
        )
        .drop("run")
    )
