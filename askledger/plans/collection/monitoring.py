"""Collection metrics based on the attempt log rather than stored results alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.dates import format_year_month
from askledger.functions.outcomes import is_collected, has_final_evaluation
from askledger.functions.rates import safe_percent
from askledger.operators.joins import union_by_name
from askledger.operators.logs import (
    summarize_attempts_per_test,
    get_failed_collections,
    get_planned_tests,
)
from askledger.sources.inputs import InputSource, read_table

PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def true_collection_rate(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each batch's collection success rate per attempt and per test, including retries."""
    attempt_stats = summarize_attempts_per_test(
        read_table(spark, data, "collection_attempts")
    )
    test_batches = get_planned_tests(read_table(spark, data, "test_plan"), "batch_id")

    has_test_id = F.isnotnull("test_id")
    attempt_count = F.sum("attempt_count")
    success_count = F.sum("success_count")
    test_count = F.count("test_id")
    collected_count = F.count_if(has_test_id & (F.col("success_count") > 0))
    return (
        attempt_stats.join(test_batches, "test_id", "left")
        .groupBy("batch_id")
        .agg(
            attempt_count.alias("attempt_count"),
            success_count.alias("success_count"),
            safe_percent(success_count, attempt_count).alias("attempt_success_rate"),
            test_count.alias("test_count"),
            F.count_if(has_test_id & (F.col("attempt_count") > 1)).alias(
                "retried_tests"
            ),
            F.count_if(has_test_id & F.col("first_try_succeeded")).alias(
                "first_try_tests"
            ),
            collected_count.alias("collected_tests"),
            safe_percent(collected_count, test_count).alias("test_success_rate"),
        )
    )


def failed_collections(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the tests that were attempted but never collected, with their last error."""
    attempts = read_table(spark, data, "collection_attempts")
    return get_failed_collections(attempts, read_table(spark, data, "test_plan"))


def plan_to_verdict_funnel(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count each batch's planned tests that were attempted, collected, exported, stored and evaluated."""
    always_true = F.lit(True)
    stage_flags_by_table = {
        "collection_attempts": {"tried": always_true, "collected": is_collected()},
        "test_sheet": {"exported": always_true},
        "test_results": {"stored": always_true, "judged": has_final_evaluation()},
    }
    stages = [stage for flags in stage_flags_by_table.values() for stage in flags]
    stage_events = union_by_name(
        *(
            read_table(spark, data, table).withColumns(flags).select("test_id", *flags)
            for table, flags in stage_flags_by_table.items()
        )
    )
    stages_per_test = stage_events.groupBy("test_id").agg(
        *(F.bool_or(stage).alias(stage) for stage in stages)
    )
    is_unrecorded = F.col("collected") & F.isnull("exported") & F.isnull("stored")
    return (
        get_planned_tests(read_table(spark, data, "test_plan"), "batch_id")
        .join(stages_per_test, "test_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("planned_count"),
            *(F.count_if(stage).alias(f"{stage}_count") for stage in stages),
            F.count_if(is_unrecorded).alias("unrecorded_count"),
        )
    )


def response_time_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate collection latency percentiles by month and status, for tuning timeouts."""
    timed_attempts = read_table(spark, data, "collection_attempts").filter(
        F.isnotnull("duration_ms")
    )
    distinct_attempts = timed_attempts.select(
        "attempt_id",
        format_year_month("started_at").alias("started_month"),
        "collection_status",
        "duration_ms",
    ).distinct()
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("duration_ms", quantiles, _PERCENTILE_ACCURACY)
    return distinct_attempts.groupBy("started_month", "collection_status").agg(
        F.count("*").alias("attempt_count"),
        *(
            estimates[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )
