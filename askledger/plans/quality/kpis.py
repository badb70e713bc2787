"""Monthly quality KPIs, ordered by batch. A rate is null when its denominator is zero."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import FAIL
from askledger.functions.outcomes import is_collected, has_evaluation
from askledger.operators.kpi import RATES, kpi_summary
from askledger.sources.inputs import InputSource, read_table


def quality_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report each batch's collection success, coverage, accuracy and evaluation progress.

    The pass, fail and review counts cover all rows in a batch. Accuracy and progress only include
    collected answers, so a question that the bot could not answer never lowers them.
    """
    return _select_ordered_by_batch(
        kpi_summary(read_table(spark, data, "test_results")),
        "total_count",
        "collection_success_count",
        "answered_count",
        "no_match_count",
        "pass_count",
        "fail_count",
        "review_count",
        *RATES,
    )


def evaluation_counts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count each batch's tests by evaluation, including unevaluated tests."""
    keys = "batch_id", "evaluation"
    counts = (
        read_table(spark, data, "test_results")
        .groupBy(*keys)
        .agg(F.count("*").alias("cnt"))
    )
    return counts.orderBy(*map(F.asc_nulls_last, keys))


def failure_breakdown(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count each batch's failed tests by failure type, most frequent first."""
    return (
        read_table(spark, data, "test_results")
        .filter(has_evaluation(FAIL))
        .groupBy("batch_id", "failure_type")
        .agg(F.count("*").alias("fail_count"))
        .orderBy(
            F.asc_nulls_last("batch_id"),
            F.desc("fail_count"),
            F.asc_nulls_last("failure_type"),
        )
    )


def collection_success(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the percentage of stored tests whose response was collected, per batch."""
    return _select_ordered_by_batch(
        kpi_summary(read_table(spark, data, "test_results")),
        "total_count",
        "collection_success_count",
        "collection_success_rate",
    )


def db_coverage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute how often the bot returned an answer, correct or not, per batch."""
    return _select_ordered_by_batch(
        kpi_summary(read_table(spark, data, "test_results")),
        "answered_count",
        "no_match_count",
        "db_coverage_rate",
    )


def answer_accuracy(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the pass rate of answers with a final evaluation, per batch."""
    return _select_ordered_by_batch(
        kpi_summary(read_table(spark, data, "test_results")),
        F.col("answered_pass_count").alias("pass_count"),
        "answered_fail_count",
        F.col("answered_review_count").alias("review_count"),
        "answer_accuracy",
    )


def evaluation_progress(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the percentage of answers with a final evaluation, per batch.

    Batches with no collected responses are omitted.
    """
    return _select_ordered_by_batch(
        kpi_summary(read_table(spark, data, "test_results").filter(is_collected())),
        F.col("answered_pass_count").alias("evaluated_pass_count"),
        F.col("answered_fail_count").alias("evaluated_fail_count"),
        F.col("answered_count").alias("answer_evaluation_target_count"),
        "evaluation_progress_rate",
    )


def _select_ordered_by_batch(summary: DataFrame, *columns: Column | str) -> DataFrame:
    return summary.select("batch_id", *columns).orderBy(F.asc_nulls_last("batch_id"))
