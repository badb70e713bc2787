"""Quality metrics broken down by outcome, category, time and scoring policy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askledger.functions.outcomes import is_collected
from askledger.functions.rates import safe_percent
from askledger.operators.joins import union_by_name
from askledger.operators.kpi import (
    accuracy,
    kpi_summary,
    count_aggregations,
    with_rates,
)
from askledger.sources.inputs import InputSource, read_table

# Grouping sets other than the grand total, ordered by grouping id.
_GRAINS = {
    "batch_category": ["batch_id", "category"],
    "batch": ["batch_id"],
    "category": ["category"],
}


def outcome_matrix(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cross-tabulate chatbot result and verdict per batch, to separate gaps from wrong answers."""
    keys = ["batch_id", "chatbot_result", "evaluation"]
    counts = read_table(spark, data, "test_results").groupBy(*keys).count()
    return (
        counts.groupingSets([keys, ["batch_id"]], *keys)
        .agg((F.grouping_id() > 0).alias("is_total"), F.sum("count").alias("cnt"))
        .select("batch_id", "is_total", "chatbot_result", "evaluation", "cnt")
    )


def kpi_by_category(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute rates by batch and category, deriving subtotal rates from the summed counts."""
    keys = "batch_id", "category"
    counts = (
        read_table(spark, data, "test_results")
        .groupBy(*keys)
        .agg(*count_aggregations())
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name not in keys
    ]
    grain = F.get(F.lit(list(_GRAINS)), F.grouping_id().cast("int"))
    totals = union_by_name(
        counts.groupingSets(list(_GRAINS.values()), *keys).agg(
            grain.alias("grain"), *sums
        ),
        counts.agg(F.lit("all").alias("grain"), *sums),
    )
    return with_rates(totals).select(
        "grain",
        *keys,
        "total_count",
        "answered_count",
        "db_coverage_rate",
        "answer_accuracy",
        "evaluation_progress_rate",
    )


def kpi_trend(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute batch-over-batch changes in coverage and accuracy for each category."""
    results = read_table(spark, data, "test_results").filter(
        is_collected() & F.isnotnull("batch_id")
    )
    # Each window partition has one row per month, regardless of the category's test count.
    window = Window.partitionBy("category").orderBy("batch_id")

    def compute_delta(rate: str) -> Column:
        return F.round(F.col(rate) - F.lag(rate).over(window), 2)

    passed, failed = (
        F.sum(f"answered_{verdict}_count").over(window) for verdict in ("pass", "fail")
    )
    return kpi_summary(results, ["category", "batch_id"]).select(
        "category",
        "batch_id",
        F.lag("batch_id").over(window).alias("previous_batch_id"),
        "db_coverage_rate",
        "answer_accuracy",
        compute_delta("db_coverage_rate").alias("coverage_change"),
        compute_delta("answer_accuracy").alias("accuracy_change"),
        accuracy(passed, failed).alias("accuracy_to_date"),
    )


def accuracy_by_policy(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare accuracy when gaps count as wrong answers or PARTIAL counts as a final verdict."""
    passed = F.col("answered_pass_count")
    failed = F.col("answered_fail_count")
    partial = F.col("answered_partial_count")
    evaluated = passed + failed + partial
    return kpi_summary(
        read_table(spark, data, "test_results").filter(is_collected())
    ).select(
        "batch_id",
        partial.alias("partial_count"),
        "gap_fail_count",
        "answer_accuracy",
        accuracy(passed, failed + F.col("gap_fail_count")).alias("accuracy_with_gaps"),
        accuracy(passed, failed + partial).alias("accuracy_partial_fails"),
        accuracy(passed + partial, failed).alias("accuracy_partial_passes"),
        safe_percent(evaluated, F.col("answered_count")).alias("progress_with_partial"),
    )
