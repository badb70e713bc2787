"""Quality KPIs. Rates are derived from additive counts, so any grouping takes a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.domain import FAIL, PARTIAL, PASS, REVIEW
from askledger.functions.outcomes import (
    is_answered,
    is_collected,
    has_evaluation,
    is_unanswered,
)
from askledger.functions.rates import safe_percent

RATES = (
    "collection_success_rate",
    "db_coverage_rate",
    "answer_accuracy",
    "evaluation_progress_rate",
)


def count_aggregations() -> list[Column]:
    """Return the count aggregations shared by all reports. Spark prunes any that are unused."""
    conditions = {
        "collection_success_count": is_collected(),
        "answered_count": is_answered(),
        "no_match_count": is_unanswered(),
        "pass_count": has_evaluation(PASS),
        "fail_count": has_evaluation(FAIL),
        "review_count": has_evaluation(REVIEW),
        "answered_pass_count": is_answered() & has_evaluation(PASS),
        "answered_fail_count": is_answered() & has_evaluation(FAIL),
        "answered_review_count": is_answered() & has_evaluation(REVIEW),
        "answered_partial_count": is_answered() & has_evaluation(PARTIAL),
        "gap_fail_count": is_unanswered() & has_evaluation(FAIL),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return [F.count("*").alias("total_count"), *counts]


def accuracy(pass_count: Column, fail_count: Column) -> Column:
    """Return the pass percentage among answers with a final verdict, excluding missing answers."""
    return safe_percent(pass_count, pass_count + fail_count)


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add the four `RATES` columns to a DataFrame aggregated with `count_aggregations`."""
    pass_count = F.col("answered_pass_count")
    fail_count = F.col("answered_fail_count")
    answered_count = F.col("answered_count")
    return counts_df.withColumns(
        {
            "collection_success_rate": safe_percent(
                F.col("collection_success_count"), F.col("total_count")
            ),
            "db_coverage_rate": safe_percent(
                answered_count, answered_count + F.col("no_match_count")
            ),
            "answer_accuracy": accuracy(pass_count, fail_count),
            "evaluation_progress_rate": safe_percent(
                pass_count + fail_count, answered_count
            ),
        }
    )


def kpi_summary(results_df: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Compute all counts and rates per group. `results_df` may be batch or streaming."""
    return with_rates(results_df.groupBy(*by).agg(*count_aggregations()))
