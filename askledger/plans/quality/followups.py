"""Work queues for the reviewers who evaluate and correct answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import FAIL, INCOMPLETE_ANSWER, OUTDATED_ANSWER, PASS, WRONG_MATCH
from askledger.functions.outcomes import (
    is_answered,
    has_final_evaluation,
    has_evaluation,
)
from askledger.operators.corpus import corpus_entry
from askledger.operators.joins import lookup
from askledger.operators.ordered import (
    running_row_number,
    previous_non_null,
    with_running_aggregates,
)
from askledger.sources.inputs import InputSource, read_corpus, read_table
from askledger.sources.outputs import Folder, Outputs


def followup_queue(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Write one work item per failed test, routed by failure type where a route is defined."""
    failed_tests = read_table(spark, data, "test_results").filter(has_evaluation(FAIL))
    queue = lookup(
        failed_tests, read_table(spark, data, "failure_routes"), ["failure_type"]
    ).select(
        "test_id",
        "batch_id",
        "category",
        "question",
        "chatbot_result",
        "failure_type",
        "action_required",
        "follow_up",
    )
    return Outputs(spark, output_dir).publish("followup_queue", queue)


def answers_to_revise(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the answers that failed tests, with their test counts and corpus entries.

    Results are grouped by answer because revising one answer can fix many tests.
    """
    evaluated_tests = read_table(spark, data, "test_results").filter(
        is_answered() & has_final_evaluation() & (F.col("answer_raw") != "")
    )
    failure_types = {
        "wrong_match_count": WRONG_MATCH,
        "outdated_count": OUTDATED_ANSWER,
        "incomplete_count": INCOMPLETE_ANSWER,
    }
    answer_stats = evaluated_tests.groupBy("answer_raw").agg(
        F.count_if(has_evaluation(PASS)).alias("pass_count"),
        F.count_if(has_evaluation(FAIL)).alias("fail_count"),
        F.count_distinct(F.when(has_evaluation(FAIL), F.col("question"))).alias(
            "failed_questions"
        ),
        *(
            F.count_if(
                has_evaluation(FAIL) & (F.col("failure_type") == failure_type)
            ).alias(name)
            for name, failure_type in failure_types.items()
        ),
    )
    entries = (
        read_corpus(spark, data)
        .groupBy(F.col("answer").alias("answer_raw"))
        .agg(F.min(corpus_entry()).alias("entry"))
    )
    failed_answers = answer_stats.filter(F.col("fail_count") > 0)
    return failed_answers.join(entries, "answer_raw", "left").select(
        *answer_stats.columns, "entry.*"
    )


def evaluation_backlog(spark: SparkSession, data: InputSource) -> DataFrame:
    """List answers awaiting a final evaluation, each with the previous one for its question.

    The previous evaluation comes from an earlier batch; `same_answer` indicates whether it could
    be reused.
    """
    answers = read_table(spark, data, "test_results").filter(
        is_answered() & (~has_final_evaluation() | F.isnotnull("batch_id"))
    )
    final_result = F.when(
        has_final_evaluation(), F.struct("test_id", "evaluation", "answer_raw")
    )
    # Pending tests sort first within a batch, so they only see evaluations from earlier batches.
    order_by = ["batch_id", has_final_evaluation(), "test_id"]
    same_answer = F.col("answer_raw").eqNullSafe(F.col("precedent.answer_raw"))
    return (
        with_running_aggregates(
            answers, ["question"], order_by, precedent=previous_non_null(final_result)
        )
        .filter(~has_final_evaluation())
        .select(
            "test_id",
            "batch_id",
            "category",
            "evaluation",
            F.col("precedent.test_id").alias("previous_test_id"),
            F.col("precedent.evaluation").alias("previous_evaluation"),
            F.when(F.isnotnull("precedent"), same_answer).alias("same_answer"),
        )
    )


def evaluation_sample(
    spark: SparkSession, data: InputSource, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample the answers awaiting a final evaluation, stratified by batch and category.

    Each stratum contributes 1 / `one_in` of its rows, rounded up. The sample depends only on the
    test ids and `seed`, not on row order or partitioning.
    """
    strata_keys = ["batch_id", "category"]
    results = read_table(spark, data, "test_results")
    eligible = results.filter(is_answered() & ~has_final_evaluation()).select(
        "test_id", *strata_keys
    )
    strata_sizes = eligible.groupBy(*strata_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sort_hash = F.xxhash64(F.lit(seed), "test_id")
    ranked = with_running_aggregates(
        eligible, strata_keys, [sort_hash, "test_id"], draw=running_row_number()
    )
    is_sampled = (F.col("draw") - 1) * one_in < F.col("stratum_size")
    return lookup(ranked, strata_sizes, strata_keys).filter(is_sampled).drop("draw")
