"""Reports on unanswered questions and test coverage of the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import FAIL
from askledger.functions.labels import first_matching_label
from askledger.functions.outcomes import (
    is_answered,
    is_collected,
    has_evaluation,
    is_unanswered,
)
from askledger.functions.rates import safe_percent
from askledger.operators.corpus import with_question_key
from askledger.operators.dedup import top_k
from askledger.operators.joins import lookup
from askledger.operators.screening import is_ready
from askledger.sources.inputs import InputSource, read_corpus, read_table


def knowledge_gap_ranking(
    spark: SparkSession, data: InputSource, per_category: int = 20
) -> DataFrame:
    """Rank the most frequently unanswered questions in each category."""
    unanswered_tests = _read_keyed_tests(spark, data).filter(is_unanswered())
    gaps = unanswered_tests.groupBy("category", "question_norm").agg(
        F.min_by("question", "test_id").alias("example_question"),
        F.count("*").alias("no_match_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.max("batch_id").alias("last_batch_id"),
    )
    order_by = [F.desc("no_match_count"), "question_norm"]
    ranked = top_k(gaps, ["category"], order_by, per_category, "gap_rank")
    return ranked.select("category", "gap_rank", *gaps.columns[1:])


def gaps_met_by_candidates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Show whether an answer is ready, pending or unproposed for each question still unanswered."""
    responses = _read_keyed_tests(spark, data).filter(
        (is_answered() | is_unanswered()) & F.isnotnull("batch_id")
    )
    history = responses.groupBy("question_norm").agg(
        F.max(F.struct("batch_id", "test_id", is_unanswered().alias("is_gap"))).alias(
            "latest"
        ),
        F.count_if(is_unanswered()).alias("no_match_count"),
    )
    candidates = with_question_key(
        read_table(spark, data, "qa_candidates"), "question_raw"
    )
    candidate_summary = candidates.groupBy("question_norm").agg(
        F.count("*").alias("proposed"),
        F.min(F.when(is_ready(), F.col("row_ord"))).alias("ready_row_ord"),
    )
    status = first_matching_label(
        ready=F.isnotnull("ready_row_ord"),
        pending=F.isnotnull("proposed"),
        otherwise="unproposed",
    )
    return (
        history.filter("latest.is_gap")
        .join(candidate_summary, "question_norm", "left")
        .select(
            "question_norm",
            F.col("latest.test_id").alias("last_test_id"),
            "no_match_count",
            F.zeroifnull("proposed").alias("candidate_count"),
            "ready_row_ord",
            status.alias("status"),
        )
    )


def corpus_test_coverage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count tested, unanswered and failed corpus questions per year and category."""
    test_outcomes = (
        _read_keyed_tests(spark, data)
        .filter(is_collected())
        .groupBy("question_norm")
        .agg(
            F.bool_or(is_unanswered()).alias("missed"),
            F.bool_or(is_answered() & has_evaluation(FAIL)).alias("failed"),
        )
    )
    return (
        lookup(
            with_question_key(read_corpus(spark, data)),
            test_outcomes,
            ["question_norm"],
        )
        .groupBy("source_db", "category")
        .agg(
            F.count("*").alias("corpus_count"),
            F.count("missed").alias("tested_count"),
            F.count_if("missed").alias("no_match_count"),
            F.count_if("failed").alias("failed_count"),
        )
        .withColumn(
            "tested_rate", safe_percent(F.col("tested_count"), F.col("corpus_count"))
        )
    )


def _read_keyed_tests(spark: SparkSession, data: InputSource) -> DataFrame:
    """Read the test results that have a non-empty normalized question key."""
    return with_question_key(read_table(spark, data, "test_results")).filter(
        F.col("question_norm") != ""
    )
