"""Read-only checks of the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import (
    ANSWERED,
    DB_GAP,
    EVALUATIONS,
    FAIL,
    FAILURE_TYPES,
    LENGTH_LIMITS,
    NO_MATCH,
    PASS,
)
from askledger.functions.labels import all_matching_labels, is_one_of
from askledger.functions.outcomes import (
    is_collected,
    has_final_evaluation,
    has_evaluation,
)
from askledger.operators import checks
from askledger.operators.joins import union_by_name
from askledger.operators.profile import summarize_duplicates
from askledger.schemas import LOAD_KEY
from askledger.sources.inputs import InputSource, read_table


def outcome_consistency_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the tests whose result, verdict and failure type contradict each other."""
    findings = all_matching_labels(
        unknown_result=is_collected()
        & ~is_one_of("chatbot_result", ANSWERED, NO_MATCH),
        judged_uncollected=~is_collected() & has_final_evaluation(),
        pass_without_answer=is_one_of("chatbot_result", NO_MATCH)
        & has_evaluation(PASS),
        gap_on_answered=is_one_of("chatbot_result", ANSWERED)
        & is_one_of("failure_type", DB_GAP),
        fail_without_type=has_evaluation(FAIL) & F.isnull("failure_type"),
        unknown_failure_type=~F.col("failure_type").isin(*FAILURE_TYPES),
    )
    results = read_table(spark, data, "test_results")
    return results.select("test_id", F.explode(findings).alias("finding"), "batch_id")


def check_retest_links(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the planned or stored retests that reference a test id missing from both tables."""
    link_columns = "test_id", "retest_of_test_id"
    tests = union_by_name(
        *(
            read_table(spark, data, name).select(
                F.lit(name).alias("source_table"), *link_columns
            )
            for name in ("test_plan", "test_results")
        )
    )
    orphans = checks.check_foreign_key(tests, "retest_of_test_id", tests, "test_id")
    return orphans.groupBy("source_table", *link_columns).agg(
        F.count("*").alias("row_count")
    )


def check_results_constraints(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the stored rows that violate each constraint a database would enforce."""
    results = read_table(spark, data, "test_results")
    rules = [
        *checks.not_null("test_id", "question"),
        *checks.in_domain("evaluation", EVALUATIONS),
        *checks.max_length(LENGTH_LIMITS),
    ]

    def count_duplicates(rule_name: str, *keys: str) -> DataFrame:
        summary = summarize_duplicates(results.dropna(subset=list(keys)), keys)
        count = summary.select(F.col("duplicate_count").alias("breach_count"))
        return checks.as_violations(count, rule_name, keys[-1], "breach_count")

    orphan_count = checks.check_foreign_key(
        results, "retest_of_test_id", results, "test_id"
    ).agg(F.count("*").alias("breach_count"))
    return union_by_name(
        checks.count_violations(results, rules),
        count_duplicates("primary_key", "test_id"),
        count_duplicates("unique_pair", *LOAD_KEY),
        checks.as_violations(
            orphan_count, "foreign_key", "retest_of_test_id", "breach_count"
        ),
    )
