"""Outcome analysis for retests and repeated questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.labels import first_matching_label
from askledger.functions.outcomes import outcome
from askledger.functions.rates import safe_percent
from askledger.operators.graph import resolve_roots
from askledger.operators.joins import semi_join, lookup, union_by_name
from askledger.operators.ordered import previous_non_null, with_running_aggregates
from askledger.sources.inputs import InputSource, read_table


def retest_before_after(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare retests with the tests they repeat to show which follow-up actions worked."""
    results = read_table(spark, data, "test_results")
    retests = results.filter(F.col("retest_of_test_id") != F.col("test_id")).select(
        F.col("retest_of_test_id").alias("test_id"), outcome().alias("after")
    )
    originals = results.select(
        "test_id", "failure_type", "action_required", outcome().alias("before_outcome")
    )
    resolved_count = F.col("retest_count") - F.col("after_open")
    return (
        lookup(retests, originals, ["test_id"], "inner")
        .groupBy("failure_type", "action_required", "before_outcome")
        .agg(
            F.count("*").alias("retest_count"),
            *(
                F.count_if(F.col("after") == name).alias(f"after_{name}")
                for name in ("pass", "fail", "gap", "open")
            ),
        )
        .withColumn("pass_rate", safe_percent(F.col("after_pass"), resolved_count))
    )


def question_transitions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find tests whose outcome differs from the question's previous one, ignoring open tests."""
    resolved_tests = (
        read_table(spark, data, "test_results")
        .select("test_id", "batch_id", "question", outcome().alias("outcome"))
        .filter(F.isnotnull("batch_id") & (F.col("outcome") != "open"))
    )
    previous_test = previous_non_null(F.struct("test_id", "outcome"))
    direction = first_matching_label(
        regressed=F.col("before.outcome") == "pass",
        mended=F.col("outcome") == "pass",
        otherwise="shifted",
    )
    return (
        with_running_aggregates(
            resolved_tests, ["question"], ["batch_id", "test_id"], before=previous_test
        )
        .filter(F.col("outcome") != F.col("before.outcome"))
        .select(
            *resolved_tests.columns,
            F.col("before.test_id").alias("previous_test_id"),
            F.col("before.outcome").alias("previous_outcome"),
            direction.alias("direction"),
        )
    )


def retest_chains(spark: SparkSession, data: InputSource) -> DataFrame:
    """Resolve each test to the root of its retest chain, at any depth, and flag cycles."""
    results = read_table(spark, data, "test_results")
    edges = results.select(
        F.col("test_id").alias("node"), F.col("retest_of_test_id").alias("parent")
    ).dropna()
    existing_ids = results.select(F.col("test_id").alias("parent"))
    paths = resolve_roots(semi_join(edges, existing_ids, ["parent"]))

    roots = (
        paths.groupBy("root")
        .agg((F.count("*") + 1).alias("family_size"))
        .join(results.select(F.col("test_id").alias("root"), "evaluation"), "root")
    )
    chain_members = union_by_name(
        lookup(paths, roots, ["root"]),
        roots.withColumns({"node": F.col("root"), "depth": F.lit(0)}),
    ).select(
        F.col("node").alias("test_id"),
        F.struct("root", "evaluation", "depth", "family_size").alias("chain"),
    )
    singleton_chain = F.struct(
        F.col("test_id").alias("root"),
        "evaluation",
        F.lit(0).alias("depth"),
        F.lit(1).alias("family_size"),
    )
    joined = results.join(chain_members, "test_id", "left")
    return joined.withColumn("chain", F.coalesce("chain", singleton_chain)).select(
        "test_id",
        F.col("chain.root").alias("root_test_id"),
        F.col("chain.evaluation").alias("root_evaluation"),
        F.col("chain.depth").cast("int").alias("depth"),
        "chain.family_size",
        F.isnull("chain.root").alias("in_loop"),
    )
