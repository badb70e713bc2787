"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import functions as F

from askledger.operators.dedup import duplicate_rows
from askledger.operators.joins import flag_present, new_rows_only
from askledger.operators.ordered import running_row_number, with_running_aggregates
from askledger.plans import collection, intake, knowledge, loading, quality
from askledger.session import temporary_settings

# Lower the thresholds so that Spark plans small tables as if they were large.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).otherwise("hot")
    return spark.range(0, 90_000, 1, 8).select(
        F.col("id").alias("row_ord"), key.alias("key")
    )


def test_quality_report_scans_four_columns_once(spark, small_tables, plan_of):
    plan = plan_of(quality.quality_report(spark, small_tables))
    columns = "batch_id:string,chatbot_result:string,evaluation:string,collection_status:string"
    assert plan.count("ReadSchema") == plan.count(f"ReadSchema: struct<{columns}>") == 1


def test_filters_are_pushed_down_to_scan(spark, small_tables, plan_of):
    plan = plan_of(quality.failure_breakdown(spark, small_tables))
    assert "PushedFilters: [EqualNullSafe(evaluation,FAIL)]" in plan


def test_preview_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        loading.preview_exports(spark, small_tables)
    )


@pytest.mark.parametrize(
    "job",
    [
        intake.match_exact,
        intake.intake_funnel,
        intake.combine_corpora,
        loading.check_against_stored,
        loading.profile_test_sheet,
        quality.evaluation_backlog,
        collection.plan_to_verdict_funnel,
        knowledge.corpus_test_coverage,
    ],
    ids=lambda job: job.__name__,
)
def test_relational_jobs_avoid_python_udfs_and_nested_loop_joins(
    spark, small_tables, plan_of, job
):
    plan = plan_of(job(spark, small_tables))
    assert not [
        name for name in ("Python", "Arrow", "Cartesian", "NestedLoop") if name in plan
    ]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: duplicate_rows(df, ["key"]),
        lambda df: flag_present(df, df, ["key"], "seen"),
        lambda df: new_rows_only(df, df.filter("key != 'hot'"), ["key"]),
    ],
    ids=["duplicate_rows", "flag_present", "new_rows_only"],
)
def test_skewed_join_partition_is_split(spark, plan_of, operator):
    with temporary_settings(spark, LARGE_DATA_CONF):
        joined_df = operator(make_skewed_df(spark))
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)


def test_row_numbering_distributes_skewed_group_across_partitions(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        numbered_df = with_running_aggregates(
            make_skewed_df(spark), ["key"], ["row_ord"], number=running_row_number()
        )
        by_partition = numbered_df.groupBy(F.spark_partition_id())
        partition_stats = by_partition.agg(F.count("*"), F.max("number")).collect()
    assert max(row_count for _, row_count, _ in partition_stats) < 90_000 / 10
    assert max(row_number for *_, row_number in partition_stats) == 30_000
