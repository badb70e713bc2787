"""Approximate counts using fixed-size sketches, which avoid shuffling the input rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askledger.operators.corpus import with_question_key
from askledger.sources.inputs import InputSource, read_table

# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A question is a heavy hitter if it appears in at least one out of this many rows.
HEAVY_HITTER_DENOMINATOR = 1000

# Using 20x as many counters keeps the count error below a quarter of the heavy-hitter threshold.
_MAX_TRACKED_ITEMS = 20 * HEAVY_HITTER_DENOMINATOR
_MERGE_GROUPS = 1024


def distinct_questions_approx(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate per-batch and cumulative distinct question counts with HyperLogLog."""
    tests = with_question_key(
        read_table(spark, data, "test_results").filter(F.isnotnull("batch_id"))
    )
    # Hash the questions first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("question_norm"), DISTINCT_SKETCH_BITS)
    batches = tests.groupBy("batch_id").agg(
        F.count("*").alias("test_count"), sketch.alias("keys")
    )
    # An unpartitioned window is safe here: there is only one sketch per month.
    cumulative_sketch = F.hll_union_agg("keys").over(Window.orderBy("batch_id"))
    return batches.select(
        "batch_id",
        "test_count",
        F.hll_sketch_estimate("keys").alias("distinct_questions"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def frequent_questions_approx(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the questions that appear in at least 0.1% of the sheet rows, with approximate counts.

    The threshold allows for sketch error, so there are no false negatives, but slightly rarer
    questions may be included. Per-partition sketches are merged in groups so that no single task
    has to merge them all.
    """
    sheet = read_table(spark, data, "test_sheet")
    threshold = 0.75 * sheet.count() / HEAVY_HITTER_DENOMINATOR
    return (
        with_question_key(sheet)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k(question_norm, {_MAX_TRACKED_ITEMS}, {_MAX_TRACKED_ITEMS})"
            ).alias("frequent")
        )
        .select(F.inline("frequent"))
        .groupBy(F.col("item").alias("question_norm"))
        .agg(F.sum("count").alias("estimated_count"))
        .filter(F.col("estimated_count") >= threshold)
    )
