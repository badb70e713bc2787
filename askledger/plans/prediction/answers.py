"""Predict answer failures and failure types using models trained on evaluated answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import FAIL, FAILURE_TYPES, PASS
from askledger.functions.labels import is_one_of, build_tags
from askledger.functions.outcomes import (
    is_answered,
    has_final_evaluation,
    has_evaluation,
)
from askledger.functions.rates import safe_percent
from askledger.functions.text import stem_set
from askledger.operators.learning import cross_fit, ranking_quality
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.workspace import ensure_parallelism


def predict_answer_failure(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Estimate each answer's failure probability so reviewers can check the riskiest first."""
    answers = read_table(spark, data, "test_results").filter(is_answered())
    examples = _with_features(answers, "category", "source_type").select(
        "test_id",
        "question",
        "evaluation",
        "features",
        F.col("evaluation").alias("label"),
    )
    scored = cross_fit(examples, "question", [FAIL, PASS]).select(
        "test_id", "evaluation", F.col("probabilities")[0].alias("fail_probability")
    )
    metrics = ranking_quality(
        scored, "fail_probability", F.when(has_final_evaluation(), has_evaluation(FAIL))
    )
    Outputs(spark, output_dir).write_reports(answer_failure_quality=metrics)
    return scored


def predict_failure_type(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Predict each failed test's failure type so that tests without a valid one can be routed."""
    failed = read_table(spark, data, "test_results").filter(has_evaluation(FAIL))
    examples = _with_features(failed, "category", "chatbot_result").select(
        "test_id",
        "question",
        "failure_type",
        "features",
        F.col("failure_type").alias("label"),
    )
    argmax_position = F.array_position(
        "probabilities", F.array_max("probabilities")
    ).cast("int")
    predicted = cross_fit(examples, "question", FAILURE_TYPES, balanced=True).select(
        "test_id",
        "failure_type",
        F.element_at(F.lit(list(FAILURE_TYPES)), argmax_position).alias(
            "predicted_failure_type"
        ),
    )

    correct_count = F.count_if(F.col("predicted_failure_type") == F.col("failure_type"))
    recall = safe_percent(correct_count, F.count("*"))
    metrics = (
        predicted.filter(is_one_of("failure_type", *FAILURE_TYPES))
        .groupBy("failure_type")
        .agg(F.count("*").alias("labelled_count"), recall.alias("recall"))
    )
    Outputs(spark, output_dir).write_reports(failure_type_quality=metrics)
    return predicted


def _with_features(tests: DataFrame, *categorical_columns: str) -> DataFrame:
    """Add a `features` array for each answer.

    Features cover stem overlap with the question, answer length and suffix, the given categorical
    columns, and the stems that appear only in the answer.
    """
    answer = F.coalesce("answer_raw", F.lit(""))
    stems = ensure_parallelism(tests).withColumns(
        {"asked": stem_set("question"), "said": stem_set(answer)}
    )
    overlap_count = F.size(F.array_intersect("asked", "said"))
    feature_tags = build_tags(
        echoed=F.least(overlap_count, F.lit(6)),
        echoed_share=F.floor(8 * overlap_count / (F.size("asked") + 1)),
        length=F.floor(3 * F.log2(F.length(answer) + 1)),
        words=F.floor(3 * F.log2(F.size("said") + 1)),
        last_character=F.right(answer, F.lit(1)),
        ending=F.right(answer, F.lit(4)),
        **{name: F.col(name) for name in categorical_columns},
    )
    return stems.withColumn(
        "features", F.concat(feature_tags, F.array_except("said", "asked"))
    )
