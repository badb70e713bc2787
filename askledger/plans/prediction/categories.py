"""Predict a question's category from its tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.rates import safe_percent
from askledger.functions.text import stem_set
from askledger.operators.dedup import keep_first
from askledger.operators.joins import lookup
from askledger.operators.learning import vote_by_tokens
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.workspace import materialize


def predict_category(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Predict each test's category from all other questions, to fill in or verify its label.

    Each distinct question is one training example, labelled with its most frequent category.
    """
    results = read_table(spark, data, "test_results")
    label_counts = results.groupBy("question", F.col("category").alias("label")).count()
    questions = keep_first(
        label_counts, ["question"], [F.isnull("label"), -F.col("count"), "label"]
    )
    examples = materialize(
        questions.withColumns(
            {"id": F.monotonically_increasing_id(), "tokens": stem_set("question")}
        )
    )
    predictions = vote_by_tokens(examples).select(
        "question", F.col("prediction").alias("predicted_category")
    )
    tests = results.select("test_id", "category", "question")
    predicted = materialize(lookup(tests, predictions, ["question"]).drop("question"))

    correct_count = F.count_if(F.col("predicted_category") == F.col("category"))
    metrics = predicted.agg(
        F.count("category").alias("labelled_count"),
        safe_percent(correct_count, F.count("category")).alias("accuracy"),
    )
    Outputs(spark, output_dir).write_reports(category_quality=metrics)
    return predicted
