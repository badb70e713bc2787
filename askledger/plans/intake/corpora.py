"""Combine the yearly corpora of known questions and publish the next corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from askledger.operators.corpus import (
    CORPUS_ORDER,
    flag_existing,
    source_label,
    with_question_key,
)
from askledger.operators.dedup import keep_first_flagged
from askledger.operators.ordered import (
    assign_row_ord_after,
    running_row_number,
    with_running_aggregates,
)
from askledger.operators.screening import (
    clean_candidates,
    flag_reviewed,
    ready_rows,
    survives,
)
from askledger.schemas import build_schema
from askledger.sources.appends import append_reconciled
from askledger.sources.inputs import (
    InputSource,
    list_corpus_years,
    read_corpus,
    read_table,
    read_verdicts,
)
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.tables import Layout
from askledger.workspace import materialize

PUBLISHED_LAYOUT = Layout(
    build_schema(
        "question_norm",
        "row_ord",
        "qa_id",
        "question",
        "answer",
        "source_db",
        candidate_row_ord=LongType(),
    )
)


def combine_corpora(spark: SparkSession, data: InputSource) -> DataFrame:
    """Union the yearly corpora and number the rows from 1, earliest year first."""
    numbered = with_running_aggregates(
        read_corpus(spark, data), [], CORPUS_ORDER, corpus_position=running_row_number()
    )
    return numbered.select(
        *CORPUS_ORDER, "corpus_position", "category", "question", "answer"
    )


def known_keys(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the distinct known questions with their first occurrence and row count per year."""
    yearly_counts = {
        f"rows_{year}": F.count_if(F.col("source_db") == source_label(year))
        for year in list_corpus_years(spark, data)
    }
    return (
        with_question_key(read_corpus(spark, data))
        .groupBy("question_norm")
        .agg(
            F.min(F.struct(*CORPUS_ORDER, "question")).alias("first"),
            *(count.alias(name) for name, count in yearly_counts.items()),
        )
        .select(
            "question_norm",
            "first.source_db",
            F.col("first.row_ord").alias("first_row_ord"),
            F.col("first.question").alias("first_question"),
            *yearly_counts,
        )
    )


def promote_ready_candidates(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    year: int | None = None,
) -> DataFrame:
    """Publish ready candidates that pass screening to corpus_YEAR, deduplicated by question.

    `year` defaults to the year after the latest corpus. Reruns append only new questions.
    Row numbering restarts in each candidate list, so the table has its own `row_ord` sequence that
    continues from the last publication. The returned rows use the candidate's `row_ord` instead.
    """
    year = year or list_corpus_years(spark, data)[-1] + 1
    corpus_table = Outputs(spark, output_dir).table(f"corpus_{year}", PUBLISHED_LAYOUT)

    ready_candidates = ready_rows(read_table(spark, data, "qa_candidates"))
    flagged = flag_reviewed(
        flag_existing(ready_candidates, read_corpus(spark, data)),
        read_verdicts(spark, data),
    )
    entries = clean_candidates(
        flagged.filter(survives() & (F.col("question_norm") != ""))
    ).select(
        "question_norm",
        "row_ord",
        "qa_id",
        F.col("question_raw").alias("question"),
        F.col("answer_clean").alias("answer"),
        F.lit(source_label(year)).alias("source_db"),
    )
    deduplicated = keep_first_flagged(
        entries, corpus_table.read(), ["question_norm"], "is_published"
    )
    new_rows = materialize(deduplicated.filter(~F.col("is_published")))
    new_rows = new_rows.withColumnRenamed("row_ord", "candidate_row_ord")
    append_reconciled(
        corpus_table,
        assign_row_ord_after(corpus_table.read(), new_rows, ["candidate_row_ord"]),
    )
    result = corpus_table.read().withColumn("row_ord", F.col("candidate_row_ord"))
    return result.drop("candidate_row_ord")
