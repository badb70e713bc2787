"""Generate draft candidates for the next intake from failed tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.labels import first_matching_label
from askledger.functions.outcomes import outcome
from askledger.operators.corpus import corpus_entry, with_question_key
from askledger.operators.dedup import keep_last
from askledger.operators.identifiers import unused_prefix
from askledger.operators.joins import lookup, new_rows_only
from askledger.schemas import MANAGED_COLUMNS
from askledger.sources.inputs import (
    InputSource,
    read_corpus,
    read_optional_table,
    read_table,
)
from askledger.sources.outputs import Folder, Outputs
from askledger.workspace import materialize

_INHERITED_COLUMNS = ("source_type", "question", "answer_raw", "failure_type", "note")
_MANUAL_ENTRY_COLUMNS = ("answer_clean", "confirm_status", "answer_final")


def draft_candidates_from_failures(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Draft new and revised candidates from questions that still fail, for manual completion.

    Uses the latest decided test for each question and skips questions that already have a
    candidate. Wrong answers are written to `revise`, with the corpus row to correct if one exists.
    Unanswered questions are written to `new`, unless they are already in the corpus and the bot
    only failed to retrieve them.
    """
    key_cols = ["question_norm"]
    candidates = read_optional_table(spark, data, "qa_candidates")
    tests = with_question_key(read_table(spark, data, "test_results")).withColumn(
        "outcome", outcome()
    )
    decided_tests = tests.filter(
        "outcome != 'open' and batch_id is not null and question_norm != ''"
    )
    decided_tests = decided_tests.select(
        *key_cols, "test_id", "batch_id", "outcome", *_INHERITED_COLUMNS
    )
    failures = keep_last(decided_tests, key_cols, ["batch_id", "test_id"]).filter(
        "outcome != 'pass'"
    )
    unmatched_failures = new_rows_only(
        failures, with_question_key(candidates, "question_raw"), key_cols
    )
    corpus_entries = (
        with_question_key(read_corpus(spark, data))
        .groupBy(key_cols)
        .agg(F.min(corpus_entry()).alias("entry"))
    )

    is_wrong_answer = F.col("outcome") == "fail"
    id_prefix = unused_prefix(candidates.select("qa_id"), "DRAFT")
    drafts = lookup(unmatched_failures, corpus_entries, key_cols).filter(
        is_wrong_answer | F.isnull("entry")
    )
    drafts = drafts.select(
        F.col("test_id").alias("source_id"),
        F.concat(F.lit(id_prefix), "test_id").alias("qa_id"),
        first_matching_label(REVISE=is_wrong_answer, otherwise="NEW").alias(
            "change_type"
        ),
        "source_type",
        F.col("question").alias("question_raw"),
        F.when(is_wrong_answer, F.col("answer_raw")).alias("answer_raw"),
        "failure_type",
        "note",
        "entry.*",
    )
    drafts = materialize(drafts.orderBy("source_id"))

    templates = drafts.withColumns(dict.fromkeys(_MANUAL_ENTRY_COLUMNS, F.lit("")))
    output_cols = *MANAGED_COLUMNS, "failure_type", "source_db", "corpus_row_ord"
    drafts_by_type = {
        name: templates.filter(F.col("change_type") == name.upper())
        for name in ("new", "revise")
    }
    Outputs(spark, output_dir).write(
        {name: df.select(*output_cols) for name, df in drafts_by_type.items()}
    )
    return drafts
