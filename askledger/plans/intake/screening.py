"""Screen candidate questions against the existing corpora and manual review verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.text import normalize_soft
from askledger.operators.corpus import attach_first_match, with_question_key
from askledger.operators.dedup import duplicate_rows
from askledger.operators.screening import (
    empty_questions,
    flag_reviewed,
    screening_funnel,
    survives,
    survivors_of,
)
from askledger.sources.inputs import InputSource, read_corpus, read_table, read_verdicts
from askledger.sources.outputs import Folder, Outputs
from askledger.workspace import materialize

_QUESTION_COLUMNS = ("row_ord", "qa_id", "question_raw")


def screen_candidates(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Remove candidates already in a corpus or marked as duplicates in review, and save the rest."""
    return survivors_of(run_screening(spark, data, Outputs(spark, output_dir)))


def run_screening(
    spark: SparkSession, data: InputSource, outputs: Outputs
) -> DataFrame:
    """Write `survivors` and the screening reports; return all candidates with their flags.

    Duplicates among the candidates and empty questions are reported but not filtered out.
    """
    candidates = read_table(spark, data, "qa_candidates")
    verdicts = read_verdicts(spark, data)
    matched = attach_first_match(candidates, read_corpus(spark, data))
    flagged = materialize(flag_reviewed(matched, verdicts))

    keyed_questions = flagged.select(*_QUESTION_COLUMNS, "question_norm")
    is_in_corpus = F.col("existing_duplicate")
    reports = {
        "internal_duplicates": duplicate_rows(keyed_questions, ["question_norm"]),
        "empty_questions": empty_questions(keyed_questions).select(*_QUESTION_COLUMNS),
        "corpus_matches": flagged.filter(is_in_corpus).select(
            *_QUESTION_COLUMNS, "matched_question", "source_db"
        ),
        "verdicts_without_id": verdicts.filter(F.isnull("qa_id")),
        "screening_counts": flagged.agg(
            F.count("*").alias("candidate_count"),
            F.count_if(is_in_corpus).alias("removed_as_known"),
            F.count_if(~is_in_corpus & F.col("reviewed_duplicate")).alias(
                "removed_by_verdict"
            ),
            F.count_if(survives()).alias("survivor_count"),
        ),
    }
    outputs.write({"survivors": survivors_of(flagged).orderBy("row_ord")}, reports)
    return flagged


def normalize_questions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each candidate's exact-match key and similarity text, and flag empty keys."""
    return with_question_key(
        read_table(spark, data, "qa_candidates"), "question_raw"
    ).select(
        "row_ord",
        "question_raw",
        "question_norm",
        normalize_soft("question_raw").alias("question_soft"),
        (F.col("question_norm") == "").alias("is_empty"),
    )


def match_exact(spark: SparkSession, data: InputSource) -> DataFrame:
    """Flag candidates that exist in a corpus and attach the text and year of the first match."""
    matched = attach_first_match(
        read_table(spark, data, "qa_candidates"), read_corpus(spark, data)
    )
    return matched.select(
        *_QUESTION_COLUMNS,
        "existing_duplicate",
        "matched_question",
        "source_db",
        "is_existing_dup"
    )


def internal_duplicates(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the candidates that share a question key with another candidate."""
    questions = read_table(spark, data, "qa_candidates").select(*_QUESTION_COLUMNS)
    return duplicate_rows(
        with_question_key(questions, "question_raw"), ["question_norm"]
    )


def intake_funnel(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count input candidates, duplicates by type, and candidates that passed screening."""
    return screening_funnel(
        with_question_key(read_table(spark, data, "qa_candidates"), "question_raw"),
        with_question_key(read_corpus(spark, data)),
        read_verdicts(spark, data),
    )
