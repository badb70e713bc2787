"""Build the multi-year question corpus and find exact matches against it.

When several corpus rows match, ties are broken by earliest year, then lowest row_ord.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.text import normalize_strict
from askledger.operators.dedup import keep_first
from askledger.operators.joins import flag_present, lookup, union_by_name

CORPUS_ORDER = ("source_db", "row_ord")


def source_label(year: int) -> str:
    """Return the `source_db` label for a year, e.g. QA2025. Labels sort chronologically."""
    return f"QA{year}"


def stack_corpora(corpora: Mapping[int, DataFrame]) -> DataFrame:
    """Union the yearly corpora by column name, keeping duplicates and adding `source_db`."""
    tagged_dfs = (
        df.withColumn("source_db", F.lit(source_label(year)))
        for year, df in corpora.items()
    )
    corpus_df = union_by_name(*tagged_dfs)
    if "category" in corpus_df.columns:
        return corpus_df
    return corpus_df.withColumn("category", F.lit(None).cast("string"))


def corpus_entry() -> Column:
    """Return a corpus row's id: a (`source_db`, `corpus_row_ord`) struct that sorts in corpus order."""
    return F.struct("source_db", F.col("row_ord").alias("corpus_row_ord"))


def with_question_key(df: DataFrame, text_column: str = "question") -> DataFrame:
    """Add `question_norm`, the normalized join key used for exact matching."""
    return df.withColumn("question_norm", normalize_strict(text_column))


def flag_existing(candidates_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Add `question_norm` and `existing_duplicate`, true if the key (even '') is in the corpus."""
    keyed_df = with_question_key(candidates_df, "question_raw")
    return flag_present(
        keyed_df, with_question_key(corpus_df), ["question_norm"], "existing_duplicate"
    )


def filter_new_candidates(candidates_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return the candidates whose key is not in the corpus."""
    flagged_df = flag_existing(candidates_df, corpus_df)
    return flagged_df.filter(~F.col("existing_duplicate")).select(
        *candidates_df.columns
    )


def attach_first_match(candidates_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Like `flag_existing`, but also add `matched_question` and `source_db` from the first match.

    `is_existing_dup` is true only if the match has question text to display, i.e. it is non-null.
    """
    keyed_corpus_df = with_question_key(corpus_df).select(
        "question_norm", *CORPUS_ORDER, "question"
    )
    first_match_df = keep_first(
        keyed_corpus_df, ["question_norm"], CORPUS_ORDER
    ).select("question_norm", F.col("question").alias("matched_question"), "source_db")
    return lookup(
        with_question_key(candidates_df, "question_raw"),
        first_match_df,
        ["question_norm"],
    ).withColumns(
        {
            "existing_duplicate": F.isnotnull("source_db"),
            "is_existing_dup": F.isnotnull("matched_question"),
        }
    )
