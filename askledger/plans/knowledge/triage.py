"""Triage unanswered questions into knowledge gaps and retrieval misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import REVIEW_THRESHOLD
from askledger.functions.labels import first_matching_label
from askledger.functions.outcomes import is_unanswered
from askledger.functions.text import token_set
from askledger.operators.corpus import corpus_entry, with_question_key
from askledger.operators.joins import lookup, union_by_name
from askledger.operators.retrieval import retrieve_top_k
from askledger.operators.similarity.index import distinct_wordings
from askledger.operators.similarity.matching import (
    cluster_wordings,
    match_fuzzy,
    with_wording,
)
from askledger.sources.inputs import InputSource, read_corpus, read_table
from askledger.workspace import materialize


def get_unanswered_questions(results: DataFrame) -> DataFrame:
    """Group unanswered tests by exact question text, with `test_count` and `first_test_id`."""
    return (
        results.filter(is_unanswered())
        .groupBy("question")
        .agg(F.count("*").alias("test_count"), F.min("test_id").alias("first_test_id"))
    )


def no_match_triage(
    spark: SparkSession, data: InputSource, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Classify each unanswered question as an exact corpus match, a fuzzy match or a gap."""
    corpus = read_corpus(spark, data)
    questions = get_unanswered_questions(read_table(spark, data, "test_results")).drop(
        "first_test_id"
    )
    corpus_entries = (
        with_question_key(corpus)
        .groupBy("question_norm")
        .agg(F.min(corpus_entry()).alias("entry"))
    )
    joined = materialize(
        lookup(
            with_question_key(questions),
            corpus_entries.filter(F.col("question_norm") != ""),
            ["question_norm"],
        )
    )

    exact_matches = joined.filter(F.isnotnull("entry"))
    unmatched = joined.filter(F.isnull("entry")).select(*questions.columns)
    finding = first_matching_label(similar=F.isnotnull("score"), otherwise="gap")
    return union_by_name(
        exact_matches.select(
            *questions.columns, F.lit("known").alias("finding"), "entry.*"
        ),
        match_fuzzy(unmatched, "question", corpus, threshold).select(
            *questions.columns, finding.alias("finding"), "source_db", "corpus_row_ord"
        ),
    )


def suggest_corpus_entries(
    spark: SparkSession, data: InputSource, per_question: int = 3
) -> DataFrame:
    """Return the top corpus entries for each unanswered question by IDF-weighted token overlap."""
    questions = get_unanswered_questions(read_table(spark, data, "test_results"))
    tokens = token_set("question").alias("tokens")
    suggestions = retrieve_top_k(
        questions.select(F.col("question").alias("query"), tokens),
        read_corpus(spark, data).select(corpus_entry().alias("entry"), tokens),
        per_question,
    )
    return suggestions.select(
        F.col("query").alias("question"), "match_rank", "entry.*", "shared_weight"
    )


def gap_question_clusters(
    spark: SparkSession, data: InputSource, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Cluster similar unanswered questions so that one new answer can cover each cluster."""
    results = read_table(spark, data, "test_results")
    questions = materialize(with_wording(get_unanswered_questions(results)))
    clustered = cluster_wordings(distinct_wordings(questions), threshold)
    # A question without tokens cannot match any other, so it forms a singleton cluster.
    singleton_id = F.when(F.isnull("cluster"), F.col("first_test_id"))
    return (
        lookup(questions, clustered.select("wording", "cluster"), ["wording"])
        .groupBy("cluster", singleton_id.alias("lone_question"))
        .agg(
            F.min("first_test_id").alias("first_test_id"),
            F.count("*").alias("wording_count"),
            F.sum("test_count").alias("test_count"),
            F.min_by("question", F.struct(-F.col("test_count"), "question")).alias(
                "top_question"
            ),
        )
        .drop("cluster", "lone_question")
    )
