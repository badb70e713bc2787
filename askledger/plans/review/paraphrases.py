"""Detection of candidate questions that paraphrase a corpus question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import DUPLICATE, KEEP, REVIEW_THRESHOLD
from askledger.functions.labels import first_matching_label, is_one_of
from askledger.functions.rates import safe_percent
from askledger.functions.similarity import shown_score, similarity
from askledger.functions.text import is_blank
from askledger.operators.corpus import corpus_entry, source_label, filter_new_candidates
from askledger.operators.joins import lookup
from askledger.operators.similarity.matching import with_matched_question
from askledger.operators.subjects import find_best_subject_matches
from askledger.sources.inputs import InputSource, read_corpus, read_table
from askledger.workspace import materialize

MIN_STRENGTH = 55
SWEEP_THRESHOLDS = (45, 55, 65, 75, 85)


def semantic_duplicate_search(
    spark: SparkSession, data: InputSource, min_strength: int = MIN_STRENGTH
) -> DataFrame:
    """Find candidates that paraphrase a corpus question but score too low on lexical similarity.

    `strength` is the subject overlap of the two questions, up to 100. `evidence` is same_answer
    when an identical answer also supports the match; an identical answer alone is never enough.
    """
    pairs = _find_closest_pairs(spark, data, min_strength)
    return pairs.filter(F.col("score") < REVIEW_THRESHOLD).select(
        "row_ord",
        "qa_id",
        F.col("question_raw").alias("new_question"),
        "matched_question",
        "source_db",
        "corpus_row_ord",
        first_matching_label(
            same_answer=F.col("same_answer"), otherwise="same_subject"
        ).alias("evidence"),
        shown_score("strength").alias("strength"),
        shown_score("score").alias("wording_similarity"),
    )


def paraphrase_strength_sweep(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the paraphrase search's precision and recall on labeled pairs to tune `min_strength`.

    Only pairs with consistent labels and lexical similarity below the review threshold count.
    """
    labeled_pairs = read_table(spark, data, "paraphrase_pairs").filter(
        is_one_of("review_result", DUPLICATE, KEEP)
    )
    corpus_refs = (
        F.struct(
            F.lit(source_label(int(name.split("_")[1]))).alias("source_db"),
            F.col(name).alias("corpus_row_ord"),
        )
        for name in labeled_pairs.columns
        if name.startswith("corpus_")
    )
    pair_keys = [
        "row_ord",
        "source_db",
        "corpus_row_ord",
    ]
    is_duplicate = F.col("review_result") == DUPLICATE
    ground_truth = (
        labeled_pairs.select(
            F.col("candidate_row_ord").alias("row_ord"),
            F.inline(F.array(*corpus_refs)),
            "review_result",
        )
        .groupBy(pair_keys)
        .agg(
            F.bool_and(is_duplicate).alias("same"),
            F.bool_or(is_duplicate).alias("ever"),
        )
        .filter("same = ever")
    )
    scored = _score_pairs(
        ground_truth, read_table(spark, data, "qa_candidates"), read_corpus(spark, data)
    )
    scored = scored.filter(
        F.isnotnull("matched_question") & (F.col("score") < REVIEW_THRESHOLD)
    )
    matches = _find_closest_pairs(spark, data, min(SWEEP_THRESHOLDS)).select(
        *pair_keys, "strength"
    )

    actual_positive = F.col("same")
    predicted_positive = F.col("strength") >= F.col("min_strength")
    true_positives = F.count_if(actual_positive & predicted_positive)
    return (
        lookup(scored, matches, pair_keys)
        .withColumn("min_strength", F.explode(F.lit(list(SWEEP_THRESHOLDS))))
        .groupBy("min_strength")
        .agg(
            F.count_if(actual_positive).alias("duplicate_pairs"),
            F.count_if(predicted_positive).alias("nominated_pairs"),
            safe_percent(true_positives, F.count_if(actual_positive)).alias("recall"),
            safe_percent(true_positives, F.count_if(predicted_positive)).alias(
                "precision"
            ),
        )
        .orderBy("min_strength")
    )


def _find_closest_pairs(
    spark: SparkSession, data: InputSource, min_strength: int
) -> DataFrame:
    corpus = read_corpus(spark, data)
    answer = F.when(is_blank("answer_clean"), F.col("answer_raw")).otherwise(
        F.col("answer_clean")
    )
    candidates = read_table(spark, data, "qa_candidates")
    candidates = candidates.select(
        "row_ord", "qa_id", "question_raw", answer.alias("answer")
    )
    candidates = materialize(filter_new_candidates(candidates, corpus))
    best_matches = find_best_subject_matches(
        candidates.select(
            F.col("row_ord").alias("query"),
            F.col("question_raw").alias("question"),
            "answer",
        ),
        corpus.select(corpus_entry().alias("entry"), "question", "answer"),
        min_strength / 100,
    )
    strength = (100 * F.col("closeness")).alias("strength")
    pairs = best_matches.select(
        F.col("query").alias("row_ord"), "entry.*", "same_answer", strength
    )
    return _score_pairs(pairs, candidates, corpus)


def _score_pairs(
    pairs: DataFrame, candidates: DataFrame, corpus: DataFrame
) -> DataFrame:
    question_pairs = with_matched_question(pairs.join(candidates, "row_ord"), corpus)
    return question_pairs.withColumn(
        "score", similarity("question_raw", "matched_question")
    )
