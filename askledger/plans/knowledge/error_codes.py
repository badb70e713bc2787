"""Answer quality metrics and supporting passages for each error code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import FAIL, INCOMPLETE_ANSWER, OUTDATED_ANSWER, PASS
from askledger.functions.labels import is_one_of
from askledger.functions.outcomes import (
    is_answered,
    is_collected,
    has_evaluation,
    outcome,
)
from askledger.functions.text import error_codes, is_blank, stem_set
from askledger.operators.corpus import corpus_entry
from askledger.operators.dedup import keep_first, top_k
from askledger.operators.joins import semi_join, lookup
from askledger.operators.kpi import kpi_summary
from askledger.operators.retrieval import idf_weight
from askledger.sources.inputs import InputSource, read_corpus, read_table
from askledger.workspace import materialize


def error_code_quality(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each error code's coverage, accuracy and number of corpus questions that cite it."""
    corpus_counts = (
        _explode_error_codes(read_corpus(spark, data)).groupBy("error_code").count()
    )
    kpis = _compute_code_kpis(read_table(spark, data, "test_results"))
    return kpis.join(corpus_counts, "error_code", "left").select(
        *kpis.columns, F.zeroifnull("count").alias("corpus_count")
    )


def error_code_evidence(
    spark: SparkSession, data: InputSource, target_rate: int = 80, per_code: int = 3
) -> DataFrame:
    """Rank corpus passages as sources for a reference answer to each underperforming error code.

    A code underperforms if its coverage or accuracy is below `target_rate`. Its passages are the
    distinct corpus answers whose entry cites it. They are ranked by `relevance`: the IDF-weighted
    stem overlap between the entry and the code's unanswered and failed tests, summed over those
    tests. Answers evaluated as outdated or incomplete more often than they passed are `disputed`
    and rank last. A code with no passages keeps one row, since it needs a source outside the
    corpus.
    """
    results = read_table(spark, data, "test_results")
    corpus = read_corpus(spark, data)
    codes_below_target = _get_codes_below_target(results, target_rate)
    citations = corpus.filter(~is_blank("answer")).select(
        F.explode(error_codes(F.concat_ws(" ", "question", "answer"))).alias(
            "error_code"
        ),
        corpus_entry().alias("entry"),
        "question",
        "answer",
    )
    matched_citations = semi_join(citations, codes_below_target, ["error_code"])
    passages = materialize(
        keep_first(matched_citations, ["error_code", "answer"], ["entry"])
    )

    scored = passages.join(
        _score_passage_relevance(passages, results), ["error_code", "entry"], "left"
    )
    scored = lookup(scored, _get_disputed_answers(results), ["answer"])
    scored = scored.fillna({"relevance": 0, "disputed": False})
    order_by = ["disputed", F.desc("relevance"), "entry"]
    evidence = top_k(scored, ["error_code"], order_by, per_code, "evidence_rank")
    return codes_below_target.join(evidence, "error_code", "left").select(
        *codes_below_target.columns,
        "evidence_rank",
        "entry.*",
        F.col("question").alias("corpus_question"),
        F.col("answer").alias("passage"),
        "relevance",
        "disputed",
    )


def error_code_documentation(
    spark: SparkSession, data: InputSource, target_rate: int = 80, per_code: int = 3
) -> DataFrame:
    """Find official documentation passages that explain each underperforming error code.

    Uses the latest revision of each page and deduplicates passages across pages. Passages with the
    code in their heading rank first, then those that cite the fewest codes, since a plain list of
    codes does not explain any of them. An undocumented code keeps one row.
    """
    codes_below_target = _get_codes_below_target(
        read_table(spark, data, "test_results"), target_rate
    )
    passages = read_table(spark, data, "doc_passages")
    latest_revisions = passages.groupBy("page_id").agg(
        F.max("revision").alias("revision")
    )
    codes = error_codes(F.concat_ws(" ", "heading", "body"))
    passages_with_codes = (
        passages.filter(~is_blank("body"))
        .withColumn("codes", codes)
        .filter(F.size("codes") > 0)
    )
    latest_passages = semi_join(
        passages_with_codes, latest_revisions, latest_revisions.columns
    )
    distinct_passages = materialize(
        keep_first(latest_passages, ["heading", "body"], ["passage_id"])
    )

    in_heading = F.array_contains(
        error_codes("heading"), F.col("error_code")
    ).eqNullSafe(True)
    citations = distinct_passages.withColumn("error_code", F.explode("codes")).select(
        "passage_id",
        "error_code",
        in_heading.alias("in_heading"),
        F.size("codes").alias("codes_cited"),
    )
    order_by = [F.desc("in_heading"), "codes_cited", "passage_id"]
    top_citations = top_k(
        citations, ["error_code"], order_by, per_code, "evidence_rank"
    )
    return codes_below_target.join(
        top_citations.join(distinct_passages, "passage_id"), "error_code", "left"
    ).select(
        *codes_below_target.columns,
        "evidence_rank",
        "passage_id",
        "page_id",
        "heading",
        "body",
        "in_heading",
        "codes_cited",
    )


def _get_codes_below_target(results: DataFrame, target_rate: int) -> DataFrame:
    lowest_rate = F.least("db_coverage_rate", "answer_accuracy")
    return materialize(_compute_code_kpis(results).filter(lowest_rate < target_rate))


def _explode_error_codes(df: DataFrame) -> DataFrame:
    return df.withColumn("error_code", F.explode(error_codes("question")))


def _compute_code_kpis(results: DataFrame) -> DataFrame:
    return kpi_summary(
        _explode_error_codes(results.filter(is_collected())), ["error_code"]
    ).select(
        "error_code",
        F.col("total_count").alias("test_count"),
        "db_coverage_rate",
        "answer_accuracy",
    )


def _score_passage_relevance(passages: DataFrame, results: DataFrame) -> DataFrame:
    """Score passages by IDF-weighted stem overlap with their code's unanswered and failed tests.

    Tests are pre-aggregated to stem counts per code to avoid a pairwise join with passages.
    """
    test_stem_counts = (
        _explode_error_codes(results.filter(outcome().isin("gap", "fail")))
        .select("error_code", F.explode(stem_set("question")).alias("stem"))
        .groupBy("error_code", "stem")
        .agg(F.count("*").alias("tests"))
    )
    stems = stem_set(F.concat_ws(" ", "question", "answer"))
    passage_stems = passages.select(
        "error_code", "entry", F.explode(stems).alias("stem")
    )
    weight = idf_weight(passages.count(), F.count("*"))
    weights = passage_stems.groupBy("stem").agg(weight.alias("weight"))
    weighted_test_stems = lookup(test_stem_counts, weights, ["stem"], "inner")
    return (
        lookup(passage_stems, weighted_test_stems, ["error_code", "stem"], "inner")
        .groupBy("error_code", "entry")
        .agg(F.sum(F.col("tests") * F.col("weight")).alias("relevance"))
    )


def _get_disputed_answers(results: DataFrame) -> DataFrame:
    is_outdated_or_incomplete = has_evaluation(FAIL) & is_one_of(
        "failure_type", OUTDATED_ANSWER, INCOMPLETE_ANSWER
    )
    return (
        results.filter(is_answered())
        .groupBy(F.col("answer_raw").alias("answer"))
        .agg(
            (
                F.count_if(is_outdated_or_incomplete) > F.count_if(has_evaluation(PASS))
            ).alias("disputed")
        )
        .filter("disputed")
    )
