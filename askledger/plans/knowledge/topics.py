"""Cluster unanswered questions into topics to prioritize new corpus content.

Words are clustered by co-occurrence, and each question is assigned to the most informative cluster
among its words. Questions are short and mostly boilerplate, so a cluster is flagged as suspect if
its words occur only in fixed phrases or in nearly every question. Categories are optional. When
present, a cluster concentrated in one category is preferred to one spread across all of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.text import extract_stems
from askledger.operators.dedup import keep_first, top_k
from askledger.operators.graph import connected_components
from askledger.operators.joins import flag_present, semi_join, lookup
from askledger.plans.knowledge.triage import get_unanswered_questions
from askledger.sources.inputs import InputSource, read_table
from askledger.workspace import materialize, parallelism

MIN_QUESTIONS_PER_WORD = 3
MAX_RELATED_TERMS = 5

# Threshold for a word's concentration in one category, on a scale from 0 (same as that category's
# share of all questions) to 1 (occurs only in that category).
MIN_CONCENTRATION = 0.5

# Link each word to at most this many of its most correlated neighbors in the co-occurrence window.
MAX_NEIGHBORS_PER_WORD = 2
MIN_CORRELATION = 0.2
COOCCURRENCE_WINDOW_WORDS = 8

# A word is boilerplate if its correlation with a stop word is at least this high.
BOILERPLATE_CORRELATION = 0.8
COMMON_WORD_THRESHOLD = 0.8

# English and Korean words with no topical meaning.
STOP_WORDS = """
    a about an and any are as at be but by can could did do does for from has have how i if in is it
    me my no not of on or our please s should t that the there this to was we what when where which
    who why will with won would you your
    그 때 무엇 뭐 수 어디 어디서 어떻게 언제 왜 이 있나요 좀 중 하나요
""".split()


def gap_topics(
    spark: SparkSession, data: InputSource, min_share: float = 0.02
) -> DataFrame:
    """Group unanswered questions into topics, ordered by descending unanswered test count.

    Each topic is named after its most frequent stem and includes its category, related terms and
    most-tested question. Clusters with less than `min_share` of the questions are too granular for
    planning, so those concentrated in the same category are merged into one topic. All remaining
    questions go into a row with a null topic, so the counts cover every question.
    """
    results = read_table(spark, data, "test_results")
    gaps = materialize(get_unanswered_questions(results))
    stems = gaps.select(
        "first_test_id", F.explode(extract_stems("question")).alias("stem")
    )
    clustered_stems = materialize(
        lookup(stems, cluster_stems(results), ["stem"], "inner")
    )

    question_counts = clustered_stems.groupBy("group").agg(
        F.count_distinct("first_test_id").alias("reach")
    )
    order_by = [F.isnull("category"), "is_suspect", -F.col("reach"), "stem"]
    assignments = keep_first(
        lookup(clustered_stems, question_counts, ["group"]), ["first_test_id"], order_by
    )
    assignments = materialize(assignments.select("first_test_id", "group", "category"))
    meets_min_share = F.col("count") >= min_share * gaps.count()
    question_topics = lookup(
        assignments, assignments.groupBy("group").count(), ["group"]
    ).select(
        "first_test_id",
        "group",
        "category",
        F.when(meets_min_share, F.col("group")).alias("theme"),
    )

    topic_cols = ["theme", "category"]
    topic_stats = (
        gaps.join(question_topics, "first_test_id", "left")
        .groupBy(topic_cols)
        .agg(
            F.count("*").alias("question_count"),
            F.sum("test_count").alias("test_count"),
            F.min_by("question", F.struct(-F.col("test_count"), "question")).alias(
                "top_question"
            ),
        )
    )
    terms = question_topics.dropna("all", subset=topic_cols).join(
        clustered_stems.drop("category"), ["first_test_id", "group"]
    )
    topics = lookup(topic_stats, _describe_topics(terms, topic_cols), topic_cols)
    sorted_topics = topics.orderBy(F.isnull("topic"), F.desc("test_count"), "topic")
    return sorted_topics.select(
        "topic", *topic_stats.drop("theme").columns, "related_terms"
    )


def cluster_stems(results: DataFrame) -> DataFrame:
    """Cluster the stems of the tested questions by co-occurrence.

    Returns each `stem` with its cluster id (`group`), dominant `category` and `is_suspect` flag.
    """
    questions = results.groupBy("question").agg(F.min("category").alias("category"))
    questions = questions.repartition(
        parallelism(results.sparkSession), F.xxhash64("question")
    )
    questions = materialize(
        questions.select("category", extract_stems("question").alias("stems"))
    )
    question_count = max(questions.count(), 1)
    vocabulary = materialize(_build_vocabulary(questions))
    correlations = materialize(
        _compute_correlations(questions, vocabulary, question_count)
    )

    is_stop_word = F.col("partner").isin(STOP_WORDS)
    boilerplate_pairs = correlations.filter(
        is_stop_word & (F.col("correlation") >= BOILERPLATE_CORRELATION)
    )
    vocabulary = flag_present(
        vocabulary.filter(~F.col("stem").isin(STOP_WORDS)),
        boilerplate_pairs,
        ["stem"],
        "in_formula",
    )
    is_common_word = F.col("holders") / question_count > COMMON_WORD_THRESHOLD
    nodes = materialize(
        vocabulary.select(
            "stem",
            "category",
            (F.col("in_formula") | is_common_word).alias("is_suspect"),
        )
    )

    neighbors = nodes.withColumnRenamed("stem", "partner")
    compatible_pairs = semi_join(
        lookup(correlations, nodes, ["stem"], "inner"), neighbors, neighbors.columns
    )
    edges = top_k(
        compatible_pairs,
        ["stem"],
        [F.desc("correlation"), "partner"],
        MAX_NEIGHBORS_PER_WORD,
        "rank",
    )
    components = connected_components(edges.select("stem", "partner").toDF("a", "b"))
    clustered_stems = lookup(nodes, components.toDF("stem", "group"), ["stem"])
    return clustered_stems.withColumn("group", F.coalesce("group", "stem"))


def _build_vocabulary(questions: DataFrame) -> DataFrame:
    """Return frequent stems with their question count (`holders`) and dominant category, if any."""
    categorized = questions.filter(F.isnotnull("category"))
    baseline_shares = categorized.groupBy("category").agg(
        (F.count("*") / max(categorized.count(), 1)).alias("usual_share")
    )
    categorized_count = F.when(F.isnotnull("category"), F.col("count"))
    stem_stats = (
        questions.select("category", F.explode("stems").alias("stem"))
        .groupBy("stem", "category")
        .count()
        .groupBy("stem")
        .agg(
            F.sum("count").alias("holders"),
            F.sum(categorized_count).alias("categorized"),
            F.max(F.struct(categorized_count.alias("at_home"), "category")).alias(
                "home"
            ),
        )
        .select("*", "home.*")
        .filter(
            (F.col("holders") >= MIN_QUESTIONS_PER_WORD) & F.col("stem").rlike(r"\p{L}")
        )
    )
    excess_share = F.col("at_home") / F.col("categorized") - F.col("usual_share")
    is_concentrated = (
        excess_share > MIN_CONCENTRATION * (1 - F.col("usual_share"))
    ) & (F.col("at_home") >= MIN_QUESTIONS_PER_WORD)
    dominant_category = F.when(is_concentrated, F.col("category")).alias("category")
    return lookup(stem_stats, baseline_shares, ["category"]).select(
        "stem", "holders", dominant_category
    )


def _compute_correlations(
    questions: DataFrame, vocabulary: DataFrame, question_count: int
) -> DataFrame:
    """Return co-occurring stem pairs with a phi coefficient of at least `MIN_CORRELATION`."""
    position = F.col("place")
    window_start = F.greatest(position - COOCCURRENCE_WINDOW_WORDS, F.lit(0))
    window_stems = F.slice(
        "stems",
        window_start + 1,
        position - window_start + COOCCURRENCE_WINDOW_WORDS + 1,
    )
    pairs = (
        questions.select("stems", F.posexplode("stems").alias("place", "stem"))
        .select("stem", F.explode(window_stems).alias("partner"))
        .filter("stem != partner")
        .groupBy("stem", "partner")
        .count()
        .filter(F.col("count") >= MIN_QUESTIONS_PER_WORD)
    )
    shares = vocabulary.select("stem", F.col("holders") / question_count)
    for side in "stem", "partner":
        pairs = lookup(pairs, shares.toDF(side, f"{side}_share"), [side], "inner")
    p_a = F.col("stem_share")
    p_b = F.col("partner_share")
    correlation = F.try_divide(
        F.col("count") / question_count - p_a * p_b,
        F.sqrt(p_a * (1 - p_a) * p_b * (1 - p_b)),
    )
    return pairs.filter(correlation >= MIN_CORRELATION).select(
        "stem", "partner", correlation.alias("correlation")
    )


def _describe_topics(terms: DataFrame, topic_cols: list[str]) -> DataFrame:
    counts = terms.groupBy(*topic_cols, "stem").count()
    ranked = top_k(
        counts, topic_cols, [F.desc("count"), "stem"], MAX_RELATED_TERMS + 1, "rank"
    )
    sorted_stems = F.sort_array(F.collect_list(F.struct("rank", "stem")))["stem"]
    related_terms = F.array_join(F.slice(sorted_stems, 2, MAX_RELATED_TERMS), ", ")
    return ranked.groupBy(topic_cols).agg(
        sorted_stems[0].alias("topic"),
        F.nullif(related_terms, F.lit("")).alias("related_terms"),
    )
