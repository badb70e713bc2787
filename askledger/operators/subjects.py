"""Find each question's best match by subject without generating candidate pairs.

Words are weighted by inverse document frequency (IDF) and boosted if they also occur in the
question's own answer, since those words identify the topic rather than phrasing or detail. A
question's *subject* is its highest-weighted words. An identical answer counts as one additional
feature, whose weight decreases with the number of distinct questions that share it.

The similarity of two questions is the geometric mean of the fractions of their subject weights
that they share, and requires at least two common features. Each subject is expanded into its
subsets, and each subset keeps only the known question for which it has the largest weight share.
A single join on the subset key then gives the exact best match, at a cost linear in both inputs
regardless of how many questions share a subject.

Apriori pruning (Agrawal and Srikant, 1994) keeps a subset only if each of its feature pairs also
occurs on the other side, which removes most subsets without losing matches. Its two rarest features
must also have enough *reach*, the upper bound on weight share obtained by adding all more frequent
features: the bounds for this subject and one on the other side must together meet the threshold.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.text import normalize_strict, extract_stems, stem_set
from askledger.operators.dedup import keep_first
from askledger.operators.joins import lookup, union_by_name
from askledger.workspace import materialize, parallelism

MAX_SUBJECT_WORDS = 6
ANSWER_OVERLAP_FACTOR = 3
ANSWER_SHARE = 0.3

# Feature 0 is the answer and the rest are words. Each feature subset maps to a bitmask of the
# feature pairs it contains, with one bit per pair.
_FEATURE_PAIRS = list(combinations(range(MAX_SUBJECT_WORDS + 1), 2))
_PAIR_MASKS_BY_SUBSET = [
    sum(
        1 << bit
        for bit, (a, b) in enumerate(_FEATURE_PAIRS)
        if subset_mask >> a & subset_mask >> b & 1
    )
    for subset_mask in range(2 << MAX_SUBJECT_WORDS)
]

_QUERY, _ENTRY = 1, 2
_ON_BOTH_SIDES = f"bit_or(side) = {_QUERY | _ENTRY}"


def find_best_subject_matches(
    queries: DataFrame, entries: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the most similar `entry` for each `query`, if it scores at least `min_similarity`.

    Both inputs need `question` and `answer` columns. Returns `query`, `entry`, `closeness` (0 to 1)
    and `same_answer`. Ties prefer a matching answer, then the smallest `entry`.
    """
    normalized_answer = F.nullif(normalize_strict("answer"), F.lit(""))
    df = union_by_name(queries, entries).repartition(
        parallelism(queries.sparkSession), "query", "entry"
    )
    question_stems = F.transform(stem_set("question"), lambda stem: F.xxhash64(stem))
    answer_stems = F.transform(extract_stems("answer"), lambda stem: F.xxhash64(stem))
    df = df.withColumn("stems", question_stems).select(
        "query",
        "entry",
        "stems",
        F.array_intersect("stems", answer_stems).alias("echoed"),
        F.when(
            normalized_answer.isNotNull(),
            F.xxhash64(F.lit("answer"), normalized_answer),
        ).alias("answer"),
    )
    subjects = _extract_subjects(materialize(df)).withColumn(
        "id", F.monotonically_increasing_id()
    )
    subsets = _enumerate_subsets(
        _with_shared_pairs(materialize(subjects), min_similarity)
    )
    has_leading_pair = F.col("couples").bitwiseAND(F.col("leading")) != 0
    subsets = subsets.filter((F.col("share") >= min_similarity**2) & has_leading_pair)

    best_entry = F.min(F.struct((-F.col("share")).alias("rank"), "entry"))
    best_per_subset = (
        subsets.filter(F.isnotnull("entry"))
        .groupBy("subset")
        .agg(best_entry.alias("offer"))
    )
    best_per_subset = best_per_subset.select(
        "subset", "offer.entry", (-F.col("offer.rank")).alias("theirs")
    )
    joined = lookup(
        subsets.filter(F.isnull("entry")).drop("entry"),
        best_per_subset,
        ["subset"],
        "inner",
    )
    similarity = F.sqrt(F.col("share") * F.col("theirs"))
    matches = joined.withColumn("closeness", similarity).filter(
        F.col("closeness") >= min_similarity
    )
    matches = matches.select("query", "entry", "closeness", "same_answer")
    return keep_first(
        matches, ["query"], [-F.col("closeness"), ~F.col("same_answer"), "entry"]
    )


def _extract_subjects(df: DataFrame) -> DataFrame:
    """Compute each row's `subject` and `askers`, the count of distinct known questions with its answer.

    `holders` (a word's document frequency) and `askers` are null unless the feature is on both sides.
    """
    df = df.withColumn("side", F.when(F.isnull("entry"), _QUERY).otherwise(_ENTRY))
    df = df.withColumn("owner", F.xxhash64("side", "query", "entry", "answer"))
    on_both_sides = F.expr(_ON_BOTH_SIDES)
    question_hash = F.xxhash64("stems")
    questions = df.groupBy("stems").agg(F.bit_or("side").alias("side"))
    idf = F.log(F.lit(df.select(question_hash).distinct().count() + 1) / F.count("*"))
    word_stats = (
        questions.select("side", F.explode("stems").alias("key"))
        .groupBy("key")
        .agg(idf.alias("rarity"), F.when(on_both_sides, F.count("*")).alias("holders"))
    )
    boost = F.when(
        F.array_contains("echoed", F.col("key")), ANSWER_OVERLAP_FACTOR
    ).otherwise(1)
    words = df.withColumn("key", F.explode("stems")).withColumn("emphasis", boost)

    word = F.struct(
        (F.col("rarity") * F.col("emphasis")).alias("weight"), "key", "holders"
    )
    top_words = F.slice(
        F.sort_array(F.collect_list(word), asc=False), 1, MAX_SUBJECT_WORDS
    )
    weighted_words = lookup(words, word_stats, ["key"])
    subjects = weighted_words.groupBy("owner").agg(top_words.alias("subject"))

    qa_pairs = (
        df.filter(F.isnotnull("answer"))
        .select("answer", "side", question_hash)
        .distinct()
    )
    question_count = F.when(on_both_sides, F.count_if(F.col("side") == _ENTRY)).alias(
        "askers"
    )
    answer_stats = qa_pairs.groupBy("answer").agg(question_count).dropna()
    metadata = lookup(
        df.select("owner", "query", "entry", "answer"), answer_stats, ["answer"]
    )
    metadata = metadata.repartition("owner").distinct().hint("shuffle_hash")
    total_weight = F.aggregate("subject.weight", F.lit(0.0), lambda acc, x: acc + x)
    return (
        subjects.join(metadata, "owner").drop("owner").withColumn("total", total_weight)
    )


def _with_shared_pairs(subjects: DataFrame, min_similarity: float) -> DataFrame:
    """Filter to subjects that could have a match and add their feature pair bitmasks.

    `mutual` marks the pairs that also occur on the other side. `leading` marks those whose upper
    bound (`reach`) is high enough for them to be the two rarest shared features of a match.
    """
    pairs = _build_feature_pairs(subjects)
    is_entry = F.col("is_entry")
    upper_bound = F.col("reach")
    pair_bounds = pairs.groupBy("couple").agg(
        F.max(F.when(is_entry, upper_bound)).alias("of_entries"),
        F.max(F.when(~is_entry, upper_bound)).alias("of_queries"),
    )
    shared_pairs = lookup(
        pairs, pair_bounds.dropna().hint("shuffle_hash"), ["couple"], "inner"
    )
    other_bound = F.when(is_entry, F.col("of_queries")).otherwise(F.col("of_entries"))
    is_leading = upper_bound * other_bound >= (100 * min_similarity) ** 2
    pair_bit = F.expr("shiftleft(1, bit)")
    pair_masks = shared_pairs.groupBy("id").agg(
        F.bit_or(pair_bit).alias("mutual"),
        F.bit_or(F.when(is_leading, pair_bit)).alias("leading"),
    )
    return subjects.join(materialize(pair_masks.dropna()).hint("shuffle_hash"), "id")


def _build_feature_pairs(subjects: DataFrame) -> DataFrame:
    """Pair up each subject's features that occur on both sides, with `reach` as a percentage."""
    words = [f"get(subject, {n})" for n in range(MAX_SUBJECT_WORDS)]
    keys = [
        "nvl2(askers, answer, null)",
        *(f"nvl2({w}.holders, {w}.key, null)" for w in words),
    ]
    shares = [f"{ANSWER_SHARE}D / askers", *(f"{w}.weight / total" for w in words)]
    # Treat the answer as the rarest feature.
    doc_freqs = ["0", *(f"{w}.holders" for w in words)]
    max_doc_freq = "greatest(holders[a], holders[b])"
    remaining_share = " + ".join(
        f"if({n} not in (a, b) and holders[{n}] >= {max_doc_freq}, shares[{n}], 0)"
        for n in range(1, MAX_SUBJECT_WORDS + 1)
    )
    left_index, right_index = (
        f"array{indices}[bit]" for indices in zip(*_FEATURE_PAIRS)
    )
    feature_exprs = {"keys": keys, "shares": shares, "holders": doc_freqs}
    return (
        subjects.withColumns(
            {
                name: F.array(*map(F.expr, exprs))
                for name, exprs in feature_exprs.items()
            }
        )
        .selectExpr("*", f"explode(sequence(0, {len(_FEATURE_PAIRS) - 1})) as bit")
        .selectExpr(
            "*",
            f"{left_index} as a",
            f"{right_index} as b",
            "keys[a] ^ keys[b] as couple",
        )
        .filter("couple is not null")
        .selectExpr(
            *("id", "entry is not null as is_entry", "bit", "couple"),
            f"int(100 * least(shares[a] + shares[b] + {remaining_share}, 1)) + 1 as reach",
        )
    )


def _enumerate_subsets(subjects: DataFrame) -> DataFrame:
    """Explode subjects into feature subsets; bit 0 of `chosen` is the answer, higher bits are words."""
    subject = F.col("subject")
    subset_mask = F.col("chosen")
    same_answer = F.bit_get(subset_mask, F.lit(0)) == 1

    def get_masked_values(field: str) -> list[Column]:
        return [
            F.when(
                F.bit_get(subset_mask, F.lit(n + 1)) == 1, subject[n][field]
            ).otherwise(0)
            for n in range(MAX_SUBJECT_WORDS)
        ]

    answer_key = F.when(same_answer, F.col("answer")).otherwise(0)
    subset_key = reduce(
        lambda acc, x: acc.bitwiseXOR(x), get_masked_values("key"), answer_key
    )
    answer_share = F.when(same_answer, ANSWER_SHARE / F.col("askers")).otherwise(0)
    share = sum(get_masked_values("weight")) / F.col("total") + answer_share
    return (
        subjects.selectExpr(
            "*", "explode(sequence(3, shiftleft(2, size(subject)) - 1)) as chosen"
        )
        .withColumn("couples", F.lit(_PAIR_MASKS_BY_SUBSET)[subset_mask])
        .filter((F.bit_count(subset_mask) > 1) & (~same_answer | F.isnotnull("askers")))
        .filter(F.col("couples").bitwiseAND(F.bitwise_not("mutual")) == 0)
        .select(
            "query",
            "entry",
            "couples",
            "leading",
            subset_key.alias("subset"),
            F.least(share, F.lit(1.0)).alias("share"),
            same_answer.alias("same_answer"),
        )
    )
