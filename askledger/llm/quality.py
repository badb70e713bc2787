"""Score document quality with a Bradley-Terry model trained on pairwise preferences.

A document's merit (its latent score) is a weighted sum of features of its full text. The log-odds
that one document is preferred to another equal their difference in merit. Merits are only relative,
so the threshold between good and bad is set at a quantile of the merits of all documents.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.staging import stage

MAX_EXAMPLES = 20_000

_TRAINING_PAIRS = 50_000
_RIDGE = 1e-3
_NEWTON_STEPS = 50
_MERIT_LIMIT, _MERIT_STEPS = 100, 200

_CLASSES = range(8)
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL, _SPACE, _NEWLINE = _CLASSES
_WORD_LENGTHS = np.array([2, 4, 7, 11, 16, 25])


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model: merit is (features - `centre`) @ `weights`, clipped to a fixed range."""

    centre: np.ndarray
    weights: np.ndarray

    def merits(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) @ self.weights).clip(
            -_MERIT_LIMIT, _MERIT_LIMIT
        )


def text_features(texts: list[str]) -> np.ndarray:
    """Return one row of language-agnostic character, word and repetition features per text."""
    code_points, offsets = batches.code_points([f"{text}\n" for text in texts])
    classes = batches.map_code_points(code_points, _character_class, np.uint8)
    text_lengths = np.diff(offsets)
    transition_ids = np.roll(classes, 1) * len(_CLASSES) + classes
    transition_freqs = _normalised_histograms(
        np.repeat(np.arange(len(texts)), text_lengths),
        transition_ids,
        len(texts),
        len(_CLASSES) ** 2,
    )
    class_freqs = transition_freqs.reshape(len(texts), len(_CLASSES), -1).sum(axis=1)

    def extract_spans(mask: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, ends = batches.true_runs(mask)
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return (
            row_ids,
            ends - starts,
            batches.span_hashes(code_points.view(np.uint64), starts, ends),
        )

    word_row_ids, word_lengths, word_hashes = extract_spans(classes < _SPACE)
    line_row_ids, _, line_hashes = extract_spans(classes != _NEWLINE)
    trigram_starts = np.flatnonzero(word_row_ids[:-2] == word_row_ids[2:])
    n_words = np.bincount(word_row_ids, minlength=len(texts))
    n_lines = np.bincount(line_row_ids, minlength=len(texts))
    length_bins = np.searchsorted(_WORD_LENGTHS, word_lengths, "right")
    return np.column_stack(
        (
            class_freqs,
            np.sqrt(transition_freqs),
            _normalised_histograms(
                word_row_ids, length_bins, len(texts), len(_WORD_LENGTHS) + 1
            ),
            np.log1p(n_words),
            *(np.exp(-n_words / scale) for scale in (5, 20, 80)),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            _repetition_ratio(word_row_ids, word_hashes, len(texts)),
            _repetition_ratio(
                word_row_ids[trigram_starts],
                batches.span_hashes(word_hashes, trigram_starts, trigram_starts + 3),
                len(texts),
            ),
            _repetition_ratio(line_row_ids, line_hashes, len(texts)),
        )
    )


def fit_bradley_terry(preferred: np.ndarray, rejected: np.ndarray) -> Ranker:
    """Fit a ranker by minimising the logistic loss on pairwise feature differences.

    With no pairs, the ranker gives every document a merit of 0.
    """
    if not len(preferred):
        return Ranker(*np.zeros((2, preferred.shape[1])))
    differences = preferred - rejected
    scale = np.sqrt((differences**2).mean(axis=0)) + 0.05
    centre = (preferred.mean(axis=0) + rejected.mean(axis=0)) / 2
    return Ranker(centre, _fit_logistic_weights(differences / scale, _RIDGE) / scale)


def learn_from_preferences(
    docs: DataFrame, preferences: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Ranker:
    """Train on at most `max_examples` (`preferred_id`, `other_id`) pairs, sampled by hash.

    Pairs with a null or unknown id are skipped. If documents share an id, only one text is used.
    """
    id_cols = "preferred_id", "other_id"
    pairs = stage(_sample_by_hash(preferences.select(*id_cols).dropna(), max_examples))
    features = _with_features(
        docs, pairs.select(F.explode(F.array(*id_cols)).alias("doc_id")).distinct()
    )
    for id_col in id_cols:
        pairs = pairs.join(features.toDF(id_col, f"{id_col}_features"), id_col)
    table = pairs.toArrow().sort_by([(id_col, "ascending") for id_col in id_cols])
    return fit_bradley_terry(
        *(_as_matrix(table[f"{id_col}_features"]) for id_col in id_cols)
    )


def score_by_quantile(
    docs: DataFrame, ranker: Ranker, reject_share: float
) -> DataFrame:
    """Return `doc_id`, `merit`, `score` and `predicted` for every row, including duplicates.

    The threshold is the `reject_share` quantile of all merits. `score` is the probability that the
    document is preferred to one at the threshold, and `predicted` is 1 if `score` >= 0.5. Ties are
    never split, so the rejected fraction is the closest achievable. Null text is scored as an
    empty string, ids may be null, and other columns are ignored.
    """
    merits = _compute_merits(docs, ranker)
    return _with_predictions(merits, _quantile(*_histogram(merits), reject_share))


def score_by_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train on at most `max_examples` 0/1 `quality` labels and score as in `score_by_quantile`.

    Training pairs are randomly sampled good and bad examples. The rejection rate is the expected
    fraction of bad documents in the corpus, estimated by calibrating merits against the labels.

    Labels that are null, conflict or match no document are skipped. With no bad examples nothing
    is rejected, and with only bad examples everything is.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("good"))
    doc_labels = doc_labels.filter(F.col("good").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    examples = (
        _with_features(docs, _sample_by_hash(stage(doc_labels), max_examples))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _as_matrix(examples["features"])
    is_good = examples["good"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return score_by_quantile(
            docs, fit_bradley_terry(features[:0], features[:0]), 1 - is_good.all()
        )

    rng = np.random.default_rng(0)
    ranker = fit_bradley_terry(
        *(rng.choice(features[mask], _TRAINING_PAIRS) for mask in (is_good, ~is_good))
    )
    design_matrix = np.column_stack((ranker.merits(features), np.ones(len(is_good))))
    slope, intercept = _fit_logistic_weights(
        design_matrix * np.where(is_good, 1, -1)[:, None], _RIDGE / len(is_good)
    )

    merits = _compute_merits(docs, ranker)
    bin_centres, counts = _histogram(merits)
    reject_share = np.average(
        _sigmoid(-slope * bin_centres - intercept), weights=counts
    )
    return _with_predictions(merits, _quantile(bin_centres, counts, reject_share))


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the rows with the smallest hashes, pre-filtering to keep each task's sort small."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**62))
    candidates = df.filter(row_hash / 2**62 * df.count() <= 1.2 * sample_size + 64)
    return candidates.orderBy(row_hash).limit(sample_size)


def _with_features(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add `features` to `sample`, which must have a `doc_id` and be small enough to broadcast."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_features_by_chunk(texts)))

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    featurised = texts.select(
        *sample.columns, extract_features("text").alias("features")
    )
    return featurised.groupBy(*sample.columns).agg(F.min("features").alias("features"))


def _compute_merits(docs: DataFrame, ranker: Ranker) -> DataFrame:
    @F.arrow_udf("double")
    def predict_merit(texts: pa.Array) -> pa.Array:
        return pa.array(ranker.merits(_features_by_chunk(texts)).round(9))

    return stage(docs.select("doc_id", predict_merit("text").alias("merit")))


def _histogram(merits: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return bin centres and counts. Merits are clipped, so there are at most 40,001 bins."""
    bin_centre = F.round(F.col("merit") * _MERIT_STEPS) / _MERIT_STEPS
    table = merits.groupBy(bin_centre.alias("level")).count().toArrow().sort_by("level")
    return table["level"].to_numpy(), table["count"].to_numpy()


def _quantile(bin_centres: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return the bin edge whose cumulative share of the counts is closest to `fraction`."""
    if not len(bin_centres):
        return 0.0
    bin_edges = np.concatenate(
        (
            [bin_centres[0] - 1],
            (bin_centres[:-1] + bin_centres[1:]) / 2,
            [bin_centres[-1] + 1],
        )
    )
    return float(
        bin_edges[
            np.abs(batches.sizes_to_offsets(counts) - fraction * counts.sum()).argmin()
        ]
    )


def _with_predictions(merits: DataFrame, threshold: float) -> DataFrame:
    score = 1 / (1 + F.exp(threshold - F.col("merit")))
    return merits.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _fit_logistic_weights(signed_features: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-row @ weights)) plus an L2 penalty by Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(signed_features @ weights)).mean()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = _sigmoid(-(signed_features @ weights))
        gradient = l2_penalty * weights - error_probs @ signed_features / len(
            signed_features
        )
        hessian = (
            (signed_features.T * (error_probs * (1 - error_probs)))
            @ signed_features
            / len(signed_features)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _features_by_chunk(texts: pa.Array) -> np.ndarray:
    chunks = (
        batches.as_strings(texts[chunk_slice])
        for chunk_slice in batches.chunk_slices(texts)
    )
    return np.concatenate([text_features(chunk) for chunk in chunks])


def _as_matrix(features: pa.ChunkedArray) -> np.ndarray:
    values = features.combine_chunks().flatten().to_numpy()
    return values.reshape(-1, text_features([""]).shape[1])


def _normalised_histograms(
    row_ids: np.ndarray, bin_ids: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(row_ids * n_bins + bin_ids, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_ratio(
    row_ids: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the fraction of items per row that repeat an earlier one. `row_ids` must be sorted."""
    keys = np.sort(row_ids << 40 | (hashes >> 24).astype(np.int64))
    duplicate_counts = np.bincount(row_ids[1:][keys[1:] == keys[:-1]], minlength=n_rows)
    return duplicate_counts / np.maximum(np.bincount(row_ids, minlength=n_rows), 1)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return (
        _STOP
        if character in ".?。？"
        else _PAUSE if character in ",;:'\"()-、，" else _SYMBOL
    )
