"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and each run of non-letters is collapsed into one separator, so digits,
punctuation and layout do not affect the prediction.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.staging import broadcast

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of 1 to `longest` characters, hashed into 2 ** `bits` buckets."""

    longest: int = 4
    bits: int = 17

    def sparse_rows(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash buckets and per-text start offsets for each n-gram length.

        N-grams that would run past the end of their text go to the padding bucket 2 ** `bits`.
        """
        code_points, bounds = batches.code_points([f" {text} " for text in texts])
        letters = batches.map_code_points(code_points, _normalise_letter)
        keep_mask = letters != 0
        keep_mask[1:] |= letters[:-1] != 0
        keep_mask[bounds[:-1]] = True
        bounds = batches.sizes_to_offsets(
            np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)
        )
        letters = np.pad(letters[keep_mask], (0, self.longest)) + 1

        hashes = np.zeros(bounds[-1], np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15)) + letters[offset:][: len(hashes)]
            ) * _MULTIPLIER
            buckets = (hashes >> (32 - self.bits)).astype(np.intp)
            for end_offset in range(1, offset + 1):
                buckets[np.maximum(bounds[1:] - end_offset, bounds[:-1])] = (
                    1 << self.bits
                )
            yield buckets, bounds[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier; `log_likelihoods` has a row per language and a column per bucket."""

    ngrams: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_probs = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            for buckets, starts in self.ngrams.sparse_rows(texts):
                for lang_log_probs, weights in zip(log_probs, self.log_likelihoods):
                    lang_log_probs += np.add.reduceat(
                        weights[buckets], starts, dtype=np.float64
                    )
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            log_probs = log_probs[:, has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                log_probs.argmax(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(
                axis=0
            )
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the n-gram counts of `text` per `lang`, skipping rows where either is null.

    Duplicate rows are counted each time. Counts are pre-aggregated in each task, so its shuffle
    output and the model are bounded by languages times buckets, regardless of corpus size. Raises
    `ValueError` if the model would exceed `MAX_MODEL_CELLS`.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    max_languages = MAX_MODEL_CELLS >> ngrams.bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {ngrams.bits} hash bits."
        )
    languages = list(doc_counts)
    n_buckets = 1 << ngrams.bits

    def count_ngrams(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), n_buckets + 1), np.int64)
        for batch in batch_iter:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in batches.chunk_slices(texts):
                    for buckets, _ in ngrams.sparse_rows(
                        batches.as_strings(texts[chunk])
                    ):
                        counts[languages.index(lang)] += np.bincount(
                            buckets, minlength=n_buckets + 1
                        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = np.full((len(languages), n_buckets + 1), smoothing, np.float32)
    weights.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    weights = np.log(weights / weights[:, :n_buckets].sum(axis=1, keepdims=True))
    weights[:, n_buckets] = 0
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(ngrams, languages, np.log(priors), weights)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Predict the language of a whole text as a struct of `lang_pred` and `score` (0 to 1).

    Returns `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.
    """
    model_bc = broadcast(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (
            batches.as_strings(texts[row_slice])
            for row_slice in batches.chunk_slices(texts)
        )
        return pa.concat_arrays([model_bc.value.predict(chunk) for chunk in chunks])

    return predict(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including duplicates.

    See `predict_language` for details.
    """
    prediction = predict_language(docs.sparkSession, model, F.col("text"))
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `min_score` for a known language, preserving all columns.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, model, F.col("text"))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _normalise_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
