"""Tests for pairwise quality ranking and its corpus-wide quantile threshold."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from askledger.llm import quality, queries
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, create_df, collect_tuples


def make_corrupted_text(seed: int, fraction: float) -> str:
    """Generate synthetic text with roughly `fraction` of its words deliberately corrupted."""
    rng = random.Random(seed)
    return " ".join(
        f"{word}$$$" if rng.random() < fraction else word for word in words(seed, 200)
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, quality int", rows))


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([1.0, -0.5, 0.0])
    a, b = rng.standard_normal((2, 20_000, 3))
    a_wins = (rng.logistic(size=len(a)) < (a - b) @ weights)[:, None]
    ranker = quality.fit_bradley_terry(np.where(a_wins, a, b), np.where(a_wins, b, a))
    assert ranker.weights == pytest.approx(weights, abs=0.05)


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["a b c a b c\nx\nx"]
    unbatched = np.concatenate([quality.text_features([text]) for text in texts])
    assert (
        np.array_equal(quality.text_features(texts), unbatched)
        and np.isfinite(unbatched).all()
    )


def test_ranks_unseen_documents_and_applies_quantile_threshold(spark):
    docs_df = create_documents_df(
        spark, [(n, make_corrupted_text(n, n // 20 / 4)) for n in range(100)]
    )
    pairs = [
        (a, b) for a in range(0, 100, 3) for b in range(0, 100, 3) if a // 20 < b // 20
    ]
    preferences_df = create_df(
        spark, "preferred_id long, other_id long", [*pairs, (None, 1), (1, 999)]
    )
    ranker = quality.learn_from_preferences(docs_df, preferences_df, max_examples=300)
    scored_df = quality.score_by_quantile(docs_df, ranker, reject_share=0.4)
    assert dict(collect_tuples(scored_df, "doc_id", "predicted")) == {
        n: int(n < 60) for n in range(100)
    }


def test_scoring_handles_edge_case_rows_and_labels(spark):
    corrupted_tail_text = f"{generate_text(0, 500)} {' '.join(make_corrupted_text(n, 1) for n in range(300))}"
    rows = [(n, make_corrupted_text(n, n % 2)) for n in range(60)] + [
        (61, corrupted_tail_text),
        *EDGE_CASE_ROWS,
    ]
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 0),
        (2, 1),
        (4, None),
        (None, 1),
        (777, 0),
    ]
    predictions = quality.score_by_labels(
        create_documents_df(spark, rows), make_labels_df(spark, labels), 30
    ).collect()
    assert len(predictions) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in predictions
        if row.doc_id in range(62)
    )


@pytest.mark.parametrize(
    "marks, verdict", [([], 1), ([(9004, 1)], 1), ([(9004, 0)], 0)]
)
def test_empty_or_single_class_labels_produce_constant_prediction(
    spark, marks, verdict
):
    scored_df = quality.score_by_labels(
        create_documents_df(spark, EDGE_CASE_ROWS), make_labels_df(spark, marks)
    )
    assert collect_multiset(scored_df, "predicted") == {(verdict,): len(EDGE_CASE_ROWS)}


def test_held_out_accuracy_without_label_leakage(spark, medium_tables, tmp_path):
    labels = dict(stored(medium_tables, "labels", "doc_id", "quality"))
    is_held_out = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels}
    flipped_labels = [label ^ is_held_out[i] for i, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(medium_tables / "documents.parquet", tmp_path)

    predictions = [
        row
        for row in queries.document_quality(spark, tmp_path).collect()
        if row.doc_id in labels
    ]
    assert {row.doc_id: row.held_out for row in predictions} == is_held_out
    assert (
        np.mean(
            [row.predicted == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
