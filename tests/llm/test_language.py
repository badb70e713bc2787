"""Tests for language identification: training on labelled texts and held-out prediction."""

import pickle
import subprocess
import sys
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from askledger.llm import language, queries
from askledger.llm.staging import broadcast
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text, stored
from tests.support import collect_multiset, collect_tuples

ALPHABETS = {"aa": "abcdeklmn", "bb": "klmnstuvé", "ko": "가나다라마바사"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(9)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (None, None, "never"),
        (1, "", "aa"),
    ]
    return language.train_language_model(
        create_documents_df(spark, rows, ", lang string")
    )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mostly_korean = f"{generate_text(1, 3000, ALPHABETS['aa'])} {generate_text(2, 90_000, ALPHABETS['ko'])}"
    texts = [
        generate_text(50, 9, ALPHABETS["aa"]),
        generate_text(51, 9, ALPHABETS["bb"]).upper(),
        mostly_korean,
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    predictions = collect_tuples(language.identify_languages(docs_df, model))

    assert (
        model.languages == list(ALPHABETS) == [lang for _, lang, _ in predictions[:3]]
    )
    assert [(i, score) for i, lang, score in predictions if lang == "und"] == [
        (doc_id, 0) for doc_id in (9001, 9002, 9003, None, -5)
    ]
    assert len(predictions) == docs_df.count() and all(
        0 <= score <= 1 for _, _, score in predictions
    )

    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (i,) for i, _, score in predictions if score >= 0.5
    )


def test_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {text} "
        return Counter(
            padded[i : i + n] for n in (1, 2) for i in range(len(padded) - n + 1)
        )

    training_texts = {"x": "abba ab", "y": "bab cab"}
    rows = [(1, text, lang) for lang, text in training_texts.items()]
    model = language.train_language_model(
        create_documents_df(spark, rows, ", lang string"),
        language.NGrams(2, 16),
        smoothing=1,
    )
    x, y = (
        np.prod(
            [
                ((counts[g] + 1) / (counts.total() + 2**16)) ** n
                for g, n in count_ngrams("a b").items()
            ]
        )
        for counts in map(count_ngrams, training_texts.values())
    )
    single = model.predict(["A, b!"])[0]
    batched = model.predict(["c", "", "A, b!", "b"])[2]
    assert single == batched
    assert single["score"].as_py() == pytest.approx(max(x, y) / (x + y), abs=1e-4)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = create_documents_df(
        spark, [(1, "some words", None), (2, "123", None)], ", lang string"
    )
    model = language.train_language_model(docs_df)
    assert collect_tuples(language.identify_languages(docs_df, model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_tuples(
        language.filter_by_language_score(docs_df, model), "doc_id"
    ) == [(1,)]


def test_held_out_accuracy(spark, medium_tables):
    labels = dict(stored(medium_tables, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_tables).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(is_correct) > 250
        and np.mean(is_correct) > 0.98
    )


def test_broadcast_model_works_without_package_installed(model):
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    script = (
        "import pickle, sys; sys.modules['askledger'] = None;"
        "print(pickle.load(sys.stdin.buffer).predict(['abc'])[0]['lang_pred'])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=broadcast(fake_spark, model)
    )
    assert stdout.split() == [b"aa"]
