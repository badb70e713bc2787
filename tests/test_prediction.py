"""Tests for model quality on held-out rows and for label leakage within a row's group."""

import bisect
from collections import defaultdict

import pytest

from askledger.plans import prediction
from tests.awkward import generate_edge_case_tables
from tests.support import report, collect_tuples, write_tables


def area_under_curve(rows: list[tuple[bool | None, float]]) -> float:
    negatives = sorted(score for is_positive, score in rows if is_positive is False)
    positives = [score for is_positive, score in rows if is_positive]
    twice_u_statistic = sum(
        bisect.bisect_left(negatives, s) + bisect.bisect(negatives, s)
        for s in positives
    )
    return twice_u_statistic / 2 / len(positives) / len(negatives)


def test_category_model_meets_accuracy_threshold(spark, medium_tables, tmp_path):
    rows = prediction.predict_category(spark, medium_tables, tmp_path).collect()
    correct = [
        row.category == row.predicted_category
        for row in rows
        if row.category is not None
    ]
    assert sum(correct) / len(correct) > 0.65
    assert {row.predicted_category for row in rows} <= {
        row.category for row in rows
    } - {None}
    [metrics] = report(tmp_path, "category_quality")
    assert metrics["accuracy"] == pytest.approx(
        100 * sum(correct) / len(correct), abs=0.01
    )


def test_answer_failure_model_meets_auc_threshold(spark, medium_tables, tmp_path):
    rows = collect_tuples(
        prediction.predict_answer_failure(spark, medium_tables, tmp_path)
    )
    auc = area_under_curve(
        [({"FAIL": True, "PASS": False}.get(e), p) for _, e, p in rows]
    )
    assert auc > 0.8 and all(0 <= probability <= 1 for *_, probability in rows)
    [metrics] = report(tmp_path, "answer_failure_quality")
    assert metrics["roc_auc"] == pytest.approx(auc, abs=0.002)


def test_failure_type_model_meets_macro_recall_threshold(
    spark, medium_tables, tmp_path
):
    correct = defaultdict(list)
    predictions_df = prediction.predict_failure_type(spark, medium_tables, tmp_path)
    for _, actual, predicted in collect_tuples(predictions_df):
        correct[actual].append(actual == predicted)
    metrics = report(tmp_path, "failure_type_quality")
    recalls = {row["failure_type"]: row["recall"] for row in metrics}
    assert len(recalls) == 4 and sum(recalls.values()) / 4 > 75
    for failure_type, recall in recalls.items():
        assert recall == pytest.approx(
            100 * sum(correct[failure_type]) / len(correct[failure_type]), abs=0.01
        )


@pytest.mark.parametrize(
    "job, label, value",
    [
        (prediction.predict_category, "category", "a category of its own"),
        (prediction.predict_answer_failure, "evaluation", "FAIL"),
        (prediction.predict_failure_type, "failure_type", "WRONG_MATCH"),
    ],
    ids=["category", "failure", "failure_type"],
)
def test_labels_do_not_leak_into_predictions_for_same_question(
    spark, tmp_path, job, label, value
):
    tests = generate_edge_case_tables(seed=3)["test_results"]
    top_question = max(
        (row["question"] for row in tests), key=[r["question"] for r in tests].count
    )
    target_ids = {row["test_id"] for row in tests if row["question"] == top_question}
    relabelled = [
        row | {label: value} if row["test_id"] in target_ids else row for row in tests
    ]

    def get_predictions(dir_name, rows):
        results = collect_tuples(
            job(spark, write_tables(tmp_path / dir_name, test_results=rows))
        )
        return {test_id: predicted for test_id, _, predicted in results}

    before = get_predictions("before", tests)
    after = get_predictions("after", relabelled)
    assert target_ids & set(before) and None not in before.values()
    assert [after.get(test_id) for test_id in target_ids] == pytest.approx(
        [before.get(test_id) for test_id in target_ids]
    )
