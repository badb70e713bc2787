"""Tests for planning retests and drafting Q&A candidates from failed chatbot tests."""

from askledger.plans import collection, knowledge
from askledger.schemas import MANAGED_COLUMNS
from askledger.sources.inputs import read_table
from tests.support import (
    collect_multiset,
    read_csv_records,
    collect_tuples,
    write_tables,
)


def stored(
    test_id: str, batch_id: str | None, question: str, outcome: str | None, **overrides
) -> dict:
    """Build a test_results row. The outcome `gap` denotes an unanswered question (NO_MATCH)."""
    result_fields = (
        {"chatbot_result": "NO_MATCH"}
        if outcome == "gap"
        else {"chatbot_result": "ANSWERED", "evaluation": outcome}
    )
    test_fields = {"test_id": test_id, "batch_id": batch_id, "question": question}
    return {
        "collection_status": "SUCCESS",
        "answer_raw": "reply",
        **test_fields,
        **result_fields,
        **overrides,
    }


def test_retests_are_planned_once_for_questions_that_still_fail(spark, tmp_path):
    results = [
        *(
            stored("A1", "B202610", "mended", "FAIL"),
            stored("A2", "B202611", "mended", "PASS"),
        ),
        *(
            stored("B1", "B202610", "wrong", "FAIL"),
            stored("B2", "B202611", "wrong", "REVIEW"),
        ),
        *(
            stored("C1", "B202611", "tied", "PASS"),
            stored("C2", "B202611", "tied", "gap"),
        ),
        stored("D1", "B202611", "planned", "gap"),
        stored("E1", "B202612", "timed out", "gap", collection_status="TIMEOUT"),
        *(
            stored("F1", "B202613", "no month", "gap"),
            stored("F2", None, "no month", "gap"),
        ),
    ]
    plan = [
        {"row_ord": 10, "test_id": "R2701-1", "question": "planned"},
        {"row_ord": 20, "test_id": "B1", "question": "wrong"},
        {"row_ord": 30, "test_id": None, "question": "tied"},
    ]
    data_dir = write_tables(tmp_path / "in", test_results=results, test_plan=plan)
    retests_df = collection.plan_retests(spark, data_dir, tmp_path)
    assert sorted(
        collect_tuples(
            retests_df, "retest_of_test_id", "test_id", "batch_id", "question"
        )
    ) == [
        ("B1", "R2701.2-1", "B202701", "wrong"),
        ("C2", "R2701.2-2", "B202701", "tied"),
    ]
    assert collection.plan_retests(spark, data_dir, tmp_path).isEmpty()
    updated_plan = dict(
        collect_tuples(read_table(spark, tmp_path, "test_plan"), "row_ord", "test_id")
    )
    assert updated_plan == {
        10: "R2701-1",
        20: "B1",
        30: None,
        31: "R2701.2-1",
        32: "R2701.2-2",
    }


def test_drafts_new_and_revised_candidates_from_failures(spark, tmp_path):
    results = [
        *(
            stored("A1", "B202610", "Mended?", "gap"),
            stored("A2", "B202611", "mended", "PASS"),
        ),
        stored(
            "B1", "B202610", "Known, but wrong", "FAIL", failure_type="OUTDATED_ANSWER"
        ),
        stored("C1", "B202610", "known but missed", "gap"),
        stored("D1", "B202610", "unknown", "gap", note="asked often"),
        *(
            stored("E1", "B202610", "proposed", "gap"),
            stored("F1", "B202610", "?!", "gap"),
        ),
        stored("G1", None, "no batch", "gap"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        test_results=results,
        qa_candidates=[{"qa_id": "DRAFT-D1", "question_raw": "Proposed!"}],
        corpus_2024=[{"question": "known but missed"}, {"question": "known but wrong"}],
        corpus_2025=[{"question": "known but wrong"}],
    )
    drafts = collect_multiset(
        knowledge.draft_candidates_from_failures(spark, data_dir, tmp_path).drop(
            "source_type", "question_raw"
        )
    )
    assert sorted(drafts.elements()) == [
        ("B1", "DRAFT.2-B1", "REVISE", "reply", "OUTDATED_ANSWER", None, "QA2024", 2),
        ("D1", "DRAFT.2-D1", "NEW", None, None, "asked often", None, None),
    ]
    [new], [revised] = read_csv_records(tmp_path / "new"), read_csv_records(
        tmp_path / "revise"
    )
    assert tuple(new)[:9] == MANAGED_COLUMNS and new["question_raw"] == "unknown"
    assert (
        revised["question_raw"] == "Known, but wrong" and revised["answer_clean"] == ""
    )


def test_handles_edge_case_and_empty_tables(spark, odd_tables, empty_tables):
    for job in collection.plan_retests, knowledge.draft_candidates_from_failures:
        new_ids = [row[1] for row in job(spark, odd_tables).collect()]
        assert (
            0 < len(new_ids) == len(set(new_ids)) and job(spark, empty_tables).isEmpty()
        )
