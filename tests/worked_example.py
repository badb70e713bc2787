"""A small synthetic dataset with hand-computed expected results for each job."""

from dataclasses import dataclass
from datetime import datetime, timedelta

JAN = "B202601"
FEB = "B202602"
MAR = "B202603"
APR = "B202604"
OLD, NEW = "QA2024", "QA2025"


def timestamp_at(minutes: int = 0, **timedelta_kwargs: int) -> datetime:
    return datetime(2026, 4, 1, 10) + timedelta(minutes=minutes, **timedelta_kwargs)


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "corpus_2024": table(
        "question answer", ("Reset my password", "Use the link."), (None, None)
    ),
    "corpus_2025": table(
        "category question answer",
        ("Account", "reset my password!", "Use the link."),
        ("Billing", "where is the invoice", "By mail."),
        ("Billing", "the invoice, where is", None),
    ),
    "qa_candidates": table(
        "qa_id source_type question_raw answer_clean",
        ("Q1", "staff", "RESET my password?", "a"),
        ("Q2", "staff", "reset my passward", " "),
        ("Q2", None, "Reset my passward.", " b "),
        (None, "staff", " where is the invoice now ", "c"),
        (None, None, "?!", None),
        ("Q6", "user", "new fonts", "d"),
        ("Q7", "user", "new font", "e"),
    ),
    "review_verdicts": table(
        "qa_id review_result",
        *(
            ("Q6", "KEEP"),
            ("Q6", "DUPLICATE"),
            (None, "DUPLICATE"),
            ("Q9", "DUPLICATE"),
        ),
        *(("Q2", "duplicate"), ("Q7", "")),
    ),
    "test_results": [
        *table(
            "test_id batch_id question chatbot_result evaluation answer_raw failure_type",
            (
                "A1",
                JAN,
                "reset my password",
                "ANSWERED",
                "FAIL",
                "By mail.",
                "WRONG_MATCH",
            ),
            ("A2", JAN, "BLD-005 fonts", "NO_MATCH", "FAIL", None, "DB_GAP"),
            ("A3", JAN, "Where is the invoice?", "NO_MATCH"),
            ("A4", JAN, "hello", "ANSWERED", "PASS", "Hi"),
            category="X",
            collection_status="SUCCESS",
        ),
        *table(
            "test_id batch_id category question collection_status evaluation retest_of_test_id",
            ("B1", FEB, "X", "hello", "TIMEOUT", "FAIL", "gone"),
        ),
        *table(
            "test_id batch_id category question chatbot_result evaluation retest_of_test_id",
            ("C1", MAR, "X", "reset my password", "ANSWERED", "PASS", "A1"),
            ("C2", MAR, "X", "BLD-005 fonts", "NO_MATCH", None, "A2"),
            ("C3", MAR, "X", "hello", "ANSWERED", "PARTIAL", "B1"),
            ("N1", None, None, "hello", "ANSWERED", "REVIEW", "N1"),
            ("N2", None, None, "reset my passward", "NO_MATCH", "PASS"),
            ("N3", None, None, "bld-005 font", "NO_MATCH"),
            answer_raw="Hi",
            collection_status="SUCCESS",
        ),
    ],
    "test_sheet": table(
        "export_id test_id batch_id question evaluation",
        (1, "S1", "2026-04-01", "new", "PASS"),
        (1, "S2", "2026/04/20", "new", "FAIL"),
        (1, "S3", "20260301", "hello", "FAIL"),
        (2, "A1", "2026-04", "taken id"),
        (2, "S5", None, "no date"),
        (3, "S6", "2026-02-30", "bad date"),
        (3, "S6", "2026.04.02", None, "pass"),
        chatbot_result="ANSWERED",
        exported_at=timestamp_at(),
    ),
    "test_plan": table(
        "test_id batch_id question retest_of_test_id",
        *(("P1", APR, "one"), ("P1", "B202605", "again"), ("P2", APR, "two", "P1")),
        *(
            ("P3", APR, "three", ""),
            ("A1", JAN, "stored"),
            (None, None, "no id"),
            ("S1", APR),
        ),
    ),
    "collection_attempts": table(
        "attempt_id test_id collector_id started_at collection_status chatbot_result duration_ms",
        (1, "P1", 1, timestamp_at(), "TIMEOUT"),
        *[(2, "P1", 1, timestamp_at(5), "SUCCESS", "ANSWERED", 100)] * 2,
        (3, "P2", 1, timestamp_at(15), "SUCCESS", "ANSWERED", 200),
        (4, "P3", 1, timestamp_at(60)),
        (5, None, 2, timestamp_at(), "SUCCESS", "NO_MATCH", 50),
        logged_at=timestamp_at(90),
    ),
    "evaluation_edits": table(
        "edit_id test_id evaluation edited_at logged_at",
        (1, "C3", "PASS", timestamp_at(), timestamp_at()),
        *[(2, "C3", "FAIL", timestamp_at(), timestamp_at())] * 2,
        (3, "C3", "REVIEW", timestamp_at(days=-1), timestamp_at(days=40)),
        (4, "C3", "pass", timestamp_at(days=1), timestamp_at(days=1)),
        (5, "P1", "PASS", timestamp_at(5, days=30), timestamp_at(days=31)),
        (6, "P2", "PASS", timestamp_at(15, days=30, seconds=1), timestamp_at(days=31)),
        (7, None, "PASS", timestamp_at(), timestamp_at()),
    ),
    "failure_routes": table("failure_type follow_up", ("DB_GAP", "ADD_KNOWLEDGE")),
}


@dataclass(frozen=True)
class ExpectedResult:
    """Expected rows of a job's output after filtering by `where` and selecting `columns`."""

    columns: str
    rows: list[tuple]
    where: str = "true"


EXPECTED_INTAKE = {
    "profile_intake_inputs": ExpectedResult(
        "*",
        [
            ("qa_candidates", "qa_id", 9, 7, 5, 2),
            ("review_verdicts", "qa_id", 3, 6, 5, 1),
        ],
        where="column_name = 'qa_id'",
    ),
    "candidate_audit": ExpectedResult(
        "*",
        [
            (False, "staff", 3, 1, 0, 0, 0, 2, 1),
            (False, "user", 2, 0, 0, 0, 0, 2, 0),
            (False, None, 2, 1, 0, 0, 1, 1, 1),
            (True, None, 7, 2, 1, 0, 1, 5, 2),
        ],
    ),
    "candidate_findings": ExpectedResult(
        "row_ord finding",
        [*((n, "repeated_id") for n in (2, 3, 4, 5)), (4, "answered_without_id")],
    ),
    "review_verdict_audit": ExpectedResult(
        "row_ord candidate_rows effect",
        [
            *((1, 1, "overruled"), (2, 1, "removes"), (3, 0, "no_id")),
            *((4, 0, "unknown_id"), (5, 2, "keeps"), (6, 1, "undecided")),
        ],
    ),
    "combine_corpora": ExpectedResult(
        "source_db row_ord corpus_position",
        [(OLD, 1, 1), (OLD, 2, 2), (NEW, 1, 3), (NEW, 2, 4), (NEW, 3, 5)],
    ),
    "known_keys": ExpectedResult(
        "*",
        [
            ("resetmypassword", OLD, 1, "Reset my password", 1, 1),
            ("", OLD, 2, None, 1, 0),
            ("whereistheinvoice", NEW, 2, "where is the invoice", 0, 1),
            ("theinvoicewhereis", NEW, 3, "the invoice, where is", 0, 1),
        ],
    ),
    "normalize_questions": ExpectedResult(
        "*",
        [
            (1, "RESET my password?", "resetmypassword", "reset my password", False),
            (5, "?!", "", "", True),
        ],
        where="row_ord in (1, 5)",
    ),
    "match_exact": ExpectedResult(
        "row_ord matched_question source_db is_existing_dup",
        [(1, "Reset my password", OLD, True), (5, None, OLD, False)],
        where="existing_duplicate or is_existing_dup",
    ),
    "internal_duplicates": ExpectedResult(
        "row_ord group_size first_row_ord", [(2, 2, 2), (3, 2, 2)]
    ),
    "intake_funnel": ExpectedResult("*", [(5, 7, 2, 1, 2, 2, 4)]),
    "screen_candidates": ExpectedResult("row_ord", [(2,), (3,), (4,), (7,)]),
    "intake_end_to_end": ExpectedResult(
        "row_ord outcome",
        [
            *((1, "exact_duplicate"), (2, "pending"), (3, "ready"), (4, "ready")),
            *((5, "exact_duplicate"), (6, "reviewed_duplicate"), (7, "ready")),
        ],
    ),
    "promote_ready_candidates": ExpectedResult(
        "row_ord question answer",
        [
            (3, "Reset my passward.", "b"),
            (4, "where is the invoice now", "c"),
            (7, "new font", "e"),
        ],
    ),
    "export_candidates_csv": ExpectedResult(
        "row_ord answer_clean",
        [(2, " "), (3, " b "), (5, None)],
        where="row_ord in (2, 3, 5)",
    ),
}

EXPECTED_QUALITY = {
    "quality_report": ExpectedResult(
        "*",
        [
            (JAN, 4, 4, 2, 2, 1, 2, 0, 100, 50, 50, 100),
            (FEB, 1, 0, 0, 0, 0, 1, 0, 0, None, None, None),
            (MAR, 3, 3, 2, 1, 1, 0, 0, 100, 66.67, 100, 50),
            (None, 3, 3, 1, 2, 1, 0, 1, 100, 33.33, None, 0),
        ],
    ),
    "evaluation_counts": ExpectedResult(
        "*",
        [
            *((JAN, "FAIL", 2), (JAN, "PASS", 1), (JAN, None, 1), (FEB, "FAIL", 1)),
            *((MAR, "PARTIAL", 1), (MAR, "PASS", 1), (MAR, None, 1)),
            *((None, "PASS", 1), (None, "REVIEW", 1), (None, None, 1)),
        ],
    ),
    "failure_breakdown": ExpectedResult(
        "*", [(JAN, "DB_GAP", 1), (JAN, "WRONG_MATCH", 1), (FEB, None, 1)]
    ),
    "collection_success": ExpectedResult(
        "*", [(JAN, 4, 4, 100), (FEB, 1, 0, 0), (MAR, 3, 3, 100), (None, 3, 3, 100)]
    ),
    "db_coverage": ExpectedResult(
        "*",
        [(JAN, 2, 2, 50), (FEB, 0, 0, None), (MAR, 2, 1, 66.67), (None, 1, 2, 33.33)],
    ),
    "answer_accuracy": ExpectedResult(
        "*",
        [
            (JAN, 1, 1, 0, 50),
            (FEB, 0, 0, 0, None),
            (MAR, 1, 0, 0, 100),
            (None, 0, 0, 1, None),
        ],
    ),
    "evaluation_progress": ExpectedResult(
        "*", [(JAN, 1, 1, 2, 100), (MAR, 1, 0, 2, 50), (None, 0, 0, 1, 0)]
    ),
    "outcome_matrix": ExpectedResult(
        "is_total chatbot_result evaluation cnt",
        [
            *((False, "ANSWERED", "REVIEW", 1), (False, "NO_MATCH", "PASS", 1)),
            *((False, "NO_MATCH", None, 1), (True, None, None, 3)),
        ],
        where="batch_id is null",
    ),
    "kpi_by_category": ExpectedResult(
        "*",
        [
            ("category", None, "X", 8, 4, 57.14, 66.67, 75),
            ("category", None, None, 3, 1, 33.33, None, 0),
            ("all", None, None, 11, 5, 50, 66.67, 60),
        ],
        where="grain in ('category', 'all')",
    ),
    "kpi_trend": ExpectedResult(
        "*",
        [
            ("X", JAN, None, 50, 50, None, None, 50),
            ("X", MAR, JAN, 66.67, 100, 16.67, 50, 66.67),
        ],
    ),
    "accuracy_by_policy": ExpectedResult(
        "*",
        [
            (JAN, 0, 1, 50, 33.33, 50, 50, 100),
            (MAR, 1, 0, 100, 100, 50, 100, 100),
            (None, 0, 0, None, None, None, None, 0),
        ],
    ),
    "followup_queue": ExpectedResult(
        "test_id follow_up", [("A1", None), ("A2", "ADD_KNOWLEDGE"), ("B1", None)]
    ),
    "answers_to_revise": ExpectedResult("*", [("By mail.", 0, 1, 1, 1, 0, 0, NEW, 2)]),
    "evaluation_backlog": ExpectedResult(
        "test_id previous_test_id previous_evaluation same_answer",
        [("C3", "A4", "PASS", True), ("N1", None, None, None)],
    ),
    "outcome_consistency_audit": ExpectedResult(
        "test_id finding",
        [
            ("B1", "judged_uncollected"),
            ("B1", "fail_without_type"),
            ("N2", "pass_without_answer"),
        ],
    ),
    "check_retest_links": ExpectedResult(
        "*", [("test_plan", "P3", "", 1), ("test_results", "B1", "gone", 1)]
    ),
    "check_results_constraints": ExpectedResult(
        "*", [("foreign_key", "retest_of_test_id", 1)], where="breach_count > 0"
    ),
    "retest_before_after": ExpectedResult(
        "*",
        [
            ("WRONG_MATCH", None, "fail", 1, 1, 0, 0, 0, 100),
            ("DB_GAP", None, "gap", 1, 0, 0, 1, 0, 0),
            (None, None, "open", 1, 0, 0, 0, 1, None),
        ],
    ),
    "question_transitions": ExpectedResult(
        "test_id previous_test_id direction", [("C1", "A1", "mended")]
    ),
    "retest_chains": ExpectedResult(
        "*",
        [
            ("A4", "A4", "PASS", 0, 1, False),
            ("B1", "B1", "FAIL", 0, 2, False),
            ("C3", "B1", "FAIL", 1, 2, False),
            ("N1", None, None, None, None, True),
        ],
        where="test_id in ('A4', 'B1', 'C3', 'N1')",
    ),
    "refresh_kpis": ExpectedResult(
        "*", [("2026-04", MAR, 1, 50, 100), ("2026-05", MAR, 1, 50, 100)]
    ),
}

EXPECTED_COLLECTION = {
    "true_collection_rate": ExpectedResult(
        "*", [(APR, 4, 2, 50, 3, 1, 1, 2, 66.67), (None, 1, 1, 100, 0, 0, 0, 0, None)]
    ),
    "failed_collections": ExpectedResult(
        "*", [("P3", APR, "three", 1, timestamp_at(60), timestamp_at(60), None)]
    ),
    "plan_to_verdict_funnel": ExpectedResult(
        "*", [(APR, 4, 3, 2, 1, 0, 0, 2), (JAN, 1, 0, 0, 1, 1, 1, 0)]
    ),
    "skip_collected": ExpectedResult("row_ord", [(1,), (2,), (3,), (4,), (6,)]),
    "record_collected_answers": ExpectedResult(
        "test_id batch_id tested_at question",
        [("P1", APR, timestamp_at(5), "one"), ("P2", APR, timestamp_at(15), "two")],
    ),
}

EXPECTED_KNOWLEDGE = {
    "error_code_quality": ExpectedResult("*", [("BLD-005", 3, 0, None, 0)]),
    "knowledge_gap_ranking": ExpectedResult(
        "category gap_rank question_norm no_match_count batch_count last_batch_id",
        [
            *(
                ("X", 1, "bld005fonts", 2, 2, MAR),
                ("X", 2, "whereistheinvoice", 1, 1, JAN),
            ),
            *(
                (None, 1, "bld005font", 1, 0, None),
                (None, 2, "resetmypassward", 1, 0, None),
            ),
        ],
    ),
    "gaps_met_by_candidates": ExpectedResult(
        "last_test_id no_match_count candidate_count status",
        [("C2", 2, 0, "unproposed"), ("A3", 1, 0, "unproposed")],
    ),
    "corpus_test_coverage": ExpectedResult(
        "*",
        [
            (OLD, None, 2, 1, 0, 1, 50),
            (NEW, "Account", 1, 1, 0, 1, 100),
            (NEW, "Billing", 2, 1, 1, 0, 50),
        ],
    ),
    "no_match_triage": ExpectedResult(
        "*",
        [
            ("BLD-005 fonts", 2, "gap", None, None),
            ("bld-005 font", 1, "gap", None, None),
            ("Where is the invoice?", 1, "known", NEW, 2),
            ("reset my passward", 1, "similar", OLD, 1),
        ],
    ),
    "suggest_corpus_entries": ExpectedResult(
        "*",
        [
            *(
                ("Where is the invoice?", 1, NEW, 2, 4),
                ("Where is the invoice?", 2, NEW, 3, 4),
            ),
            *(("reset my passward", 1, OLD, 1, 2), ("reset my passward", 2, NEW, 1, 2)),
        ],
    ),
    "gap_question_clusters": ExpectedResult(
        "*",
        [
            ("A2", 2, 3, "BLD-005 fonts"),
            ("A3", 1, 1, "Where is the invoice?"),
            ("N2", 1, 1, "reset my passward"),
        ],
    ),
}
