"""Small synthetic test tables covering the edge cases that the schemas allow.

Values are sampled from short lists, so nulls, ties, duplicates and dangling references are common.
"""

import random
from datetime import datetime, timedelta

WORDS = "reset password passwords pasword my the 비밀번호 변경 방법 방법은 Été größe a 7 𠀀𠀁".split()
EDGE_CASE_TEXTS = [
    *(None, "", " ", "\t\r\n", "???", "NA", "null", "🙂"),
    "\N{IDEOGRAPHIC SPACE}x\N{NO-BREAK SPACE}",
    "e\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}",
]
ERROR_CODE_TEXTS = [
    "BLD-005 bld-005",
    "_fnt-001_ 오류BLD-005가",
    "XBLD-005 BLD-0055",
    "abc-123-def-456",
]
QUOTED_TEXTS = ['say "hi", then\\', "two\nlines\r\nand\ra return", " padded ", "007"]

DATES = [
    "2026-03-01 09:30:00",
    "2026-03-15",
    "2026-03",
    "2026/04/01",
    "2026.04.30",
    "20260501",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "9999-12-31 23:59:59",
    "2024-02-29",
    "1582-10-10",
    None,
]
INVALID_DATES = [
    "",
    "202603",
    "B202603",
    "2026-02-30",
    "2026-3-1",
    "2026-03-01\n",
    "0000-01-01",
]
BATCHES = ["B202603", "B202603", "B202604", "B202605", "B202501", "", "b/2 6%", None]
EVALUATIONS = ["PASS", "PASS", "FAIL", "FAIL", "PARTIAL", "REVIEW", None]
RESULTS = ["ANSWERED", "ANSWERED", "ANSWERED", "NO_MATCH", "NO_MATCH", "answered", None]
STATUSES = ["SUCCESS"] * 6 + ["TIMEOUT", "success", None]
FAILURE_TYPES = [
    "DB_GAP",
    "WRONG_MATCH",
    "OUTDATED_ANSWER",
    "INCOMPLETE_ANSWER",
    "x",
    "",
    None,
]
CATEGORIES = ["계정", "Upload", "upload", "", None]

START = datetime(2026, 3, 8, 1, 40)
PAUSES = [
    timedelta(minutes=10 * n, microseconds=extra)
    for n in range(12)
    for extra in (0, 0, 1)
]
DELAYS = [timedelta(days=days) for days in (0, 0, 0, 9, 30, 31, 70)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate every input table except the uploads, in the format `write_tables` expects."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_edge_case(edge_cases: list, default, one_in: int = 60):
        return choice(edge_cases) if rng.randrange(one_in) == 0 else default

    def random_phrase() -> str:
        words = rng.sample(WORDS, rng.randint(2, 5))
        return choice([" ", " ", "  ", ", ", ""]).join(words) + choice(["", "?", " !"])

    phrase_pool = [random_phrase() for _ in range(25)] + 4 * ERROR_CODE_TEXTS

    def random_text() -> str | None:
        return maybe_edge_case(
            EDGE_CASE_TEXTS + QUOTED_TEXTS,
            choice([choice(phrase_pool), random_phrase()]),
            6,
        )

    def random_question() -> str:
        return choice([phrase_pool[0], random_text(), random_text()]) or ""

    def random_test_id(cardinality: int = 260) -> str:
        return f"T{rng.randrange(cardinality)}"

    def random_qa_id() -> str | None:
        return maybe_edge_case([None, "", "TBD"], f"Q{rng.randrange(90)}", 5)

    def make_judgement_fields() -> dict:
        return {
            "evaluation": maybe_edge_case(["pass", "", "FAIL "], choice(EVALUATIONS)),
            "failure_type": choice(FAILURE_TYPES),
            "action_required": choice([None, None, "REVISE_ANSWER"]),
            "note": choice([None, None, "", "메모"]),
        }

    def make_test_fields() -> dict:
        return {
            "source_type": maybe_edge_case(
                ["s" * 31, "한" * 30], choice(["REGULAR", None])
            ),
            "category": maybe_edge_case(["🙂" * 50, "🙂" * 51], choice(CATEGORIES)),
            "question": random_question(),
            "answer_raw": choice(phrase_pool[:6] + [None, ""]),
            "chatbot_result": choice(RESULTS),
            **make_judgement_fields(),
        }

    def make_shuffled_rows(count: int, make_row) -> list[dict]:
        rows = [
            {"row_ord": 3 * index - 20, **make_row(index)} for index in range(count)
        ]
        return rng.sample(rows, count)

    def make_rows_with_duplicates(count: int, make_row) -> list[dict]:
        rows = [make_row(index) for index in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def make_attempt(index: int) -> dict:
        started_at = START + choice(PAUSES)
        return {
            "attempt_id": index,
            "test_id": maybe_edge_case(
                [None],
                choice(
                    ["T1", random_test_id(20), random_test_id(900), random_test_id(900)]
                ),
                10,
            ),
            "collector_id": rng.randrange(12),
            "started_at": started_at,
            "logged_at": started_at + choice(DELAYS),
            "duration_ms": choice([None, 0, 1500, 2**31 - 1]),
            "collection_status": choice(STATUSES[3:]),
            "chatbot_result": choice(RESULTS),
            "answer_raw": random_text(),
        }

    def make_edit(index: int) -> dict:
        edited_at = START + choice(PAUSES[:9]) + choice(DELAYS)
        return {
            "edit_id": index,
            "test_id": maybe_edge_case(
                [None], choice(["T1", random_test_id(20), random_test_id()]), 10
            ),
            "edited_at": edited_at,
            "logged_at": edited_at + choice(DELAYS),
            **make_judgement_fields(),
        }

    def make_candidate(_: int) -> dict:
        return {
            "qa_id": random_qa_id(),
            "source_type": choice(["staff", "", None]),
            "source_id": choice(["007", None]),
            **{
                name: random_text()
                for name in ("question_raw", "answer_raw", "answer_clean", "note")
            },
        }

    def make_corpus_row(_: int) -> dict:
        answer = choice([*phrase_pool[:4], None])
        return {
            "category": choice(CATEGORIES),
            "question": random_text(),
            "answer": answer,
        }

    def make_verdict(_: int) -> dict:
        results = [
            "DUPLICATE",
            "DUPLICATE",
            "KEEP",
            "duplicate",
            "DUPLICATE ",
            "",
            None,
        ]
        return {"qa_id": random_qa_id(), "review_result": choice(results)}

    def make_sheet_row(index: int) -> dict:
        row = make_test_fields()
        return row | {
            "export_id": index // 5,
            "exported_at": START,
            "test_id": maybe_edge_case([None, "", "T" * 21], random_test_id(1500)),
            "batch_id": maybe_edge_case(
                INVALID_DATES, maybe_edge_case(EDGE_CASE_DATES, choice(DATES), 6), 25
            ),
            "question": maybe_edge_case([None], row["question"]),
        }

    def make_result_row(index: int) -> dict:
        return make_test_fields() | {
            "test_id": f"T{index}",
            "batch_id": choice(BATCHES),
            "tested_at": choice([None, START, datetime(2026, 3, 8, 2, 30, 0, 123456)]),
            "collection_status": choice(STATUSES),
            "retest_of_test_id": choice(
                [None, f"T{index - 1}", random_test_id(), random_test_id(9), ""]
            ),
        }

    def make_plan_row(_: int) -> dict:
        return make_test_fields() | {
            "test_id": maybe_edge_case([None], random_test_id(900), 10),
            "batch_id": choice(BATCHES),
            "question": random_text(),
            "retest_of_test_id": choice([None, None, "", random_test_id(900)]),
        }

    return {
        "qa_candidates": make_shuffled_rows(120, make_candidate),
        "corpus_2024": make_shuffled_rows(20, make_corpus_row),
        "corpus_2025": make_shuffled_rows(30, make_corpus_row),
        "review_verdicts": make_shuffled_rows(50, make_verdict),
        "test_sheet": make_shuffled_rows(300, make_sheet_row),
        "test_results": make_shuffled_rows(200, make_result_row),
        "test_plan": make_shuffled_rows(300, make_plan_row),
        "collection_attempts": make_rows_with_duplicates(200, make_attempt),
        "evaluation_edits": make_rows_with_duplicates(200, make_edit),
        "failure_routes": [{"failure_type": "DB_GAP", "follow_up": "ADD_KNOWLEDGE"}],
    }
