"""Tests for topic extraction and evidence ranking on synthetic tables with known results."""

import random

import pytest

from askledger.plans import knowledge, review
from tests.support import run_sql, collect_tuples, write_tables


def stored(rows: list[dict]) -> list[dict]:
    defaults = {"collection_status": "SUCCESS", "chatbot_result": "NO_MATCH"}
    return [{"test_id": f"T{n}", **defaults, **row} for n, row in enumerate(rows)]


def test_topics_group_by_subject_not_phrasing(spark, tmp_path):
    rng = random.Random(0)
    templates = [
        "How do I change the {} {}",
        "Why can't I see my {} {}",
        "Where is the {} {}",
    ]
    subjects = {
        "invoice refund": ("Billing", 60),
        "font": ("Layout", 40),
        "login": ("Account", 50),
    }
    tests = [
        {
            "category": category,
            "question": rng.choice(templates).format(subject, f"{category}{n}"),
        }
        for subject, (category, count) in subjects.items()
        for n in range(count)
    ]
    tests += [{"question": "My font, uncategorized"}] * 2 + [
        {"question": "Where is the rest"}
    ]
    topics_df = knowledge.gap_topics(
        spark, write_tables(tmp_path, test_results=stored(tests))
    )
    assert collect_tuples(topics_df.drop("top_question")) == [
        ("invoice", "Billing", 60, 60, "refund"),
        ("login", "Account", 50, 50, None),
        ("font", "Layout", 41, 42, None),
        (None, None, 1, 1, None),
    ]


@pytest.mark.parametrize("category", ["General", None])
def test_topics_are_found_with_constant_or_null_category(spark, tmp_path, category):
    rng = random.Random(1)
    templates = ["How do I change the {}", "Why can't I see my {}", "Where is the {}"]
    topic_terms = [
        {"invoice", "refund", "receipt", "tax"},
        {"font", "italic", "serif", "bold"},
        {"login"},
    ]
    subjects = (
        " ".join(rng.sample(sorted(words), min(len(words), 3)))
        for words in topic_terms * 30
    )
    tests = [
        {
            "category": category,
            "question": f"{rng.choice(templates).format(subject)}, case {n}",
        }
        for n, subject in enumerate(subjects)
    ]
    topics = knowledge.gap_topics(
        spark, write_tables(tmp_path, test_results=stored(tests))
    ).collect()
    actual_terms = [
        {row.topic, *(row.related_terms or row.topic).split(", ")} for row in topics
    ]
    assert sorted(map(sorted, actual_terms)) == sorted(map(sorted, topic_terms))
    assert [row.question_count for row in topics] == [30, 30, 30]


def test_documentation_uses_latest_revision_and_ranks_explanations_above_lists(
    spark, tmp_path
):
    passages = [
        (1, 1, "BLD-005", "Withdrawn advice."),
        (1, 3, "All codes", "BLD-004, BLD-005 and BLD-006."),
        (2, 1, None, "This may also cause bld-005."),
        (3, 1, "BLD-005: fonts", "Embed them. See PIC-001."),
        (4, 1, "BLD-005: fonts", "Embed them. See PIC-001."),
        (5, 1, "BLD-005", " "),
        (6, 1, "XBLD-005", "Not that code."),
    ]
    columns = "passage_id", "page_id", "revision", "heading", "body"
    data = write_tables(
        tmp_path,
        doc_passages=[
            dict(zip(columns, (n, *passage))) for n, passage in enumerate(passages)
        ],
        test_results=stored([{"question": "BLD-005 or LNK-009?"}]),
    )
    docs_df = knowledge.error_code_documentation(spark, data, per_code=9)
    assert sorted(
        collect_tuples(docs_df, "error_code", "evidence_rank", "passage_id")
    ) == [
        ("BLD-005", 1, 3),
        ("BLD-005", 2, 2),
        ("BLD-005", 3, 1),
        ("LNK-009", None, None),
    ]


def test_topics_account_for_every_unanswered_test(spark, medium_tables):
    topic_counts = dict(
        collect_tuples(
            knowledge.gap_topics(spark, medium_tables), "topic", "test_count"
        )
    )
    query = """SELECT count(*) FROM test_results
        WHERE collection_status = 'SUCCESS' AND chatbot_result = 'NO_MATCH'"""
    [(unanswered_count,)] = run_sql(medium_tables, query).fetchall()
    assert sum(topic_counts.values()) == unanswered_count > 3 * topic_counts[None]


def test_evidence_ranks_relevant_passages_first_and_disputed_ones_last(spark, tmp_path):
    corpus = [
        {"question": "BLD-005 in the cover", "answer": "Resize it."},
        {
            "question": "BLD-005 with embedded fonts",
            "answer": "Use the old embedded tool.",
        },
        {
            "question": "Why are my fonts refused",
            "answer": "bld-005 means they need a licence.",
        },
        {"question": "BLD-005 on upload", "answer": "Resize it."},
        {"question": "BLD-005 in audio", "answer": "Convert it."},
        {"question": "PIC-001", "answer": "Fine as it is."},
    ]
    outdated = dict(
        chatbot_result="ANSWERED", evaluation="FAIL", failure_type="OUTDATED_ANSWER"
    )
    tests = [
        {"question": "embedded fonts give BLD-005"},
        {"question": "fonts, BLD-005", "answer_raw": corpus[1]["answer"], **outdated},
        {"question": "PIC-001", "chatbot_result": "ANSWERED", "evaluation": "PASS"},
        {"question": "What is LNK-009?"},
    ]
    data = write_tables(tmp_path, corpus_2024=corpus, test_results=stored(tests))
    evidence_df = knowledge.error_code_evidence(spark, data, per_code=4)
    ranking = collect_tuples(
        evidence_df, "error_code", "evidence_rank", "corpus_row_ord", "disputed"
    )
    assert sorted(ranking) == [
        ("BLD-005", 1, 3, False),
        ("BLD-005", 2, 1, False),
        ("BLD-005", 3, 5, False),
        ("BLD-005", 4, 2, True),
        ("LNK-009", None, None, None),
    ]


def test_heuristic_jobs_handle_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables
):
    jobs = (
        knowledge.gap_topics,
        knowledge.error_code_evidence,
        review.semantic_duplicate_search,
    )
    for job in jobs:
        assert job(spark, odd_tables).collect()
        assert not job(spark, empty_tables).collect()
