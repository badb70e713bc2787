"""Tests for quality metrics on worked examples, and for approximate and sampling jobs."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from askledger.plans import collection, quality
from askledger.plans.quality.refresh import SNAPSHOTS_LAYOUT
from askledger.sources.outputs import Outputs
from tests.awkward import generate_edge_case_tables
from tests.brute_force import key
from tests.support import collect_multiset, run_sql, collect_tuples, write_tables

parametrize_table_sets = pytest.mark.parametrize(
    "tables", ["medium_tables", "odd_tables"]
)


def make_test_results(*groups: tuple[int, str, str, str | None]) -> list[dict]:
    """Build successfully collected test rows from (count, batch, result, evaluation) tuples."""
    tests = [fields for count, *fields in groups for _ in range(count)]
    return [
        dict(zip(("batch_id", "chatbot_result", "evaluation"), test))
        | {"test_id": f"T{n:05}", "question": f"q{n}", "collection_status": "SUCCESS"}
        for n, test in enumerate(tests)
    ]


def test_accuracy_excludes_no_match_and_is_null_for_unevaluated_batch(spark, tmp_path):
    tests = make_test_results(
        (360, "B202607", "ANSWERED", "PASS"),
        (60, "B202607", "ANSWERED", "FAIL"),
        (57, "B202607", "ANSWERED", "REVIEW"),
        (249, "B202607", "NO_MATCH", "FAIL"),
        (147, "B202608", "ANSWERED", None),
        (1, "B202608", "ANSWERED", "REVIEW"),
        (102, "B202608", "NO_MATCH", None),
    )
    assert collect_tuples(
        quality.quality_report(spark, write_tables(tmp_path, test_results=tests))
    ) == [
        ("B202607", 726, 726, 477, 249, 360, 309, 57, 100.0, 65.70, 85.71, 88.05),
        ("B202608", 250, 250, 148, 102, 0, 0, 1, 100.0, 59.20, None, 0.0),
    ]


def test_followup_queue_is_idempotent(spark, odd_tables, tmp_path):
    first_result = collect_multiset(quality.followup_queue(spark, odd_tables, tmp_path))
    assert (
        collect_multiset(quality.followup_queue(spark, odd_tables, tmp_path))
        == first_result
    )


def test_incremental_refresh_matches_full_refresh(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    edit_log = tables.pop("evaluation_edits")

    def refresh(output_name, cutoff):
        edits = [edit for edit in edit_log if edit["logged_at"] < cutoff]
        data = write_tables(
            tmp_path / f"{cutoff:%m%d}", **tables, evaluation_edits=edits
        )
        kpi_rows = collect_multiset(
            quality.refresh_kpis(spark, data, tmp_path / output_name)
        )
        latest_df = (
            Outputs(spark, tmp_path / output_name)
            .table("batch_kpis", SNAPSHOTS_LAYOUT)
            .read()
        )
        return kpi_rows, collect_multiset(latest_df)

    full_result = refresh("at_once", datetime.max)
    for cutoff in (datetime(2026, 3, 10), datetime(2026, 5, 1)):
        refresh("in_steps", cutoff)
    assert (
        refresh("in_steps", datetime.max)
        == refresh("in_steps", datetime.max)
        == full_result
    )
    assert len(full_result[1]) == len(
        {row["batch_id"] for row in tables["test_results"]}
    )


def test_refresh_skips_batches_without_new_edits(spark, tmp_path):
    def refresh(dir_name, evaluation, months):
        tests = make_test_results(
            (1, "B1", "ANSWERED", evaluation), (1, "B2", "ANSWERED", evaluation)
        )
        timestamps = [datetime(2026, month, 1) for month in months]
        edits = [
            dict(
                edit_id=n,
                test_id="T00000",
                edited_at=ts,
                logged_at=ts,
                evaluation=evaluation,
            )
            for n, ts in enumerate(timestamps)
        ]
        data = write_tables(
            tmp_path / dir_name, test_results=tests, evaluation_edits=edits
        )
        quality.refresh_kpis(spark, data, tmp_path)

    refresh("first", "PASS", [7])
    refresh("second", "FAIL", [7, 8])
    latest_df = Outputs(spark, tmp_path).table("batch_kpis", SNAPSHOTS_LAYOUT).read()
    assert dict(collect_tuples(latest_df, "batch_id", "answer_accuracy")) == {
        "B1": 0.0,
        "B2": 100.0,
    }


@parametrize_table_sets
def test_distinct_questions_are_estimated_within_five_percent(spark, request, tables):
    data = request.getfixturevalue(tables)
    keys_by_batch = defaultdict(list)
    for batch, question in run_sql(
        data, "SELECT batch_id, question FROM test_results"
    ).fetchall():
        keys_by_batch[batch].append(key(question))
    keys_by_batch.pop(None)

    estimates = sorted(collect_tuples(quality.distinct_questions_approx(spark, data)))
    seen_keys = set()
    assert [row[:2] for row in estimates] == [
        (b, len(keys_by_batch[b])) for b in sorted(keys_by_batch)
    ]
    for batch, _, batch_estimate, cumulative_estimate in estimates:
        seen_keys |= set(keys_by_batch[batch])
        assert batch_estimate == pytest.approx(len(set(keys_by_batch[batch])), rel=0.05)
        assert cumulative_estimate == pytest.approx(len(seen_keys), rel=0.05)


def test_frequent_questions_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    rng = random.Random(0)
    questions = [f"once {n}" for n in range(90_000)] + [None] * 300
    questions += [f"Often {int(rng.paretovariate(0.6))}?" for _ in range(30_000)]
    rng.shuffle(questions)
    data = write_tables(
        tmp_path, test_sheet=[{"question": question} for question in questions]
    )

    exact_counts = Counter(map(key, questions))
    tolerance = len(questions) / 2000
    estimates = dict(collect_tuples(quality.frequent_questions_approx(spark, data)))
    assert {
        question for question, n in exact_counts.items() if n >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[q] >= tolerance and abs(n - exact_counts[q]) <= tolerance
        for q, n in estimates.items()
    )


@parametrize_table_sets
def test_response_time_quantiles_are_within_rank_tolerance(spark, request, tables):
    data = request.getfixturevalue(tables)
    query = """
        SELECT strftime(started_at, '%Y-%m'), collection_status, list_sort(list(duration_ms))
        FROM (SELECT DISTINCT * FROM collection_attempts WHERE duration_ms IS NOT NULL) GROUP BY ALL
    """
    durations = {
        (month, status): ms for month, status, ms in run_sql(data, query).fetchall()
    }
    for month, status, n, *estimates in collect_tuples(
        collection.response_time_quantiles(spark, data)
    ):
        sorted_durations = durations.pop((month, status))
        assert n == len(sorted_durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            assert (
                estimate
                in sorted_durations[min_rank - 1 : math.ceil((quantile + 0.005) * n)]
            )
    assert not durations


def test_ten_percent_sample_is_unbiased_and_independent_of_row_order(spark, tmp_path):
    batch_sizes = {"B1": 5000, "B2": 11, "B3": 10, None: 1}
    tests = make_test_results(
        *((size, batch, "ANSWERED", None) for batch, size in batch_sizes.items())
    )
    ineligible = [{**tests[0], "test_id": "judged", "evaluation": "PASS"}]
    forward_sample, reverse_sample = (
        collect_tuples(
            quality.evaluation_sample(
                spark, write_tables(tmp_path / dir_name, test_results=rows)
            )
        )
        for dir_name, rows in (
            ("forwards", tests + ineligible),
            ("backwards", tests[::-1]),
        )
    )
    assert set(forward_sample) == set(reverse_sample)
    sample_counts = Counter((batch, size) for _, batch, _, size in forward_sample)
    assert sample_counts == {
        (batch, size): math.ceil(size / 10) for batch, size in batch_sizes.items()
    }
    positions = [
        int(test_id[1:]) / 5000
        for test_id, batch, *_ in forward_sample
        if batch == "B1"
    ]
    assert sum(positions) / len(positions) == pytest.approx(0.5, abs=0.04)


@pytest.mark.parametrize(
    "job",
    [
        quality.distinct_questions_approx,
        quality.frequent_questions_approx,
        quality.evaluation_sample,
        collection.response_time_quantiles,
    ],
    ids=lambda job: job.__name__,
)
def test_approximate_jobs_return_no_rows_for_empty_input(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
