"""Streaming output is independent of micro-batch boundaries and crash points."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from askledger import streaming
from askledger.sources.inputs import read_table
from askledger.sources.outputs import Outputs
from askledger.sources.tables import Table
from askledger.streaming.collection import HOURLY_HEALTH_LAYOUT
from askledger.streaming.results import IGNORED_EDITS_LAYOUT
from askledger.streaming.runtime import start
from tests.awkward import START, generate_edge_case_tables
from tests.support import collect_tuples, write_tables

RESTART_SCENARIOS = ["crash", "growth", "crash and growth"]


def make_partial_tables(job_name: str) -> dict[str, list[dict]]:
    """Return the edge case tables with only the first half of each of the job's streaming inputs."""
    tables = generate_edge_case_tables(seed=1)
    streamed_tables = [
        "qa_candidates",
        "test_sheet",
        "collection_attempts",
        "evaluation_edits",
    ]
    for table in (
        ["test_results"] if job_name == "stream_kpi_summary" else streamed_tables
    ):
        rows = sorted(tables[table], key=lambda row: row.get("row_ord", 0))
        tables[table] = rows[: len(rows) // 2]
    return tables


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_evaluation_upsert", "current_verdicts"),
        ("stream_collection_runs", "collector_runs"),
        ("stream_verdict_delay", "verdict_delays"),
    ],
)
def test_late_event_writes_few_rows_to_large_table(spark, tmp_path, name, table):
    def make_event(event_id: int, hour: int, minutes_early: int = 0) -> dict:
        event_time = START + timedelta(hours=hour, minutes=-minutes_early)
        return {
            **dict.fromkeys(("attempt_id", "edit_id"), event_id),
            **dict.fromkeys(("test_id", "question_raw"), f"T{hour:05}"),
            **dict.fromkeys(("started_at", "edited_at"), event_time),
            "logged_at": START + timedelta(hours=event_id),
            "collector_id": 1,
            "collection_status": "SUCCESS",
            "chatbot_result": "ANSWERED",
            "evaluation": "PASS",
        }

    def run_and_count_written_rows(events: list[dict]) -> int:
        logs = dict.fromkeys(
            ("collection_attempts", "evaluation_edits", "qa_candidates"), events
        )
        getattr(streaming, name)(
            spark, write_tables(tmp_path / "in", **logs), tmp_path, deliveries=1
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / table).rglob("*.parquet")
        )

    events = [make_event(i, i) for i in range(3000)]
    initial_count = run_and_count_written_rows(events)
    assert (
        initial_count >= 3000
        and 0
        < run_and_count_written_rows([*events, make_event(3000, 17, 5)]) - initial_count
        <= 2
    )


def test_late_attempt_merges_two_runs(spark, tmp_path):
    def make_attempt(attempt_id, minute, days_late):
        started_at = START + timedelta(minutes=minute)
        timestamps = {
            "started_at": started_at,
            "logged_at": started_at + timedelta(days=days_late),
        }
        return {"attempt_id": attempt_id, "collector_id": 1, **timestamps}

    attempts = [
        make_attempt(1, 0, 0),
        make_attempt(2, 20, 0),
        make_attempt(3, 31, 0),
        make_attempt(4, 10, 9),
    ]
    runs_df = streaming.stream_collection_runs(
        spark, write_tables(tmp_path, collection_attempts=attempts)
    )
    assert sorted(collect_tuples(runs_df, "run_start", "attempt_count")) == [
        (START, 3),
        (START + timedelta(minutes=31), 1),
    ]


def test_question_is_not_loaded_when_its_first_row_has_id_conflict(spark, tmp_path):
    tests = [("T1", "first"), ("T1", "second"), ("T2", "second")]
    sheet = [
        {"export_id": 1, "test_id": test_id, "question": q} for test_id, q in tests
    ]
    inserted_df = streaming.stream_load_results(
        spark, write_tables(tmp_path, test_sheet=sheet)
    )
    assert collect_tuples(inserted_df, "test_id", "question") == [("T1", "first")]


def test_invalid_edits_are_written_to_ignored_edits(spark, odd_tables, tmp_path):
    streaming.stream_evaluation_upsert(spark, odd_tables, tmp_path, deliveries=1)
    ignored_df = (
        Outputs(spark, tmp_path).table("ignored_edits", IGNORED_EDITS_LAYOUT).read()
    )
    assert set(collect_tuples(ignored_df, "reason")) == {
        ("no_test_id",),
        ("unknown_evaluation",),
    }
