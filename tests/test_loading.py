"""Tests for the output, validation and idempotency of load and merge jobs."""

from dataclasses import replace

import pytest

from askledger.errors import ValidationError
from askledger.plans import collection, loading, quality
from askledger.plans.loading.store import get_quarantine_table
from askledger.schemas import MASTER, RESULT_COLUMNS, RESULTS
from askledger.sources.outputs import Outputs
from askledger.sources.tables import Layout, Table
from tests.awkward import START
from tests.support import (
    collect_multiset,
    create_df,
    report,
    collect_tuples,
    write_tables,
)


def make_export_row(
    export_id: int, test_id: str | None, question: str | None, **overrides
) -> dict:
    row = {"export_id": export_id, "test_id": test_id, "question": question}
    return {"exported_at": START, "batch_id": "2026-07-01", **row, **overrides}


def list_dir_names(directory) -> list[str]:
    return sorted(path.name for path in directory.iterdir())


def test_load_deduplicates_questions_and_is_idempotent(spark, tmp_path):
    sheet = [
        make_export_row(1, f"TEST_{n:04}", f"question {min(n, 976)}")
        for n in range(1, 978)
    ]
    data = write_tables(tmp_path / "in", test_sheet=sheet)

    loaded_df = loading.load_results(spark, data, tmp_path)
    assert loaded_df.count() == 976 and tuple(loaded_df.columns) == RESULT_COLUMNS
    initial_writes = list_dir_names(tmp_path / "test_results")
    assert loading.load_results(spark, data, tmp_path).count() == 976
    assert list_dir_names(tmp_path / "test_results") == initial_writes

    assert collect_tuples(quality.collection_success(spark, tmp_path)) == [
        ("B202607", 976, 976, 100.0)
    ]
    assert sorted(collect_tuples(loading.load_reconciliation(spark, data))) == [
        (1, "B202607", 0, 976, 0, 976, 976),
        (2, "B202607", 976, 976, 976, 0, 976),
    ]


def test_invalid_export_is_rejected_atomically_with_reasons(spark, tmp_path):
    sheet = [
        *(
            make_export_row(1, "A", "fine"),
            make_export_row(1, None, "no id", batch_id="July"),
        ),
        *(
            make_export_row(2, "B", "fine"),
            make_export_row(2, "OLD", "stored", evaluation="pass"),
        ),
        *(
            make_export_row(3, "C", "lost with its export"),
            make_export_row(3, "OLD", "under a stored id"),
        ),
        *(
            make_export_row(4, "D", "lost with its export"),
            make_export_row(4, "E", "Fine"),
        ),
        make_export_row(5, "F", "too long", category="c" * 51),
    ]
    existing_rows = [{"test_id": "OLD", "batch_id": "B202607", "question": "stored"}]
    data = write_tables(tmp_path / "in", test_sheet=sheet, test_results=existing_rows)
    loaded_df = loading.load_results(spark, data, tmp_path)

    assert dict(collect_tuples(loaded_df, "test_id", "evaluation")) == {
        "B": None,
        "E": None,
        "OLD": None,
    }
    assert {
        row["export_id"]: row["reason"] for row in report(tmp_path, "refused_exports")
    } == {
        1: "date_form(batch_id), not_null(test_id)",
        3: "primary_key(test_id)",
        5: "max_length(category)",
    }


def test_strict_initial_load_fails_before_writing(spark, tmp_path):
    sheet = [make_export_row(1, "A", "fine"), make_export_row(2, "B", None)]
    data = {
        "test_sheet": write_tables(tmp_path / "in", test_sheet=sheet)
        / "test_sheet.parquet"
    }
    with pytest.raises(ValidationError, match=r"Export 2 breaks not_null\(question\)"):
        loading.load_results(spark, data, tmp_path, strict=True)
    assert not (tmp_path / "test_results").exists()


@pytest.mark.parametrize(
    "job",
    [loading.load_with_quarantine, loading.upsert_sheet_evaluations],
    ids=["load", "merge"],
)
def test_rerun_leaves_table_and_quarantine_unchanged(spark, odd_tables, tmp_path, job):
    job(spark, odd_tables, tmp_path)
    initial_writes = list_dir_names(tmp_path / "test_results"), list_dir_names(
        tmp_path / "quarantine"
    )
    rerun_df = job(spark, odd_tables, tmp_path)

    assert (
        list_dir_names(tmp_path / "test_results"),
        list_dir_names(tmp_path / "quarantine"),
    ) == initial_writes
    assert not {("inserted",), ("updated",)} & set(
        collect_tuples(rerun_df, rerun_df.columns[-1])
    )
    quarantine_df = get_quarantine_table(Outputs(spark, tmp_path)).read()
    assert set(collect_tuples(quarantine_df, "outcome")) == {
        ("invalid",),
        ("id_conflict",),
    }
    assert quarantine_df.filter("reason = ''").isEmpty()


def test_applying_edits_is_idempotent_and_reports_ignored_edits(
    spark, odd_tables, tmp_path
):
    first_result = collect_multiset(
        loading.apply_evaluation_edits(spark, odd_tables, tmp_path)
    )
    initial_writes = list_dir_names(tmp_path / "test_results")
    assert (
        collect_multiset(loading.apply_evaluation_edits(spark, odd_tables, tmp_path))
        == first_result
    )
    assert list_dir_names(tmp_path / "test_results") == initial_writes
    reasons = {row["reason"] for row in report(tmp_path, "ignored_edits")}
    assert reasons == {"no_test_id", "unknown_evaluation", "unknown_test"}


def test_restart_loads_remaining_rows_in_second_write(spark, small_tables, tmp_path):
    inserted_count = loading.load_restart(
        spark, small_tables, tmp_path, stop_at=0.2
    ).count()
    write_dirs = sorted(tmp_path.glob("test_results/*"))
    _, partial_count, restart_count = (
        spark.read.parquet(str(path)).count() for path in write_dirs
    )
    assert (
        0 < partial_count < restart_count
        and partial_count + restart_count == inserted_count
    )


def test_collected_answers_are_recorded_once(spark, odd_tables, tmp_path):
    recorded = collect_multiset(
        collection.record_collected_answers(spark, odd_tables, tmp_path)
    )
    assert collection.record_collected_answers(spark, odd_tables, tmp_path).isEmpty()
    assert (
        collect_multiset(
            Table(spark, f"{tmp_path}/master_sheet", Layout(MASTER)).read()
        )
        == recorded
    )
    failed_ids = {row["test_id"] for row in report(tmp_path, "failed_collections")}
    assert failed_ids and failed_ids.isdisjoint(row[0] for row in recorded)


def test_master_sheet_with_schema_mismatch_is_not_modified(spark, odd_tables, tmp_path):
    Outputs(spark, tmp_path).publish(
        "master_sheet", create_df(spark, "test_id string", [("T1",)])
    )
    with pytest.raises(ValidationError, match="missing"):
        collection.record_collected_answers(spark, odd_tables, tmp_path)
    assert len(list_dir_names(tmp_path / "master_sheet")) == 1


def totals(output_dir) -> tuple:
    [row] = report(output_dir, "load_totals")
    assert list(row) == [
        f"{prefix}_count"
        for prefix in ("before", "offered", "skipped", "inserted", "after")
    ]
    return tuple(row.values())


def test_load_summary_reports_counts_per_export_and_on_rerun(spark, tmp_path):
    sheet = [
        *(
            make_export_row(1, "A", "new"),
            make_export_row(1, "B", "new"),
            make_export_row(1, "C", "stored"),
        ),
        *(make_export_row(2, "D", "fine"), make_export_row(2, "D", "the id again")),
        *(
            make_export_row(3, "E", "new"),
            make_export_row(3, "F", "unfit", evaluation="pass"),
        ),
        *(make_export_row(4, "G", "unfit"), make_export_row(4, "H", "fine")),
    ]
    existing_rows = [{"test_id": "OLD", "batch_id": "B202607", "question": "stored"}]
    data = write_tables(tmp_path / "in", test_sheet=sheet, test_results=existing_rows)
    assert sorted(collect_tuples(loading.load_summary(spark, data, tmp_path))) == [
        (1, "loaded", 1, 2, 1, 1, 2),
        (2, "invalid", 2, 0, 0, 0, 2),
        (3, "rejected", 2, 2, 1, 0, 2),
        (4, "loaded", 2, 2, 1, 1, 3),
    ]
    loading.load_summary(spark, data, tmp_path)
    assert {row["inserted_count"] for row in report(tmp_path, "load_summary")} == {0}
    assert totals(tmp_path) == (3, 6, 6, 0, 3)


@pytest.mark.parametrize(
    "name", ["load_results", "load_with_quarantine", "sheet_to_kpis"]
)
def test_every_load_reports_row_count_totals(spark, tmp_path, name):
    sheet = [
        make_export_row(1, "A", "one"),
        make_export_row(1, "B", "one"),
        make_export_row(1, "C", "two"),
    ]
    getattr(loading, name)(
        spark, write_tables(tmp_path / "in", test_sheet=sheet), tmp_path
    )
    assert totals(tmp_path) == (0, 2, 0, 2, 2)
