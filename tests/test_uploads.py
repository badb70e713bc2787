"""Tests for reading uploaded workbooks and CSV files. The corrupt files are synthetic."""

import csv
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from askledger.errors import ValidationError
from askledger.plans import intake, loading
from askledger.schemas import MANAGED_COLUMNS, MASTER_COLUMNS, SHEET_COLUMNS
from askledger.sources.inputs import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    collect_multiset,
    read_csv_records,
    report,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.workbook_builder import (
    build_workbook_from_xml,
    make_upload_rows,
    build_workbook,
)


def build_xlsx_upload(*rows: dict, header=SHEET_COLUMNS, shared=True) -> bytes:
    return build_workbook(
        [header, *([row.get(name) for name in header] for row in rows)], shared
    )


def build_candidate_csv(
    *rows: dict, header=MANAGED_COLUMNS, encoding="utf-8-sig"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [header, *([row.get(name) for name in header] for row in rows)]
    )
    return buffer.getvalue().encode(encoding)


def test_workbook_round_trip(spark, tmp_path):
    rows = generate_edge_case_tables(seed=4)["test_sheet"]
    wide_header = [f"other {n}" for n in range(20)] + list(reversed(SHEET_COLUMNS))
    files = make_upload_rows(
        ("shared.xlsx", build_xlsx_upload(*rows)),
        ("inline.xlsx", build_xlsx_upload(*rows, header=wide_header, shared=False)),
    )
    result_df = loading.read_workbooks(
        spark, write_tables(tmp_path, upload_files=files)
    )
    assert set(collect_tuples(result_df)) == {
        (file_id, sheet_row, *(row[name] or None for name in SHEET_COLUMNS))
        for file_id in (1, 2)
        for sheet_row, row in enumerate(rows, 2)
    }


def test_read_workbooks_parses_cell_types(spark, tmp_path):
    basic_workbook = build_workbook(
        [
            ["question", "batch_id", "note", "question", "other"],
            ["NA", 46204.5416666667, 1.50, "named twice"],
            [None, None, "", None, "only in another column"],
            ["beyond the calendar", 20260701, 7],
        ]
    )
    workbook_without_cell_refs = build_workbook_from_xml(
        '<row><c t="s"><v>0</v></c><c t="str"><v>batch_id</v></c></row>'
        '<row><c t="s"><v>1</v></c><c><v>1</v></c></row>'
        '<row r="9"><c/><c t="d"><v>2026-07-01T08:00:00Z</v></c></row>',
        "<si><t>question</t></si>"
        "<si><r><t>two </t></r><r><t>runs_x000D_</t></r><rPh><t>guide</t></rPh></si>",
        '<workbookPr date1904="1"/>',
    )
    files = make_upload_rows(
        ("a.xlsx", basic_workbook), ("b.xlsx", workbook_without_cell_refs)
    )
    result_df = loading.read_workbooks(
        spark, write_tables(tmp_path, upload_files=files)
    )
    assert sorted(
        collect_tuples(
            result_df, "file_id", "sheet_row", "question", "batch_id", "note"
        )
    ) == [
        (1, 2, "NA", "2026-07-01 13:00:00", "1.5"),
        (1, 4, "beyond the calendar", "#20260701", "7"),
        (2, 2, "two runs\r", "1904-01-02 00:00:00", None),
        (2, 9, None, "2026-07-01 08:00:00", None),
    ]


def test_read_workbooks_skips_and_reports_corrupt_files(spark, tmp_path):
    valid_workbook = build_xlsx_upload({"test_id": "T1"})
    files = make_upload_rows(
        ("good.xlsx", valid_workbook),
        ("cut.xlsx", valid_workbook[:-40]),
        ("empty.xlsx", b""),
        (
            "broken.xlsx",
            build_workbook_from_xml('<row r="1"><c r="A1" t="s"><v>5</v></c></row>'),
        ),
        ("endless.xlsx", build_workbook_from_xml(f'<row r="{10**30}"/>')),
        ("upper.XLSX", valid_workbook),
    )
    data_dir = write_tables(tmp_path / "in", upload_files=files)
    assert collect_tuples(
        loading.read_workbooks(spark, data_dir, tmp_path), "file_id"
    ) == [(1,)]
    assert {row["file_id"] for row in report(tmp_path, "unreadable_workbooks")} == {
        2,
        3,
        4,
        5,
    }


def test_header_validation_requires_exact_column_names(spark, tmp_path):
    invalid_header = [name for name in MASTER_COLUMNS if name != "note"] + [
        None,
        "Note",
        "Note",
        "test_id",
    ]
    files = make_upload_rows(
        ("right.xlsx", build_workbook([MASTER_COLUMNS[::-1]])),
        ("faulty.xlsx", build_workbook([invalid_header])),
        ("cut.xlsx", b"PK"),
        ("blank.xlsx", build_workbook([])),
    )
    result_df = loading.check_workbook_headers(
        spark, write_tables(tmp_path, upload_files=files)
    )
    assert collect_multiset(result_df) == dict.fromkeys(
        [
            (2, "missing", "note"),
            (2, "extra", "Note"),
            (2, "repeated", "Note"),
            (2, "repeated", "test_id"),
            (3, "unreadable", None),
            *((4, "missing", name) for name in MASTER_COLUMNS),
        ],
        1,
    )


def test_load_workbooks_is_atomic_per_file_and_idempotent(spark, tmp_path):
    def make_row(test_id, question, batch_id="2026-07-01", **extra_fields):
        return {
            "test_id": test_id,
            "question": question,
            "batch_id": batch_id,
            **extra_fields,
        }

    files = make_upload_rows(
        (
            "a.xlsx",
            build_xlsx_upload(
                make_row("T1", "q1", 46204),
                make_row("T2", "q1"),
                make_row("T3", "q1", None),
            ),
        ),
        (
            "b.xlsx",
            build_xlsx_upload(
                make_row("T1", "q2"), make_row("T4", "q2"), make_row("T5", "Q1")
            ),
        ),
        (
            "c.xlsx",
            build_xlsx_upload(
                make_row("T6", "q6"), make_row("T7", "q7", evaluation="pass")
            ),
        ),
        (
            "d.xlsx",
            build_xlsx_upload(make_row("T8", "q8"), make_row("T8", "q9", "soon")),
        ),
        ("e.xlsx", build_xlsx_upload(make_row("T9", "q9"), header=SHEET_COLUMNS[:-1])),
        ("f.xlsx", b"not a workbook"),
    )
    data_dir = write_tables(tmp_path / "in", upload_files=files)
    for _ in range(2):
        loaded_df = loading.load_workbooks(spark, data_dir, tmp_path)
        assert sorted(
            collect_tuples(
                loaded_df, "test_id", "batch_id", "question", "collection_status"
            )
        ) == [
            ("T1", "B202607", "q1", "SUCCESS"),
            ("T3", None, "q1", "SUCCESS"),
            ("T5", "B202607", "Q1", "SUCCESS"),
        ]
    reasons = {
        row["file_id"]: row["reason"] for row in report(tmp_path, "refused_workbooks")
    }
    assert reasons.pop(6).startswith("unreadable")
    assert reasons == {
        3: "domain(evaluation)",
        4: "date_form(batch_id), primary_key(test_id)",
        5: "missing(note)",
    }


def test_most_sample_uploads_are_parsed_and_not_reported_unreadable(
    spark, small_tables, tmp_path
):
    parsed_file_ids = {
        row.file_id
        for job in (loading.read_workbooks, intake.read_candidate_csv)
        for row in job(spark, small_tables, tmp_path).collect()
    }
    unreadable_files = report(tmp_path, "unreadable_workbooks") + report(
        tmp_path, "unreadable_lists"
    )
    all_files = run_sql(small_tables, "SELECT file_id FROM upload_files").fetchall()
    assert len(parsed_file_ids) > len(all_files) / 2
    assert parsed_file_ids.isdisjoint(row["file_id"] for row in unreadable_files)


def test_candidate_csv_round_trip(spark, tmp_path):
    rows = [
        *generate_edge_case_tables(seed=4)["qa_candidates"],
        {"answer_raw": "긴 답변\n" * 50_000},
    ]
    reordered_header = ["other", *MANAGED_COLUMNS[::-1]]
    files = make_upload_rows(
        ("marked.csv", build_candidate_csv(*rows)),
        (
            "plain.csv",
            build_candidate_csv(*rows, header=reordered_header, encoding="utf-8"),
        ),
    )
    result_df = intake.read_candidate_csv(
        spark, write_tables(tmp_path, upload_files=files)
    )
    assert set(collect_tuples(result_df)) == {
        (file_id, record_no, *(row.get(name) or None for name in MANAGED_COLUMNS))
        for file_id in (1, 2)
        for record_no, row in enumerate(rows, 1)
    }


def test_malformed_csv_yields_no_rows(spark, tmp_path):
    files = make_upload_rows(
        ("gaps.csv", b'\nqa_id,note,qa_id\n\n007,"",second\r\n\r\n,a\\,b'),
        ("unclosed.csv", b'qa_id,note\n1,ok\n2,"open'),
        ("ragged.csv", b"qa_id,note\n1,ok\n2\n"),
        ("wide.csv", "qa_id,note\n1,ok\n".encode("utf-16")),
        ("empty.csv", b""),
    )
    data_dir = write_tables(tmp_path / "in", upload_files=files)
    result_df = intake.read_candidate_csv(spark, data_dir, tmp_path)
    records = sorted(collect_tuples(result_df, "record_no", "qa_id", "note"))
    assert records == [(1, "007", None), (2, None, "a\\")]
    assert {row["file_id"] for row in report(tmp_path, "unreadable_lists")} == {2, 3, 4}


def test_finalize_candidates_splits_by_status_and_reports_rejected_files(
    spark, tmp_path
):
    valid_csv = build_candidate_csv(
        {"qa_id": "Q1", "question_raw": " first\t", "answer_clean": " done "},
        {"qa_id": "Q1", "question_raw": "second", "answer_clean": "\t"},
        {"question_raw": "???", "answer_clean": "done"},
    )
    files = make_upload_rows(
        ("accepted.csv", valid_csv),
        (
            "blank.csv",
            build_candidate_csv({"question_raw": "fine"}, {"question_raw": " "}),
        ),
        (
            "narrow.csv",
            build_candidate_csv({"question_raw": "fine"}, header=MANAGED_COLUMNS[1:]),
        ),
    )
    data_dir = write_tables(tmp_path / "in", upload_files=files)
    for _ in range(2):
        result_df = intake.finalize_candidates(spark, data_dir, tmp_path)

    records = collect_tuples(
        result_df, "file_id", "record_no", "question_raw", "answer_clean", "status"
    )
    assert sorted(records) == [
        (1, 1, "first", "done", "ready"),
        (1, 2, "second", "", "pending"),
        (1, 3, "???", "done", "ready"),
    ]
    csv_outputs = {
        name: read_csv_records(tmp_path / name) for name in ("all", "ready", "pending")
    }
    assert [len(records) for records in csv_outputs.values()] == [3, 2, 1]
    assert tuple(csv_outputs["pending"][0]) == MANAGED_COLUMNS
    assert {
        row["file_id"]: row["reason"] for row in report(tmp_path, "refused_files")
    } == {
        2: "non_blank(question_raw)",
        3: "missing(qa_id)",
    }
    assert [row["question_raw"] for row in report(tmp_path, "repeated_ids")] == [
        "first",
        "second",
    ]
    assert [row["question_raw"] for row in report(tmp_path, "answered_without_id")] == [
        "???"
    ]
    audit = next(row for row in report(tmp_path, "readiness") if row["file_id"] == 1)
    assert (audit["missing_ids"], audit["surplus_ids"], audit["missing_answers"]) == (
        1,
        1,
        0,
    )


def test_screen_candidates_accepts_spreadsheet_inputs(spark, tmp_path):
    candidate_rows = [
        ["qa_id", "question_raw"],
        ["Q1", "Known?"],
        ["Q2", "judged"],
        ["Q3", "new"],
    ]
    (tmp_path / "qa_candidates.xlsx").write_bytes(build_workbook(candidate_rows))
    (tmp_path / "corpus_2023.xlsx").write_bytes(
        build_workbook([["question"], ["known"]])
    )
    (tmp_path / "review_verdicts.csv").write_bytes(
        b"qa_id,review_result\nQ2,DUPLICATE\n"
    )
    assert collect_tuples(
        intake.screen_candidates(spark, tmp_path), "row_ord", "qa_id"
    ) == [(4, "Q3")]


def test_read_table_assigns_one_export_id_per_workbook(spark, tmp_path):
    table_dir = tmp_path / "test_sheet.xlsx"
    table_dir.mkdir()
    for name in ("b", "a"):
        (table_dir / f"{name}.xlsx").write_bytes(
            build_xlsx_upload({"test_id": name}, {"test_id": name * 2})
        )
    result_df = read_table(spark, tmp_path, "test_sheet").orderBy("row_ord")
    assert collect_tuples(result_df, "export_id", "test_id") == [
        (1, "a"),
        (1, "aa"),
        (2, "b"),
        (2, "bb"),
    ]

    (table_dir / "c.xlsx").write_bytes(build_xlsx_upload(header=SHEET_COLUMNS[1:]))
    with pytest.raises(ValidationError, match=r"c\.xlsx .* missing\(test_id\)"):
        read_table(spark, tmp_path, "test_sheet")


def test_read_table_unions_xlsx_and_csv_but_rejects_other_mixed_formats(
    spark, tmp_path
):
    table_dir = tmp_path / "corpus_2025"
    table_dir.mkdir()
    (table_dir / "a.xlsx").write_bytes(
        build_workbook([["question"], ["from a workbook"]])
    )
    (table_dir / "b.csv").write_bytes(b"question\nfrom a list\n")
    result_df = read_table(spark, tmp_path, "corpus_2025").orderBy("row_ord")
    assert collect_tuples(result_df, "question") == [
        ("from a workbook",),
        ("from a list",),
    ]

    (table_dir / "c.xls").write_bytes(b"")
    with pytest.raises(ValidationError, match=r"c\.xls .* not a workbook or CSV"):
        read_table(spark, tmp_path, "corpus_2025")
    pq.write_table(
        pa.table({"row_ord": [1], "question": ["q"]}), table_dir / "d.parquet"
    )
    with pytest.raises(ValidationError, match="mixes Parquet and spreadsheets"):
        read_table(spark, tmp_path, "corpus_2025")


@pytest.mark.parametrize(
    "name, column", [("corpus_2025", "question"), ("test_sheet", "row_ord")]
)
def test_read_table_rejects_parquet_file_missing_required_column(
    spark, small_tables, tmp_path, name, column
):
    arrow_table = pq.read_table(small_tables / f"{name}.parquet")
    table_dir = tmp_path / "a folder" / name
    table_dir.mkdir(parents=True)
    pq.write_table(arrow_table, table_dir / "1.parquet")
    pq.write_table(arrow_table.drop_columns(column), table_dir / "2.parquet")
    with pytest.raises(ValidationError, match=rf"2\.parquet .* missing\({column}\)"):
        read_table(spark, table_dir.parent, name)
