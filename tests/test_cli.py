"""Tests for the command-line interface."""

import inspect

import pytest

from askledger.cli import JOBS, main
from tests.support import read_csv_records, report


def test_jobs_have_docstrings_and_require_only_spark_and_data():
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == ["spark", "data"]
        assert job.__doc__


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_writes_to_output_directory(spark, small_tables, tmp_path):
    main(["screen_candidates", "--input", str(small_tables), "--output", str(tmp_path)])
    [counts] = report(tmp_path, "screening_counts")
    assert len(read_csv_records(tmp_path / "survivors")) == counts["survivor_count"]


def test_supports_table_option_and_save_flags(spark, small_tables, tmp_path):
    table_arg = f"test_sheet={small_tables}/test_sheet.parquet"
    save_path = str(tmp_path / "previews")
    main(
        [
            "preview_exports",
            "--table",
            table_arg,
            "--option",
            "rows_per_export=1",
            "--save",
            save_path,
        ]
    )
    assert {row.row_no for row in spark.read.parquet(save_path).collect()} == {1}
