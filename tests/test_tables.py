"""Tests for table storage, job outputs and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from askledger.schemas import build_schema
from askledger.session import temporary_settings
from askledger.sources.csv_files import write_csv
from askledger.sources.outputs import Outputs
from askledger.sources.tables import PARTITION_BY_BATCH, Layout, Table
from askledger.workspace import CHECKPOINT_SETTING, get_shared_root
from tests.support import create_df, collect_tuples

LAYOUT = Layout(build_schema("test_id", "batch_id", "note"), PARTITION_BY_BATCH)
ROWS = [
    ("T1", "B202607", "a"),
    ("T2", "B202608", "b"),
    ("T3", None, "c"),
    ("T4", "", "d"),
]


def make_notes_df(spark, rows):
    return create_df(spark, "test_id string, batch_id string, note string", rows)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    notes_table = Table(spark, str(tmp_path / "table"), LAYOUT)
    assert not notes_table.exists() and notes_table.read().isEmpty()
    notes_table.append(make_notes_df(spark, ROWS), tag="first")
    return notes_table


def test_rows_round_trip_and_can_be_read_by_partition(table):
    assert set(collect_tuples(table.read())) == set(ROWS)
    assert collect_tuples(table.read(["B202608"])) == [ROWS[1]]
    assert table.has_write("first") and not table.has_write("second")


def test_upsert_rewrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    unaffected_files = table.read(["B202608", "other"]).inputFiles()
    changes = [("T1", "B202607", None), ("T5", "B202607", "e")]
    table.upsert(make_notes_df(spark, changes), ["test_id"])

    assert set(collect_tuples(table.read())) == {*ROWS[1:], *changes}
    assert set(unaffected_files) < set(table.read().inputFiles())
    assert set(collect_tuples(snapshot_df)) == set(ROWS)


def test_overwriting_a_table_with_itself_compacts_it(spark, table):
    table.append(make_notes_df(spark, ROWS))
    table.overwrite(table.read())
    assert table.count() == 2 * len(ROWS)
    assert len(table.read().inputFiles()) == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_notes_df(spark, ROWS).withColumn(
        "note", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(failing_df)
    assert set(collect_tuples(table.read())) == set(ROWS)


def test_uncommitted_write_is_ignored(spark, table, tmp_path):
    table.append(make_notes_df(spark, [("T9", "B202607", "half")]), tag="cut")
    next(tmp_path.glob("table/*-cut/_SUCCESS")).unlink()
    assert not table.has_write("cut")

    table.append(make_notes_df(spark, [("T9", "B202607", "whole")]), tag="cut")
    assert collect_tuples(table.read().filter("test_id = 'T9'"), "note") == [("whole",)]


def test_writes_commit_when_cluster_disables_success_markers(spark, table):
    with temporary_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.append(make_notes_df(spark, ROWS))
    assert table.count() == 2 * len(ROWS)


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(make_notes_df(spark, ROWS), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_outputs_default_to_new_directory_under_shared_root(spark):
    first_dir = Outputs(spark, None).folder
    second_dir = Outputs(spark, None).folder
    assert first_dir != second_dir and first_dir.startswith(get_shared_root(spark))


def test_shared_root_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
