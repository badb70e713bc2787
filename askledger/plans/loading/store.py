"""Shared load steps: opening the target table, reading its keys and quarantining rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.errors import ValidationError
from askledger.operators.joins import new_rows_only, union_by_name
from askledger.operators.loading import ExportValidationResult, label_batches
from askledger.schemas import LOAD_KEY, SHEET, build_schema
from askledger.sources.appends import LoadCounts, Target, append_reconciled
from askledger.sources.inputs import InputSource, has_table, read_table
from askledger.sources.outputs import Outputs
from askledger.sources.tables import RESULTS_LAYOUT, Layout, Table
from askledger.workspace import materialize

QUARANTINE_LAYOUT = Layout(build_schema(*SHEET.names, "raw_batch", "outcome", "reason"))


def read_labelled_sheet(spark: SparkSession, data: InputSource) -> DataFrame:
    """Read the exported sheets, replacing batch dates with month labels."""
    return label_batches(read_table(spark, data, "test_sheet"))


def get_results_table(outputs: Outputs) -> Table:
    """Return the `test_results` table in the output folder. It is empty until the first load."""
    return outputs.table("test_results", RESULTS_LAYOUT)


def get_seeded_results_table(outputs: Outputs, data: InputSource) -> Table:
    """Like `get_results_table`, but seed a new table from the input's `test_results`, if any."""
    table = get_results_table(outputs)
    if not table.exists() and has_table(outputs.spark, data, "test_results"):
        table.append(read_table(outputs.spark, data, "test_results"))
    return table


def read_loaded_keys(
    table: Table, labelled_sheet: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read the stored (batch_id, question) keys and test ids that could match incoming rows.

    Keys are read only from the incoming batches' partitions, and ids only from row groups within
    the incoming id range, so a small load avoids a full scan of a large table.
    """
    stored = table.read()
    if not table.exists():
        return stored.select(*LOAD_KEY), stored.select("test_id")
    partitions, min_id, max_id = labelled_sheet.agg(
        F.collect_set(F.expr(table.layout.partition)),
        F.min("test_id"),
        F.max("test_id"),
    ).first()
    ids = stored.select("test_id").filter(F.col("test_id").between(min_id, max_id))
    return table.read(partitions).select(*LOAD_KEY), ids


def append_and_report(
    outputs: Outputs, target: Target, rows: DataFrame, candidates: DataFrame
) -> LoadCounts:
    """Append materialized `rows`, a subset of `candidates`, and write the `load_totals` report."""
    counts = append_reconciled(target, rows, candidates)
    outputs.write_reports(load_totals=counts.report(outputs.spark))
    return counts


def load_exports(
    outputs: Outputs,
    target: Target,
    validation: ExportValidationResult,
    strict: bool = False,
) -> LoadCounts:
    """Report failed exports and append the rest. With `strict`, any failure aborts the append."""
    failures = union_by_name(validation.invalid, validation.rejected)
    outputs.write_reports(refused_exports=failures)
    if strict and (failure := failures.first()):
        raise ValidationError(f"Export {failure.export_id} breaks {failure.reason}")
    return append_and_report(outputs, target, validation.inserted, validation.offered)


def get_quarantine_table(outputs: Outputs) -> Table:
    """Return the table of quarantined sheet rows and their rejection reasons."""
    return outputs.table("quarantine", QUARANTINE_LAYOUT)


def quarantine_rows(outputs: Outputs, rejected: DataFrame) -> None:
    """Append rejected rows to the quarantine table, skipping those already in it."""
    quarantine = get_quarantine_table(outputs)
    join_keys = ["export_id", "row_ord", "test_id", "question"]
    new_rows = materialize(new_rows_only(rejected, quarantine.read(), join_keys))
    if not new_rows.isEmpty():
        quarantine.append(new_rows)
