"""Append exported tests to the results table. Every load is idempotent.

Each writes a `load_totals` report with the before, offered, skipped, inserted and after counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.errors import ReconciliationError
from askledger.functions.labels import first_matching_label
from askledger.operators import checks
from askledger.operators.joins import new_rows_only, union_by_name
from askledger.operators.kpi import RATES, kpi_summary
from askledger.operators.loading import (
    RowValidationResult,
    ExportValidationResult,
    validate_rows,
    conform_results,
    validate_exports,
    label_batches,
    sheet_rules,
)
from askledger.operators.ordered import with_running_aggregates, sum_preceding
from askledger.plans.loading import store
from askledger.schemas import SHEET_COLUMNS
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.tables import Table
from askledger.sources.workbooks import decode_workbooks
from askledger.workspace import materialize


def load_results(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    strict: bool = False,
) -> DataFrame:
    """Append new tests, accepting or rejecting each export as a whole, and return the table.

    An export fails initial validation on a bad date, a null question, or a null or duplicate id.
    The other exports are deduplicated by batch and question, keeping the first row and skipping
    keys that are already stored. An export is then rejected if a remaining row reuses an id or
    violates a table constraint. Invalid and rejected exports are reported; with `strict`, either
    also aborts the whole load.
    """
    outputs = Outputs(spark, output_dir)
    table = store.get_results_table(outputs)
    sheet = store.read_labelled_sheet(spark, data)
    validation = _validate_against_results(sheet, outputs, data)
    store.load_exports(outputs, table, validation, strict)
    return table.read()


def load_summary(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Run the same load as `load_results` and reconcile row counts per export, in export id order.

    An export's status is `invalid` (no rows offered), `rejected` (a row violates a table
    constraint) or `loaded`. Skipped rows are those whose load key is already stored or was offered
    by an earlier row.
    """
    outputs = Outputs(spark, output_dir)
    table = store.get_results_table(outputs)
    sheet = store.read_labelled_sheet(spark, data)
    validation = _validate_against_results(sheet, outputs, data)
    totals = store.load_exports(outputs, table, validation)

    stages = {
        "read": sheet,
        "invalid": validation.invalid,
        "offered": validation.offered,
        "remaining": validation.remaining,
        "rejected": validation.rejected,
    }
    rows = union_by_name(
        *(
            df.select("export_id", F.lit(name).alias("stage"))
            for name, df in stages.items()
        )
    )
    counts = {name: F.count_if(F.col("stage") == name) for name in stages}
    status = first_matching_label(
        invalid=counts["invalid"] > 0,
        rejected=counts["rejected"] > 0,
        otherwise="loaded",
    )
    exports = rows.groupBy("export_id").agg(
        status.alias("status"),
        counts["offered"].alias("offered_count"),
        (counts["offered"] - counts["remaining"]).alias("skipped_count"),
        F.when(status == "loaded", counts["remaining"])
        .otherwise(0)
        .alias("inserted_count"),
    )
    inserted = F.col("inserted_count")
    before = F.col("earlier") + totals.before
    summary = with_running_aggregates(
        materialize(exports), [], ["export_id"], earlier=sum_preceding(inserted)
    ).select(
        "export_id",
        "status",
        before.alias("before_count"),
        "offered_count",
        "skipped_count",
        "inserted_count",
        (before + inserted).alias("after_count"),
    )
    summary = materialize(summary)
    if summary.agg(F.max("after_count")).first()[0] not in (None, totals.after):
        raise ReconciliationError(
            f"The exports do not add up to the table's counts: {totals}"
        )
    outputs.write_reports(load_summary=summary)
    return summary


def load_with_quarantine(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Append valid rows from all exports, quarantine rejected ones, and return per-row outcomes."""
    outputs = Outputs(spark, output_dir)
    table = store.get_seeded_results_table(outputs, data)
    validation = load_rows(outputs, table, store.read_labelled_sheet(spark, data))
    store.quarantine_rows(outputs, validation.rejected())
    return validation.outcomes().select("row_ord", "test_id", "batch_id", "outcome")


def load_workbooks(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Load uploaded workbooks into an unseeded results table, rejecting invalid files in full."""
    outputs = Outputs(spark, output_dir)
    uploads = read_table(spark, data, "upload_files")
    workbooks = decode_workbooks(uploads, SHEET_COLUMNS).materialized()
    sheet = label_batches(workbooks.rows)

    rule_failures = checks.refusals(sheet, "file_id", sheet_rules(), "test_id")
    rejected = materialize(
        union_by_name(workbooks.refusals(SHEET_COLUMNS), rule_failures)
    )
    outputs.write_reports(refused_workbooks=rejected)

    table = store.get_results_table(outputs)
    load_rows(outputs, table, new_rows_only(sheet, rejected, ["file_id"]))
    return table.read().select(*SHEET_COLUMNS, "collection_status")


def sheet_to_kpis(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Load the valid exports into an unseeded results table and compute KPIs per batch."""
    outputs = Outputs(spark, output_dir)
    sheet = store.read_labelled_sheet(spark, data)
    rejected = materialize(
        checks.refusals(sheet, "export_id", sheet_rules(), "test_id")
    )
    outputs.write_reports(refused_exports=rejected)

    table = store.get_results_table(outputs)
    load_rows(outputs, table, new_rows_only(sheet, rejected, ["export_id"]))
    rates = kpi_summary(table.read()).select("batch_id", "total_count", *RATES)
    return rates.orderBy(F.asc_nulls_last("batch_id"))


def load_rows(
    outputs: Outputs, table: Table, labelled_sheet: DataFrame
) -> RowValidationResult:
    """Validate rows individually and append the valid ones whose load key and id are both new."""
    validation = validate_rows(
        labelled_sheet, *store.read_loaded_keys(table, labelled_sheet)
    )
    store.append_and_report(
        outputs, table, conform_results(validation.inserted), validation.offered
    )
    return validation


def _validate_against_results(
    sheet: DataFrame, outputs: Outputs, data: InputSource
) -> ExportValidationResult:
    return validate_exports(
        sheet,
        lambda: store.read_loaded_keys(
            store.get_seeded_results_table(outputs, data), sheet
        ),
    )
