"""Merge updated verdicts into the results table, rewriting only the affected batch partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators.joins import flag_present, lookup, union_by_name
from askledger.operators.loading import validate_rows, conform_results
from askledger.operators.logs import (
    edit_rejection_reason,
    get_latest_edits,
    build_verdict_history,
)
from askledger.plans.loading import store
from askledger.schemas import JUDGEMENT_COLUMNS, LOAD_KEY
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.workspace import materialize, run_concurrently


def upsert_sheet_evaluations(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Insert new tests from the sheets and update stored ones to their latest exported verdict."""
    outputs = Outputs(spark, output_dir)
    table = store.get_seeded_results_table(outputs, data)
    sheet = store.read_labelled_sheet(spark, data)
    latest_export_first = [F.bitwise_not("export_id"), "row_ord"]
    validation = validate_rows(
        sheet, *store.read_loaded_keys(table, sheet), latest_export_first
    )

    matched = validation.offered.filter("pair_stored")
    updated = _get_rejudged_rows(
        table.read(table.partitions_of(matched)), matched, LOAD_KEY
    )
    changes = materialize(
        union_by_name(
            updated.withColumn("change_type", F.lit("updated")),
            conform_results(validation.inserted).withColumn(
                "change_type", F.lit("inserted")
            ),
        )
    )
    run_concurrently(
        spark,
        lambda: table.upsert(changes, ["test_id"]),
        lambda: store.quarantine_rows(outputs, validation.rejected()),
    )
    return (
        table.read()
        .join(changes.select("test_id", "change_type"), "test_id", "left")
        .select("test_id", *LOAD_KEY, *JUDGEMENT_COLUMNS, "change_type")
        .fillna({"change_type": "unchanged"})
    )


def apply_evaluation_edits(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Apply the latest valid edit to each stored test's verdict and report the ignored edits."""
    outputs = Outputs(spark, output_dir)
    table = store.get_seeded_results_table(outputs, data)
    stored = table.read()
    edits = read_table(spark, data, "evaluation_edits")
    latest_edits = materialize(get_latest_edits(edits))

    reason = F.coalesce(
        edit_rejection_reason(), F.when(~F.col("is_stored"), "unknown_test")
    )
    ignored = (
        flag_present(edits, stored, ["test_id"], "is_stored")
        .select(*edits.columns, reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
    run_concurrently(
        spark,
        lambda: table.upsert(
            materialize(_get_rejudged_rows(stored, latest_edits, ["test_id"])),
            ["test_id"],
        ),
        lambda: outputs.write_reports(ignored_edits=ignored.distinct()),
    )
    applied = latest_edits.select("test_id", F.col("edit_id").alias("applied_edit_id"))
    merged = table.read().select("test_id", "batch_id", *JUDGEMENT_COLUMNS)
    return merged.join(applied, "test_id", "left")


def evaluation_history(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Write each test's verdict history with a validity interval per version (SCD Type 2)."""
    history = build_verdict_history(read_table(spark, data, "evaluation_edits"))
    return Outputs(spark, output_dir).publish("evaluation_history", history)


def _get_rejudged_rows(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose judgement differs in `updates`, with the new values applied."""
    judgement = F.struct(*JUDGEMENT_COLUMNS)
    joined = lookup(
        stored, updates.select(*keys, judgement.alias("newer")), keys, "inner"
    )
    return (
        joined.filter(judgement != F.col("newer"))
        .withColumns({name: F.col("newer")[name] for name in JUDGEMENT_COLUMNS})
        .drop("newer")
    )
