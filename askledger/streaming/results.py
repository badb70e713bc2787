"""Streaming jobs that ingest test results and update their KPIs and verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType
from pyspark.sql.streaming import DataStreamWriter

from askledger.operators.joins import union_by_name
from askledger.operators.kpi import RATES, kpi_summary
from askledger.operators.loading import validate_rows, conform_results, label_batches
from askledger.operators.logs import edit_rejection_reason, get_latest_edits
from askledger.plans.loading import store
from askledger.schemas import (
    EDITS,
    JUDGEMENT_COLUMNS,
    LOAD_KEY,
    SHEET_COLUMNS,
    build_schema,
)
from askledger.sources.inputs import InputSource, read_optional_table
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.tables import Layout
from askledger.streaming.changes import KeyedTable
from askledger.streaming.runtime import (
    DEFAULT_REPLAY_CHUNKS,
    log_arrival_order,
    replay,
    format_batch_tag,
    build_micro_batch_writer,
)
from askledger.workspace import run_concurrently

LIVE_KPIS_LAYOUT = Layout(
    build_schema(
        "batch_id", total_count=LongType(), **dict.fromkeys(RATES, DoubleType())
    )
)
CURRENT_VERDICTS_LAYOUT = Layout(
    build_schema("test_id", "edit_id", "edited_at", *JUDGEMENT_COLUMNS)
)
IGNORED_EDITS_LAYOUT = Layout(build_schema(*EDITS.names, "reason"))


def load_writer(sheet_rows: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Append sheet rows, which must arrive in order, to `test_results` and quarantine invalid ones.

    Retries are idempotent: rows that are already loaded or quarantined are not written again.
    """
    table = store.get_results_table(outputs)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = label_batches(batch)
        existing_keys, existing_ids = store.read_loaded_keys(table, labelled)
        # Only a question's first row is eligible, even if it was rejected for an ID conflict.
        conflicts = (
            store.get_quarantine_table(outputs)
            .read()
            .filter(F.col("outcome") == "id_conflict")
        )
        validation = validate_rows(
            labelled,
            union_by_name(existing_keys, conflicts.select(*LOAD_KEY)),
            existing_ids,
        )
        run_concurrently(
            outputs.spark,
            lambda: table.append(
                conform_results(validation.inserted), format_batch_tag(batch_id)
            ),
            lambda: store.quarantine_rows(outputs, validation.rejected()),
        )

    return build_micro_batch_writer(sheet_rows, outputs, "load", load_batch)


def stream_load_results(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    deliveries: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Stream the exported sheets, loading each test exactly once, and return the inserted tests."""
    outputs = Outputs(spark, output_dir)
    existing = read_optional_table(spark, data, "test_results")
    table = store.get_seeded_results_table(outputs, data)
    replay(
        outputs,
        data,
        {"test_sheet": F.col("row_ord")},
        load_writer,
        deliveries,
        in_order=True,
    )
    inserted = table.read().join(existing, "test_id", "left_anti")
    return inserted.select(*SHEET_COLUMNS, "collection_status")


def kpi_writer(results: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Write each test batch's latest rates to `live_kpis`. State is a few counts per test batch."""
    table = outputs.table("live_kpis", LIVE_KPIS_LAYOUT)
    rates = kpi_summary(results).select(*LIVE_KPIS_LAYOUT.schema.names)

    def overwrite_kpis(batch: DataFrame, batch_id: int) -> None:
        table.overwrite(batch, format_batch_tag(batch_id))

    return build_micro_batch_writer(rates, outputs, "kpis", overwrite_kpis, "complete")


def stream_kpi_summary(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    deliveries: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Update each test batch's quality rates as its results arrive, in any order."""
    outputs = Outputs(spark, output_dir)
    replay(outputs, data, {"test_results": F.hash("test_id")}, kpi_writer, deliveries)
    return outputs.table("live_kpis", LIVE_KPIS_LAYOUT).read()


def current_verdicts(outputs: Outputs) -> KeyedTable:
    """Return the `current_verdicts` table written by `verdict_writer`."""
    return KeyedTable(outputs, "current_verdicts", CURRENT_VERDICTS_LAYOUT, ["test_id"])


def verdict_writer(edits: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Upsert each test's latest edit into `current_verdicts`; log invalid ones in `ignored_edits`.

    Spark's state store holds the latest edits, so a micro-batch needs no table reads and writes
    only the tests it contains.
    """
    verdicts_table = current_verdicts(outputs)
    ignored_table = outputs.table("ignored_edits", IGNORED_EDITS_LAYOUT)
    invalid_edits = edits.withColumn("reason", edit_rejection_reason()).dropna(
        subset="reason"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not ignored_table.has_write(format_batch_tag(batch_id)):
            ignored_table.append(
                batch.filter(F.isnotnull("reason")), format_batch_tag(batch_id)
            )
        verdicts_table.record(batch_id, batch.filter(F.isnull("reason")))

    return build_micro_batch_writer(
        union_by_name(get_latest_edits(edits), invalid_edits),
        outputs,
        "verdicts",
        merge_batch,
        "update",
    )


def stream_evaluation_upsert(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    deliveries: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Upsert each test's current verdict, handling late, duplicate and out-of-order edits."""
    outputs = Outputs(spark, output_dir)
    replay(
        outputs,
        data,
        {"evaluation_edits": log_arrival_order()},
        verdict_writer,
        deliveries,
    )
    return current_verdicts(outputs).compacted()
