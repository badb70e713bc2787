"""Select planned tests for collection and record the collected responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.outcomes import is_collected
from askledger.operators.checks import require_columns
from askledger.operators.dedup import keep_first
from askledger.operators.joins import new_rows_only, union_by_name
from askledger.operators.logs import (
    ATTEMPT_ORDER,
    get_failed_collections,
    get_planned_tests,
)
from askledger.schemas import JUDGEMENT_COLUMNS, MASTER, MASTER_COLUMNS
from askledger.sources.appends import append_reconciled
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.tables import Layout
from askledger.workspace import materialize, run_concurrently


def skip_collected(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the planned tests whose ID has not been exported or stored yet."""
    plan = read_table(spark, data, "test_plan")
    return new_rows_only(plan, _read_recorded_ids(spark, data), ["test_id"])


def record_collected_answers(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Append each unrecorded test's first collected response to the master sheet.

    Returns the new rows. Tests that were attempted but never collected are reported separately.
    """
    outputs = Outputs(spark, output_dir)
    master_table = outputs.table("master_sheet", Layout(MASTER))
    require_columns(master_table.stored_columns(), MASTER_COLUMNS, "The master sheet")

    plan = read_table(spark, data, "test_plan")
    attempts = read_table(spark, data, "collection_attempts")
    responses = attempts.filter(is_collected()).select(
        "test_id", *ATTEMPT_ORDER, "answer_raw", "chatbot_result"
    )
    recorded_ids = union_by_name(
        _read_recorded_ids(spark, data), master_table.read().select("test_id")
    ).distinct()
    null_judgements = {name: F.lit(None).cast("string") for name in JUDGEMENT_COLUMNS}
    new_rows = materialize(
        get_planned_tests(plan, "batch_id", "source_type", "category", "question")
        .join(recorded_ids, "test_id", "left_anti")
        .join(keep_first(responses, ["test_id"], ATTEMPT_ORDER), "test_id")
        .withColumns({"tested_at": F.col("started_at"), **null_judgements})
        .select(*MASTER_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: append_reconciled(master_table, new_rows),
        lambda: outputs.write_reports(
            failed_collections=get_failed_collections(attempts, plan)
        ),
    )
    return new_rows


def _read_recorded_ids(spark: SparkSession, data: InputSource) -> DataFrame:
    tables = (read_table(spark, data, name) for name in ("test_sheet", "test_results"))
    return union_by_name(*(table.select("test_id") for table in tables)).dropna()
