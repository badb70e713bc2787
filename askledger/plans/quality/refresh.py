"""Incremental refresh of the stored quality KPIs from the evaluation edit log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from askledger.domain import FAIL, PASS
from askledger.functions.dates import format_year_month
from askledger.functions.outcomes import is_answered
from askledger.operators.dedup import keep_last
from askledger.operators.joins import semi_join, lookup, new_rows_only, union_by_name
from askledger.operators.kpi import count_aggregations, with_rates
from askledger.operators.logs import EDIT_ORDER, filter_valid_edits
from askledger.schemas import build_schema
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.tables import Layout
from askledger.workspace import materialize

SNAPSHOTS_LAYOUT = Layout(
    build_schema(
        "logged_month",
        "batch_id",
        edited_tests=LongType(),
        answer_accuracy=DoubleType(),
        evaluation_progress_rate=DoubleType(),
    )
)


def refresh_kpis(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Recompute KPIs for the batches affected by new edits and return all monthly snapshots.

    `kpi_statements` has one row per log month and batch edited in that month, and `batch_kpis`
    holds each batch's latest KPIs. The last stored month is the watermark. It is reprocessed
    because it may have received more edits; batches with no edits from then on are unchanged.
    """
    outputs = Outputs(spark, output_dir)
    history_table = outputs.table("kpi_statements", SNAPSHOTS_LAYOUT)
    latest_table = outputs.table("batch_kpis", SNAPSHOTS_LAYOUT)
    results = read_table(spark, data, "test_results")
    edits = filter_valid_edits(read_table(spark, data, "evaluation_edits"))

    watermark = history_table.read().agg(F.max("logged_month")).first()[0] or ""
    if watermark:
        recent_edits = edits.filter(format_year_month("logged_at") >= watermark)
        edited_results = semi_join(results, recent_edits, ["test_id"])
        unchanged_batches = new_rows_only(
            latest_table.read(), edited_results, ["batch_id"]
        )
        results = new_rows_only(results, materialize(unchanged_batches), ["batch_id"])

    snapshots = materialize(compute_monthly_snapshots(results, edits))
    latest_table.upsert(
        keep_last(snapshots, ["batch_id"], ["logged_month"]), ["batch_id"]
    )
    history_table.upsert(
        snapshots.filter(F.col("logged_month") >= watermark),
        ["logged_month", "batch_id"],
    )
    return history_table.read()


def compute_monthly_snapshots(results: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute each batch's KPIs at baseline (null `logged_month`) and after each month with edits.

    Each month's edits are aggregated into deltas to the batch's counts, so all months are
    computed at once without rescanning the results for each.
    """
    monthly_edits = edits.groupBy(
        "test_id", format_year_month("logged_at").alias("logged_month")
    ).agg(F.max(F.struct(*EDIT_ORDER, "evaluation")).alias("edit"))
    # Both windows have one row per month, no matter how often a test or batch is edited.
    test_window = Window.partitionBy("test_id").orderBy("logged_month")
    batch_window = Window.partitionBy("batch_id").orderBy("logged_month")

    previous_edit = F.max("edit").over(
        test_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = monthly_edits.join(results, "test_id").select(
        "batch_id",
        "logged_month",
        is_answered().alias("is_answer"),
        F.nvl2(previous_edit, previous_edit["evaluation"], F.col("evaluation")).alias(
            "before"
        ),
        F.max("edit").over(test_window)["evaluation"].alias("after"),
    )

    def cumulative_delta(evaluation: str) -> Column:
        count_after = F.count_if(F.col("is_answer") & (F.col("after") == evaluation))
        count_before = F.count_if(F.col("is_answer") & (F.col("before") == evaluation))
        return F.sum(count_after - count_before).over(batch_window)

    deltas = transitions.groupBy("batch_id", "logged_month").agg(
        F.count("*").alias("edited_tests"),
        cumulative_delta(PASS).alias("passes"),
        cumulative_delta(FAIL).alias("fails"),
    )
    base_counts = results.groupBy("batch_id").agg(*count_aggregations())
    adjusted_counts = lookup(deltas, base_counts, ["batch_id"], "inner").withColumns(
        {
            "answered_pass_count": F.col("answered_pass_count") + F.col("passes"),
            "answered_fail_count": F.col("answered_fail_count") + F.col("fails"),
        }
    )
    return with_rates(union_by_name(adjusted_counts, base_counts)).select(
        *SNAPSHOTS_LAYOUT.schema.names
    )
