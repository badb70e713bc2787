"""Check on real input that rerunning or restarting a load neither drops nor duplicates rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.errors import ReconciliationError
from askledger.operators.joins import union_by_name
from askledger.operators.loading import validate_rows, conform_results
from askledger.plans.loading import store
from askledger.plans.loading.loads import load_rows
from askledger.sources.inputs import InputSource
from askledger.sources.outputs import Folder, Outputs
from askledger.workspace import materialize


def load_reconciliation(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Load the same sheets twice and reconcile per-batch row counts for each run."""
    outputs = Outputs(spark, output_dir)
    table = store.get_seeded_results_table(outputs, data)
    sheet = store.read_labelled_sheet(spark, data)
    run_reports = []
    for run_no in (1, 2):
        before = table.read()
        load_result = load_rows(outputs, table, sheet)
        batch_counts = reconcile_batches(
            before, load_result.offered, load_result.inserted, table.read()
        )
        run_reports.append(batch_counts.select(F.lit(run_no).alias("run_no"), "*"))
    return union_by_name(*run_reports)


def reconcile_batches(
    before: DataFrame, incoming: DataFrame, inserted: DataFrame, after: DataFrame
) -> DataFrame:
    """Return a load's per-batch row counts, raising unless each batch grew by its insert count."""
    stages = {
        "before": before,
        "offered": incoming,
        "inserted": inserted,
        "after": after,
    }
    tagged_rows = union_by_name(
        *(
            df.select("batch_id", F.lit(name).alias("stage"))
            for name, df in stages.items()
        )
    )
    stage_counts = {name: F.count_if(F.col("stage") == name) for name in stages}
    batch_counts = materialize(
        tagged_rows.groupBy("batch_id").agg(
            stage_counts["before"].alias("before_count"),
            stage_counts["offered"].alias("offered_count"),
            (stage_counts["offered"] - stage_counts["inserted"]).alias("skipped_count"),
            stage_counts["inserted"].alias("inserted_count"),
            stage_counts["after"].alias("after_count"),
        )
    )
    if mismatch := batch_counts.filter(
        "after_count != before_count + inserted_count"
    ).first():
        raise ReconciliationError(f"The row counts do not add up: {mismatch.asDict()}")
    return batch_counts


def load_restart(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    stop_at: float = 0.5,
) -> DataFrame:
    """Simulate an interrupted load, restart it, and return the tests inserted across both runs.

    The first run writes roughly the fraction `stop_at` of its rows. The restart is a regular load,
    and the table contents are the only state carried over from the first run.
    """
    outputs = Outputs(spark, output_dir)
    table = store.get_seeded_results_table(outputs, data)
    sheet = store.read_labelled_sheet(spark, data)
    before = table.read()

    pending_inserts = validate_rows(
        sheet, *store.read_loaded_keys(table, sheet)
    ).inserted
    cutoff_row_ord = pending_inserts.agg(
        F.percentile_approx("row_ord", stop_at)
    ).first()[0]
    table.append(
        conform_results(
            pending_inserts.filter(F.col("row_ord") <= F.lit(cutoff_row_ord))
        )
    )

    load_rows(outputs, table, sheet)
    inserted = table.read().join(before, "test_id", "left_anti")
    return inserted.select("test_id", "batch_id", "question", "evaluation")
