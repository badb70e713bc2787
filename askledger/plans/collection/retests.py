"""Plan retests for questions that the chatbot still fails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.dates import batch_label, batch_month
from askledger.functions.outcomes import outcome
from askledger.operators.dedup import keep_last
from askledger.operators.identifiers import unused_prefix
from askledger.operators.joins import new_rows_only, union_by_name
from askledger.operators.ordered import assign_row_ord_after
from askledger.schemas import PLAN
from askledger.sources.appends import append_reconciled
from askledger.sources.inputs import InputSource, read_optional_table, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.tables import Layout
from askledger.workspace import materialize

_INHERITED_COLUMNS = ("source_type", "category", "question")


def plan_retests(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Plan next month's retests of failing questions, each linked to the test it repeats.

    A question is failing if its latest resolved test returned no answer or a wrong one. The retests
    are appended to a copy of `test_plan` and returned. Questions already planned under an ID
    with no result yet are skipped, so reruns are idempotent.
    """
    plan_table = Outputs(spark, output_dir).table("test_plan", Layout(PLAN))
    if not plan_table.exists():
        plan_table.append(read_optional_table(spark, data, "test_plan"))
    planned_tests = plan_table.read()
    results = read_table(spark, data, "test_results")

    dated_results = results.filter(batch_month("batch_id").isNotNull())
    outcomes = dated_results.select(
        "test_id", "batch_id", *_INHERITED_COLUMNS, outcome().alias("outcome")
    )
    latest_outcomes = keep_last(
        outcomes.filter("outcome != 'open'"), ["question"], ["batch_id", "test_id"]
    )
    pending_tests = new_rows_only(
        planned_tests.dropna(subset="test_id"), results, ["test_id"]
    )
    to_retest = new_rows_only(
        latest_outcomes.filter("outcome != 'pass'"), pending_tests, ["question"]
    )
    to_retest = materialize(
        to_retest.select(
            F.col("test_id").alias("retest_of_test_id"), *_INHERITED_COLUMNS
        )
    )
    numbered = assign_row_ord_after(planned_tests, to_retest, ["retest_of_test_id"])

    next_batch_id = dated_results.agg(
        batch_label(F.add_months(batch_month(F.max("batch_id")), 1))
    ).first()[0]
    tables = planned_tests, results, read_optional_table(spark, data, "test_sheet")
    prefix = unused_prefix(
        union_by_name(*(table.select("test_id") for table in tables)),
        f"R{(next_batch_id or '')[3:]}",
    )
    sequence_number = (
        F.col("row_ord") - F.lit(numbered.agg(F.min("row_ord")).first()[0]) + 1
    )
    retests = numbered.withColumns(
        {
            "test_id": F.concat(F.lit(prefix), sequence_number),
            "batch_id": F.lit(next_batch_id).cast("string"),
        }
    )
    append_reconciled(plan_table, retests)
    return retests.select(
        "retest_of_test_id", "test_id", "batch_id", *_INHERITED_COLUMNS
    )
