"""Process collection attempt and verdict edit logs with late, duplicate and out-of-order events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.domain import EVALUATIONS
from askledger.functions.dates import seconds_between
from askledger.functions.labels import first_matching_label
from askledger.functions.outcomes import is_collected, has_evaluation
from askledger.operators.dedup import keep_first, keep_last
from askledger.operators.ordered import (
    next_non_null,
    running_row_number,
    previous_non_null,
    with_running_aggregates,
)
from askledger.schemas import JUDGEMENT_COLUMNS, VERDICT_COLUMNS
from askledger.workspace import materialize

EDIT_ORDER = ("edited_at", "edit_id")
ATTEMPT_ORDER = ("started_at", "attempt_id")
VERDICT_WINDOW_DAYS = 30


def edit_rejection_reason() -> Column:
    """Return the reason an edit is rejected, or null if it is valid."""
    return first_matching_label(
        no_test_id=F.isnull("test_id"),
        unknown_evaluation=F.isnotnull("evaluation") & ~has_evaluation(*EVALUATIONS),
    )


def filter_valid_edits(edits_df: DataFrame) -> DataFrame:
    """Return the edits that have a test_id and either clear the verdict or set a valid one."""
    return edits_df.filter(edit_rejection_reason().isNull())


def get_latest_edits(edits_df: DataFrame) -> DataFrame:
    """Return the latest valid edit for each test."""
    valid_df = filter_valid_edits(edits_df).select(
        "test_id", "edit_id", "edited_at", *JUDGEMENT_COLUMNS
    )
    return keep_last(valid_df, ["test_id"], EDIT_ORDER)


def build_verdict_history(edits_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 verdict history per test, with version numbers and validity periods.

    Among edits with the same timestamp, only the highest edit_id is kept. An edit that changes
    only the note does not create a new version.
    """
    verdict = F.struct(*VERDICT_COLUMNS)
    valid_df = filter_valid_edits(edits_df).select(
        "test_id", *EDIT_ORDER, *VERDICT_COLUMNS
    )
    deduped_df = materialize(keep_last(valid_df, ["test_id", "edited_at"], ["edit_id"]))
    lagged_df = with_running_aggregates(
        deduped_df, ["test_id"], ["edited_at"], before=previous_non_null(verdict)
    )
    changes_df = materialize(
        lagged_df.filter(~verdict.eqNullSafe(F.col("before"))).drop("before")
    )
    versions_df = with_running_aggregates(
        changes_df,
        ["test_id"],
        ["edited_at"],
        version_no=running_row_number(),
        valid_to=next_non_null(F.col("edited_at")),
    )
    return versions_df.select(
        "test_id",
        F.col("version_no").cast("int"),
        *VERDICT_COLUMNS,
        F.col("edited_at").alias("valid_from"),
        "valid_to",
    )


def get_planned_tests(plan_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per planned test_id, with `columns` from its first occurrence."""
    tests_df = plan_df.filter(F.isnotnull("test_id")).select(
        "test_id", "row_ord", *columns
    )
    return keep_first(tests_df, ["test_id"]).drop("row_ord")


def summarize_attempts_per_test(attempts_df: DataFrame) -> DataFrame:
    """Summarize the collection attempts for each test_id, ignoring duplicate log entries."""
    sort_key = F.struct(*ATTEMPT_ORDER)
    deduped_df = attempts_df.select(
        "test_id", *ATTEMPT_ORDER, "collection_status"
    ).distinct()
    return deduped_df.groupBy("test_id").agg(
        F.count("*").alias("attempt_count"),
        F.count_if(is_collected()).alias("success_count"),
        F.min_by(is_collected(), sort_key).alias("first_try_succeeded"),
        F.min("started_at").alias("first_tried_at"),
        F.max("started_at").alias("last_tried_at"),
        F.max_by("collection_status", sort_key).alias("last_status"),
    )


def get_failed_collections(attempts_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the tests whose attempts all failed, with their last error and planned question."""
    summary_df = summarize_attempts_per_test(attempts_df.filter(F.isnotnull("test_id")))
    failed_df = summary_df.filter(F.col("success_count") == 0)
    return failed_df.join(
        get_planned_tests(plan_df, "batch_id", "question"), "test_id", "left"
    ).select(
        "test_id",
        "batch_id",
        "question",
        "attempt_count",
        "first_tried_at",
        "last_tried_at",
        "last_status",
    )


def verdict_delays(events_df: DataFrame) -> DataFrame:
    """Compute each answer's delay until its test's next final verdict within VERDICT_WINDOW_DAYS.

    The delay is null if there is no such verdict. `events_df` contains answers (`test_id`,
    `attempt_id`, `started_at`) and verdicts (`test_id`, `edited_at`). Both are sorted into one
    timeline per test, which avoids joining answers to verdicts.
    """
    order_by = [
        F.coalesce("started_at", "edited_at"),
        F.isnull("attempt_id"),
        "attempt_id",
    ]
    timeline_df = with_running_aggregates(
        materialize(events_df.distinct()),
        ["test_id"],
        order_by,
        verdict=next_non_null(F.col("edited_at")),
    )
    deadline = F.col("started_at") + F.expr(f"interval {VERDICT_WINDOW_DAYS} days")
    judged_at = F.when(F.col("verdict") <= deadline, F.col("verdict"))
    return timeline_df.filter(F.isnotnull("attempt_id")).select(
        "attempt_id",
        "test_id",
        "started_at",
        judged_at.alias("judged_at"),
        seconds_between(F.col("started_at"), judged_at).alias("delay_seconds"),
    )
