"""Clean screened candidates and split them into ready and pending files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from askledger.functions.labels import first_matching_label
from askledger.functions.text import is_blank
from askledger.operators import checks
from askledger.operators.dedup import duplicate_report
from askledger.operators.joins import new_rows_only, union_by_name
from askledger.operators.screening import (
    answered_without_id,
    clean_candidates,
    is_ready,
    pending_rows,
    readiness_summary,
    ready_rows,
    select_managed,
)
from askledger.plans.intake.screening import run_screening
from askledger.schemas import CANDIDATES, MANAGED_COLUMNS, build_schema
from askledger.sources.csv_files import decode_csv_files, read_csv
from askledger.sources.inputs import InputSource, resolve_table_location, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.workspace import materialize

SURVIVORS = build_schema(
    *CANDIDATES.names,
    "question_norm",
    existing_duplicate=BooleanType(),
    question_soft=StringType(),
)


def finalize_candidates(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Clean uploaded candidate CSVs and write them as `all`, `ready` and `pending` files.

    An entire file is rejected if it is unreadable, lacks a managed column or has a blank question.
    """
    outputs = Outputs(spark, output_dir)
    uploads = read_table(spark, data, "upload_files")
    decoded_files = decode_csv_files(uploads, MANAGED_COLUMNS).materialized()
    files_with_blanks = checks.refusals(
        decoded_files.rows, "file_id", checks.non_blank("question_raw")
    )
    rejected_files = materialize(
        union_by_name(decoded_files.refusals(MANAGED_COLUMNS), files_with_blanks)
    )
    accepted_rows = new_rows_only(
        decoded_files.rows, rejected_files, ["file_id"]
    ).orderBy("row_ord")
    cleaned = materialize(clean_candidates(accepted_rows))
    _export_candidates(
        cleaned,
        outputs,
        refused_files=rejected_files,
        readiness=readiness_summary(decoded_files.rows, ["file_id"]),
    )
    return cleaned.select(
        "file_id",
        F.col("position").alias("record_no"),
        *MANAGED_COLUMNS,
        _readiness_status().alias("status"),
    )


def finalize_survivors(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Finalize the `survivors` output of a screening run, quarantining blank questions."""
    saved_survivors = read_csv(
        spark, resolve_table_location(spark, data, "survivors"), SURVIVORS
    )
    survivors = materialize(saved_survivors.orderBy("row_ord"))
    cleaned = clean_candidates(survivors.select(*CANDIDATES.names))
    valid_rows = cleaned.filter(~is_blank("question_raw"))
    _export_candidates(
        valid_rows,
        Outputs(spark, output_dir),
        blank_questions=cleaned.filter(is_blank("question_raw")),
        readiness=readiness_summary(survivors),
    )
    return valid_rows.withColumn("status", _readiness_status())


def intake_end_to_end(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Screen and finalize in one job, and return the outcome for each candidate."""
    outputs = Outputs(spark, output_dir)
    flagged = run_screening(spark, data, outputs)
    finalize_survivors(spark, outputs.folder, outputs.folder)
    rejection_reason = first_matching_label(
        exact_duplicate=F.col("existing_duplicate"),
        reviewed_duplicate=F.col("reviewed_duplicate"),
        blank_question=is_blank("question_raw"),
    )
    return clean_candidates(flagged).select(
        "row_ord",
        "qa_id",
        "question_raw",
        "answer_clean",
        F.coalesce(rejection_reason, _readiness_status()).alias("outcome"),
    )


def _readiness_status() -> Column:
    return first_matching_label(ready=is_ready(), otherwise="pending")


def _export_candidates(
    cleaned: DataFrame, outputs: Outputs, **reports: DataFrame
) -> None:
    """Write candidate files and reports. The files omit `row_ord`, so `cleaned` must be in input order."""
    report_rows = cleaned.select(
        "row_ord", "qa_id", "source_id", "question_raw", "answer_clean"
    )
    reports["repeated_ids"] = duplicate_report(
        report_rows.drop("answer_clean"), ["qa_id"]
    )
    reports["answered_without_id"] = answered_without_id(report_rows)
    export_rows = select_managed(cleaned)
    files = {
        "all": export_rows,
        "ready": ready_rows(export_rows),
        "pending": pending_rows(export_rows),
    }
    outputs.write(files, reports)
