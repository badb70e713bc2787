"""Inspect uploaded test workbooks without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.operators.checks import check_headers
from askledger.operators.joins import union_by_name
from askledger.schemas import MASTER_COLUMNS, SHEET_COLUMNS
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.workbooks import decode_workbooks


def read_workbooks(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Read the test rows of all uploaded workbooks, and report the files that are unreadable."""
    uploads = read_table(spark, data, "upload_files")
    workbooks = decode_workbooks(uploads, SHEET_COLUMNS).materialized()
    Outputs(spark, output_dir).write_reports(unreadable_workbooks=workbooks.unreadable)
    return workbooks.rows.select(
        "file_id", F.col("position").alias("sheet_row"), *SHEET_COLUMNS
    )


def check_workbook_headers(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the header mismatches between each uploaded workbook and the master sheet."""
    workbooks = decode_workbooks(
        read_table(spark, data, "upload_files"), []
    ).materialized()
    return union_by_name(
        check_headers(workbooks.files.filter(F.isnull("error")), MASTER_COLUMNS),
        workbooks.unreadable.select("file_id", F.lit("unreadable").alias("problem")),
    )
