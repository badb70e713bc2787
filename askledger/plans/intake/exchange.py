"""Import and export candidate lists as CSV for spreadsheet users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.schemas import CANDIDATES, MANAGED_COLUMNS
from askledger.sources.csv_files import decode_csv_files, read_csv
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Folder, Outputs


def read_candidate_csv(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Read all uploaded candidate CSVs without altering their text, and report unreadable files."""
    uploads = read_table(spark, data, "upload_files")
    decoded_files = decode_csv_files(uploads, MANAGED_COLUMNS).materialized()
    Outputs(spark, output_dir).write_reports(unreadable_lists=decoded_files.unreadable)
    return decoded_files.rows.select(
        "file_id", F.col("position").alias("record_no"), *MANAGED_COLUMNS
    )


def export_candidates_csv(
    spark: SparkSession, data: InputSource, output_dir: Folder = None
) -> DataFrame:
    """Export all candidates as CSV for spreadsheets and return the rows read back from the files.

    The export is written twice to demonstrate that a rerun overwrites rather than appends.
    """
    outputs = Outputs(spark, output_dir)
    candidates = read_table(spark, data, "qa_candidates")
    for _ in range(2):
        outputs.write({"candidates": candidates})
    return read_csv(spark, outputs.path("candidates"), CANDIDATES)
