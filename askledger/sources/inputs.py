"""Locate a job's input tables and read them with their declared schemas.

`source` is a directory or a mapping of table names to locations. In a directory, table NAME
resolves to the first existing path among NAME, NAME.parquet, NAME.xlsx and NAME.csv; each may be
a file or a directory of files.
"""

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from askledger import schemas
from askledger.errors import ValidationError
from askledger.operators.corpus import stack_corpora
from askledger.operators.joins import union_by_name
from askledger.sources import files
from askledger.sources.csv_files import decode_csv_files
from askledger.sources.footers import find_files_missing_columns
from askledger.sources.tables import RESULTS_LAYOUT, Layout, Table, create_empty_df
from askledger.sources.uploads import Decoded, read_uploads
from askledger.sources.workbooks import decode_workbooks

InputSource = str | os.PathLike | Mapping[str, str]

_SPREADSHEET_SUFFIXES = (".xlsx", ".csv")
_SUFFIXES = ("", ".parquet", *_SPREADSHEET_SUFFIXES)
_CORPUS_NAME_PATTERN = re.compile(r"corpus_(\d{4})(\.parquet|\.xlsx|\.csv)?")
_FILE_DERIVED_COLUMNS = ("row_ord", "export_id", "exported_at")

# Columns that an input may omit; they are read as null when missing.
_OPTIONAL_COLUMNS = {
    "qa_candidates": set(schemas.MANAGED_COLUMNS) - {"qa_id", "question_raw"},
    "corpus": {"category", "answer"},
    "review_verdicts": {"review_note"},
    "test_plan": {"retest_of_test_id"},
}


def has_table(spark: SparkSession, source: InputSource, name: str) -> bool:
    """Return whether the input table `name` exists."""
    return _find_table_location(spark, source, name) is not None


def resolve_table_location(spark: SparkSession, source: InputSource, name: str) -> str:
    """Return the location of the input table `name`, or raise FileNotFoundError."""
    location = _find_table_location(spark, source, name)
    if location is None:
        raise FileNotFoundError(f"There is no table {name} in {source}")
    return location


def read_table(spark: SparkSession, source: InputSource, name: str) -> DataFrame:
    """Read input table `name`; raise if a file would be skipped or a required column is missing."""
    location = resolve_table_location(spark, source, name)
    schema = _get_schema(name)
    has_spreadsheets = any(
        files.has_suffix(spark, location, suffix) for suffix in _SPREADSHEET_SUFFIXES
    )
    if files.has_suffix(spark, location, ".parquet"):
        if has_spreadsheets:
            raise ValidationError(
                f"{location} mixes Parquet and spreadsheets, which have no order"
            )
        return _read_parquet(spark, location, name)
    if name == "upload_files":
        return read_uploads(spark, location)
    if has_spreadsheets:
        return _read_spreadsheets(spark, location, name)
    table = Table(
        spark, location, RESULTS_LAYOUT if name == "test_results" else Layout(schema)
    )
    return (
        _validate_required_columns(table.read(), name)
        if table.exists()
        else _read_parquet(spark, location, name)
    )


def read_optional_table(
    spark: SparkSession, source: InputSource, name: str
) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist yet."""
    if has_table(spark, source, name):
        return read_table(spark, source, name)
    return create_empty_df(spark, schemas.TABLES[name])


def read_verdicts(spark: SparkSession, source: InputSource) -> DataFrame:
    """Read reviewer verdicts on candidate questions; empty before the first review."""
    return read_optional_table(spark, source, "review_verdicts")


def list_corpus_years(spark: SparkSession, source: InputSource) -> list[int]:
    """Return the years that have a corpus_YYYY table, in ascending order."""
    names = (
        source
        if isinstance(source, Mapping)
        else files.list_directory(spark, os.fspath(source))
    )
    years = sorted(
        {int(match[1]) for match in map(_CORPUS_NAME_PATTERN.fullmatch, names) if match}
    )
    if not years:
        raise FileNotFoundError(f"There is no table corpus_YYYY in {source}")
    return years


def read_corpus(spark: SparkSession, source: InputSource) -> DataFrame:
    """Read all yearly corpus tables and union them with `stack_corpora`."""
    years = list_corpus_years(spark, source)
    return stack_corpora(
        {year: read_table(spark, source, f"corpus_{year}") for year in years}
    )


def _is_corpus(name: str) -> bool:
    return _CORPUS_NAME_PATTERN.fullmatch(name) is not None


def _get_schema(name: str) -> StructType:
    """Return the declared schema; a corpus year without one uses the latest corpus schema."""
    return (
        schemas.TABLES.get(name, schemas.CORPUS)
        if _is_corpus(name)
        else schemas.TABLES[name]
    )


def _find_table_location(
    spark: SparkSession, source: InputSource, name: str
) -> str | None:
    if isinstance(source, Mapping):
        return os.fspath(source[name]).rstrip("/") if name in source else None
    candidate_paths = (f"{os.fspath(source)}/{name}{suffix}" for suffix in _SUFFIXES)
    return next((path for path in candidate_paths if files.exists(spark, path)), None)


def _get_required_columns(name: str) -> list[str]:
    optional = _OPTIONAL_COLUMNS.get("corpus" if _is_corpus(name) else name, ())
    return [column for column in _get_schema(name).names if column not in optional]


def _read_parquet(spark: SparkSession, location: str, name: str) -> DataFrame:
    return _validate_required_columns(
        spark.read.schema(_get_schema(name)).parquet(location), name
    )


def _validate_required_columns(df: DataFrame, name: str) -> DataFrame:
    """Raise if any file lacks a required column, which an explicit schema would read as nulls."""
    for uri, missing in find_files_missing_columns(df, _get_required_columns(name)):
        raise ValidationError(
            f"{uri} cannot be read as {name}: missing({', '.join(missing)})"
        )
    return df


def _read_spreadsheets(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read each workbook or CSV file as one export; `row_ord` follows file name, then position.

    A corrupt or unsupported file fails the job, because screening against an incomplete corpus
    would miss duplicates.
    """
    file_names = files.list_data_files(spark, location)
    if unsupported_files := [
        file for file in file_names if not file.endswith(_SPREADSHEET_SUFFIXES)
    ]:
        raise ValidationError(
            f"{unsupported_files[0]} cannot be read as {name}: not a workbook or CSV file"
        )

    schema = _get_schema(name)
    uploads_df = read_uploads(spark, location)
    columns = [column for column in schema.names if column not in _FILE_DERIVED_COLUMNS]
    timestamp_columns = [
        field.name for field in schema if field.dataType == TimestampNTZType()
    ]
    decoded_by_suffix = {
        ".xlsx": decode_workbooks(
            uploads_df, columns, ["batch_id", *timestamp_columns]
        ),
        ".csv": decode_csv_files(uploads_df, columns),
    }
    suffixes = sorted({os.path.splitext(file)[1] for file in file_names})
    lines_df = union_by_name(
        *(decoded_by_suffix[suffix].lines for suffix in suffixes or decoded_by_suffix)
    )
    decoded = Decoded(lines_df).materialized()

    rejected_df = decoded.refusals(
        [column for column in _get_required_columns(name) if column in columns]
    )
    if rejection := rejected_df.join(decoded.files, "file_id").first():
        raise ValidationError(
            f"{rejection.file_name} cannot be read as {name}: {rejection.reason}"
        )

    records_df = decoded.rows.withColumns(
        {
            "row_ord": F.shiftleft(F.col("file_id") - 1, 32) + F.col("position"),
            "export_id": F.col("file_id"),
            "exported_at": F.col("uploaded_at"),
        }
    )
    return records_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
