"""Readers and writers for spreadsheet-compatible CSV that round-trips losslessly."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askledger.sources import files
from askledger.sources.uploads import (
    Decoded,
    Header,
    Record,
    UnreadableFile,
    find_column_indexes,
    decode_uploads,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Quotes are escaped by doubling and whitespace is preserved. Records end in LF, because with CRLF
# the writer would also rewrite the line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, overwrite: bool = True) -> None:
    """Write UTF-8 CSV files that each start with a byte-order mark and the header.

    Existing output in `folder` is replaced if `overwrite` is set, and raises an error otherwise.
    """
    files.require_replaceable(rows.sparkSession, folder)
    first_column, *other_columns = rows.columns
    with_bom = rows.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    writer = files.writer_with_success_marker(with_bom).options(
        emptyValue="", **_CSV_OPTIONS
    )
    writer.mode("overwrite" if overwrite else "errorifexists").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, failing on a header mismatch. Only empty fields are read as null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        folder
    )


def decode_csv_files(uploads: DataFrame, columns: Sequence[str]) -> Decoded:
    """Parse `columns` from every *.csv upload, matching them by name against each file's header.

    Record positions are 1-based. Only empty fields are read as null. Invalid UTF-8, an unclosed
    quote or inconsistent field counts make the whole file unreadable.
    """
    return decode_uploads(uploads, ".csv", _decode_csv, columns)


def _decode_csv(content: bytes, columns: Sequence[str]) -> tuple[Header, list[Record]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    try:
        stream = io.StringIO(content.decode("utf-8-sig"), newline="")
        rows = filter(None, csv.reader(stream, strict=True))
        header = next(rows, [])
        indexes = find_column_indexes(header, columns)
        records = []
        for position, fields in enumerate(rows, start=1):
            if len(fields) != len(header):
                raise UnreadableFile(
                    f"record {position} has {len(fields)} of {len(header)} fields"
                )
            records.append(
                (position, [None if i is None else fields[i] or None for i in indexes])
            )
    except UnicodeDecodeError as exc:
        raise UnreadableFile(f"invalid UTF-8 at byte {exc.start}") from exc
    except csv.Error as exc:
        raise UnreadableFile(f"broken quoting ({exc})") from exc
    return header, records
