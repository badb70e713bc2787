"""Decode uploaded files into rows in parallel, tracking each row's source file and position."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from askledger.operators.ordered import running_row_number, with_running_aggregates
from askledger.schemas import build_schema
from askledger.workspace import materialize, ensure_parallelism

ROWS_PER_BATCH = 4096

# Users edit sheets written by Spark, which leaves stale checksum files on the local filesystem.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

Header = list[str | None]
Record = tuple[int, list[str | None]]

# Takes a file's bytes and the requested columns; returns its header and (position, values) records.
Decoder = Callable[[bytes, Sequence[str]], tuple[Header, list[Record]]]


class UnreadableFile(Exception):
    """Raised by a decoder when a file is corrupt or in the wrong format."""


@dataclass(frozen=True)
class Decoded:
    """Decoder output: one metadata row per file, plus one row per record of each readable file."""

    lines: DataFrame

    def materialized(self) -> "Decoded":
        """Return a materialized copy so the files are decoded only once."""
        return Decoded(materialize(self.lines))

    @property
    def files(self) -> DataFrame:
        """File metadata: `file_id`, `file_name`, `header` and, for unreadable files, `error`."""
        return self.lines.where(F.isnull("position")).select(
            "file_id", "file_name", "header", "error"
        )

    @property
    def unreadable(self) -> DataFrame:
        """The `file_id`, `file_name` and `error` of files that failed to decode."""
        return self.files.where(F.isnotnull("error")).drop("header")

    @property
    def rows(self) -> DataFrame:
        """Data records with `file_id`, `uploaded_at`, `position` and global sort key `row_ord`."""
        records_df = self.lines.where(F.isnotnull("position")).drop(
            "file_name", "header", "error"
        )
        return records_df.withColumn("row_ord", F.struct("file_id", "position"))

    def refusals(self, required_columns: Sequence[str]) -> DataFrame:
        """Return `file_id` and `reason` for files that are unreadable or lack a required column."""
        missing = F.array_join(
            F.array_except(F.lit(list(required_columns)), "header"), ", "
        )
        reason = F.coalesce(
            F.concat(F.lit("unreadable: "), "error"),
            F.when(missing != "", F.format_string("missing(%s)", missing)),
        )
        return self.files.select("file_id", reason.alias("reason")).dropna()


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as an uploads table, assigning `file_id` in path order."""
    files_df = (
        spark.read.format("binaryFile").options(**_NO_LOCAL_CHECKSUM_OPTIONS).load(path)
    )
    file_ids_df = with_running_aggregates(
        files_df.select("path"), [], ["path"], file_id=running_row_number()
    )
    return files_df.join(file_ids_df, "path").select(
        "file_id",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
    )


def decode_uploads(
    uploads_df: DataFrame, suffix: str, decoder: Decoder, columns: Sequence[str]
) -> Decoded:
    """Decode uploads whose name ends in `suffix`. An unreadable file does not fail the others."""
    metadata_schema = build_schema("file_id", "uploaded_at", "file_name", "error")
    metadata_schema.add("header", ArrayType(StringType())).add("position", LongType())
    schema = StructType(
        [*metadata_schema, *(StructField(c, StringType()) for c in columns)]
    )
    matching_df = uploads_df.where(F.col("file_name").endswith(suffix))
    decode = partial(_decode_batches, decoder, columns, to_arrow_schema(schema))
    return Decoded(ensure_parallelism(matching_df).mapInArrow(decode, schema))


def find_column_indexes(header: Header, columns: Sequence[str]) -> list[int | None]:
    """Return the first index of each column in `header`, or None for a missing column."""
    return [header.index(name) if name in header else None for name in columns]


def _decode_batches(
    decoder: Decoder,
    columns: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    uploads = (upload for batch in batches for upload in batch.to_pylist())
    rows = (row for upload in uploads for row in _decode_file(decoder, columns, upload))
    while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([list(values) for values in zip(*chunk)], schema=schema)


def _decode_file(
    decoder: Decoder, columns: Sequence[str], upload: dict
) -> Iterator[tuple]:
    header, records, error = None, [], None
    try:
        header, records = decoder(upload["content"], columns)
    except UnreadableFile as exc:
        error = str(exc)
    file_metadata = upload["file_id"], upload["uploaded_at"]
    yield *file_metadata, upload["file_name"], error, header, None, *[None] * len(
        columns
    )
    for position, values in records:
        yield *file_metadata, None, None, None, position, *values
