"""Detect Parquet files with missing columns, scaling to tables with many files."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from askledger.operators.joins import union_by_name
from askledger.sources.files import read_parquet_column_names

# Reading this many footers sequentially on the driver is faster than launching a Spark job.
DRIVER_CHECK_MAX_FILES = 64

# Values at the top of each type's range, which footer min/max statistics almost always exclude.
# Other types default to NULL, so any file with a null in such a column has to be checked.
_SENTINEL_DEFAULTS = {
    StringType(): "'\U0010ffff'",
    IntegerType(): str(2**31 - 1),
    LongType(): f"{2**63 - 1}L",
    TimestampNTZType(): "TIMESTAMP_NTZ'9999-12-31 23:59:58'",
}


def find_files_missing_columns(
    df: DataFrame, columns: Sequence[str], few_files: int = DRIVER_CHECK_MAX_FILES
) -> Iterator[tuple[str, list[str]]]:
    """Yield (URI, missing columns) for each input file of `df` that lacks any of `columns`.

    Partition columns in the file path count as present. With more than `few_files` files, a
    distributed scan first selects the files to check; that scan never flags files with no rows.
    """
    uris = sorted(df.inputFiles())
    for uri in (
        uris if len(uris) <= few_files else _find_suspect_files(df, uris, columns)
    ):
        file_columns = read_parquet_column_names(df.sparkSession, uri)
        if missing := [
            c for c in columns if c not in file_columns and f"/{c}=" not in uri
        ]:
            yield uri, missing


def _find_suspect_files(
    df: DataFrame, uris: list[str], columns: Sequence[str]
) -> Iterator[str]:
    """Yield files containing a sentinel default, which Spark fills in for a missing column.

    Predicate pushdown skips valid files using footer statistics. Spark cannot push down
    TIMESTAMP_NTZ filters, so those columns get a separate, column-pruned scan.
    """
    fields = [df.schema[c] for c in columns if not all(f"/{c}=" in uri for uri in uris)]
    timestamp_fields = [
        field for field in fields if field.dataType == TimestampNTZType()
    ]
    other_fields = [field for field in fields if field not in timestamp_fields]

    def scan_for_defaults(scan_fields: list[StructField]) -> DataFrame:
        schema, is_default = StructType(), F.lit(False)
        for field in scan_fields:
            default = _SENTINEL_DEFAULTS.get(field.dataType, "NULL")
            schema.add(field.name, field.dataType, metadata={"EXISTS_DEFAULT": default})
            is_default |= F.col(field.name).eqNullSafe(F.expr(default))
        scan_df = df.sparkSession.read.schema(schema).parquet(
            *map(_to_escaped_path, uris)
        )
        return scan_df.filter(is_default).select(
            F.col("_metadata.file_path").alias("uri")
        )

    if scans := [
        scan_for_defaults(group) for group in (timestamp_fields, other_fields) if group
    ]:
        yield from (
            row.uri
            for row in union_by_name(*scans).distinct().orderBy("uri").toLocalIterator()
        )


def _to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so the path matches only that file."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))
