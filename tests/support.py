"""Test helpers for building small tables and comparing job output with reference SQL."""

import csv
import io
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askledger.schemas import TABLES


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> Path:
    """Write all input tables, leaving unspecified ones empty and adding row_ord where missing."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        rows = [
            {"row_ord": row_ord, **row}
            for row_ord, row in enumerate(tables.pop(name, []), 1)
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return data_dir


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, optionally selecting columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for unordered comparison, optionally selecting columns."""
    return Counter(collect_tuples(df, *columns))


def run_sql(data_dir: Path, query: str) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, data_dir: Path, query: str) -> None:
    """Assert that columns and rows match the query result.

    Row order is also checked if the query's last line contains NULLS LAST.
    """
    sql_result = run_sql(data_dir, query)
    actual = collect_tuples(df)
    expected = sql_result.fetchall()
    assert df.columns == sql_result.columns
    assert not Counter(actual) - Counter(expected), "rows that the SQL does not give"
    assert not Counter(expected) - Counter(actual), "rows that the job does not give"
    if "NULLS LAST" in query.strip().splitlines()[-1]:
        assert actual == expected


def report(output_dir: Path, name: str) -> list[dict]:
    """Read the named job report as a list of records."""
    return pq.read_table(output_dir / "reports" / name).to_pylist()


def read_csv_records(csv_dir: Path) -> list[dict]:
    """Read records from all CSV part files, asserting that each starts with a UTF-8 BOM."""
    part_files = sorted(csv_dir.glob("*.csv"))
    assert part_files
    records = []
    for part_file in part_files:
        content = part_file.read_bytes()
        assert content.startswith(b"\xef\xbb\xbf")
        records += csv.DictReader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
        )
    return records
