"""A single file missing a required column is detected among any number of valid files."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from askledger import schemas
from askledger.errors import ValidationError
from askledger.plans import loading
from askledger.sources.footers import find_files_missing_columns
from askledger.sources.inputs import read_table


def test_read_fails_when_one_of_many_files_is_missing_a_column(spark, tmp_path):
    table_dir = tmp_path / "corpus_2024.parquet"
    table_dir.mkdir()
    for i in range(300):
        arrow_table = pa.table({"row_ord": [i], "question": ["why"]})
        pq.write_table(arrow_table, table_dir / f"{i:03}.parquet")
    assert read_table(spark, tmp_path, "corpus_2024").count() == 300

    pq.write_table(pa.table({"row_ord": [300]}), table_dir / "000x [late] 5%.parquet")
    with pytest.raises(ValidationError, match=r"000x.*missing\(question\)"):
        read_table(spark, tmp_path, "corpus_2024")


@pytest.mark.parametrize("few_files", [0, 100])
def test_null_max_value_and_partition_columns_are_not_reported_missing(
    spark, tmp_path, few_files
):
    extremes = pa.table(
        {
            "text": ["\U0010ffff"],
            "data": [b"\xff" * 4],
            "small": pa.array([2**31 - 1], pa.int32()),
            "large": [2**63 - 1],
            "time": [datetime(9999, 12, 31, 23, 59, 58)],
        }
    )
    partition_dir = tmp_path / "month=1"
    partition_dir.mkdir()
    pq.write_table(extremes, partition_dir / "extremes.parquet")
    pq.write_table(
        pa.Table.from_pylist([{}], extremes.schema), partition_dir / "nulls.parquet"
    )
    for column in extremes.column_names:
        nulls = pa.Table.from_pylist([{}], extremes.drop_columns(column).schema)
        pq.write_table(nulls, partition_dir / f"{column}.parquet")

    schema = (
        "text string, data binary, small int, large long, time timestamp_ntz, month int"
    )
    df = spark.read.schema(schema).parquet(str(tmp_path))
    invalid_files = find_files_missing_columns(df, df.columns, few_files)
    assert {uri.rsplit("/", 1)[1]: missing for uri, missing in invalid_files} == {
        f"{column}.parquet": [column] for column in extremes.column_names
    }


def test_footer_check_supports_every_declared_table(spark, small_tables):
    for name in schemas.TABLES:
        df = read_table(spark, small_tables, name)
        assert not list(find_files_missing_columns(df, df.columns, few_files=0))


def test_footer_check_supports_table_written_by_load(spark, small_tables, tmp_path):
    loading.load_results(spark, small_tables, tmp_path)
    df = read_table(spark, tmp_path, "test_results")
    assert df.inputFiles() and not list(
        find_files_missing_columns(df, df.columns, few_files=0)
    )
