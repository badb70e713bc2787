"""The results table in the Spark catalog, for SQL users and tools."""

from pyspark.sql import DataFrame, SparkSession

from askledger import schemas
from askledger.domain import SUCCESS
from askledger.sources import files
from askledger.sources.tables import RESULTS_LAYOUT

COLUMN_DEFAULTS = {"collection_status": SUCCESS}


def declare_results_table(spark: SparkSession, table_name: str, location: str) -> None:
    """Create the table with its 14 columns and defaults. Fail if the name or location is in use."""
    if spark.catalog.tableExists(table_name) or files.list_directory(spark, location):
        raise FileExistsError(
            f"The table {table_name} or its location {location} exists already"
        )
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        + (
            f" DEFAULT '{COLUMN_DEFAULTS[field.name]}'"
            if field.name in COLUMN_DEFAULTS
            else ""
        )
        for field in schemas.RESULTS
    )
    escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION '{escaped_path}'",
        args={"name": table_name},
    )


def insert_results(df: DataFrame, table_name: str) -> None:
    """Insert rows by column name, using defaults for columns missing from `df`.

    Rows are clustered by batch, evaluation and category so lookups can skip most of the table using
    Parquet statistics. The test id is the last sort key, to spread skewed keys across many files.
    """
    sort_keys = (*RESULTS_LAYOUT.sort_by, "test_id")
    df.sparkSession.sql(
        "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}",
        args={"name": table_name},
        rows=df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
    )
