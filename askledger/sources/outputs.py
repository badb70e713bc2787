"""Write a job's output tables, CSV files and reports."""

import os
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from askledger.sources import files
from askledger.sources.csv_files import write_csv
from askledger.sources.tables import Layout, Table
from askledger.workspace import new_scratch_path, run_concurrently

Folder = str | os.PathLike | None


class Outputs:
    """A job's output directory. Defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = (
            os.fspath(folder).rstrip("/") if folder else new_scratch_path(spark)
        )

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.folder}/{name}"

    def table(self, name: str, layout: Layout) -> Table:
        """Return a handle to the table `name`, which may not exist yet."""
        return Table(self.spark, self.path(name), layout)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `rows` and read it back."""
        table = self.table(name, Layout(rows.schema))
        table.overwrite(rows)
        return table.read()

    def write(
        self,
        csv_files: Mapping[str, DataFrame],
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write named CSV outputs, and Parquet reports under reports/, overwriting earlier ones."""
        write_tasks = [
            partial(write_csv, df, self.path(name)) for name, df in csv_files.items()
        ]
        for name, df in (reports or {}).items():
            write_tasks.append(partial(write_parquet, df, self.path(f"reports/{name}")))
        run_concurrently(self.spark, *write_tasks)

    def write_reports(self, **reports: DataFrame) -> None:
        """Write reports without any CSV outputs."""
        self.write({}, reports)


def write_parquet(rows: DataFrame, folder: str, overwrite: bool = True) -> None:
    """Write plain Parquet. `overwrite` replaces a previous output but never unrelated data."""
    files.require_replaceable(rows.sparkSession, folder)
    files.writer_with_success_marker(rows).mode(
        "overwrite" if overwrite else "errorifexists"
    ).parquet(folder)
