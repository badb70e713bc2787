"""Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory and becomes visible only once Spark commits it.
Files are never modified, moved or deleted, so writes are as safe on an object store as on HDFS.
Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askledger import schemas
from askledger.operators.joins import new_rows_only, union_by_name
from askledger.sources import files

_WRITE_DIR_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<mode>append|update|overwrite)(-(?P<tag>.+))?"
)


@dataclass(frozen=True)
class Layout:
    """A table's schema, SQL partition expression and sort order.

    The partition expression must have low cardinality and produce valid directory names.
    """

    schema: StructType
    partition: str | None = None
    sort_by: tuple[str, ...] = ()


# batch_id is also stored in the data files, because partition paths cannot distinguish null from ''.
PARTITION_BY_BATCH = r"if(batch_id rlike r'\AB\d{6}\z', batch_id, 'other')"

# Tests are processed in ranges of consecutive IDs, so hash the ID prefix to colocate them.
PARTITION_BY_TEST_ID = "string(pmod(xxhash64(left(test_id, length(test_id) - 4)), 64))"

RESULTS_LAYOUT = Layout(
    schemas.RESULTS, PARTITION_BY_BATCH, ("batch_id", "evaluation", "category")
)


class Table:
    """A versioned Parquet table. An optional `tag` on a write lets reruns detect and skip it."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.layout = layout

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._is_complete(write) for write in self._writes())

    def has_write(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            write["tag"] == tag and self._is_complete(write) for write in self._writes()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to `partitions`. Later writes are not visible."""
        paths = self._folders(partitions)
        if not paths:
            return create_empty_df(self.spark, self.layout.schema)
        return self._reader().schema(self.layout.schema).parquet(*paths)

    def count(self) -> int:
        """Return the current row count."""
        return self.read().count()

    def stored_columns(self) -> list[str]:
        """Return the column names in the data files, which may differ from the declared schema."""
        paths = self._folders(None)
        return (
            self._reader().parquet(paths[0]).columns
            if paths
            else self.layout.schema.names
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values of `df`, or None if the table is unpartitioned."""
        if self.layout.partition is None:
            return None
        return [
            row[0] for row in df.selectExpr(self.layout.partition).distinct().collect()
        ]

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df` atomically."""
        self._write(df, "append", tag)

    def overwrite(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with `df`. Overwriting a table with itself compacts it."""
        self._write(df, "overwrite", tag)

    def replace_partitions(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        self._write(df, "update" if self.layout.partition else "overwrite", tag)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], tag: str | None = None
    ) -> None:
        """Upsert `df` on `keys`. Rows with the same key must map to the same partition.

        Only the affected partitions are read and rewritten. `df` should be materialized.
        """
        affected_partitions = self.partitions_of(df)
        if affected_partitions is None or affected_partitions:
            unchanged_df = new_rows_only(self.read(affected_partitions), df, keys)
            self.replace_partitions(union_by_name(unchanged_df, df), tag)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _writes(self) -> list[re.Match]:
        """List all writes, including uncommitted ones, newest first."""
        names = reversed(files.list_directory(self.spark, self.path))
        return [write for write in map(_WRITE_DIR_PATTERN.fullmatch, names) if write]

    def _is_complete(self, write: re.Match) -> bool:
        return files.is_complete(self.spark, f"{self.path}/{write[0]}")

    def _folders(self, partitions: Collection[str] | None) -> list[str]:
        """List the directories in the current snapshot, stopping at the latest overwrite."""
        paths, replaced_partitions = [], set()
        for write in filter(self._is_complete, self._writes()):
            write_dir = f"{self.path}/{write[0]}"
            names = (
                files.list_directory(self.spark, write_dir)
                if self.layout.partition
                else []
            )
            written = {
                name.removeprefix("part=") for name in names if name.startswith("part=")
            }
            selected = (
                written if partitions is None else written.intersection(partitions)
            ) - replaced_partitions
            if selected == written:
                paths.append(write_dir)
            else:
                paths += [f"{write_dir}/part={name}" for name in sorted(selected)]
            if write["mode"] == "update":
                replaced_partitions |= written
            elif write["mode"] == "overwrite":
                break
        return paths

    def _write(self, df: DataFrame, mode: str, tag: str | None) -> None:
        version = max((int(write["number"]) for write in self._writes()), default=0) + 1
        write_dir = f"{self.path}/{version:08}-{mode}" + (f"-{tag}" if tag else "")
        df = df.select(*self.layout.schema.names)
        if self.layout.partition is None:
            files.writer_with_success_marker(df).parquet(write_dir)
        else:
            # Rebalance to write one file per small partition and split skewed partitions.
            partitioned_df = df.withColumn("part", F.expr(self.layout.partition))
            sorted_df = partitioned_df.hint("rebalance", "part").sortWithinPartitions(
                "part", *self.layout.sort_by
            )
            files.writer_with_success_marker(sorted_df).partitionBy("part").parquet(
                write_dir
            )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)
