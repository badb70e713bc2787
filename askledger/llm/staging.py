"""Helpers for staging tables in shared storage, broadcasting models and building join keys."""

import pickle
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.session import temporary_settings
from askledger.workspace import new_scratch_path

_STAGING_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 << 20)}


def stage(
    df: DataFrame,
    scratch_dir: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialise `df` as a Parquet table that survives executor loss, and read it back.

    The table is written under `scratch_dir` and deleted with it. By default it goes to a new
    directory in shared storage. `settings` are SQL config overrides for this write only.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}" if scratch_dir else new_scratch_path(spark)
    )
    with temporary_settings(spark, {**_STAGING_CONF, **(settings or {})}):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its code, since executors have no copy of this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest_of(value: Column) -> Column:
    """Hash a string or binary value to a 16-byte join or grouping key (truncated SHA-256)."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def text_digest() -> Column:
    """Return the `digest` key, a content hash shared by identical texts."""
    return digest_of(text_or_empty()).alias("digest")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")
