"""Readers for the tables in a corpus folder, and the deterministic train/holdout split."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.workspace import ensure_parallelism

Folder = str | os.PathLike


def read(spark: SparkSession, folder: Folder, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name`: documents, embeddings, labels or benchmark."""
    return spark.read.parquet(f"{os.fspath(folder)}/{table_name}.parquet")


def read_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read(spark, folder, "documents"))


def held_out() -> Column:
    """Return whether a document is held out of training: a third of all ids, never a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
