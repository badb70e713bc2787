"""File and directory helpers for any Hadoop-compatible file system configured in Spark."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from askledger.workspace import new_scratch_path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the names at `path` (a file or directory), excluding hidden and marker files."""
    return [
        name for name in list_directory(spark, path) if not name.startswith(("_", "."))
    ]


def has_suffix(spark: SparkSession, path: str, suffix: str) -> bool:
    """Return whether `path` ends in `suffix` or is a directory containing a file that does."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/*{suffix}")
    return path.endswith(suffix) or bool(file_system.globStatus(pattern))


def read_parquet_column_names(spark: SparkSession, uri: str) -> set[str]:
    """Return the lowercased column names from a Parquet footer without running a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, hadoop_conf)
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        schema = reader.getFileMetaData().getSchema()
        return {schema.getFieldName(i).lower() for i in range(schema.getFieldCount())}


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a `_SUCCESS` marker, even if the cluster config disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker left by `writer_with_success_marker`."""
    return exists(spark, f"{path}/_SUCCESS")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless `path` is missing, empty or a previous Spark output (complete or partial)."""
    is_spark_output = is_complete(spark, path) or exists(spark, f"{path}/_temporary")
    if not is_spark_output and list_directory(spark, path):
        raise FileExistsError(f"{path} holds something other than an earlier output")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in the shared scratch space and delete it on exit."""
    path = new_scratch_path(spark)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
