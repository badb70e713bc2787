"""Streaming helpers for file sources, idempotent micro-batch writes and table replay."""

from collections.abc import Callable, Mapping
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from askledger.errors import ValidationError
from askledger.functions.dates import seconds_between
from askledger.operators.joins import new_rows_only
from askledger.session import temporary_settings
from askledger.sources import files
from askledger.sources.inputs import InputSource, read_table
from askledger.sources.outputs import Outputs, write_parquet
from askledger.workspace import materialize, parallelism

DEFAULT_REPLAY_CHUNKS = 3

# Receives a micro-batch and its batch ID, which is stable across retries.
Sink = Callable[[DataFrame, int], None]

# State grows without bound when there is no watermark, so store it on disk instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def format_batch_tag(batch_id: int) -> str:
    """Return the tag that identifies a micro-batch's table write."""
    return f"batch-{batch_id}"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files under `path` recursively as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def build_micro_batch_writer(
    stream: DataFrame, outputs: Outputs, name: str, sink: Sink, mode: str = "append"
) -> DataStreamWriter:
    """Build a checkpointed writer that passes each micro-batch to `sink`, which must be idempotent.

    Each micro-batch is first staged in the shared directory. This lets the sink read it repeatedly
    and gives Spark accurate size statistics and adaptive query execution, which stateful streams
    do not support.
    """
    spark = outputs.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with files.scratch_folder(spark) as staging_dir:
            batch.write.parquet(f"{staging_dir}/rows")
            sink(
                spark.read.schema(batch.schema).parquet(f"{staging_dir}/rows"), batch_id
            )

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", outputs.path(f"checkpoints/{name}"))


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with one RocksDB state store per task, unless the session overrides this."""
    defaults = _ROCKSDB_STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(parallelism(spark))
    }
    missing_settings = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with temporary_settings(spark, missing_settings):
        return writer.start()


def log_arrival_order() -> Column:
    """Return `logged_at` in epoch seconds, for ordering log rows by arrival."""
    return seconds_between(
        F.lit("1970-01-01").cast("timestamp_ntz"), F.col("logged_at")
    )


def replay(
    outputs: Outputs,
    data: InputSource,
    arrival_order: Mapping[str, Column],
    make_writer: Callable[..., DataStreamWriter],
    deliveries: int = DEFAULT_REPLAY_CHUNKS,
    in_order: bool = False,
) -> None:
    """Replay tables through a writer in up to `deliveries` chunks, stopping the query after each.

    `arrival_order` maps each table name to a non-null numeric column that orders its rows.
    `make_writer` receives one stream per table, followed by `outputs`.

    Subsequent calls deliver only the rows missing from the inbox, so they resume after a crash and
    pick up new rows. Raises `ValidationError` if a delivered row was modified or deleted, or if
    `in_order` is set and a new row sorts before a delivered one.
    """
    spark = outputs.spark
    tables = {name: read_table(spark, data, name) for name in arrival_order}
    inboxes = {name: outputs.path(f"inbox/{name}") for name in arrival_order}
    pending_chunks = [
        _get_pending_chunks(
            tables[n], inboxes[n], arrival_order[n], deliveries, in_order
        )
        for n in arrival_order
    ]

    writer = None
    for chunks in list(zip_longest(*pending_chunks)) or [()]:
        for inbox, chunk in zip(inboxes.values(), chunks):
            if chunk is not None:
                chunk_number = len(files.list_data_files(spark, inbox)) + 1
                write_parquet(
                    chunk, f"{inbox}/delivery-{chunk_number:06}", overwrite=False
                )
        if writer is None:
            streams = (
                read_parquet_stream(spark, inboxes[name], tables[name].schema)
                for name in arrival_order
            )
            writer = make_writer(*streams, outputs)
        start(spark, writer.trigger(availableNow=True)).awaitTermination()


def _get_pending_chunks(
    df: DataFrame, inbox: str, order_col: Column, max_chunks: int, in_order: bool
) -> list[DataFrame]:
    """Return undelivered rows in up to `max_chunks` chunks, using the first column as the key."""
    spark, key = df.sparkSession, df.columns[0]
    chunk_dirs = [f"{inbox}/{name}" for name in files.list_data_files(spark, inbox)]
    if not chunk_dirs:
        return _split_by_range(df, order_col, max_chunks)

    reader = spark.read.schema(df.schema)
    delivered = reader.parquet(*chunk_dirs)
    # Exclude `exported_at`: it is a file-level timestamp that changes whenever rows are added.
    row_hash = F.xxhash64(F.to_json(F.struct(*df.drop("exported_at").columns))).alias(
        "content"
    )
    delivered_hashes, current_hashes = (
        version.select(key, row_hash) for version in (delivered, df)
    )
    if changed := new_rows_only(
        delivered_hashes, current_hashes, [key, "content"]
    ).first():
        raise ValidationError(
            f"{key} {changed[key]} has changed or gone since it reached {inbox}"
        )

    pending = materialize(new_rows_only(df, delivered, [key]))
    earliest = pending.agg(F.min(order_col)).first()[0]
    if earliest is None:
        return []
    has_partial_write = not files.is_complete(spark, chunk_dirs[-1])
    if in_order and (
        complete_dirs := chunk_dirs[: len(chunk_dirs) - has_partial_write]
    ):
        if not reader.parquet(*complete_dirs).filter(order_col > earliest).isEmpty():
            raise ValidationError(
                f"The new row {earliest} belongs before rows that {inbox} has had"
            )
    # Files from a partial write are still read, so rows missing between them must arrive together.
    return _split_by_range(pending, order_col, 1 if has_partial_write else max_chunks)


def _split_by_range(
    df: DataFrame, order_col: Column, max_chunks: int
) -> list[DataFrame]:
    """Split `df` into `max_chunks` equal ranges of `order_col`, or fewer if its span is smaller."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = sorted(
        {
            min_value + (max_value - min_value + 1) * i // max_chunks
            for i in range(max_chunks + 1)
        }
    )
    return [
        df.filter(order_col.between(start, end - 1))
        for start, end in zip(boundaries, boundaries[1:])
    ]
