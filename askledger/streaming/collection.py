"""Streaming jobs that monitor the collection attempt log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)
from pyspark.sql.streaming import DataStreamWriter

from askledger.domain import TIMEOUT
from askledger.functions.dates import floor_minutes
from askledger.functions.labels import is_one_of
from askledger.functions.outcomes import (
    is_answered,
    is_collected,
    has_final_evaluation,
    is_unanswered,
)
from askledger.functions.rates import safe_percent
from askledger.operators.joins import semi_join, new_rows_only, union_by_name
from askledger.operators.logs import verdict_delays
from askledger.operators.runs import MAX_PAUSE_MINUTES, merge_runs, build_partial_runs
from askledger.schemas import build_schema
from askledger.sources.inputs import InputSource
from askledger.sources.outputs import Folder, Outputs
from askledger.sources.tables import PARTITION_BY_TEST_ID, Layout
from askledger.streaming.changes import KeyedTable
from askledger.streaming.runtime import (
    DEFAULT_REPLAY_CHUNKS,
    log_arrival_order,
    replay,
    format_batch_tag,
    build_micro_batch_writer,
)
from askledger.workspace import materialize, run_concurrently

HOURLY_HEALTH_LAYOUT = Layout(
    build_schema(
        window_start=TimestampNTZType(),
        attempt_count=LongType(),
        success_count=LongType(),
        failure_count=LongType(),
        timeout_count=LongType(),
        no_match_count=LongType(),
        max_duration_ms=IntegerType(),
        success_rate=DoubleType(),
    ),
    "string(year(window_start))",
)
COLLECTOR_RUNS_LAYOUT = Layout(
    build_schema(
        "collector_id",
        run_start=TimestampNTZType(),
        run_end=TimestampNTZType(),
        attempt_count=LongType(),
        failure_count=LongType(),
        busy_ms=LongType(),
        first_day=DateType(),
        last_day=DateType(),
    ),
    "string(year(first_day))",
    ("first_day",),
)
VERDICT_TIMES_LAYOUT = Layout(
    build_schema("test_id", "edited_at"), PARTITION_BY_TEST_ID, ("test_id",)
)
VERDICT_DELAYS_LAYOUT = Layout(
    build_schema(
        "attempt_id",
        "test_id",
        "started_at",
        judged_at=TimestampNTZType(),
        delay_seconds=LongType(),
    ),
    PARTITION_BY_TEST_ID,
    ("test_id",),
)


def health_writer(attempts: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Upsert metrics per clock hour into `hourly_health`. Late attempts update their own hour."""
    table = outputs.table("hourly_health", HOURLY_HEALTH_LAYOUT)
    hourly_metrics = (
        _deduplicate_attempts(attempts)
        .groupBy(floor_minutes("started_at", 60).alias("window_start"))
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(is_collected()).alias("success_count"),
            F.count_if(~is_collected()).alias("failure_count"),
            F.count_if(is_one_of("collection_status", TIMEOUT)).alias("timeout_count"),
            F.count_if(is_unanswered()).alias("no_match_count"),
            F.max("duration_ms").alias("max_duration_ms"),
        )
        .withColumn(
            "success_rate", safe_percent(F.col("success_count"), F.col("attempt_count"))
        )
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["window_start"], format_batch_tag(batch_id))

    return build_micro_batch_writer(
        hourly_metrics, outputs, "health", upsert_batch, "update"
    )


def stream_collection_health(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    deliveries: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Stream hourly collection metrics, counting failures and unanswered questions separately."""
    outputs = Outputs(spark, output_dir)
    replay(
        outputs,
        data,
        {"collection_attempts": log_arrival_order()},
        health_writer,
        deliveries,
    )
    return outputs.table("hourly_health", HOURLY_HEALTH_LAYOUT).read()


def collector_runs(outputs: Outputs) -> KeyedTable:
    """Return the output table of `runs_writer`. Its date columns enable file skipping."""
    return KeyedTable(
        outputs, "collector_runs", COLLECTOR_RUNS_LAYOUT, ["collector_id", "run_start"]
    )


def runs_writer(attempts: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Sessionize each collector's attempts into `collector_runs`.

    A late attempt may extend a run or merge two. Each micro-batch reads only the runs in its date
    range and writes only those that changed.
    """
    table = collector_runs(outputs)
    start, end = F.col("run_start"), F.col("run_end")
    max_gap = F.expr(f"interval {MAX_PAUSE_MINUTES} minutes")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        date_bounds = F.to_date(F.min("started_at") - max_gap), F.to_date(
            F.max("started_at") + max_gap
        )
        min_date, max_date = batch.agg(*date_bounds).first()
        existing_runs = table.read(
            (F.col("last_day") >= min_date) & (F.col("first_day") <= max_date)
        )
        existing_runs = materialize(semi_join(existing_runs, batch, ["collector_id"]))
        runs = merge_runs(union_by_name(build_partial_runs(batch), existing_runs))
        runs = materialize(
            runs.withColumns(
                {"first_day": F.to_date(start), "last_day": F.to_date(end)}
            )
        )
        changed_runs = new_rows_only(
            runs, existing_runs, [*table.keys, "attempt_count"]
        )
        table.record(
            batch_id,
            changed_runs,
            removed=new_rows_only(existing_runs, runs, table.keys),
        )

    return build_micro_batch_writer(
        _deduplicate_attempts(attempts), outputs, "runs", merge_batch
    )


def stream_collection_runs(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    deliveries: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Stream the attempt log and return each collector's runs with their failure counts."""
    outputs = Outputs(spark, output_dir)
    replay(
        outputs,
        data,
        {"collection_attempts": log_arrival_order()},
        runs_writer,
        deliveries,
    )
    return collector_runs(outputs).compacted().drop("first_day", "last_day")


def get_answer_delays_table(outputs: Outputs) -> KeyedTable:
    """Return the output table of `delay_writer`."""
    return KeyedTable(
        outputs, "verdict_delays", VERDICT_DELAYS_LAYOUT, ["test_id", "attempt_id"]
    )


def delay_writer(
    attempts: DataFrame, edits: DataFrame, outputs: Outputs
) -> DataStreamWriter:
    """Upsert the delay from each collected answer to its final verdict into `verdict_delays`.

    A stream-stream outer join requires a watermark, which would drop late rows, and per-test state
    would store all answers for a hot key in one value. Both sides are therefore persisted in tables
    sorted by test ID. Each micro-batch reads only the ID ranges it covers and writes the answers
    that are new or now have an earlier verdict.
    """
    times_table = outputs.table("verdict_times", VERDICT_TIMES_LAYOUT)
    delays_table = get_answer_delays_table(outputs)
    events = union_by_name(
        attempts.filter(is_answered()).select("test_id", "attempt_id", "started_at"),
        edits.filter(has_final_evaluation()).select("test_id", "edited_at"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pruning_aggs = (
            F.collect_set(F.expr(PARTITION_BY_TEST_ID)),
            F.min("test_id"),
            F.max("test_id"),
        )
        partitions, min_id, max_id = batch.agg(*pruning_aggs).first()
        in_range = F.col("test_id").between(min_id, max_id)
        existing = union_by_name(
            delays_table.read(in_range, partitions),
            times_table.read(partitions).filter(in_range),
        )
        existing = materialize(semi_join(existing, batch, ["test_id"]))

        def upsert_delays() -> None:
            recomputed = verdict_delays(
                union_by_name(batch, existing.select(*batch.columns))
            )
            delays_table.record(
                batch_id,
                new_rows_only(recomputed, existing, ["attempt_id", "judged_at"]),
            )

        def append_verdict_times() -> None:
            verdicts = batch.filter(F.isnotnull("edited_at"))
            times_table.append(
                new_rows_only(verdicts, existing, ["test_id", "edited_at"]),
                format_batch_tag(batch_id),
            )

        run_concurrently(outputs.spark, upsert_delays, append_verdict_times)

    return build_micro_batch_writer(
        events.filter(F.isnotnull("test_id")), outputs, "delays", process_batch
    )


def stream_verdict_delay(
    spark: SparkSession,
    data: InputSource,
    output_dir: Folder = None,
    deliveries: int = DEFAULT_REPLAY_CHUNKS,
) -> DataFrame:
    """Join the answer and evaluation edit streams to compute each answer's verdict delay."""
    outputs = Outputs(spark, output_dir)
    arrival_order = {
        "collection_attempts": log_arrival_order(),
        "evaluation_edits": log_arrival_order(),
    }
    replay(outputs, data, arrival_order, delay_writer, deliveries)
    return get_answer_delays_table(outputs).compacted()


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.drop("answer_raw", "test_id", "logged_at").dropDuplicates(
        ["attempt_id"]
    )
