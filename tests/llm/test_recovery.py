"""Tests that results are unchanged when repeated worker failures lose all shuffle output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from askledger.llm import queries

JOBS_BETWEEN_FAILURES = 4


@contextmanager
def repeated_losses(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate losing the only worker every few jobs, and yield the list of affected job IDs."""
    scala_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    affected_job_ids = []
    host = scala_context.env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        next_failure_job_id = 0
        while not stop_event.wait(0.01):
            job_id = max(
                spark.sparkContext.statusTracker().getActiveJobsIds(), default=-1
            )
            if job_id >= next_failure_job_id:
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_job_ids.append(job_id)
                next_failure_job_id = job_id + JOBS_BETWEEN_FAILURES

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def collect_sorted_rows(df: DataFrame) -> list[str]:
    return sorted(map(repr, df.collect()))


# The first three jobs assign row IDs on write, so the IDs must stay consistent across task retries.
@pytest.mark.parametrize(
    "job",
    [
        queries.embedding_near_duplicates,
        queries.repeated_passages,
        queries.repeated_bytes,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_tables, job):
    expected = collect_sorted_rows(job(spark, small_tables))
    with repeated_losses(spark) as affected_job_ids:
        actual = collect_sorted_rows(job(spark, small_tables))
    assert len(affected_job_ids) > 1 and actual == expected
