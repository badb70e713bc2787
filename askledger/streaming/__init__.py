"""Structured Streaming jobs.

Each job has a `*_writer` function, which builds a ready-to-start writer from any stream with the
declared schema, and a `stream_*` entry point, which replays a table through that writer. No job
uses a watermark, so late data is never dropped.
"""

from askledger.streaming.collection import (
    stream_collection_health,
    stream_collection_runs,
    stream_verdict_delay,
)
from askledger.streaming.results import (
    stream_evaluation_upsert,
    stream_kpi_summary,
    stream_load_results,
)

__all__ = [
    "stream_collection_health",
    "stream_collection_runs",
    "stream_evaluation_upsert",
    "stream_kpi_summary",
    "stream_load_results",
    "stream_verdict_delay",
]
