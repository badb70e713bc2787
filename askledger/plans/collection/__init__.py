"""Jobs for collecting chatbot responses to planned tests."""

from askledger.plans.collection.monitoring import (
    failed_collections,
    plan_to_verdict_funnel,
    response_time_quantiles,
    true_collection_rate,
)
from askledger.plans.collection.recording import (
    record_collected_answers,
    skip_collected,
)
from askledger.plans.collection.retests import plan_retests

__all__ = [
    "failed_collections",
    "plan_retests",
    "plan_to_verdict_funnel",
    "record_collected_answers",
    "response_time_quantiles",
    "skip_collected",
    "true_collection_rate",
]
