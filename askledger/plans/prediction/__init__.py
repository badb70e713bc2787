"""Models that prioritize manual review and suggest labels. None of them changes a verdict."""

from askledger.plans.prediction.answers import (
    predict_answer_failure,
    predict_failure_type,
)
from askledger.plans.prediction.categories import predict_category

__all__ = [
    "predict_answer_failure",
    "predict_category",
    "predict_failure_type",
]
