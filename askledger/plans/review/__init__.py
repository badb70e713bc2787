"""Jobs that flag similar questions for manual review."""

from askledger.plans.review.paraphrases import (
    paraphrase_strength_sweep,
    semantic_duplicate_search,
)

__all__ = [
    "paraphrase_strength_sweep",
    "semantic_duplicate_search",
]
