"""Jobs that identify the bot's knowledge gaps and search for existing answers."""

from askledger.plans.knowledge.drafts import draft_candidates_from_failures
from askledger.plans.knowledge.error_codes import (
    error_code_documentation,
    error_code_evidence,
    error_code_quality,
)
from askledger.plans.knowledge.gaps import (
    corpus_test_coverage,
    gaps_met_by_candidates,
    knowledge_gap_ranking,
)
from askledger.plans.knowledge.topics import gap_topics
from askledger.plans.knowledge.triage import (
    gap_question_clusters,
    no_match_triage,
    suggest_corpus_entries,
)

__all__ = [
    "corpus_test_coverage",
    "draft_candidates_from_failures",
    "error_code_documentation",
    "error_code_evidence",
    "error_code_quality",
    "gap_question_clusters",
    "gap_topics",
    "gaps_met_by_candidates",
    "knowledge_gap_ranking",
    "no_match_triage",
    "suggest_corpus_entries",
]
