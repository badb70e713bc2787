"""Jobs for screening, finalizing, publishing and auditing candidate questions."""

from askledger.plans.intake.audits import (
    candidate_audit,
    candidate_findings,
    profile_intake_inputs,
    review_verdict_audit,
)
from askledger.plans.intake.corpora import (
    combine_corpora,
    known_keys,
    promote_ready_candidates,
)
from askledger.plans.intake.exchange import export_candidates_csv, read_candidate_csv
from askledger.plans.intake.finalizing import (
    finalize_candidates,
    finalize_survivors,
    intake_end_to_end,
)
from askledger.plans.intake.screening import (
    intake_funnel,
    internal_duplicates,
    match_exact,
    normalize_questions,
    screen_candidates,
)

__all__ = [
    "candidate_audit",
    "candidate_findings",
    "combine_corpora",
    "export_candidates_csv",
    "finalize_candidates",
    "finalize_survivors",
    "intake_end_to_end",
    "intake_funnel",
    "internal_duplicates",
    "known_keys",
    "match_exact",
    "normalize_questions",
    "profile_intake_inputs",
    "promote_ready_candidates",
    "read_candidate_csv",
    "review_verdict_audit",
    "screen_candidates",
]
