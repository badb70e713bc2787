"""Quality metrics, audits and follow-up queues for the chatbot's answers."""

from askledger.plans.quality.audits import (
    check_results_constraints,
    check_retest_links,
    outcome_consistency_audit,
)
from askledger.plans.quality.breakdowns import (
    accuracy_by_policy,
    kpi_by_category,
    kpi_trend,
    outcome_matrix,
)
from askledger.plans.quality.estimates import (
    distinct_questions_approx,
    frequent_questions_approx,
)
from askledger.plans.quality.followups import (
    answers_to_revise,
    evaluation_backlog,
    evaluation_sample,
    followup_queue,
)
from askledger.plans.quality.kpis import (
    answer_accuracy,
    collection_success,
    db_coverage,
    evaluation_counts,
    evaluation_progress,
    failure_breakdown,
    quality_report,
)
from askledger.plans.quality.refresh import refresh_kpis
from askledger.plans.quality.retests import (
    question_transitions,
    retest_before_after,
    retest_chains,
)

__all__ = [
    "accuracy_by_policy",
    "answer_accuracy",
    "answers_to_revise",
    "check_results_constraints",
    "check_retest_links",
    "collection_success",
    "db_coverage",
    "distinct_questions_approx",
    "evaluation_backlog",
    "evaluation_counts",
    "evaluation_progress",
    "evaluation_sample",
    "failure_breakdown",
    "followup_queue",
    "frequent_questions_approx",
    "kpi_by_category",
    "kpi_trend",
    "outcome_consistency_audit",
    "outcome_matrix",
    "quality_report",
    "question_transitions",
    "refresh_kpis",
    "retest_before_after",
    "retest_chains",
]
