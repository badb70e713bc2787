"""Jobs that validate exported test sheets and load or merge them into the results table."""

from askledger.plans.loading.drills import load_reconciliation, load_restart
from askledger.plans.loading.loads import (
    load_results,
    load_summary,
    load_with_quarantine,
    load_workbooks,
    sheet_to_kpis,
)
from askledger.plans.loading.merges import (
    apply_evaluation_edits,
    evaluation_history,
    upsert_sheet_evaluations,
)
from askledger.plans.loading.preflight import (
    check_against_stored,
    duplicate_tests_report,
    parse_batch_dates,
    preview_exports,
    profile_test_sheet,
    validate_exports,
    validate_sheet_rows,
)
from askledger.plans.loading.workbooks import check_workbook_headers, read_workbooks

__all__ = [
    "apply_evaluation_edits",
    "check_against_stored",
    "check_workbook_headers",
    "duplicate_tests_report",
    "evaluation_history",
    "load_reconciliation",
    "load_restart",
    "load_results",
    "load_summary",
    "load_with_quarantine",
    "load_workbooks",
    "parse_batch_dates",
    "preview_exports",
    "profile_test_sheet",
    "read_workbooks",
    "sheet_to_kpis",
    "upsert_sheet_evaluations",
    "validate_exports",
    "validate_sheet_rows",
]
