"""Input table schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_COLUMN_TYPES = {
    "attempt_id": LongType(),
    "candidate_row_ord": LongType(),
    "collector_id": LongType(),
    "content": BinaryType(),
    "corpus_2024_row_ord": LongType(),
    "corpus_2025_row_ord": LongType(),
    "duration_ms": IntegerType(),
    "edit_id": LongType(),
    "edited_at": TimestampNTZType(),
    "export_id": LongType(),
    "exported_at": TimestampNTZType(),
    "file_id": LongType(),
    "logged_at": TimestampNTZType(),
    "page_id": LongType(),
    "pair_id": LongType(),
    "passage_id": LongType(),
    "revision": IntegerType(),
    "row_ord": LongType(),
    "started_at": TimestampNTZType(),
    "tested_at": TimestampNTZType(),
    "uploaded_at": TimestampNTZType(),
}


def build_schema(*columns: str, **typed_columns: DataType) -> StructType:
    """Build a schema. Columns are strings unless listed in `_COLUMN_TYPES` or explicitly typed."""
    types = {
        name: _COLUMN_TYPES.get(name, StringType()) for name in columns
    } | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Columns that editors maintain for a candidate question and its answer.
MANAGED_COLUMNS = (
    "qa_id",
    "source_type",
    "source_id",
    "question_raw",
    "answer_raw",
    "answer_clean",
    "confirm_status",
    "answer_final",
    "note",
)

# Evaluation columns of a test, without and with the free-text note.
VERDICT_COLUMNS = ("evaluation", "failure_type", "action_required")
JUDGEMENT_COLUMNS = (*VERDICT_COLUMNS, "note")

# Columns of a stored test result.
RESULT_COLUMNS = (
    "test_id",
    "batch_id",
    "tested_at",
    "source_type",
    "category",
    "question",
    "answer_raw",
    "chatbot_result",
    "evaluation",
    "failure_type",
    "action_required",
    "note",
    "collection_status",
    "retest_of_test_id",
)

# The master sheet omits the last two result columns, and its exports also omit `tested_at`.
MASTER_COLUMNS = RESULT_COLUMNS[:-2]
SHEET_COLUMNS = tuple(name for name in MASTER_COLUMNS if name != "tested_at")

# A question is stored once per monthly batch.
LOAD_KEY = ("batch_id", "question")

CANDIDATES = build_schema("row_ord", *MANAGED_COLUMNS)
CORPUS = build_schema("row_ord", "category", "question", "answer")
UNCATEGORIZED_CORPUS = build_schema("row_ord", "question", "answer")
VERDICTS = build_schema("row_ord", "qa_id", "review_result", "review_note")
SHEET = build_schema("row_ord", "export_id", "exported_at", *SHEET_COLUMNS)
MASTER = build_schema(*MASTER_COLUMNS)
RESULTS = build_schema(*RESULT_COLUMNS)
PLAN = build_schema(
    "row_ord",
    "test_id",
    "batch_id",
    "source_type",
    "category",
    "question",
    "retest_of_test_id",
)
ATTEMPTS = build_schema(
    "attempt_id",
    "test_id",
    "collector_id",
    "started_at",
    "logged_at",
    "duration_ms",
    "collection_status",
    "chatbot_result",
    "answer_raw",
)
EDITS = build_schema("edit_id", "test_id", "edited_at", "logged_at", *JUDGEMENT_COLUMNS)
UPLOADS = build_schema("file_id", "file_name", "uploaded_at", "content")
ROUTES = build_schema("failure_type", "follow_up")
PARAPHRASE_PAIRS = build_schema(
    "pair_id",
    "candidate_row_ord",
    "corpus_2024_row_ord",
    "corpus_2025_row_ord",
    "review_result",
)
PASSAGES = build_schema("passage_id", "page_id", "revision", "heading", "body")

TABLES = {
    "qa_candidates": CANDIDATES,
    "corpus_2024": UNCATEGORIZED_CORPUS,
    "corpus_2025": CORPUS,
    "review_verdicts": VERDICTS,
    "test_sheet": SHEET,
    "test_results": RESULTS,
    "test_plan": PLAN,
    "collection_attempts": ATTEMPTS,
    "evaluation_edits": EDITS,
    "upload_files": UPLOADS,
    "failure_routes": ROUTES,
    "paraphrase_pairs": PARAPHRASE_PAIRS,
    "doc_passages": PASSAGES,
}
