"""DuckDB reference queries for the expected output of the loading jobs."""

from askledger.schemas import JUDGEMENT_COLUMNS, MASTER_COLUMNS, SHEET_COLUMNS
from askledger.sql_fragments import (
    ACCURACY,
    COVERAGE,
    PROGRESS,
    SHEET_CTE,
    SUCCESS_RATE,
    VALID_EDITS_CTE,
    VALID_EVALUATION,
    admission_cte,
    count,
    is_stored,
)

_MAX_LENGTHS = {
    "test_id": 20,
    "evaluation": 20,
    "category": 50,
    "source_type": 30,
    "chatbot_result": 30,
    "failure_type": 30,
    "action_required": 30,
}


def _merged_judgement_sql(update_alias: str, has_update: str) -> str:
    return ", ".join(
        f"if({has_update}, {update_alias}.{c}, r.{c}) AS {c}" for c in JUDGEMENT_COLUMNS
    )


_REMAINING_CTES = f"""{SHEET_CTE},
valid AS (
    FROM sheet WHERE export_id IN (
        SELECT export_id FROM sheet GROUP BY export_id
        HAVING NOT bool_or(bad_identity) AND count(*) = count(DISTINCT test_id))),
sound AS (
    FROM valid QUALIFY row_number() OVER (PARTITION BY batch_id, question ORDER BY row_ord) = 1),
remaining AS (
    SELECT *, count(*) OVER (PARTITION BY test_id) > 1
        OR test_id IN (SELECT test_id FROM test_results) AS id_taken
    FROM sound WHERE NOT {is_stored("sound")})"""

LOADED_RESULTS = f"""
WITH {_REMAINING_CTES}
FROM test_results
UNION ALL (
    SELECT {", ".join(MASTER_COLUMNS)}, 'SUCCESS', NULL FROM remaining
    QUALIFY NOT bool_or(id_taken OR bad_content) OVER (PARTITION BY export_id))
"""

EXPORT_LEDGER = f"""
WITH {_REMAINING_CTES},
offers AS (
    SELECT export_id, count(DISTINCT (batch_id, question)) AS offered FROM valid GROUP BY ALL),
rests AS (
    SELECT export_id, count(*) AS rest, bool_or(id_taken OR bad_content) AS unfit
    FROM remaining GROUP BY ALL),
exports AS (
    SELECT export_id,
        CASE WHEN offered IS NULL THEN 'invalid' WHEN unfit THEN 'rejected' ELSE 'loaded' END
            AS status,
        coalesce(offered, 0) AS offered_count, offered_count - coalesce(rest, 0) AS skipped_count,
        if(status = 'loaded', coalesce(rest, 0), 0) AS inserted_count
    FROM (SELECT DISTINCT export_id FROM sheet)
        LEFT JOIN offers USING (export_id) LEFT JOIN rests USING (export_id)),
added AS (
    SELECT *, (SELECT count(*) FROM test_results)
        + (sum(inserted_count) OVER (ORDER BY export_id))::BIGINT AS after_count
    FROM exports)
SELECT export_id, status, after_count - inserted_count AS before_count, offered_count,
    skipped_count, inserted_count, after_count
FROM added
"""

SHEET_RATES = f"""
WITH {SHEET_CTE},
sound AS (
    FROM sheet WHERE export_id IN (
        SELECT export_id FROM sheet GROUP BY export_id
        HAVING NOT bool_or(bad_identity OR bad_content) AND count(*) = count(DISTINCT test_id))
    QUALIFY row_number() OVER (PARTITION BY batch_id, question ORDER BY row_ord) = 1),
loaded AS (
    SELECT *, 'SUCCESS' AS collection_status FROM sound
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY row_ord) = 1)
SELECT batch_id, count(*) AS total_count, {SUCCESS_RATE}, {COVERAGE}, {ACCURACY}, {PROGRESS}
FROM loaded GROUP BY batch_id
"""

ROW_OUTCOMES = f"""
WITH {admission_cte()}
SELECT row_ord, test_id, batch_id,
    CASE WHEN bad_identity OR bad_content THEN 'invalid'
        WHEN row_ord NOT IN (SELECT row_ord FROM offered) THEN 'repeat'
        WHEN {is_stored("sheet")} THEN 'stored'
        WHEN row_ord NOT IN (SELECT row_ord FROM inserted) THEN 'id_conflict'
        ELSE 'inserted' END AS outcome
FROM sheet
"""

RECONCILED_COUNTS = f"""
WITH {admission_cte()},
counts AS (
    SELECT batch_id, {count("kind = 1")} AS held, {count("kind = 2")} AS sent,
        {count("kind = 3")} AS added
    FROM (SELECT batch_id, 1 AS kind FROM test_results
        UNION ALL SELECT batch_id, 2 FROM offered UNION ALL SELECT batch_id, 3 FROM inserted)
    GROUP BY batch_id)
SELECT 1 AS run_no, batch_id, held AS before_count, sent AS offered_count,
    sent - added AS skipped_count, added AS inserted_count, held + added AS after_count
FROM counts
UNION ALL SELECT 2, batch_id, held + added, sent, sent, 0, held + added FROM counts
"""

ADDED_TESTS = f"WITH {admission_cte()} SELECT test_id, batch_id, question, evaluation FROM inserted"

DATABASE_CONTENT = "SELECT * FROM test_results"

DEFAULTED_COUNTS = """
SELECT batch_id, evaluation, category, coalesce(collection_status, 'SUCCESS') AS collection_status,
    count(*) AS cnt
FROM test_results GROUP BY ALL
"""

MERGED_RESULTS = f"""
WITH {admission_cte("export_id DESC, row_ord")}
SELECT r.test_id, r.batch_id, r.question, {_merged_judgement_sql("o", "o.row_ord IS NOT NULL")},
    CASE WHEN o.row_ord IS NOT NULL
        AND ({" OR ".join(f"o.{c} IS DISTINCT FROM r.{c}" for c in JUDGEMENT_COLUMNS)})
    THEN 'updated' ELSE 'unchanged' END AS change_type
FROM test_results r
LEFT JOIN offered o ON o.question = r.question AND o.batch_id IS NOT DISTINCT FROM r.batch_id
UNION ALL
SELECT test_id, batch_id, question, {", ".join(JUDGEMENT_COLUMNS)}, 'inserted' FROM inserted
"""

EDITED_RESULTS = f"""
WITH {VALID_EDITS_CTE}
SELECT test_id, batch_id, {_merged_judgement_sql("e", "edit_id IS NOT NULL")}, edit_id AS applied_edit_id
FROM test_results r LEFT JOIN edits e USING (test_id)
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY edited_at DESC, edit_id DESC) = 1
"""

VERDICT_HISTORY = f"""
WITH {VALID_EDITS_CTE},
decisive AS (
    SELECT *, [evaluation, failure_type, action_required] AS verdict FROM edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY test_id, edited_at)),
changes AS (
    FROM decisive
    QUALIFY verdict IS DISTINCT FROM lag(verdict) OVER (PARTITION BY test_id ORDER BY edited_at))
SELECT test_id, (row_number() OVER in_time)::INTEGER AS version_no, evaluation, failure_type,
    action_required, edited_at AS valid_from, lead(edited_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY test_id ORDER BY edited_at)
"""

_NON_NULL_COUNTS = "\n".join(
    f"UNION ALL SELECT 'non_null', '{name}', count({name}) FROM test_sheet"
    for name in SHEET_COLUMNS
)

SHEET_PROFILE = f"""
WITH {SHEET_CTE},
pairs AS (SELECT count(*) AS size FROM sheet GROUP BY batch_id, question)
SELECT 'shape' AS section, 'rows' AS item, count(*) AS n FROM sheet
UNION ALL SELECT 'shape', 'columns', 11
{_NON_NULL_COUNTS}
UNION ALL SELECT 'evaluation', evaluation, count(*) FROM sheet GROUP BY evaluation
UNION ALL SELECT 'category', category, count(*) FROM sheet GROUP BY category
UNION ALL SELECT 'raw_batch', raw_batch, count(*) FROM sheet GROUP BY raw_batch
UNION ALL SELECT 'batch', batch_id, count(*) FROM sheet WHERE batch_id IS NOT NULL GROUP BY batch_id
UNION ALL SELECT 'checks', 'null_question', {count("question IS NULL")} FROM sheet
UNION ALL SELECT 'checks', 'unparsable_batch', {count("bad_date")} FROM sheet
UNION ALL SELECT 'checks', 'surplus_test_id', count(*)
    FROM (FROM sheet QUALIFY row_number() OVER (PARTITION BY test_id) > 1)
UNION ALL SELECT 'checks', 'duplicate_rows', coalesce(sum(size), 0)::BIGINT
    FROM pairs WHERE size > 1
UNION ALL SELECT 'checks', 'after_dedup', count(*) FROM pairs
UNION ALL SELECT 'checks', 'removed', coalesce(sum(size - 1), 0)::BIGINT FROM pairs
"""

PARSED_BATCH_DATES = f"""
WITH {SHEET_CTE} SELECT row_ord, raw_batch, tested_at, batch_id, bad_date AS parse_error FROM sheet
"""

_LENGTH_VIOLATIONS = "\n".join(
    f"UNION ALL SELECT row_ord, export_id, 'max_length', '{name}' FROM sheet"
    f" WHERE length({name}) > {limit}"
    for name, limit in _MAX_LENGTHS.items()
)

ROW_VIOLATIONS = f"""
WITH {SHEET_CTE}
SELECT row_ord, export_id, 'not_null' AS rule_name, 'test_id' AS column_name
    FROM sheet WHERE test_id IS NULL
UNION ALL SELECT row_ord, export_id, 'not_null', 'question' FROM sheet WHERE question IS NULL
UNION ALL SELECT row_ord, export_id, 'date_form', 'batch_id' FROM sheet WHERE bad_date
UNION ALL SELECT row_ord, export_id, 'domain', 'evaluation' FROM sheet WHERE NOT {VALID_EVALUATION}
UNION ALL (SELECT row_ord, export_id, 'primary_key', 'test_id' FROM sheet
    QUALIFY count(test_id) OVER (PARTITION BY export_id, test_id) > 1)
UNION ALL (SELECT row_ord, export_id, 'unique_pair', 'question' FROM sheet
    QUALIFY count(batch_id || question) OVER (PARTITION BY export_id, batch_id, question) > 1)
{_LENGTH_VIOLATIONS}
"""

EXPORT_CHECKS = f"""
WITH {SHEET_CTE}
SELECT export_id, count(*) AS row_count, {count("bad_date")} AS bad_dates,
    {count("test_id IS NULL")} AS null_ids, {count("question IS NULL")} AS null_questions,
    count(*) - count(DISTINCT [test_id]) AS surplus_ids,
    count(DISTINCT [batch_id, question]) AS kept_count, row_count - kept_count AS removed_count,
    bad_dates + null_ids + null_questions + surplus_ids = 0 AS passes
FROM sheet GROUP BY export_id
"""

STATUS_AGAINST_STORED = f"""
WITH {SHEET_CTE}
SELECT row_ord, test_id, batch_id, question,
    CASE WHEN EXISTS (FROM test_results r WHERE r.question = s.question
            AND [r.batch_id, r.evaluation, r.failure_type, r.action_required]
            IS NOT DISTINCT FROM [s.batch_id, s.evaluation, s.failure_type, s.action_required])
        THEN 'stored'
        WHEN {is_stored("s")} THEN 'verdict_differs'
        WHEN test_id IN (SELECT test_id FROM test_results) THEN 'id_taken' ELSE 'new' END AS status
FROM sheet s WHERE NOT bad_date AND question IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, question ORDER BY row_ord) = 1
"""

DUPLICATE_TESTS = f"""
WITH {SHEET_CTE}
SELECT row_ord, test_id, batch_id, question, evaluation, count(*) OVER pair AS group_size,
    row_ord = min(row_ord) OVER pair AS kept
FROM sheet WINDOW pair AS (PARTITION BY batch_id, question) QUALIFY group_size > 1
ORDER BY batch_id NULLS LAST, question NULLS LAST, row_ord
"""

EXPORT_PREVIEWS = f"""
SELECT export_id, (row_number() OVER (PARTITION BY export_id ORDER BY row_ord))::INTEGER AS row_no,
    row_ord, {", ".join(SHEET_COLUMNS)}
FROM test_sheet QUALIFY row_no <= 5
"""
