"""DuckDB SQL reference queries for the intake jobs."""

from askledger.schemas import MANAGED_COLUMNS, TABLES
from askledger.sql_fragments import (
    CANDIDATES_CTE,
    CORPUS_CTE,
    count,
    normalize_key,
    normalize_for_similarity,
    strip,
)

_ANSWER = f"coalesce({strip('answer_clean')}, '')"
_QUESTION = strip("question_raw")

SURVIVORS = f"""
WITH {CANDIDATES_CTE}
SELECT * EXCLUDE (known, called_duplicate), known AS existing_duplicate,
    {normalize_for_similarity("question_raw")} AS question_soft
FROM candidates WHERE NOT known AND NOT called_duplicate
"""

CANDIDATE_OUTCOMES = f"""
WITH {CANDIDATES_CTE}
SELECT row_ord, qa_id, {_QUESTION} AS question_raw, {_ANSWER} AS answer_clean,
    CASE WHEN known THEN 'exact_duplicate'
        WHEN called_duplicate THEN 'reviewed_duplicate'
        WHEN coalesce({_QUESTION}, '') = '' THEN 'blank_question'
        WHEN {_ANSWER} = '' THEN 'pending' ELSE 'ready' END AS outcome
FROM candidates
"""

NORMALIZED_QUESTIONS = f"""
SELECT row_ord, question_raw, {normalize_key("question_raw")} AS question_norm,
    {normalize_for_similarity("question_raw")} AS question_soft, question_norm = '' AS is_empty
FROM qa_candidates
"""

EXACT_MATCHES = f"""
WITH {CANDIDATES_CTE}
SELECT c.row_ord, qa_id, question_raw, known AS existing_duplicate, question AS matched_question,
    source_db, question IS NOT NULL AS is_existing_dup
FROM candidates c LEFT JOIN corpus k USING (question_norm)
QUALIFY row_number() OVER (PARTITION BY c.row_ord ORDER BY source_db, k.row_ord) = 1
"""

INTERNAL_DUPLICATES = f"""
SELECT row_ord, qa_id, question_raw, {normalize_key("question_raw")} AS question_norm,
    count(*) OVER same_key AS group_size, min(row_ord) OVER same_key AS first_row_ord
FROM qa_candidates WINDOW same_key AS (PARTITION BY question_norm) QUALIFY group_size > 1
"""

INTAKE_FUNNEL = f"""
WITH {CANDIDATES_CTE}
SELECT (SELECT count(*) FROM corpus) AS corpus_count, count(*) AS candidate_count,
    {count("group_size > 1")} AS internal_duplicates,
    {count("question_norm = ''")} AS empty_questions, {count("known")} AS exact_duplicates,
    (SELECT count(DISTINCT qa_id) FROM review_verdicts WHERE review_result = 'DUPLICATE')
        AS reviewed_duplicate_ids,
    {count("NOT known AND NOT called_duplicate")} AS survivor_count
FROM (SELECT *, count(*) OVER (PARTITION BY question_norm) AS group_size FROM candidates)
"""

EXPORTED_CANDIDATES = f"""
SELECT row_ord, {", ".join(f"nullif({name}, '') AS {name}" for name in MANAGED_COLUMNS)}
FROM qa_candidates
"""

COMBINED_CORPORA = f"""
WITH {CORPUS_CTE}
SELECT source_db, row_ord, row_number() OVER (ORDER BY source_db, row_ord) AS corpus_position,
    category, question, answer
FROM corpus
"""

KNOWN_KEYS = f"""
WITH {CORPUS_CTE}
SELECT question_norm, source_db, row_ord AS first_row_ord, question AS first_question,
    {count("source_db = 'QA2024'")} OVER (PARTITION BY question_norm) AS rows_2024,
    {count("source_db = 'QA2025'")} OVER (PARTITION BY question_norm) AS rows_2025
FROM corpus QUALIFY row_number() OVER (PARTITION BY question_norm ORDER BY source_db, row_ord) = 1
"""

PUBLISHED_CANDIDATES = f"""
WITH {CANDIDATES_CTE}
SELECT question_norm, row_ord, qa_id, {_QUESTION} AS question, {_ANSWER} AS answer,
    'QA2026' AS source_db
FROM candidates WHERE question_norm <> '' AND NOT known AND NOT called_duplicate AND answer <> ''
QUALIFY row_number() OVER (PARTITION BY question_norm ORDER BY row_ord) = 1
"""

INPUT_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
    {len(TABLES[table]) - 1} AS column_count, count(*) AS row_count,
    count({column}) AS non_null_count, count(*) - count({column}) AS null_count FROM {table}"""
    for table in ("qa_candidates", "corpus_2024", "corpus_2025", "review_verdicts")
    for column in TABLES[table].names[1:]
)

CANDIDATE_AUDIT = f"""
SELECT grouping(source_type) = 1 AS is_total, source_type, count(*) AS total_count,
    {count("qa_id IS NULL")} AS missing_ids, count(qa_id) - count(DISTINCT qa_id) AS surplus_ids,
    {count("question_raw IS NULL")} AS missing_questions,
    {count("answer_clean IS NULL")} AS missing_answers,
    {count(f"{_ANSWER} <> ''")} AS ready_count, {count(f"{_ANSWER} = ''")} AS pending_count
FROM qa_candidates GROUP BY ROLLUP (source_type)
"""

CANDIDATE_FINDINGS = f"""
WITH cleaned AS (
    SELECT row_ord, qa_id, source_id, {_QUESTION} AS question_raw, {_ANSWER} AS answer_clean
    FROM qa_candidates)
SELECT row_ord, finding, qa_id, source_id, question_raw, answer_clean FROM (
    (SELECT *, 'repeated_id' AS finding FROM cleaned QUALIFY count(*) OVER (PARTITION BY qa_id) > 1)
    UNION ALL SELECT *, 'blank_question' FROM cleaned WHERE coalesce(question_raw, '') = ''
    UNION ALL SELECT *, 'answered_without_id' FROM cleaned
        WHERE qa_id IS NULL AND answer_clean <> '')
"""

VERDICT_EFFECTS = """
SELECT *, CASE WHEN qa_id IS NULL THEN 'no_id'
    WHEN candidate_rows = 0 THEN 'unknown_id'
    WHEN review_result = 'DUPLICATE' THEN 'removes'
    WHEN bool_or(review_result = 'DUPLICATE') OVER (PARTITION BY qa_id) THEN 'overruled'
    WHEN coalesce(review_result, '') = '' THEN 'undecided' ELSE 'keeps' END AS effect
FROM (
    SELECT row_ord, qa_id, review_result,
        (SELECT count(*) FROM qa_candidates c WHERE c.qa_id = v.qa_id) AS candidate_rows
    FROM review_verdicts v)
"""
