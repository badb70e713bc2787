"""DuckDB SQL reference queries for the knowledge jobs."""

from askledger.sql_fragments import (
    ACCURACY,
    ANSWERED,
    COLLECTED,
    CORPUS_CTE,
    COVERAGE,
    OUTCOME,
    UNANSWERED,
    count,
    normalize_key,
    percent,
    similarity_scores_cte,
    strip,
    tokenize,
)

_KEYED_TESTS_CTE = f"""tests AS (
    SELECT *, {normalize_key("question")} AS question_norm FROM test_results
    WHERE {COLLECTED} AND question_norm <> '')"""

_GAPS_CTE = f"""gaps AS (
    SELECT question, {tokenize("question")} AS tokens, {normalize_key("question")} AS question_norm,
        count(*) AS test_count, min(test_id) AS first_test_id
    FROM test_results WHERE {UNANSWERED} GROUP BY question)"""

# Regex word boundaries are ASCII-only and treat the underscore as a word character.
_CODES = r"""unnest(list_distinct(list_transform(
    regexp_extract_all(replace(question, '_', ' '), '\b[A-Za-z]{3}-[0-9]{3}\b'),
    lambda code: upper(code)))) AS error_code"""

GAP_RANKING = f"""
WITH {_KEYED_TESTS_CTE}
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, question_norm))::INTEGER
        AS gap_rank,
    question_norm, arg_min(question, test_id) AS example_question, count(*) AS no_match_count,
    count(DISTINCT batch_id) AS batch_count, max(batch_id) AS last_batch_id
FROM tests WHERE {UNANSWERED} GROUP BY category, question_norm QUALIFY gap_rank <= 20
"""

GAPS_AND_PROPOSALS = f"""
WITH {_KEYED_TESTS_CTE},
open_gaps AS (
    SELECT question_norm, last(test_id ORDER BY batch_id, test_id) AS last_test_id,
        {count(UNANSWERED)} AS no_match_count
    FROM tests WHERE batch_id IS NOT NULL AND chatbot_result IN ('ANSWERED', 'NO_MATCH')
    GROUP BY question_norm HAVING last(chatbot_result ORDER BY batch_id, test_id) = 'NO_MATCH')
SELECT open_gaps.*, count(row_ord) AS candidate_count,
    min(row_ord) FILTER ({strip("answer_clean")} <> '') AS ready_row_ord,
    CASE WHEN ready_row_ord IS NOT NULL THEN 'ready'
        WHEN candidate_count > 0 THEN 'pending' ELSE 'unproposed' END AS status
FROM open_gaps LEFT JOIN qa_candidates ON question_norm = {normalize_key("question_raw")} GROUP BY 1, 2, 3
"""

TESTED_CORPUS = f"""
WITH {CORPUS_CTE}, {_KEYED_TESTS_CTE}
SELECT source_db, k.category, count(DISTINCT row_ord) AS corpus_count,
    count(DISTINCT row_ord) FILTER ({COLLECTED}) AS tested_count,
    count(DISTINCT row_ord) FILTER ({UNANSWERED}) AS no_match_count,
    count(DISTINCT row_ord) FILTER ({ANSWERED} AND evaluation = 'FAIL') AS failed_count,
    {percent("tested_count", "corpus_count")} AS tested_rate
FROM corpus k LEFT JOIN tests USING (question_norm) GROUP BY 1, 2
"""

ERROR_CODE_QUALITY = f"""
WITH {CORPUS_CTE},
cited AS (SELECT error_code, count(*) AS n FROM (SELECT {_CODES} FROM corpus) GROUP BY error_code)
SELECT error_code, count(*) AS test_count, {COVERAGE}, {ACCURACY},
    coalesce(any_value(n), 0) AS corpus_count
FROM (SELECT *, {_CODES} FROM test_results WHERE {COLLECTED}) LEFT JOIN cited USING (error_code)
GROUP BY error_code
"""

GAP_TRIAGE = f"""
WITH {CORPUS_CTE}, {_GAPS_CTE},
{similarity_scores_cte("SELECT tokens FROM gaps", f"SELECT {tokenize('question')} FROM corpus")},
leads AS (
    SELECT g.question, 'known' AS finding, 100 AS score, source_db, row_ord
    FROM gaps g JOIN corpus USING (question_norm) WHERE question_norm <> ''
    UNION ALL SELECT g.question, 'similar', score, source_db, row_ord
    FROM gaps g JOIN scores ON a = tokens JOIN corpus k ON b = {tokenize("k.question")})
SELECT question, test_count, coalesce(leads.finding, 'gap') AS finding, source_db,
    row_ord AS corpus_row_ord
FROM gaps LEFT JOIN leads USING (question)
QUALIFY row_number() OVER (
    PARTITION BY question ORDER BY leads.finding, score DESC, source_db, row_ord) = 1
"""

SUGGESTED_ENTRIES = f"""
WITH {CORPUS_CTE}, {_GAPS_CTE},
held AS (SELECT source_db, row_ord, unnest({tokenize("question")}) AS token FROM corpus),
weights AS (
    SELECT token, length(bin((SELECT count(*) FROM corpus) // count(*))) - 1 AS weight
    FROM held GROUP BY token)
SELECT question,
    CAST(row_number() OVER (PARTITION BY question ORDER BY sum(weight) DESC, source_db, row_ord)
        AS INTEGER) AS match_rank,
    source_db, row_ord AS corpus_row_ord, sum(weight)::BIGINT AS shared_weight
FROM (SELECT question, unnest(tokens) AS token FROM gaps)
JOIN held USING (token) JOIN weights USING (token) WHERE weight > 0
GROUP BY question, source_db, row_ord QUALIFY match_rank <= 3
"""

GAP_CLUSTERS = f"""
WITH RECURSIVE {_GAPS_CTE},
{similarity_scores_cte("SELECT tokens FROM gaps", "SELECT tokens FROM gaps")},
links AS MATERIALIZED (
    SELECT x.first_test_id AS here, y.first_test_id AS there
    FROM scores JOIN gaps x ON a = x.tokens JOIN gaps y ON b = y.tokens),
reached(node, other) AS (
    SELECT first_test_id, first_test_id FROM gaps
    UNION SELECT node, there FROM reached JOIN links ON other = here)
SELECT least_id AS first_test_id, count(*) AS wording_count,
    sum(g.test_count)::BIGINT AS test_count,
    first(question ORDER BY g.test_count DESC, question) AS top_question
FROM (SELECT node, min(other) AS least_id FROM reached GROUP BY node)
JOIN gaps g ON node = g.first_test_id GROUP BY least_id
"""

# The generated ids assume that no existing candidate id uses the draft prefix.
DRAFTED_CANDIDATES = f"""
WITH {CORPUS_CTE},
latest AS (
    SELECT *, {normalize_key("question")} AS question_norm, {OUTCOME} AS outcome FROM test_results
    WHERE outcome <> 'open' AND batch_id IS NOT NULL AND question_norm <> ''
    QUALIFY row_number() OVER (
        PARTITION BY question_norm ORDER BY batch_id DESC, test_id DESC) = 1),
entries AS (
    SELECT question_norm, source_db, row_ord AS corpus_row_ord FROM corpus
    QUALIFY row_number() OVER (PARTITION BY question_norm ORDER BY source_db, row_ord) = 1)
SELECT test_id AS source_id, 'DRAFT-' || test_id AS qa_id,
    if(outcome = 'fail', 'REVISE', 'NEW') AS change_type, source_type, question AS question_raw,
    if(outcome = 'fail', answer_raw, NULL) AS answer_raw, failure_type, note, source_db,
    corpus_row_ord
FROM latest LEFT JOIN entries USING (question_norm)
WHERE (outcome = 'fail' OR outcome = 'gap' AND source_db IS NULL)
    AND question_norm NOT IN (SELECT {normalize_key("question_raw")} FROM qa_candidates)
"""
