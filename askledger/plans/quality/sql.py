"""DuckDB reference queries that define the expected output of the quality jobs."""

from askledger.domain import LENGTH_LIMITS
from askledger.sql_fragments import (
    ACCURACY,
    ANSWERED,
    COLLECTED,
    CORPUS_CTE,
    COVERAGE,
    FAIL_COUNT,
    OUTCOME,
    PASS_COUNT,
    PROGRESS,
    SUCCESS_RATE,
    UNANSWERED,
    VALID_EDITS_CTE,
    VALID_EVALUATION,
    count,
    percent,
)

_PER_BATCH = "GROUP BY batch_id ORDER BY batch_id NULLS LAST"

QUALITY_REPORT = f"""
SELECT batch_id, count(*) AS total_count, {count(COLLECTED)} AS collection_success_count,
    {count(ANSWERED)} AS answered_count, {count(UNANSWERED)} AS no_match_count,
    {count("evaluation = 'PASS'")} AS pass_count, {count("evaluation = 'FAIL'")} AS fail_count,
    {count("evaluation = 'REVIEW'")} AS review_count,
    {SUCCESS_RATE}, {COVERAGE}, {ACCURACY}, {PROGRESS}
FROM test_results {_PER_BATCH}
"""

EVALUATION_COUNTS = """
SELECT batch_id, evaluation, count(*) AS cnt FROM test_results GROUP BY ALL ORDER BY ALL NULLS LAST
"""

FAILURE_BREAKDOWN = """
SELECT batch_id, failure_type, count(*) AS fail_count FROM test_results WHERE evaluation = 'FAIL'
GROUP BY ALL ORDER BY batch_id NULLS LAST, fail_count DESC, failure_type NULLS LAST
"""

COLLECTION_SUCCESS = f"""
SELECT batch_id, count(*) AS total_count, {count(COLLECTED)} AS collection_success_count,
    {SUCCESS_RATE}
FROM test_results {_PER_BATCH}
"""

DB_COVERAGE = f"""
SELECT batch_id, {count(ANSWERED)} AS answered_count, {count(UNANSWERED)} AS no_match_count,
    {COVERAGE}
FROM test_results {_PER_BATCH}
"""

ANSWER_ACCURACY = f"""
SELECT batch_id, {PASS_COUNT} AS pass_count, {FAIL_COUNT} AS answered_fail_count,
    {count(f"{ANSWERED} AND evaluation = 'REVIEW'")} AS review_count, {ACCURACY}
FROM test_results {_PER_BATCH}
"""

EVALUATION_PROGRESS = f"""
SELECT batch_id, {PASS_COUNT} AS evaluated_pass_count, {FAIL_COUNT} AS evaluated_fail_count,
    {count(ANSWERED)} AS answer_evaluation_target_count, {PROGRESS}
FROM test_results WHERE {COLLECTED} {_PER_BATCH}
"""

OUTCOME_MATRIX = """
SELECT batch_id, grouping(evaluation) = 1 AS is_total, chatbot_result, evaluation, count(*) AS cnt
FROM test_results GROUP BY GROUPING SETS ((batch_id, chatbot_result, evaluation), (batch_id))
"""

RATES_BY_CATEGORY = f"""
SELECT ['batch_category', 'batch', 'category', 'all'][grouping(batch_id, category) + 1] AS grain,
    batch_id, category, count(*) AS total_count, {count(ANSWERED)} AS answered_count,
    {COVERAGE}, {ACCURACY}, {PROGRESS}
FROM test_results GROUP BY CUBE (batch_id, category)
"""

RATE_TREND = f"""
WITH monthly AS (
    SELECT category, batch_id, {COVERAGE}, {ACCURACY}, {PASS_COUNT} AS passed, {FAIL_COUNT} AS failed
    FROM test_results WHERE {COLLECTED} AND batch_id IS NOT NULL GROUP BY category, batch_id)
SELECT category, batch_id, lag(batch_id) OVER w AS previous_batch_id, db_coverage_rate,
    answer_accuracy, round(db_coverage_rate - lag(db_coverage_rate) OVER w, 2) AS coverage_change,
    round(answer_accuracy - lag(answer_accuracy) OVER w, 2) AS accuracy_change,
    {percent("sum(passed) OVER w", "sum(passed + failed) OVER w")} AS accuracy_to_date
FROM monthly WINDOW w AS (PARTITION BY category ORDER BY batch_id)
"""

ACCURACY_BY_POLICY = f"""
WITH counts AS (
    SELECT batch_id, {PASS_COUNT} AS p, {FAIL_COUNT} AS f, {count(ANSWERED)} AS answers, {ACCURACY},
        {count(f"{ANSWERED} AND evaluation = 'PARTIAL'")} AS partial_count,
        {count(f"{UNANSWERED} AND evaluation = 'FAIL'")} AS gap_fail_count
    FROM test_results WHERE {COLLECTED} GROUP BY batch_id)
SELECT batch_id, partial_count, gap_fail_count, answer_accuracy,
    {percent("p", "p + f + gap_fail_count")} AS accuracy_with_gaps,
    {percent("p", "p + f + partial_count")} AS accuracy_partial_fails,
    {percent("p + partial_count", "p + f + partial_count")} AS accuracy_partial_passes,
    {percent("p + f + partial_count", "answers")} AS progress_with_partial
FROM counts
"""

RESTATED_RATES = f"""
WITH {VALID_EDITS_CTE},
logged AS (SELECT *, strftime(logged_at, '%Y-%m') AS logged_month FROM edits),
touched AS (
    SELECT logged_month, batch_id, count(DISTINCT test_id) AS edited_tests
    FROM logged JOIN test_results USING (test_id) GROUP BY ALL),
as_then AS (
    SELECT t.*, collection_status, chatbot_result,
        if(edit_id IS NULL, r.evaluation, e.evaluation) AS evaluation
    FROM touched t JOIN test_results r ON r.batch_id IS NOT DISTINCT FROM t.batch_id
    LEFT JOIN logged e ON e.test_id = r.test_id AND e.logged_month <= t.logged_month
    QUALIFY row_number() OVER (
        PARTITION BY t.logged_month, r.test_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT logged_month, batch_id, edited_tests, {ACCURACY}, {PROGRESS} FROM as_then GROUP BY ALL
"""

FOLLOWUP_QUEUE = """
SELECT test_id, batch_id, category, question, chatbot_result, failure_type, action_required,
    follow_up
FROM test_results LEFT JOIN failure_routes USING (failure_type) WHERE evaluation = 'FAIL'
"""

ANSWERS_TO_REVISE = f"""
WITH {CORPUS_CTE},
answers AS (
    SELECT answer_raw, {PASS_COUNT} AS pass_count, {FAIL_COUNT} AS fail_count,
        count(DISTINCT question) FILTER (evaluation = 'FAIL') AS failed_questions,
        {count("evaluation = 'FAIL' AND failure_type = 'WRONG_MATCH'")} AS wrong_match_count,
        {count("evaluation = 'FAIL' AND failure_type = 'OUTDATED_ANSWER'")} AS outdated_count,
        {count("evaluation = 'FAIL' AND failure_type = 'INCOMPLETE_ANSWER'")} AS incomplete_count
    FROM test_results WHERE {ANSWERED} AND answer_raw <> '' GROUP BY answer_raw)
SELECT answers.*, source_db, row_ord AS corpus_row_ord
FROM answers LEFT JOIN corpus ON answer = answer_raw WHERE fail_count > 0
QUALIFY row_number() OVER (PARTITION BY answer_raw ORDER BY source_db, row_ord) = 1
"""

EVALUATION_BACKLOG = f"""
WITH answers AS (FROM test_results WHERE {ANSWERED})
SELECT t.test_id, t.batch_id, t.category, t.evaluation, p.test_id AS previous_test_id,
    p.evaluation AS previous_evaluation,
    if(p.test_id IS NULL, NULL, t.answer_raw IS NOT DISTINCT FROM p.answer_raw) AS same_answer
FROM answers t LEFT JOIN answers p
    ON p.question = t.question AND p.batch_id < t.batch_id AND p.evaluation IN ('PASS', 'FAIL')
WHERE coalesce(t.evaluation, '') NOT IN ('PASS', 'FAIL')
QUALIFY row_number() OVER (PARTITION BY t.test_id ORDER BY p.batch_id DESC, p.test_id DESC) = 1
"""

RETEST_OUTCOMES = f"""
WITH tests AS (SELECT *, {OUTCOME} AS outcome FROM test_results)
SELECT o.failure_type, o.action_required, o.outcome AS before_outcome, count(*) AS retest_count,
    {count("r.outcome = 'pass'")} AS after_pass, {count("r.outcome = 'fail'")} AS after_fail,
    {count("r.outcome = 'gap'")} AS after_gap, {count("r.outcome = 'open'")} AS after_open,
    {percent("after_pass", "retest_count - after_open")} AS pass_rate
FROM tests r JOIN tests o ON r.retest_of_test_id = o.test_id AND r.test_id <> o.test_id
GROUP BY 1, 2, 3
"""

QUESTION_TRANSITIONS = f"""
WITH decided AS (
    SELECT test_id, batch_id, question, {OUTCOME} AS outcome FROM test_results
    WHERE batch_id IS NOT NULL AND outcome <> 'open')
SELECT *, lag(test_id) OVER w AS previous_test_id, lag(outcome) OVER w AS previous_outcome,
    CASE WHEN previous_outcome = 'pass' THEN 'regressed'
        WHEN outcome = 'pass' THEN 'mended' ELSE 'shifted' END AS direction
FROM decided WINDOW w AS (PARTITION BY question ORDER BY batch_id, test_id)
QUALIFY outcome <> previous_outcome
"""

RETEST_CHAINS = """
WITH RECURSIVE descent(test_id, root_test_id, root_evaluation, depth) AS (
    SELECT test_id, test_id, evaluation, 0 FROM test_results t
    WHERE NOT EXISTS (FROM test_results p WHERE p.test_id = t.retest_of_test_id)
    UNION ALL
    SELECT r.test_id, root_test_id, root_evaluation, depth + 1
    FROM descent d JOIN test_results r ON r.retest_of_test_id = d.test_id)
SELECT test_id, root_test_id, root_evaluation, depth,
    nullif(count(depth) OVER (PARTITION BY root_test_id), 0) AS family_size,
    depth IS NULL AS in_loop
FROM test_results LEFT JOIN descent USING (test_id)
"""

_CONTRADICTIONS = {
    "unknown_result": f"""{COLLECTED}
        AND coalesce(chatbot_result, '') NOT IN ('ANSWERED', 'NO_MATCH')""",
    "judged_uncollected": """collection_status IS DISTINCT FROM 'SUCCESS'
        AND evaluation IN ('PASS', 'FAIL')""",
    "pass_without_answer": "chatbot_result = 'NO_MATCH' AND evaluation = 'PASS'",
    "gap_on_answered": "chatbot_result = 'ANSWERED' AND failure_type = 'DB_GAP'",
    "fail_without_type": "evaluation = 'FAIL' AND failure_type IS NULL",
    "unknown_failure_type": """failure_type
        NOT IN ('DB_GAP', 'WRONG_MATCH', 'OUTDATED_ANSWER', 'INCOMPLETE_ANSWER')""",
}

OUTCOME_CONTRADICTIONS = "\nUNION ALL\n".join(
    f"SELECT test_id, '{finding}' AS finding, batch_id FROM test_results WHERE {condition}"
    for finding, condition in _CONTRADICTIONS.items()
)

DANGLING_RETESTS = """
WITH tests AS (
    SELECT 'test_plan' AS source_table, test_id, retest_of_test_id FROM test_plan
    UNION ALL SELECT 'test_results', test_id, retest_of_test_id FROM test_results)
SELECT t.*, count(*) AS row_count FROM tests t ANTI JOIN tests p ON p.test_id = t.retest_of_test_id
WHERE t.retest_of_test_id IS NOT NULL GROUP BY ALL
"""

_CONSTRAINTS = [
    ("not_null", "test_id", "test_id IS NULL"),
    ("not_null", "question", "question IS NULL"),
    ("domain", "evaluation", f"NOT {VALID_EVALUATION}"),
    ("primary_key", "test_id", "count(test_id) OVER (PARTITION BY test_id) > 1"),
    (
        "unique_pair",
        "question",
        "count(batch_id) OVER (PARTITION BY batch_id, question) > 1",
    ),
    (
        "foreign_key",
        "retest_of_test_id",
        "retest_of_test_id NOT IN (SELECT #1 FROM test_results)",
    ),
    *(
        ("max_length", name, f"length({name}) > {limit}")
        for name, limit in LENGTH_LIMITS.items()
    ),
]

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{rule}' AS rule_name, '{column}' AS column_name, {count("broken")} AS breach_count
    FROM (SELECT {condition} AS broken FROM test_results)"""
    for rule, column, condition in _CONSTRAINTS
)
