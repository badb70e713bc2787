"""DuckDB reference queries for the expected output of the collection jobs."""

from askledger.schemas import JUDGEMENT_COLUMNS
from askledger.sql_fragments import ATTEMPTS_CTE, COLLECTED, OUTCOME, count, percent

_PLANNED_CTE = """planned AS (
    FROM test_plan WHERE test_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY row_ord) = 1)"""

UNRECORDED_TESTS = """
FROM test_plan ANTI JOIN test_sheet USING (test_id) ANTI JOIN test_results USING (test_id)
"""

NEWLY_RECORDED_TESTS = f"""
WITH {_PLANNED_CTE}
SELECT test_id, batch_id, started_at AS tested_at, source_type, category, question, answer_raw,
    chatbot_result, {", ".join(f"NULL::VARCHAR AS {name}" for name in JUDGEMENT_COLUMNS)}
FROM (FROM planned ANTI JOIN test_sheet USING (test_id) ANTI JOIN test_results USING (test_id))
JOIN collection_attempts USING (test_id) WHERE {COLLECTED}
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY started_at, attempt_id) = 1
"""

ATTEMPT_RATES = f"""
WITH {_PLANNED_CTE}, {ATTEMPTS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY started_at, attempt_id) AS try_no
    FROM attempts)
SELECT batch_id, count(*) AS attempt_count, {count(COLLECTED)} AS success_count,
    {percent("success_count", "attempt_count")} AS attempt_success_rate,
    count(DISTINCT test_id) AS test_count,
    count(test_id) FILTER (try_no = 2) AS retried_tests,
    count(test_id) FILTER (try_no = 1 AND {COLLECTED}) AS first_try_tests,
    count(DISTINCT test_id) FILTER ({COLLECTED}) AS collected_tests,
    {percent("collected_tests", "test_count")} AS test_success_rate
FROM numbered LEFT JOIN planned USING (test_id) GROUP BY batch_id
"""

FAILED_COLLECTIONS = f"""
WITH {_PLANNED_CTE}, {ATTEMPTS_CTE}
SELECT test_id, batch_id, question, count(*) AS attempt_count, min(started_at) AS first_tried_at,
    max(started_at) AS last_tried_at,
    last(collection_status ORDER BY started_at, attempt_id) AS last_status
FROM attempts LEFT JOIN planned USING (test_id) WHERE test_id IS NOT NULL
GROUP BY ALL HAVING {count(COLLECTED)} = 0
"""

PLAN_FUNNEL = f"""
WITH {_PLANNED_CTE},
stages AS (
    SELECT batch_id,
        EXISTS (FROM collection_attempts WHERE test_id = p.test_id) AS tried,
        EXISTS (FROM collection_attempts WHERE test_id = p.test_id AND {COLLECTED}) AS collected,
        EXISTS (FROM test_sheet WHERE test_id = p.test_id) AS exported,
        EXISTS (FROM test_results WHERE test_id = p.test_id) AS loaded,
        EXISTS (FROM test_results WHERE test_id = p.test_id AND evaluation IN ('PASS', 'FAIL'))
            AS judged
    FROM planned p)
SELECT batch_id, count(*) AS planned_count, {count("tried")} AS tried_count,
    {count("collected")} AS collected_count, {count("exported")} AS exported_count,
    {count("loaded")} AS stored_count, {count("judged")} AS judged_count,
    {count("collected AND NOT exported AND NOT loaded")} AS unrecorded_count
FROM stages GROUP BY batch_id
"""

# The generated IDs assume that no existing test ID uses the same prefix.
PLANNED_RETESTS = f"""
WITH dated AS (
    SELECT *, {OUTCOME} AS outcome, try_strptime(batch_id, 'B%Y%m') AS month_start FROM test_results
    WHERE strftime(month_start, 'B%Y%m') = batch_id AND batch_id >= 'B0001'),
latest AS (
    FROM dated WHERE outcome <> 'open'
    QUALIFY row_number() OVER (PARTITION BY question ORDER BY batch_id DESC, test_id DESC) = 1),
waiting AS (FROM test_plan ANTI JOIN test_results USING (test_id) WHERE test_id IS NOT NULL)
SELECT latest.test_id AS retest_of_test_id,
    strftime(due, 'R%y%m-') || row_number() OVER (ORDER BY latest.test_id) AS test_id,
    strftime(due, 'B%Y%m') AS batch_id, source_type, category, question
FROM latest ANTI JOIN waiting USING (question),
    (SELECT max(month_start) + INTERVAL 1 MONTH AS due FROM dated)
WHERE outcome <> 'pass'
"""
