"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from askledger.plans.review.sql import SIMILARITY, best_matches_cte
from askledger.schemas import JUDGEMENT_COLUMNS, SHEET_COLUMNS
from askledger.sql_fragments import (
    ACCURACY,
    ANSWERED,
    ATTEMPTS_CTE,
    CANDIDATES_CTE,
    COLLECTED,
    COVERAGE,
    PROGRESS,
    SUCCESS_RATE,
    UNANSWERED,
    VALID_EDITS_CTE,
    admission_cte,
    count,
    percent,
)

APPENDED_TESTS = f"""
WITH {admission_cte()} SELECT {", ".join(SHEET_COLUMNS)}, 'SUCCESS' AS collection_status FROM inserted
"""

LIVE_RATES = f"""
SELECT batch_id, count(*) AS total_count, {SUCCESS_RATE}, {COVERAGE}, {ACCURACY}, {PROGRESS}
FROM test_results GROUP BY batch_id
"""

CURRENT_VERDICTS = f"""
WITH {VALID_EDITS_CTE}
SELECT test_id, edit_id, edited_at, {", ".join(JUDGEMENT_COLUMNS)} FROM edits
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY edited_at DESC, edit_id DESC) = 1
"""

FLAGGED_CANDIDATES = f"""
WITH {CANDIDATES_CTE}
SELECT row_ord, qa_id, question_norm, known AS existing_duplicate,
    min(row_ord) OVER (PARTITION BY question_norm) AS first_row_ord,
    row_ord > first_row_ord AS proposed_before
FROM candidates
"""

REVIEW_QUEUE = f"""
WITH {best_matches_cte()}
SELECT row_ord, qa_id, source_db, corpus_row_ord, {SIMILARITY} FROM best WHERE score IS NOT NULL
"""

HOURLY_HEALTH = f"""
WITH {ATTEMPTS_CTE}
SELECT date_trunc('hour', started_at) AS window_start, count(*) AS attempt_count,
    {count(COLLECTED)} AS success_count, attempt_count - success_count AS failure_count,
    {count("collection_status = 'TIMEOUT'")} AS timeout_count,
    {count(UNANSWERED)} AS no_match_count, max(duration_ms) AS max_duration_ms,
    {percent("success_count", "attempt_count")} AS success_rate
FROM attempts GROUP BY 1
"""

COLLECTOR_RUNS = f"""
WITH {ATTEMPTS_CTE},
paused AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY collector_id ORDER BY started_at)
        + INTERVAL 10 MINUTE AS after_pause
    FROM attempts),
numbered AS (
    SELECT *, {count("after_pause")} OVER (PARTITION BY collector_id ORDER BY started_at) AS run
    FROM paused)
SELECT collector_id, min(started_at) AS run_start, max(started_at) AS run_end,
    count(*) AS attempt_count, count(*) - {count(COLLECTED)} AS failure_count,
    coalesce(sum(duration_ms), 0)::BIGINT AS busy_ms
FROM numbered GROUP BY collector_id, run
"""

VERDICT_DELAYS = f"""
WITH {ATTEMPTS_CTE}
SELECT attempt_id, a.test_id, started_at, min(edited_at) AS judged_at,
    (epoch_us(judged_at) - epoch_us(started_at)) // 1000000 AS delay_seconds
FROM attempts a LEFT JOIN evaluation_edits e
    ON e.test_id = a.test_id AND evaluation IN ('PASS', 'FAIL')
    AND edited_at BETWEEN started_at AND started_at + INTERVAL 30 DAY
WHERE a.test_id IS NOT NULL AND {ANSWERED} GROUP BY 1, 2, 3
"""
