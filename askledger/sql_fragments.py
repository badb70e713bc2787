"""Shared DuckDB SQL fragments for reference queries that define job outputs independently of Spark.

The queries live in each job package's `sql` module and read the input tables as views. They
favor readability over performance; the tests compare job outputs against them.
"""

_WHITE_SPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]"
_NOT_WORD = r"[^\p{L}\p{N}_]+"

COLLECTED = "collection_status = 'SUCCESS'"
ANSWERED = f"{COLLECTED} AND chatbot_result = 'ANSWERED'"
UNANSWERED = f"{COLLECTED} AND chatbot_result = 'NO_MATCH'"
VALID_EVALUATION = "coalesce(evaluation IN ('PASS', 'PARTIAL', 'FAIL', 'REVIEW'), true)"

OUTCOME = f"""CASE WHEN {UNANSWERED} THEN 'gap'
    WHEN {ANSWERED} AND evaluation IN ('PASS', 'FAIL') THEN lower(evaluation) ELSE 'open' END"""


def normalize_key(text: str) -> str:
    """Return SQL that normalizes `text` into an exact-match key."""
    return f"regexp_replace(lower(coalesce({text}, '')), '{_NOT_WORD}', '', 'g')"


def normalize_for_similarity(text: str) -> str:
    """Return SQL that normalizes `text` for similarity scoring."""
    return f"trim(regexp_replace(lower(coalesce({text}, '')), '{_NOT_WORD}', ' ', 'g'))"


def tokenize(text: str) -> str:
    """Return SQL that splits `text` into sorted, distinct tokens."""
    return f"list_sort(list_distinct(regexp_extract_all({normalize_for_similarity(text)}, '[^ ]+')))"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `text`."""
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def count(condition: str) -> str:
    """Return SQL that counts the rows matching `condition`."""
    return f"count(*) FILTER ({condition})"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals; null if `denominator` is 0."""
    return f"((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / 100"


PASS_COUNT = count(f"{ANSWERED} AND evaluation = 'PASS'")
FAIL_COUNT = count(f"{ANSWERED} AND evaluation = 'FAIL'")
SUCCESS_RATE = percent(count(COLLECTED), "count(*)") + " AS collection_success_rate"
COVERAGE = percent(count(ANSWERED), f"{count(ANSWERED)} + {count(UNANSWERED)}")
COVERAGE += " AS db_coverage_rate"
ACCURACY = percent(PASS_COUNT, f"{PASS_COUNT} + {FAIL_COUNT}") + " AS answer_accuracy"
PROGRESS = (
    percent(f"{PASS_COUNT} + {FAIL_COUNT}", count(ANSWERED))
    + " AS evaluation_progress_rate"
)

CORPUS_CTE = f"""corpus AS (
    SELECT *, {normalize_key("question")} AS question_norm FROM (
        SELECT 'QA2024' AS source_db, * FROM corpus_2024
        UNION ALL BY NAME SELECT 'QA2025' AS source_db, * FROM corpus_2025))"""

CANDIDATES_CTE = f"""{CORPUS_CTE},
candidates AS (
    SELECT *, question_norm IN (SELECT question_norm FROM corpus) AS known,
        coalesce(qa_id IN (SELECT qa_id FROM review_verdicts WHERE review_result = 'DUPLICATE'),
            false) AS called_duplicate
    FROM (SELECT *, {normalize_key("question_raw")} AS question_norm FROM qa_candidates))"""

VALID_EDITS_CTE = f"""edits AS (
    SELECT DISTINCT * FROM evaluation_edits WHERE test_id IS NOT NULL AND {VALID_EVALUATION})"""

ATTEMPTS_CTE = "attempts AS (SELECT DISTINCT * FROM collection_attempts)"

_DATE_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "%Y-%m",
    "%Y/%m/%d",
    "%Y.%m.%d",
    "%Y%m%d",
)
_DATE_PARSE_CASES = " ".join(
    f"WHEN strftime(try_strptime(batch_id, '{fmt}'), '{fmt}') = batch_id "
    f"THEN try_strptime(batch_id, '{fmt}')"
    for fmt in _DATE_FORMATS
)

SHEET_CTE = f"""dated AS (
    SELECT * RENAME (batch_id AS raw_batch),
        CASE WHEN batch_id < '0001' OR batch_id > ':' THEN NULL {_DATE_PARSE_CASES} END AS tested_at
    FROM test_sheet),
sheet AS (
    SELECT *, strftime(tested_at, 'B%Y%m') AS batch_id,
        raw_batch IS NOT NULL AND tested_at IS NULL AS bad_date,
        bad_date OR test_id IS NULL OR question IS NULL AS bad_identity,
        NOT {VALID_EVALUATION} OR coalesce(length(test_id) > 20 OR length(category) > 50
            OR greatest(length(source_type), length(chatbot_result), length(failure_type),
                length(action_required)) > 30, false) AS bad_content
    FROM dated)"""


def is_stored(alias: str) -> str:
    """Return a SQL predicate for whether `test_results` has the batch and question of `alias`."""
    return f"""EXISTS (FROM test_results stored WHERE stored.question = {alias}.question
        AND stored.batch_id IS NOT DISTINCT FROM {alias}.batch_id)"""


def admission_cte(order_by: str = "row_ord") -> str:
    """Return CTEs `sheet`, `offered` (valid rows deduplicated using `order_by`) and `inserted`."""
    return f"""{SHEET_CTE},
offered AS (
    FROM sheet WHERE NOT (bad_identity OR bad_content)
    QUALIFY row_number() OVER (PARTITION BY batch_id, question ORDER BY {order_by}) = 1),
inserted AS (
    FROM offered
    WHERE NOT {is_stored("offered")} AND test_id NOT IN (SELECT test_id FROM test_results)
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY row_ord) = 1)"""


def similarity_scores_cte(
    left_query: str, right_query: str, threshold: int = 85
) -> str:
    """Return a `scores` CTE of token list pairs (left `a`, right `b`) scoring at least `threshold`.

    The queries are cross joined. Most pairs are pruned before the longest common subsequence
    computation by a lower bound on their indel distance. For ASCII, the bound is the Levenshtein
    distance, which DuckDB measures in bytes; otherwise it is the number of characters on one side
    that never occur on the other.
    """
    return f"""parts AS (
    SELECT a, b, length(array_to_string(a, ' ')) AS a_length,
        length(array_to_string(b, ' ')) AS b_length,
        coalesce(array_to_string(list_filter(a, lambda t: NOT list_contains(b, t)), ' '), '') AS x,
        coalesce(array_to_string(list_filter(b, lambda t: NOT list_contains(a, t)), ' '), '') AS y
    FROM (SELECT DISTINCT * FROM ({left_query})) l(a), (SELECT DISTINCT * FROM ({right_query})) r(b)
    WHERE len(a) > 0 AND len(b) > 0),
hopeful AS MATERIALIZED (
    SELECT *, greatest(a_length - length(x) - 1, 0) AS shared,
        CASE WHEN x = '' OR y = '' THEN 100
            ELSE 200 * shared / (shared + least(a_length, b_length)) END AS overlap_term
    FROM parts
    WHERE overlap_term >= {threshold} OR CASE
        WHEN 200 * least(a_length, b_length) >= {threshold} * (a_length + b_length)
        THEN {100 - threshold} * (a_length + b_length) >= 100 * CASE
            WHEN strlen(x || y) = length(x || y) THEN levenshtein(x, y)
            ELSE len(list_filter(string_split(x, ''), lambda c: NOT contains(y, c))) END END),
scores AS (
    SELECT a, b, CASE WHEN overlap_term = 100 THEN 100 ELSE greatest(overlap_term,
        200 * (a_length - length(x) + list_max(list_reduce(
            list_transform(string_split(x, ''), lambda c: [unicode(c)]),
            lambda ends, c: list_transform(codes, lambda code, j: CASE WHEN code = c[1]
                THEN coalesce(list_max(ends[:j - 1]), 0) + 1 ELSE ends[j] END),
            list_transform(codes, lambda code: 0)))) / (a_length + b_length)) END AS score
    FROM (SELECT *, list_transform(string_split(y, ''), lambda c: unicode(c)) AS codes FROM hopeful)
    WHERE score >= {threshold})"""
