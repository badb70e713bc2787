"""DuckDB reference queries that define the expected output of the review jobs."""

from askledger.sql_fragments import (
    CANDIDATES_CTE,
    CORPUS_CTE,
    count,
    normalize_key,
    similarity_scores_cte,
    tokenize,
)

# Scores are ratios of small integers, so nine decimals distinguish exact ties from near ties.
SIMILARITY = "round_even(round(score * 10, 9), 0) / 10 AS similarity"


def best_matches_cte(threshold: int = 85) -> str:
    """Build the `best` CTE: each candidate without an exact match, with its best corpus match.

    The match columns are null if no score reaches `threshold`.
    """
    candidate_tokens_sql = (
        f"SELECT {tokenize('question_raw')} FROM candidates WHERE NOT known"
    )
    return f"""{CANDIDATES_CTE},
{similarity_scores_cte(candidate_tokens_sql, f"SELECT {tokenize('question')} FROM corpus", threshold)},
best AS (
    SELECT c.*, source_db, k.row_ord AS corpus_row_ord, question, score
    FROM candidates c LEFT JOIN (scores JOIN corpus k ON b = {tokenize("question")})
        ON a = {tokenize("question_raw")}
    WHERE NOT known
    QUALIFY row_number() OVER (
        PARTITION BY c.row_ord ORDER BY score DESC, source_db, k.row_ord) = 1)"""


REVIEW_SHEET = f"""
WITH {best_matches_cte()}
SELECT row_ord, qa_id, question_raw AS new_question, question AS matched_question, source_db,
    {SIMILARITY}
FROM best WHERE score IS NOT NULL
"""

OPEN_REVIEWS = f"""
WITH {best_matches_cte()}
SELECT row_ord, qa_id, question_raw, {SIMILARITY}
FROM best ANTI JOIN (FROM review_verdicts WHERE review_result <> '') USING (qa_id)
WHERE score IS NOT NULL
"""

THRESHOLD_SWEEP = f"""
WITH {best_matches_cte(80)}
SELECT threshold, {count("score >= threshold")} AS nominated_count,
    {count("called_duplicate AND score >= threshold")} AS confirmed_count,
    {count("called_duplicate AND coalesce(score, 0) < threshold")} AS missed_count
FROM (VALUES (80), (85), (90), (95), (100)) t(threshold) LEFT JOIN best ON true
GROUP BY threshold
"""

SIMILAR_EARLIER_CANDIDATES = f"""
WITH kept AS (
    SELECT row_ord, qa_id, {tokenize("question_raw")} AS tokens FROM qa_candidates
    QUALIFY row_number() OVER (PARTITION BY {normalize_key("question_raw")} ORDER BY row_ord) = 1),
{similarity_scores_cte("SELECT tokens FROM kept", "SELECT tokens FROM kept")}
SELECT later.row_ord, later.qa_id, earlier.row_ord AS matched_row_ord, {SIMILARITY}
FROM scores JOIN kept later ON a = later.tokens JOIN kept earlier ON b = earlier.tokens
WHERE earlier.row_ord < later.row_ord
QUALIFY row_number() OVER (PARTITION BY later.row_ord ORDER BY score DESC, earlier.row_ord) = 1
"""

CORPUS_CLUSTERS = f"""
WITH RECURSIVE {CORPUS_CTE},
nodes AS (
    SELECT source_db, row_ord, question_norm, {tokenize("question")} AS tokens,
        row_number() OVER (ORDER BY source_db, row_ord) AS node
    FROM corpus),
{similarity_scores_cte("SELECT tokens FROM nodes", "SELECT tokens FROM nodes")},
links AS MATERIALIZED (
    SELECT x.node AS here, y.node AS there
    FROM scores JOIN nodes x ON a = x.tokens JOIN nodes y ON b = y.tokens
    UNION SELECT x.node, y.node FROM nodes x JOIN nodes y USING (question_norm)
    WHERE question_norm <> ''),
reached(node, other) AS (
    SELECT node, node FROM nodes UNION SELECT node, there FROM reached JOIN links ON other = here)
SELECT n.source_db, n.row_ord, f.source_db AS cluster_source_db, f.row_ord AS cluster_row_ord,
    count(*) OVER (PARTITION BY f.node) AS cluster_size
FROM (SELECT node, min(other) AS first_node FROM reached GROUP BY node) r
JOIN nodes n USING (node) JOIN nodes f ON f.node = r.first_node
"""
