"""Domain constants: statuses, evaluation labels, limits and thresholds."""

# collection_status: whether the bot's response was collected.
SUCCESS = "SUCCESS"
TIMEOUT = "TIMEOUT"

# chatbot_result: whether the bot had an answer.
ANSWERED = "ANSWERED"
NO_MATCH = "NO_MATCH"

# evaluation: a reviewer's rating of the answer. Only PASS and FAIL are final.
PASS = "PASS"
PARTIAL = "PARTIAL"
FAIL = "FAIL"
REVIEW = "REVIEW"
EVALUATIONS = (PASS, PARTIAL, FAIL, REVIEW)
FINAL_EVALUATIONS = (PASS, FAIL)

# failure_type: why a test failed.
DB_GAP = "DB_GAP"
WRONG_MATCH = "WRONG_MATCH"
OUTDATED_ANSWER = "OUTDATED_ANSWER"
INCOMPLETE_ANSWER = "INCOMPLETE_ANSWER"
FAILURE_TYPES = (DB_GAP, WRONG_MATCH, OUTDATED_ANSWER, INCOMPLETE_ANSWER)

# review_result: a reviewer's decision on a proposed question.
DUPLICATE = "DUPLICATE"
KEEP = "KEEP"

# Minimum similarity score (0-100) at which a question pair is flagged for manual review.
REVIEW_THRESHOLD = 85

# Maximum length, in code points, of each length-limited column of the results table.
LENGTH_LIMITS = {
    "test_id": 20,
    "batch_id": 20,
    "source_type": 30,
    "category": 50,
    "chatbot_result": 30,
    "evaluation": 20,
    "failure_type": 30,
    "action_required": 30,
    "collection_status": 20,
    "retest_of_test_id": 20,
}
