"""Test outcome expressions that distinguish missing responses, missing answers and wrong answers.

The predicates never return null.
"""

from pyspark.sql import Column

from askledger.domain import ANSWERED, FAIL, FINAL_EVALUATIONS, NO_MATCH, PASS, SUCCESS
from askledger.functions.labels import first_matching_label, is_one_of


def is_collected() -> Column:
    """Check whether the bot's response was collected."""
    return is_one_of("collection_status", SUCCESS)


def is_answered() -> Column:
    """Check whether the response was collected and contains an answer."""
    return is_collected() & is_one_of("chatbot_result", ANSWERED)


def is_unanswered() -> Column:
    """Check whether the response was collected but the bot had no answer."""
    return is_collected() & is_one_of("chatbot_result", NO_MATCH)


def has_evaluation(*evaluations: str) -> Column:
    """Check whether the reviewer's evaluation is one of `evaluations`."""
    return is_one_of("evaluation", *evaluations)


def has_final_evaluation() -> Column:
    """Check whether the reviewer's evaluation is final."""
    return has_evaluation(*FINAL_EVALUATIONS)


def outcome() -> Column:
    """Classify a test as gap, pass or fail, or open if it awaits collection or final evaluation."""
    return first_matching_label(
        **{
            "gap": is_unanswered(),
            "pass": is_answered() & has_evaluation(PASS),
            "fail": is_answered() & has_evaluation(FAIL),
        },
        otherwise="open",
    )
