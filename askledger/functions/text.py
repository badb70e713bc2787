"""Normalization and tokenization of multilingual question text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class contents. The JVM's \w and \s are ASCII-only and would strip all Hangul.
WORD = r"\p{L}\p{N}_"
WHITE_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

# The lookbehind ensures each inner whitespace run is tried once, so long texts take linear time.
_OUTER_WHITE_SPACE = rf"\A[{WHITE_SPACE}]++|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z"
_ERROR_CODE = r"(?<![A-Za-z0-9])[A-Za-z]{3}-[0-9]{3}(?![A-Za-z0-9])"

# The most common Korean particles, which attach to the end of a noun.
KOREAN_PARTICLES = ("에서는", "에서", "으로", "의", "은", "는", "을", "를")
# The most common suffixes that turn a noun into a verb.
KOREAN_VERB_ENDINGS = ("하나요", "하세요", "하려면", "하면", "할")
_KOREAN_SUFFIX_PATTERN = rf"(?<=[가-힣]{{2}})(?:{'|'.join(KOREAN_PARTICLES + KOREAN_VERB_ENDINGS)})(?![{WORD}])"


def _lowercase(text: Column | str) -> Column:
    """Lowercase using Unicode rules; without the collation Spark would use the JVM's locale."""
    return F.lower(F.collate(F.coalesce(text, F.lit("")), "UNICODE")).cast("string")


def normalize_strict(text: Column | str) -> Column:
    """Build the exact-match key: lowercase letters, numbers and underscores only. Null gives ''."""
    return F.regexp_replace(_lowercase(text), f"[^{WORD}]+", "")


def normalize_soft(text: Column | str) -> Column:
    """Normalize to single-spaced lowercase words for similarity scoring. Null gives ''."""
    return F.trim(F.regexp_replace(_lowercase(text), f"[^{WORD}]+", " "))


def _distinct_words(text: Column | str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(_lowercase(text), F.lit(f"[{WORD}]+"), 0)
    )


def token_set(text: Column | str) -> Column:
    """Return the distinct lowercase tokens, sorted by code point. Null gives an empty array."""
    return F.sort_array(_distinct_words(text))


def extract_stems(text: Column | str) -> Column:
    """Strip Korean noun suffixes and return the distinct lowercase tokens in first-seen order."""
    return _distinct_words(F.regexp_replace(text, _KOREAN_SUFFIX_PATTERN, ""))


def stem_set(text: Column | str) -> Column:
    """Return the result of `extract_stems`, sorted by code point."""
    return F.sort_array(extract_stems(text))


def clean_text(text: Column | str, fill: str | None = None) -> Column:
    """Trim leading and trailing Unicode whitespace, and replace null with `fill`."""
    return F.coalesce(F.regexp_replace(text, _OUTER_WHITE_SPACE, ""), F.lit(fill))


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only whitespace. Never returns null."""
    return ~F.coalesce(text, F.lit("")).rlike(f"[^{WHITE_SPACE}]")


def error_codes(text: Column | str) -> Column:
    """Extract the distinct error codes, such as BLD-005, converted to uppercase."""
    matches = F.regexp_extract_all(text, F.lit(_ERROR_CODE), 0)
    return F.array_distinct(F.transform(matches, F.upper))
