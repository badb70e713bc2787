"""Where patterns match in texts, with built-in functions only.

A span has a `kind`, a `start` and an exclusive `end` in code points from 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A Java regular expression that never matches the empty string.

    `needs` is a string that every match holds; texts without it are spared the search.
    """

    kind: str
    regex: str
    needs: str = ""

    def occurs_in(self, text: Column) -> Column:
        return text.contains(self.needs) & text.rlike(self.regex)


def matches_any(patterns: Sequence[Pattern], text: Column) -> Column:
    """Whether any of the patterns matches in the text."""
    found = F.lit(False)
    for pattern in patterns:
        found |= pattern.occurs_in(text)
    return found


def find_spans(texts: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """The leftmost non-overlapping matches of each pattern in each `text`, one text per `digest`.

    Returns `digest`, `kind`, `value`, `start` and `end`, and the same place in UTF-8 bytes as
    `byte_start` and `byte_end`. Places are running sums of the lengths of matches and of the gaps
    between them, which keeps the work linear however many matches a text has.
    """
    text = F.col("text")
    searches = [
        F.struct(
            F.lit(pattern.kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern.regex), 0).alias("value"),
            F.split(text, pattern.regex).alias("gap"),
        )
        for pattern in patterns
    ]
    searched = texts.select("digest", F.inline(F.array(*searches)))
    steps = searched.select(
        "digest", "kind", F.posexplode(F.arrays_zip("gap", "value"))
    )
    gap, value = F.col("col.gap"), F.col("col.value")
    matches = steps.filter(value.isNotNull()).select(
        "digest",
        "kind",
        "pos",
        value.alias("value"),
        (F.length(gap) + F.length(value)).alias("stride"),
        (F.octet_length(gap) + F.octet_length(value)).alias("byte_stride"),
    )

    so_far = Window.partitionBy("digest", "kind").orderBy("pos")
    end = F.sum("stride").over(so_far)
    byte_end = F.sum("byte_stride").over(so_far)
    return matches.select(
        "digest",
        "kind",
        "value",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        (byte_end - F.octet_length("value")).alias("byte_start"),
        byte_end.alias("byte_end"),
    )


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of an array that have one of the kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column, kinds: Sequence[str], by_start: bool) -> Column:
    """Spans as `kind:start:end` joined by commas, by kind and then start, or the other way."""

    def sortable(span: Column) -> Column:
        keys = [F.array_position(F.lit(list(kinds)), span["kind"]), span["start"]]
        first, second = reversed(keys) if by_start else keys
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            first.alias("first"), second.alias("second"), label.alias("label")
        )

    return F.array_join(F.sort_array(F.transform(spans, sortable))["label"], ",")
