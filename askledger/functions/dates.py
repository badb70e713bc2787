"""Batch dates and month labels. Timestamps are TIMESTAMP_NTZ and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch date formats accepted in input sheets, each mapped to its regex.
BATCH_DATE_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy-MM": r"\d{4}-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "yyyy.MM.dd": r"\d{4}\.\d\d\.\d\d",
    "yyyyMMdd": r"\d{8}",
}
_BATCH_DATE_PATTERN = rf"\A(?!0000)(?:{'|'.join(BATCH_DATE_FORMATS.values())})\z"


def parse_batch_date(text: Column | str) -> Column:
    """Parse `text` as a timestamp; null unless it exactly matches one of `BATCH_DATE_FORMATS`."""
    dashed = F.replace(F.replace(text, F.lit("/"), F.lit("-")), F.lit("."), F.lit("-"))
    date_parts = (
        F.substring(text, 1, 4),
        F.substring(text, 5, 2),
        F.substring(text, 7, 2),
    )
    iso = F.when(F.length(text) == 8, F.concat_ws("-", *date_parts)).otherwise(dashed)
    return F.when(
        F.regexp_like(text, F.lit(_BATCH_DATE_PATTERN)), iso.try_cast("timestamp_ntz")
    )


def batch_label(ts: Column | str) -> Column:
    """Return the monthly batch label for a timestamp, such as B202607."""
    year_month = (F.year(ts) * 100 + F.month(ts)).cast("string")
    return F.concat(F.lit("B"), F.lpad(year_month, 6, "0"))


def batch_month(label: Column | str) -> Column:
    """Parse a batch label such as B202607 to the start of its month, or null if it is invalid."""
    digits = F.regexp_extract(label, r"\AB(\d{6})\z", 1)
    return parse_batch_date(F.concat(digits, F.lit("01")))


def format_year_month(ts: Column | str) -> Column:
    """Format a timestamp as a calendar month, such as 2026-07."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of `minutes` within its hour."""
    minute = F.minute(ts) - F.minute(ts) % minutes
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), minute, F.lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from `start` to a later `end`."""
    return (end - start).cast("long")
