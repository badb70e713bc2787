"""Edge case tests for column expressions."""

import sys
import unicodedata
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from askledger.functions.dates import batch_label, parse_batch_date
from askledger.functions.rates import safe_percent
from askledger.functions.text import (
    clean_text,
    error_codes,
    is_blank,
    normalize_soft,
    normalize_strict,
    stem_set,
    token_set,
)
from tests import brute_force
from tests.support import create_df, collect_tuples


def apply(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_normalization_preserves_letters_of_every_script(spark):
    cases = {
        None: "",
        "???": "",
        "  Reset,  PASSWORD?! ": "reset password",
        "비밀번호 변경 방법?": "비밀번호 변경 방법",
        "E-mail user_id 2?": "e mail user_id 2",
        "Été\N{NO-BREAK SPACE}Größe": "été größe",
        "e\N{COMBINING ACUTE ACCENT}te": "e te",
        "TITLE ΟΔΟΣ İx": "title οδος i x",
    }
    assert apply(spark, normalize_soft, cases) == list(cases.values())
    assert apply(spark, normalize_strict, cases) == [
        v.replace(" ", "") for v in cases.values()
    ]


def test_character_classes_match_python(spark):
    unicode_3_2_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.ucd_3_2_0.category(chr(code_point)) not in ("Cn", "Co", "Cs")
    ]
    texts = ["".join(unicode_3_2_chars)]
    assert apply(spark, normalize_strict, texts) == [brute_force.key(texts[0])]
    non_alnum_chars = [
        c for c in unicode_3_2_chars if ord(c) < 0x3100 and not c.isalnum()
    ]
    assert apply(spark, is_blank, non_alnum_chars) == [
        c.isspace() for c in non_alnum_chars
    ]


def test_tokens_are_distinct_and_sorted_by_code_point(spark):
    assert apply(spark, token_set, ["b 𠀀 ｚ a B", None]) == [
        ["a", "b", "ｚ", "𠀀"],
        [],
    ]


def test_stemming_strips_particles_and_preserves_short_words(spark):
    assert apply(spark, stem_set, ["메뉴에서는 메뉴의 문의"]) == [["메뉴", "문의"]]


def test_clean_text_strips_only_leading_and_trailing_whitespace(spark):
    inner = "a" + " " * 200_000 + "b"
    values = [
        None,
        "\t\r\n",
        f"\N{IDEOGRAPHIC SPACE}{inner}\x85\n",
        "\N{ZERO WIDTH SPACE}",
    ]
    assert apply(spark, clean_text, values) == [None, "", inner, values[-1]]
    assert apply(spark, lambda text: clean_text(text, ""), [None]) == [""]


def test_error_codes_match_only_at_boundaries(spark):
    texts = ["bld-005, BLD-005 오류fnt-001이", "xBLD-005 BLD-0051 BL-005", "_pic-002_"]
    assert apply(spark, error_codes, texts) == [["BLD-005", "FNT-001"], [], ["PIC-002"]]


def test_parse_batch_date_accepts_only_six_formats(spark):
    month_start = datetime(2026, 7, 1)
    valid = dict.fromkeys(
        ["2026-07-01", "2026-07", "2026/07/01", "2026.07.01", "20260701"], month_start
    )
    valid["2024-02-29 23:59:59"] = datetime(2024, 2, 29, 23, 59, 59)
    invalid = [
        *(
            None,
            "",
            "202607",
            "B202607",
            "2026-02-30",
            "2026-7-1",
            "2026/07.01",
            "2026/07",
        ),
        *(" 2026-07", "2026-07\n", "0000-01-01", "２０２６-07", "2026-07-01T00:00:00"),
        *("2026-07-01 24:00:00", "2026-07-01 00:00:60"),
    ]
    assert apply(spark, parse_batch_date, valid) == list(valid.values())
    assert apply(spark, parse_batch_date, invalid) == [None] * len(invalid)


def test_batch_labels_are_zero_padded(spark):
    labels = apply(
        spark, lambda text: batch_label(parse_batch_date(text)), ["0007-03", None]
    )
    assert labels == ["B000703", None]


def test_safe_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = create_df(
        spark,
        "part long, whole long",
        [(1, 32), (23, 160), (201, 20000), (0, 5), (0, 0)],
    )
    rates = collect_tuples(df.select(safe_percent(F.col("part"), F.col("whole"))))
    assert rates == [(3.13,), (14.38,), (1.01,), (0.0,), (None,)]
