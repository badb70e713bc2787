"""Tests for detecting and redacting PII and its quasi-identifiers.

All names, addresses and numbers are synthetic.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from askledger.llm import personal_data, queries
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text, stored
from tests.support import collect_multiset, collect_tuples

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *(
        "ann.lee@mail.example.com",
        "@",
        "x.org",
        "%",
        "é🙂",
        "\n",
        " ",
        ".",
        "-",
        "+",
        "7",
        "0",
    ),
    *(
        "10.0.0.255",
        "10.0.0.256",
        "000000000000000000001.2.3.4",
        "99999999999999999999",
    ),
    *(
        CARD_NUMBER,
        "4111-1111-1111-1112",
        "4111111111111111110",
        "+1 (555) 010-9999",
        "+49 30 12",
    ),
]


def base_spans(spans) -> list[tuple]:
    kinds = personal_data.ENTITY_KINDS
    entity_spans = [
        (span.kind, span.start, span.end) for span in spans if span.kind in kinds
    ]
    return sorted(entity_spans, key=lambda span: (kinds.index(span[0]), span[1]))


def test_entity_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_tuples(
        personal_data.find_personal_data(create_documents_df(spark, rows)),
        "doc_id",
        "spans",
    )
    assert Counter((i, *base_spans(spans)) for i, spans in actual) == Counter(
        (i, *brute_force.find_pii_spans(text)) for i, text in rows
    )


def test_sanitise_handles_long_runs_and_many_matches(spark):
    runs = ["1" * 300_000, "a" * 300_000, "1." * 100, "+1" + "(" * 100_000, "🙂"]
    rows = [
        (1, " ".join([*runs[:2], *runs[3:], "b@c" + ".d" * 50_000])),
        (2, "é 1.2.3.4 " * 30_000),
    ]
    actual = dict(
        collect_tuples(
            personal_data.sanitise(create_documents_df(spark, rows)), "doc_id", "text"
        )
    )
    assert actual == {
        1: " ".join(["[REMOVED]", runs[1], *runs[3:], "[EMAIL]"]),
        2: "é [IP] " * 30_000,
    }


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    email_texts = [
        f"Zürbig of Harwick ward {n}: Ann@clinic.example" for n in ("one", "two", "six")
    ]
    clean_texts = [
        f"the harbour ward of {generate_text(n, 5)} one two six" for n in range(200)
    ]
    duplicate_texts = [f"Quillon lives at 10.1.2.3, card {CARD_NUMBER}"] * 5
    return [
        *enumerate(
            email_texts
            + duplicate_texts
            + clean_texts
            + ["call +1 10.20.30.40 ann example clinic"]
        )
    ]


def test_sanitise_masks_only_entities_and_quasi_identifiers(spark, corpus):
    docs_df = create_documents_df(spark, corpus + EDGE_CASE_ROWS)
    expected = dict(corpus) | {len(corpus) - 1: "call [PHONE] ann example clinic"}
    expected |= {n: "[REMOVED] lives at [IP], card [CARD]" for n in range(3, 8)}
    expected |= {
        n: f"[REMOVED] of har* ward {ward}: [EMAIL]"
        for n, ward in enumerate(("one", "two", "six"))
    }

    masked_df = personal_data.sanitise(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert collect_multiset(masked_df, "doc_id", "text") == Counter(
        [*expected.items(), *EDGE_CASE_ROWS]
    )


def test_detects_quasi_identifiers_from_two_distinct_texts(spark, corpus):
    row = (
        personal_data.find_personal_data(create_documents_df(spark, corpus[1:]))
        .filter("doc_id = 1")
        .first()
    )
    assert [tuple(span) for span in row.spans] == [
        (0, 6, "removed", "[REMOVED]"),
        (10, 17, "generalised", "har*"),
        (28, 46, "email", "[EMAIL]"),
    ]


def test_masks_names_that_cooccur_with_entity_in_single_text(spark, corpus):
    cases = {
        "ask Harlowe on +49 30 123456": "ask har* on [PHONE]",
        "badge zx81k uses 10.9.9.9": "badge [REMOVED] uses [IP]",
        "홍길동 owns 10.8.8.8": "[REMOVED] owns [IP]",
        "wyxley wrote from wyxley@post.example": "[REMOVED] wrote from [EMAIL]",
        "The Harbour has 10.7.7.7": "The Harbour has [IP]",
        "Yzolde gave no address": "Yzolde gave no address",
    }
    rows = [*enumerate(cases, 1000)]
    masked_texts = dict(
        collect_tuples(
            personal_data.sanitise(create_documents_df(spark, corpus + rows)),
            "doc_id",
            "text",
        )
    )
    assert {text: masked_texts[n] for n, text in rows} == cases


def test_custom_policy_can_treat_every_word_as_name(spark, corpus):
    docs_df = create_documents_df(spark, [*corpus, (1000, "the wyxley ward: 10.9.9.9")])
    masked_df = personal_data.sanitise(
        docs_df, personal_data.DisclosurePolicy(name_like=F.isnotnull)
    )
    assert masked_df.filter("doc_id = 1000").first().text == "the [REMOVED] ward: [IP]"


def test_word_common_in_unrelated_documents_is_not_masked(spark, corpus):
    unrelated_rows = [(1000 + n, f"zürbig {generate_text(n, 3)}") for n in range(10)]
    masked_df = personal_data.sanitise(
        create_documents_df(spark, corpus + unrelated_rows)
    )
    texts = dict(collect_tuples(masked_df, "doc_id", "text"))
    assert (
        texts[0] == "Zürbig of har* ward one: [EMAIL]"
        and dict(unrelated_rows).items() <= texts.items()
    )


def test_query_reports_base_spans(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_tables).collect()
    }
    for doc_id, text in stored(medium_tables, "documents", "doc_id", "text"):
        spans, row = brute_force.find_pii_spans(text), rows_by_id.pop(doc_id)
        span_strings, counts = ["{}:{}:{}".format(*span) for span in spans], Counter(
            s[0] for s in spans
        )
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == brute_force.sha256(",".join(span_strings))
        assert row.spans.startswith(",".join(span_strings)) and bool(row.spans) == bool(
            span_strings
        )
    assert not rows_by_id
