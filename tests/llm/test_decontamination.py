"""Tests that decontamination finds benchmark items at any position and keeps clean documents."""

import random
from collections import Counter

import numpy as np
import pytest

from askledger.llm import decontamination, queries
from askledger.llm.shingles import ShingleFilter
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, create_df, collect_tuples

LONG, SHORT = words(1, 60), words(2, 14)
BENCHMARK_ITEMS = [
    (1, " ".join(LONG)),
    (1, " ".join(LONG)),
    (2, " ".join(SHORT)),
    (3, "two words"),
    (None, generate_text(3, 20)),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    f"{generate_text(10, 30_000)} {BENCHMARK_ITEMS[2][1]}",
    f"{generate_text(11, 9)} «{',\n'.join(LONG).upper()}» {generate_text(12, 40)} {BENCHMARK_ITEMS[2][1]}",
    " ".join([generate_text(13, 7), *LONG[:30], "changed", *LONG[31:]]),
    " ".join(LONG[2:-2]),
    " ".join([generate_text(14, 50), *LONG[:30], generate_text(15, 50)]),
    " ".join(reversed(LONG)),
    f"{generate_text(16, 20)} two words {generate_text(3, 20)}",
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 300])
def test_flag_contaminated_matches_brute_force(spark, shard_bytes):
    flagged_rows = decontamination.flag_contaminated(
        create_documents_df(spark, ROWS),
        make_benchmark_df(spark),
        shard_bytes=shard_bytes,
    ).collect()
    actual = {(row.doc_id, *match[:3]) for row in flagged_rows for match in row.matches}
    best_matches = [
        (doc_id, item_id, *brute_force.best_window(text, item))
        for doc_id, text in ROWS
        for item_id, item in BENCHMARK_ITEMS[1:]
    ]
    assert actual == {match for match in best_matches if match[2] >= 0.8}
    assert {row.doc_id for row in flagged_rows if row.contaminated} == {
        0,
        1,
        2,
        3,
        6,
        9005,
    }
    assert len(flagged_rows) == len(ROWS)


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 300])
def test_match_spans_account_for_inserted_and_deleted_words(spark, shard_bytes):
    # The quotes are synthetic and deliberately altered.
    quotes = [
        *([*LONG[:n], "added", *LONG[n:]] for n in range(2, 60, 6)),
        *([*LONG[:n], *LONG[n + 1 :]] for n in range(2, 60, 6)),
        *([*LONG[:30], *["a"] * n, *LONG[30:]] for n in (5, 15, 40)),
        *(LONG[:n] for n in range(46, 54)),
    ]
    padding = " ".join(["x" * 200] * 8)
    rows = [(n, " ".join([padding, *quote, padding])) for n, quote in enumerate(quotes)]
    flagged_df = decontamination.flag_contaminated(
        create_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS[:1]),
        shard_bytes=shard_bytes,
    )
    actual = {
        row.doc_id: match[1:] for row in flagged_df.collect() for match in row.matches
    }
    best_matches = {
        n: brute_force.best_span(text, BENCHMARK_ITEMS[0][1]) for n, text in rows
    }
    assert actual == {n: match for n, match in best_matches.items() if match[0] >= 0.8}
    assert 24 < len(actual) < len(rows)


def test_preserves_clean_rows_and_drops_nothing_for_empty_benchmark(spark):
    docs_df = create_documents_df(spark, ROWS)
    clean_rows = collect_multiset(
        docs_df.filter("doc_id is null or doc_id not in (0, 1, 2, 3, 6, 9005)")
    )
    assert (
        collect_multiset(
            decontamination.drop_contaminated(docs_df, make_benchmark_df(spark))
        )
        == clean_rows
    )
    assert collect_multiset(
        decontamination.drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == collect_multiset(docs_df)
    assert collect_multiset(
        decontamination.drop_contaminated(
            docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS[-2:])
        )
    ) == collect_multiset(docs_df)


@pytest.mark.parametrize("n_slots", [1, 4096])
def test_shingle_filter_has_no_false_negatives_even_when_saturated(spark, n_slots):
    rng = random.Random(0)
    items = [words(100 + n, rng.randint(8, 70)) for n in range(40)] + [["two", "words"]]
    text_item_pairs = [("Two words!", "two words")]
    for n in range(300):
        item = rng.choice(items)
        quote = [
            word if rng.random() > 0.01 else "x" for word in item[rng.randint(0, 4) :]
        ]
        text = " ".join(
            [*words(n, rng.choice([0, 9])), *quote, *words(n, rng.choice([0, 5]))]
        )
        text_item_pairs.append((text, " ".join(item)))
    matching = [
        text
        for text, item in text_item_pairs
        if brute_force.best_window(text, item)[0] >= 0.8
    ]
    clean = [generate_text(1000 + n, 500) for n in range(50)]

    shingle_filter = ShingleFilter.of(
        make_benchmark_df(spark, [*enumerate(map(" ".join, items))]), 5, n_slots
    )
    assert len(matching) > 100 and shingle_filter.passes(matching, 0.8).all()
    assert all(shingle_filter.passes([text], 0.8) for text in matching)
    assert shingle_filter.passes([*clean, "", "?!"], 0.8).sum() == (
        len(clean) if n_slots == 1 else 0
    )


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    items = [(n, generate_text(500 + n, 20)) for n in range(30)]
    rows = [
        (n, f"{generate_text(n, 30)} {items[n % 3][1]} {items[3 + n % 20][1]}")
        for n in range(40)
    ]
    docs_df = create_documents_df(spark, rows)
    collected_columns = []
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or to_arrow(df),
    )
    flagged_df = decontamination.flag_contaminated(
        docs_df, make_benchmark_df(spark, items), shard_bytes=600
    )
    actual = {
        row.doc_id: [match[:3] for match in row.matches] for row in flagged_df.collect()
    }
    assert actual == {n: [(n % 3, 1, 30), (3 + n % 20, 1, 50)] for n, _ in rows}
    assert "item_id" not in collected_columns


def test_sharded_benchmark_without_words_drops_nothing(spark):
    docs_df = create_documents_df(spark, ROWS)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS[-2:])
    assert collect_multiset(
        decontamination.drop_contaminated(docs_df, benchmark_df, shard_bytes=10)
    ) == collect_multiset(docs_df)


@pytest.mark.parametrize("radius", [0, 7, 19])
def test_hamming_block_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed, *noise = rng.integers(2**64, size=(4, 200), dtype=np.uint64)
    probes = np.concatenate(
        [
            indexed[:5],
            indexed ^ (noise[0] & noise[1]),
            indexed ^ np.bitwise_and.reduce(noise),
        ]
    )
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(
        decontamination.HammingBlockIndex(indexed, radius).within_radius(probes),
        expected,
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    items = [text.lower() for (text,) in stored(medium_tables, "benchmark", "text")]
    docs = stored(medium_tables, "documents", "doc_id", "text")
    expected = Counter(
        (i, any(item in text.lower() for item in items)) for i, text in docs
    )
    actual = collect_tuples(
        queries.benchmark_contamination(spark, medium_tables), "doc_id", "contaminated"
    )
    assert Counter(actual) == expected and any(flag for _, flag in actual)
