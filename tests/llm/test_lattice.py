"""Tests that lattice token IDs match SentencePiece and decode back to the original text."""

import random
from collections import Counter
from dataclasses import replace
from functools import cache

import pyarrow as pa
import pytest

from askledger.llm import lattice, pieces, queries
from askledger.llm.pieces import PieceModel
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text, stored
from tests.support import create_df, collect_tuples


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


def test_token_ids_match_sentencepiece_for_broadcast_and_joined_words(spark, model):
    rng = random.Random(0)
    vocab = model.pieces["piece"].to_pylist()
    random_texts = [
        b"".join(rng.choices(vocab, k=12)).decode(errors="replace") for _ in range(600)
    ]
    runs = [
        f"x{pattern * n}y"
        for pattern in (" ", "a", "=", "-", "ab", "\n", ".")
        for n in range(1, 40)
    ]
    rows = [
        *enumerate([*random_texts, *runs, f"{generate_text(1, 300)} " * 1500]),
        *EDGE_CASE_ROWS,
    ]

    encoded_rows = lattice.encode(
        create_documents_df(spark, rows), model, frequent_words=500
    ).collect()
    assert Counter((row.doc_id, *row.token_ids) for row in encoded_rows) == Counter(
        (doc_id, *model.processor.encode(text or "")) for doc_id, text in rows
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


def test_very_long_word_round_trips_and_literal_space_marker_is_flagged(spark, model):
    rows = [(1, "ther" * 50_000), (2, f"a{pieces.SPACE}b")]
    encoded_df = lattice.encode(
        create_documents_df(spark, rows), model, frequent_words=0
    )
    assert dict(collect_tuples(encoded_df, "doc_id", "round_trip")) == {
        1: True,
        2: False,
    }
    assert dict(collect_tuples(lattice.decode(encoded_df, model))) == {
        1: rows[0][1],
        2: "a b",
    }


def test_token_ids_match_sentencepiece_for_long_runs_without_word_boundaries(
    spark, model
):
    patterns = (
        " ",
        "a",
        "=",
        "-",
        ".",
        "ab",
        "ther",
        "ss",
        "é",
        "сто",
        "─",
        " \N{NO-BREAK SPACE}",
    )
    texts = [
        f"{prefix}{pattern * n}y"
        for pattern in patterns
        for prefix in ("", "x ")
        for n in (499, 503, 1027, 4001)
    ]
    texts.append("".join(random.Random(2).choices("aeinrst", k=20_000)))
    words, _ = model.split([text.encode() for text in texts])
    assert max(map(len, words.to_pylist())) <= pieces.MAX_WORD_BYTES

    encoded_df = lattice.encode(create_documents_df(spark, [*enumerate(texts)]), model)
    actual = dict(collect_tuples(encoded_df, "doc_id", "token_ids"))
    assert actual == dict(enumerate(model.processor.encode(texts)))


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    hello_ids = model.processor.encode("héllo 🙂")
    token_id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -7, 10**6, *hello_ids],
        [model.processor.piece_to_id("<0xFF>")],
    ]
    encoded_df = create_df(
        spark, "doc_id long, token_ids array<int>", [*enumerate(token_id_lists)]
    )
    texts = [text for _, text in collect_tuples(lattice.decode(encoded_df, model))]
    assert texts == [None, "", "héllo 🙂", "héllo 🙂", "\N{REPLACEMENT CHARACTER}"]


def test_unigram_model_finds_minimum_cost_segmentation(spark, model):
    rng = random.Random(1)
    vocab = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(15)),
        }
    )
    costs = [rng.uniform(1, 4) for _ in vocab]
    relative_costs = pieces.unigram_costs(
        {piece: -cost for piece, cost in zip(vocab, costs)}
    )
    piece_table = pa.table(
        {
            "piece": [piece.encode() for piece in vocab],
            "id": range(len(vocab)),
            "cost": relative_costs.values(),
        }
    )

    @cache
    def get_min_cost(word: str) -> float:
        candidates = (
            c + get_min_cost(word[len(p) :])
            for p, c in zip(vocab, costs)
            if word.startswith(p)
        )
        return min(candidates, default=0)

    words = {("".join(rng.choices("ab", k=rng.randint(1, 14))),) for _ in range(200)}
    unigram_model = replace(model, pieces=piece_table, is_byte_pair=False)
    actual = collect_tuples(
        lattice.encode_words(
            create_df(spark, "word binary", list(words)), unigram_model
        )
    )
    assert len(actual) == len(words)
    for word, ids in actual:
        assert "".join(vocab[i] for i in ids) == word.decode()
        assert sum(costs[i] for i in ids) == pytest.approx(get_min_cost(word.decode()))


def test_query_matches_sentencepiece(spark, small_tables, model):
    actual = dict(
        collect_tuples(
            queries.document_tokens(spark, small_tables), "doc_id", "token_ids"
        )
    )
    docs = stored(small_tables, "documents", "doc_id", "text")
    assert actual == {doc_id: model.processor.encode(text) for doc_id, text in docs}
