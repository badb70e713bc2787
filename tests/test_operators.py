"""Tests for the generic operators against reference implementations and on skewed data."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from askledger.errors import ValidationError
from askledger.operators import checks
from askledger.operators.dedup import keep_first, keep_first_flagged, keep_last
from askledger.operators.graph import connected_components, resolve_roots
from askledger.operators.joins import flag_present, new_rows_only
from askledger.operators.ordered import (
    next_non_null,
    running_row_number,
    previous_non_null,
    with_running_aggregates,
)
from tests import brute_force
from tests.support import collect_multiset, create_df, collect_tuples


def test_keep_first_and_keep_last_do_not_depend_on_partitioning(spark):
    df = create_df(
        spark,
        "row_ord long, key string, value string",
        [(3, "a", "x"), (1, "a", None), (2, None, "y"), (5, None, None), (4, "", "z")],
    )
    for input_df in (df, df.repartition(5)):
        first_rows = set(collect_tuples(keep_first(input_df, ["key"])))
        assert first_rows == {(1, "a", None), (2, None, "y"), (4, "", "z")}
        assert set(collect_tuples(keep_last(input_df, ["key"]), "row_ord")) == {
            (3,),
            (5,),
            (4,),
        }


def test_null_keys_match_each_other_but_not_the_empty_string(spark):
    left_df = create_df(
        spark, "row_ord long, key string", [(1, None), (2, ""), (3, "a"), (4, None)]
    )
    right_df = create_df(spark, "key string", [(None,), (None,), ("b",)])
    assert set(collect_tuples(new_rows_only(left_df, right_df, ["key"]))) == {
        (2, ""),
        (3, "a"),
    }
    flags = sorted(
        collect_tuples(
            flag_present(left_df, right_df, ["key"], "seen"), "row_ord", "seen"
        )
    )
    assert flags == [(1, True), (2, False), (3, False), (4, True)]
    deduplicated_df = keep_first_flagged(left_df, right_df, ["key"], "seen")
    assert sorted(collect_tuples(deduplicated_df, "row_ord", "seen")) == flags[:3]


@pytest.mark.parametrize("keys, cores", [(["key"], 8), ([], 8), (["key"], 10_000)])
def test_running_aggregates_match_window_functions(spark, monkeypatch, keys, cores):
    monkeypatch.setattr(
        "askledger.operators.ordered.parallelism", lambda session: cores
    )
    rng = random.Random(0)
    df = create_df(
        spark,
        "key string, place long, value long",
        [
            (rng.choice(["hot", "hot", None, f"k{position % 300}"]), position, value)
            for position in range(4000)
            for value in [position if rng.random() < 0.01 else None]
        ],
    ).repartition(3)
    window = Window.partitionBy(*keys).orderBy("place")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    value = F.col("value")
    actual_df = with_running_aggregates(
        df,
        keys,
        ["place"],
        n=running_row_number(),
        a=previous_non_null(value),
        b=next_non_null(value),
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    cycles = [(400, 400), (500, 501), (501, 502), (502, 500), (503, 502), (504, 503)]
    roots_df = resolve_roots(
        create_df(spark, "node long, parent long", chain + cycles + [(600, 150)])
    )
    expected = {(node, 0, node) for node, _ in chain} | {
        (node, None, None) for node, _ in cycles
    }
    assert set(collect_tuples(roots_df)) == expected | {(600, 0, 151)}


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1000, node) for node in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(create_df(spark, "a long, b long", edges), edges_per_task)
    ):
        members[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, members.values())) == brute_force.find_components(
        nodes, edges
    )


def test_rejection_reasons_list_every_violated_rule_per_group(spark):
    df = create_df(
        spark,
        "file long, id string, text string",
        [
            (1, "a", "ok"),
            (2, "a", " "),
            (2, "a", "🙂🙂🙂"),
            (3, None, "🙂🙂"),
            (3, None, "ok"),
        ],
    )
    rules = [
        *checks.not_null("id"),
        *checks.non_blank("text"),
        *checks.max_length({"text": 2}),
    ]
    assert dict(
        collect_tuples(checks.refusals(df, "file", rules, primary_key="id"))
    ) == {
        2: "non_blank(text), max_length(text), primary_key(id)",
        3: "not_null(id)",
    }


def test_require_columns_ignores_column_order():
    checks.require_columns(["b", "a"], ["a", "b"], "The table")
    with pytest.raises(ValidationError, match=r"missing \['b'\], extra \['B'\]"):
        checks.require_columns(["a", "B"], ["a", "b"], "The table")
