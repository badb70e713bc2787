"""Exact top-k retrieval of entries for each query, scored by IDF-weighted token overlap.

Joining on every token would pair each query with a fixed fraction of all entries. Instead, tokens
are sorted from rare to common, and in a token's bucket a row is represented by its *suffix*: that
token and all later ones. A pair gets its full score in the bucket of its rarest shared token.
Entries with the same suffix tie there, so only the first k need to be kept as candidates. This
prunes most entries from the buckets of common tokens, whose suffixes are short and often identical.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.functions.rates import integer_divide
from askledger.operators.buckets import Limits, Tiles, owners_of, pack_buckets
from askledger.operators.dedup import top_k
from askledger.operators.joins import lookup, union_by_name
from askledger.workspace import materialize, run_concurrently

# Each token is encoded as one integer: its weight in the high bits, a unique id in the low bits.
_ID_BITS = 56

# Longer suffixes are not worth comparing for equality, and count as multiple rows in a tile.
_MAX_REGULAR_SUFFIX_LENGTH = 16
_MAX_MEMBER_SIZE = 16


def idf_weight(doc_count: int, doc_freq: Column) -> Column:
    """Compute floor(log2(doc_count / doc_freq)) without floating-point arithmetic."""
    return F.length(F.bin(integer_divide(F.lit(doc_count), doc_freq))).cast("long") - 1


def retrieve_top_k(
    queries_df: DataFrame, entries_df: DataFrame, k: int, limits: Limits = Limits()
) -> DataFrame:
    """For each (`query`, `tokens`), return the top `k` (`entry`, `tokens`) with a positive score.

    A token's weight is its `idf_weight` across the entries. Returns `query`, `entry`,
    `entry_weight` (the total weight of the entry's tokens), `shared_weight` (the score) and
    `match_rank`. Ties are broken by ascending `entry`. Both ids must be unique and non-null, and
    each row's tokens must be distinct.
    """
    combined_df = union_by_name(queries_df, entries_df).withColumn(
        "id", F.monotonically_increasing_id()
    )
    encoded_df = materialize(
        _encode_tokens(
            *run_concurrently(
                queries_df.sparkSession,
                partial(materialize, combined_df),
                entries_df.count,
            )
        )
    )
    template_df = encoded_df.select(
        "query", "entry", "entry_weight", F.col("id").alias("shared_weight")
    )
    bucket_matches_df = pack_buckets(
        _build_suffix_members(encoded_df, k), limits
    ).search(encoded_df, partial(_top_k_per_tile, k), template_df.schema)
    pairs_df = bucket_matches_df.groupBy("query", "entry", "entry_weight").agg(
        F.max("shared_weight").alias("shared_weight")
    )
    return top_k(
        pairs_df, ["query"], [F.desc("shared_weight"), "entry"], k, "match_rank"
    )


def _encode_tokens(df: DataFrame, entry_count: int) -> DataFrame:
    """Encode each row's tokens as `codes`, sorted by descending weight.

    Only tokens with a positive weight that occur in both queries and entries are encoded.
    """
    is_entry = F.col("is_entry")
    postings_df = df.select(
        "id", F.isnotnull("entry").alias("is_entry"), F.explode("tokens").alias("token")
    )
    token_stats_df = postings_df.groupBy("token").agg(
        F.count_if(is_entry).alias("holders"), F.bool_or(~is_entry).alias("is_asked")
    )
    weight = idf_weight(entry_count, F.col("holders"))
    code = F.shiftleft(weight, _ID_BITS) + F.monotonically_increasing_id()
    vocabulary_df = materialize(
        token_stats_df.filter(F.col("holders").between(1, entry_count // 2)).select(
            "token",
            weight.alias("weight"),
            F.when(F.col("is_asked"), code).alias("code"),
        )
    )
    return (
        lookup(postings_df, vocabulary_df, ["token"], "inner")
        .groupBy("id")
        .agg(
            F.sum("weight").alias("entry_weight"),
            F.sort_array(F.collect_list("code"), asc=False).alias("codes"),
        )
        .join(df.drop("tokens"), "id")
    )


def _build_suffix_members(coded: DataFrame, k: int) -> DataFrame:
    """Return one row per suffix (starting at `place`), keeping the first k entries per equal suffix."""
    suffix_length = F.size("codes") - F.col("place")
    suffix = F.when(
        suffix_length <= _MAX_REGULAR_SUFFIX_LENGTH,
        F.slice("codes", F.col("place") + 1, suffix_length),
    )
    suffixes_df = coded.select(
        "*", F.posexplode("codes").alias("place", "bucket")
    ).withColumns(
        {
            "is_left": F.isnull("entry"),
            "size": F.least(
                F.ceil(suffix_length / _MAX_REGULAR_SUFFIX_LENGTH),
                F.lit(_MAX_MEMBER_SIZE),
            ),
            "tail": F.coalesce(suffix, F.array("id")),
        }
    )
    member_columns = "bucket", "is_left", "id", "size", "place"
    candidates_df = top_k(
        suffixes_df.filter(~F.col("is_left")), ["bucket", "tail"], ["entry"], k, "copy"
    )
    return union_by_name(
        suffixes_df.filter("is_left").select(*member_columns),
        materialize(candidates_df.select(*member_columns)),
    )


def _top_k_per_tile(k: int, members: pa.Table, coded: pa.Table) -> pa.Table:
    """Return the top `k` entries for each query in each tile, by weighted suffix overlap."""
    coded = coded.sort_by("entry")
    row_indices = owners_of(members, coded)
    offsets = members["place"].to_numpy()
    codes = coded["codes"].to_numpy()

    matches = [np.empty((3, 0), np.int64)]
    for left, right in Tiles(members).sides():
        right = right[np.argsort(row_indices[right])]
        query_suffixes, entry_suffixes = (
            [c[i:] for c, i in zip(codes[row_indices[side]], offsets[side])]
            for side in (left, right)
        )
        shared_codes = np.intersect1d(
            np.concatenate(query_suffixes), np.concatenate(entry_suffixes)
        )
        weights = (shared_codes >> _ID_BITS).astype(np.float32)
        scores = (
            _build_incidence_matrix(query_suffixes, shared_codes) * weights
        ) @ _build_incidence_matrix(entry_suffixes, shared_codes).T
        for _ in range(min(k, len(right))):
            best = np.arange(len(left)), scores.argmax(axis=1)
            matches.append(
                np.array(
                    [row_indices[left], row_indices[right[best[1]]], scores[best]],
                    np.int64,
                )
            )
            scores[best] = -1

    matches = np.concatenate(matches, axis=1)
    matches = matches[:, np.argsort(-matches[2])]
    _, best_per_pair = np.unique(
        matches[0] * len(coded) + matches[1], return_index=True
    )
    query_indices, entry_indices, shared_weights = matches[:, best_per_pair]
    return (
        coded.select(["entry", "entry_weight"])
        .take(entry_indices)
        .add_column(0, "query", coded["query"].take(query_indices))
        .append_column("shared_weight", pa.array(shared_weights))
    )


def _build_incidence_matrix(
    suffixes: list[np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Build a binary matrix marking which of the sorted `codes` each suffix contains."""
    flat_codes = np.concatenate(suffixes)
    row_indices = np.repeat(
        np.arange(len(suffixes)), [len(suffix) for suffix in suffixes]
    )
    column_indices = np.minimum(np.searchsorted(codes, flat_codes), len(codes) - 1)
    is_present = codes[column_indices] == flat_codes
    matrix = np.zeros((len(suffixes), len(codes)), np.float32)
    matrix[row_indices[is_present], column_indices[is_present]] = 1
    return matrix
