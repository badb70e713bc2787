"""Detect near-duplicate documents using SimHash fingerprints of their word shingles."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.components import with_component_id
from askledger.llm.pigeonhole import find_hamming_pairs
from askledger.llm.staging import digest_of, stage, row_struct, text_or_empty
from askledger.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text shorter than `shingle_words`
    words is treated as one shingle; a null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        chunks = (batches.as_bytes(texts[rows]) for rows in batches.chunk_slices(texts))
        bits = [_majority_bits(doc, shingle_words) for chunk in chunks for doc in chunk]
        return pa.array(batches.pack_bits(np.array(bits, bool)).view(np.int64))

    return fingerprints(text.cast("string"))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest id in the connected component. Rows with null ids are clustered
    too, and `component_id` is null only if every id in the cluster is. Other columns are ignored.
    Only distinct fingerprints are searched, so any number of exact duplicates form a single node.
    """
    hashed = stage(
        docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("node"))
    )
    clustered = _with_clusters(hashed, max_distance)
    return clustered.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by row
    content alone, so the result is deterministic.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    key = digest_of(F.concat_ws(":", doc_id, text_or_empty())).alias("key")
    hashed = stage(
        docs.select("doc_id", key, simhash(F.col("text"), shingle_words).alias("node"))
    )
    first_key = F.min_by("key", F.struct(F.isnull("doc_id"), "doc_id", "key")).alias(
        "key"
    )
    keys_to_keep = stage(
        _with_clusters(hashed, max_distance)
        .groupBy("component")
        .agg(first_key)
        .select("key")
    )

    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = (
        docs.select(key, row_struct())
        .groupBy("key")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return deduplicated.join(keys_to_keep, "key").select("row.*")


def _with_clusters(df: DataFrame, max_distance: int) -> DataFrame:
    nodes = stage(df.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    return lookup(
        df, with_component_id(nodes, find_hamming_pairs(nodes, max_distance)), ["node"]
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bit_counts += batches.unpack_bits(np.array(hashes, np.uint64)).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(words) - width + 1
