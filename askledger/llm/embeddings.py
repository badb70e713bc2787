"""Find near-duplicate embeddings using learned binary codes and exact cosine verification.

Each code is indexed in several Hamming tables. Oversized buckets are split into blocks, and each
pair of blocks forms a tile, so at most two blocks of a bucket are searched together. Tiles are
searched twice: first with codes only, then with the vectors of members that have a candidate in
that tile. A pair is counted only in the first table where it collides. Tiles return link counts
and a spanning forest rather than individual pairs.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.components import with_component_id
from askledger.llm.quantisation import Quantiser, fit_quantiser, normalise_rows
from askledger.llm.staging import stage
from askledger.operators.joins import lookup
from askledger.sources.files import scratch_folder

MIN_COSINE = 0.9
RECALL = 0.99
SAMPLE_SIZE = 8192

_SMALLEST_BLOCK, _LARGEST_BLOCK = 128, 2048
_VECTORS_PER_BATCH = 2048
_LINKS_SCHEMA = "node long, n_links long, root long"


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. Pairs
    at the threshold are found with probability `recall`, closer pairs with higher probability, and
    identical vectors always. `n_links` counts a row's links, `component_id` is the smallest id in
    its connected component, and the row with that id is marked `kept`. The quantiser is trained on
    at most `sample_size` vectors, but all vectors are indexed.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths are never linked. Duplicate rows count as separate vectors. Rows
    with a null id can be linked, but never provide a component id and are not kept. Other columns
    are ignored.
    """
    vectors = embeddings.select(
        "vec_id", F.when(_is_valid_embedding(), F.col("embedding")).alias("embedding")
    )
    with scratch_folder(embeddings.sparkSession) as scratch:
        grouped = vectors.dropna(subset="embedding").groupBy("embedding")
        nodes = grouped.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = stage(
            nodes.withColumn("node", F.monotonically_increasing_id()), scratch
        )
        if n_nodes := nodes.count():
            quantiser = fit_quantiser(
                _sample_vectors(nodes, n_nodes, sample_size),
                n_nodes,
                min_cosine,
                recall,
            )
            links = stage(_find_links(nodes, quantiser, min_cosine, scratch), scratch)
        else:
            links = embeddings.sparkSession.createDataFrame([], _LINKS_SCHEMA)

        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
        components = with_component_id(nodes.select("node", "first_id"), edges).drop(
            "first_id"
        )
        clustered_nodes = stage(
            nodes.join(components, "node").join(link_counts, "node", "left")
        )

    n_links = F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(vectors, clustered_nodes, ["embedding"]).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists("embedding", lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Pad or truncate to float64 rows of `width`, scaled by powers of two to avoid overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows, columns = batches.expand_counts(lengths)
    matrix = np.zeros((len(vectors), width or lengths.max()))
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sample_vectors(nodes: DataFrame, n_nodes: int, sample_size: int) -> np.ndarray:
    """Sample the vectors with the smallest hashes, prefiltering to limit the rows per task."""
    sample_hash = F.pmod(F.xxhash64("embedding"), F.lit(2**62))
    candidates = nodes.filter(sample_hash / 2**62 <= (2 * sample_size + 64) / n_nodes)
    vectors = (
        candidates.orderBy(sample_hash)
        .select("embedding")
        .limit(sample_size)
        .toArrow()["embedding"]
    )
    median_length = int(np.median(pc.list_value_length(vectors)))
    return normalise_rows(_to_scaled_matrix(vectors.combine_chunks(), median_length))


def _find_links(
    nodes: DataFrame, quantiser: Quantiser, min_cosine: float, scratch: str
) -> DataFrame:
    """Return the link count and local component `root` of each linked `node` in each tile."""

    def encode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for offset in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch.slice(offset, _VECTORS_PER_BATCH)
                bits = quantiser.encode(
                    normalise_rows(
                        _to_scaled_matrix(chunk["embedding"], len(quantiser.centre))
                    )
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "length": pc.list_value_length(chunk["embedding"]),
                        "code": [code.tobytes() for code in np.packbits(bits, axis=1)],
                        "keys": list(quantiser.keys(bits)),
                    }
                )

    def filter_candidates(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        left, right, candidates = _find_candidate_pairs(tile, quantiser)
        return tile.take(np.union1d(left, right)) if candidates.size else None

    def verify_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, candidates = _find_candidate_pairs(tile, quantiser)
        vectors = _to_scaled_matrix(tile["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T
        cosines /= np.outer(norms[left], norms[right])
        return _summarise_links(tile, left, right, candidates & (cosines >= min_cosine))

    schema = "node long, length int, code binary, keys array<long>"
    codes = stage(
        nodes.select("node", "embedding").mapInArrow(encode_batches, schema), scratch
    )
    members = _assign_tiles(codes, scratch)
    filtered = _map_tiles(members, filter_candidates, members.schema)
    return _map_tiles(
        filtered.join(nodes.drop("first_id"), "node"), verify_candidates, _LINKS_SCHEMA
    )


def _assign_tiles(codes: DataFrame, scratch: str) -> DataFrame:
    """Assign codes to tiles; `side` is -1 or 1 by block, or 0 for a block paired with itself."""
    bucketed = codes.select(
        "node", "code", "length", F.posexplode("keys").alias("table", "key")
    )
    bucket_cols = ["length", "table", "key"]
    # Use larger blocks for larger buckets to limit how often each member is replicated.
    block_size = F.least(F.sqrt(F.count("*") * _SMALLEST_BLOCK), F.lit(_LARGEST_BLOCK))
    block_counts = bucketed.groupBy(bucket_cols).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    oversized = stage(block_counts.filter("blocks > 1"), scratch)
    n_blocks = F.coalesce("blocks", F.lit(1))

    block = F.pmod(F.xxhash64("node"), n_blocks)
    other_block = F.col("other")
    paired = lookup(bucketed, oversized, bucket_cols).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    tile = F.xxhash64(
        *bucket_cols, F.least(block, other_block), F.greatest(block, other_block)
    )
    side = F.signum(block - other_block).cast("byte")
    return paired.select(
        tile.alias("tile"), "table", side.alias("side"), "node", "code"
    )


def _map_tiles(
    members: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema,
) -> DataFrame:
    def process_tiles(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_key(batch_iter, "tile"):
            bounds = pairwise(
                [*batches.run_starts(batch["tile"].to_numpy()), len(batch)]
            )
            results = (
                tile_fn(batch[start:end]) for start, end in bounds if end - start > 1
            )
            if output_batches := [result for result in results if result is not None]:
                yield pa.concat_batches(output_batches)

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_tiles, schema)
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, quantiser: Quantiser
) -> tuple[np.ndarray, ...]:
    """Return the left and right row indices that have candidates, and the candidate pair mask."""
    side = tile["side"].to_numpy()
    codes = tile["code"].to_numpy(zero_copy_only=False)
    bits = np.unpackbits(np.frombuffer(b"".join(codes), np.uint8)).reshape(
        len(tile), -1
    )
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    signs = bits * np.float32(2) - 1
    pair_mask = signs[left] @ signs[right].T >= bits.shape[1] - 2 * quantiser.radius
    if side[0] == 0:
        pair_mask &= left[:, None] < right
    left, right, pair_mask = _drop_unpaired(left, right, pair_mask)

    if pair_mask.size:
        for earlier_keys in quantiser.keys(bits).T[: tile["table"][0].as_py()]:
            pair_mask &= earlier_keys[left, None] != earlier_keys[right]
    return _drop_unpaired(left, right, pair_mask)


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[row_mask][:, column_mask]


def _summarise_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Count each member's links, including duplicates, and propagate the minimum node id."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency

    roots, prev_roots = nodes.copy(), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for dst, src, links in (left, right, adjacency), (right, left, adjacency.T):
            neighbour_roots = np.broadcast_to(roots[src], links.shape)
            min_roots = neighbour_roots.min(axis=1, where=links, initial=nodes.max())
            roots[dst] = np.minimum(roots[dst], min_roots)
    return pa.record_batch({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
