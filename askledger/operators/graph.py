"""Root resolution and connected components, with no limit on path length."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.operators.joins import lookup, union_by_name
from askledger.workspace import materialize

EDGES_PER_TASK = 500_000
_NODES_PER_BATCH = 65_536


def resolve_roots(links_df: DataFrame) -> DataFrame:
    """Resolve each `node` to its root, the first ancestor with no `parent` link of its own.

    `links_df` has one row per node. Returns `node`, `root` and `depth`; the last two are null for
    a node that is in a cycle or leads into one. Pointer jumping doubles the distance covered in
    each iteration, so a chain of n links takes about log2(n) iterations. If an iteration resolves
    no nodes, only cyclic paths remain.
    """
    initial_state = {"depth": F.lit(1).cast("long"), "settled": F.lit(False)}
    paths_df = materialize(links_df.select("node", "parent").withColumns(initial_state))
    unresolved_count = paths_df.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        paths_df = materialize(
            union_by_name(paths_df.filter("settled"), _jump_pointers(paths_df))
        )
        unresolved_count, previous_count = (
            paths_df.filter(~F.col("settled")).count(),
            unresolved_count,
        )
    return paths_df.select(
        "node",
        F.when(F.col("settled"), F.col("parent")).alias("root"),
        F.when(F.col("settled"), F.col("depth")).alias("depth"),
    )


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its current parent."""
    parent_paths_df = paths_df.select(
        F.col("node").alias("parent"),
        F.struct("parent", "depth", "settled").alias("onward"),
    )
    return lookup(
        paths_df.filter(~F.col("settled")), parent_paths_df, ["parent"]
    ).select(
        "node",
        F.coalesce("onward.parent", "parent").alias("parent"),
        (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
        F.coalesce("onward.settled", F.lit(True)).alias("settled"),
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every `node` on an edge (`a`, `b`) with its `component`, identified by a member node.

    Each task runs union-find on a bounded partition of the edges. The merged nodes form a
    contracted graph, and the process repeats until no edges remain. Representatives are chosen
    by a hash that is reseeded in each iteration, so even a long path shrinks by a steady factor.
    Edges are partitioned by both endpoints to avoid skew from high-degree nodes.
    """
    node_type = edges_df.schema["a"].dataType.simpleString()
    mappings = []
    edges_df = materialize(_deduplicate_edges(edges_df))
    while edge_count := edges_df.count():
        seed = F.lit(len(mappings))
        num_partitions = math.ceil(edge_count / edges_per_task)
        partitioned_df = (
            edges_df.repartition(num_partitions, "a", "b")
            if num_partitions > 1
            else edges_df.coalesce(1)
        )
        local_components_df = partitioned_df.select(
            F.xxhash64(seed, "a"), "a", F.xxhash64(seed, "b"), "b"
        ).mapInArrow(_merge_nodes, f"node {node_type}, component {node_type}")
        representative = F.min_by("component", F.xxhash64(seed, "component"))
        mapping_df = materialize(
            local_components_df.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping_df)
        if num_partitions == 1:
            break
        edges_df = materialize(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df
                )
            )
        )

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        components_df = materialize(
            _relabel_nodes(mapping_df, "component", components_df)
        )
    return components_df


def merge_groups(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each `left` and `right` pair in place, with the smallest member as root.

    Attaches each pair's larger root to the smaller and compresses paths, until every pair shares
    a root.
    """
    while not np.array_equal(left_roots := parent[left], right_roots := parent[right]):
        np.minimum.at(
            parent,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup(df, mapping_df.toDF(column, "_merged"), [column])
    return joined_df.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _merge_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges.

    Each endpoint is given as (hash, node). A component's root is its node with the lowest hash.
    """
    batches = list(batches)
    if not batches:
        return
    a_hashes, a, b_hashes, b = pa.Table.from_batches(batches).columns
    endpoints = pa.concat_tables(
        pa.table(endpoint, ["draw", "node"])
        for endpoint in ([a_hashes, a], [b_hashes, b])
    )
    nodes = pc.unique(
        endpoints.sort_by([("draw", "ascending"), ("node", "ascending")])["node"]
    )
    root = np.arange(len(nodes), dtype=np.int32)
    merge_groups(
        root, pc.index_in(a, nodes).to_numpy(), pc.index_in(b, nodes).to_numpy()
    )
    components = pa.table({"node": nodes, "component": nodes.take(root)})
    yield from components.to_batches(_NODES_PER_BATCH)
