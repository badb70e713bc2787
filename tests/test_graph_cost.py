"""Tests for a task's peak memory usage when merging one partition of a graph."""

import tracemalloc

import numpy as np
import pyarrow as pa

from askledger.operators import graph


def test_merge_nodes_does_not_allocate_an_object_per_node():
    nodes = np.arange(100_000)
    priorities = np.random.default_rng(1).permutation(nodes)
    src = nodes[nodes % 1000 > 0]
    edges = pa.table(
        {
            "a_draw": priorities[src],
            "a": src,
            "b_draw": priorities[src - 1],
            "b": src - 1,
        }
    )

    tracemalloc.start()
    merged = pa.Table.from_batches(graph._merge_nodes(iter(edges.to_batches(10_000))))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    expected_roots = nodes[::1000] + priorities.reshape(-1, 1000).argmin(axis=1)
    assert merged.sort_by("node") == pa.table(
        {"node": nodes, "component": expected_roots.repeat(1000)}
    )
    assert peak_bytes < 50 * len(nodes)
