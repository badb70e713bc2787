"""Connected components of linked rows, labeled by their minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.staging import stage
from askledger.operators.graph import connected_components
from askledger.operators.joins import lookup

EDGES_PER_TASK = 200_000


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` reachable from each `node` via edges (`a`, `b`).

    Also adds `component`, a representative node that uniquely identifies the connected component
    even when ids are null or duplicated.
    """
    labeled_nodes = lookup(nodes, connected_components(edges, EDGES_PER_TASK), ["node"])
    labeled_nodes = stage(
        labeled_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(labeled_nodes, component_ids, ["component"])
