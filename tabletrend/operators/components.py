"""Connected components for graphs of any size and diameter.

Each iteration contracts the graph. Tasks run union-find on their own edges, and local components that
share a node form the edges of the next, smaller graph. Roots are chosen by a hash that is reseeded in each
iteration, which shortens even a long chain by a constant factor, so the iteration count is logarithmic.
Each iteration is materialized to shared storage to keep the query plan from growing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tabletrend.batches import map_partition_rows
from tabletrend.operators.joins import join_summary
from tabletrend.session import materialize

# Each task resets its union-find state after this many edges to bound memory usage.
_MAX_EDGES_PER_BATCH = 500_000


def _union_find_local(edges: Iterator[tuple], max_edges: int) -> Iterator[tuple]:
    """Run union-find over (hash, node) pairs, yielding each node with the lowest-hash node in its local component."""
    parents = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    while True:
        for left_hash, left, right_hash, right in islice(edges, max_edges):
            min_root, max_root = sorted(
                (find_root((left_hash, left)), find_root((right_hash, right)))
            )
            parents[max_root] = min_root
        if not parents:
            return
        yield from ((node[1], find_root(node)[1]) for node in list(parents))
        parents.clear()


def connected_components(
    edges: DataFrame, max_edges: int = _MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` in the (``left``, ``right``) edges with its ``component``, identified by a member node.

    Node IDs are strings. Nodes without an edge are not returned.
    """
    labels_by_level = []
    for level in count():
        hashed_edges = edges.select(
            xxhash64("left", lit(level)).alias("left_draw"),
            "left",
            xxhash64("right", lit(level)).alias("right_draw"),
            "right",
        )
        union_find = partial(_union_find_local, max_edges=max_edges)
        local_roots = materialize(
            map_partition_rows(
                hashed_edges.hint("rebalance", "right"),
                union_find,
                "node string, root string",
            )
        )
        labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_level.append(labels)
        conflicting_roots = join_summary(local_roots, labels, ["node"]).filter(
            col("root") != col("component")
        )
        edges = conflicting_roots.select(
            col("root").alias("left"), col("component").alias("right")
        ).distinct()
        if edges.isEmpty():
            break

    components = labels_by_level.pop()
    for labels in reversed(labels_by_level):
        component_mapping = components.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        components = join_summary(
            labels, component_mapping, ["component"], "left"
        ).select("node", coalesce("merged", "component").alias("component"))
    return components
