"""Connected components of a graph given as an edge list.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest ID in its component.

    ``edges`` has two bigint columns. Each iteration contracts the edges within a partition into
    stars, then replaces each edge's root with that root's parent (pointer jumping). Edges are
    partitioned by leaf node and the join on the root is salted, so large stars don't cause skew.
    """
    src, dst = edges.columns
    edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges, "links")
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        stars = materialize(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, _EDGE_SCHEMA
            ),
            "stars",
        )
        if _has_converged(stars):
            return stars
        parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        with_parents = lookup(stars, parents, "root", spread_by="node")
        edges = with_parents.select(
            "node", coalesce("parent", "root").alias("root")
        ).distinct()


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, node_idx = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_idx.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    assignments = stars.union(stars.select("root", "root"))
    conflicts = assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("conflict")
    )
    return conflicts.filter("conflict").count() == 0
