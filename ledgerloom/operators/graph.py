"""Connected components by iterative graph contraction.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration hashes every node with a new seed and maps it to the node with
the lowest hash in its neighbourhood. That shrinks any graph by a constant factor on average, so
even a long chain needs only a logarithmic number of iterations.

Here the neighbourhood extends to all nodes reachable within one bounded batch of edges, which
eliminates most iterations. High-degree nodes are reduced batch by batch, so their neighbours are
never collected in one place.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerloom.operators.lookups import Lookup
from ledgerloom.session import materialize, materialize_with_metrics

_EDGES_PER_TASK = 250_000
_ARROW_BATCHES_PER_CHUNK = 256


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node that has an edge to another node.

    ``raw_edges`` has two columns of the same type, ``a`` and ``b``; direction and duplicates are
    ignored. ``component`` is a representative node shared by all nodes in the component.
    """
    mappings = []
    edges, edge_count = _deduplicate_edges(raw_edges)
    while edge_count:
        num_tasks = edge_count // _EDGES_PER_TASK + 1
        contraction = Lookup(
            _find_representatives(edges.coalesce(num_tasks), seed=len(mappings))
        )
        mappings.append(contraction.rows)
        edges, edge_count = _deduplicate_edges(
            edges.join(contraction.joinable.toDF("a", "new_a"), "a")
            .join(contraction.joinable.toDF("b", "new_b"), "b")
            .select(col("new_a").alias("a"), col("new_b").alias("b"))
        )
    if len(mappings) < 2:
        return mappings[0] if mappings else edges.toDF("node", "component")

    # Compose the mappings in reverse, smallest first, so that the largest is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "onward"), "component", "left"
        ).select("node", coalesce("onward", "component").alias("component"))
    return materialize(components)


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable from it within any single batch."""

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in map(pd.concat, batched(batches, _ARROW_BATCHES_PER_CHUNK)):
            hashes = np.concatenate([batch["lot_a"], batch["lot_b"]])
            endpoints = pd.Series(
                hashes, index=np.concatenate([batch["a"], batch["b"]])
            )
            nodes = endpoints[~endpoints.index.duplicated()].sort_values()
            a = nodes.index.get_indexer(batch["a"])
            b = nodes.index.get_indexer(batch["b"])
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                lower, higher = np.sort([parent[a], parent[b]], axis=0)
                np.minimum.at(parent, higher, lower)
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pd.DataFrame(
                {
                    "node": nodes.index,
                    "lot": nodes.values[parent],
                    "seen": nodes.index[parent],
                }
            )

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.withColumns(
            {f"lot_{end}": xxhash64(lit(seed), end) for end in ("a", "b")}
        )
        .mapInPandas(
            find_local_components, f"node {node_type}, lot bigint, seen {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("lot", "seen"))["seen"].alias("component"))
    )


def _deduplicate_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    edges = (
        raw_edges.where(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    edges, metrics = materialize_with_metrics(edges, links=count("*"))
    return edges, metrics["links"]
