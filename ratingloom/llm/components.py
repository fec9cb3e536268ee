"""Connected components for clustering near-duplicate pairs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.graphs import connected_components
from ratingloom.runtime import materialize


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list in ascending order, and the smallest node in each node's component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, roots = find_local_components(
        links["node"].to_numpy(), links["root"].to_numpy()
    )
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def find_component_roots(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is a materialised edge list with those two columns. It is split into partitions of about
    ``links_per_task`` edges, and each partition is contracted to star graphs. Iterative joins then merge
    the stars across partitions.
    """
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    edges_df = links.filter("node <> root").select(
        "node", "root", F.pmod(F.xxhash64("node"), F.lit(num_partitions)).alias("part")
    )
    stars_df = materialize(
        edges_df.groupBy("part").applyInArrow(_contract_edges, "node long, root long"),
        "stars",
    )
    return stars_df if num_partitions == 1 else connected_components(stars_df)
