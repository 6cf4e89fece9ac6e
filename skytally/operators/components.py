"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.storage.scratch import checkpoint_reliably

MAX_BUFFERED_BATCHES = 100
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    ``edges`` has columns ``a`` and ``b`` of type long. Self-loops are ignored.

    Each pass merges every node into its neighbour with the lowest random rank, which shrinks the
    graph by a constant factor regardless of its shape, including long chains. Each task first
    contracts the paths within its own edges, so most graphs converge in one or two passes.
    """
    edges = checkpoint_reliably(edges.where("a != b").select("a", "b").distinct())
    labels = edges.selectExpr("a AS node", "a AS component").limit(0)
    contractions = []
    while n_edges := edges.count():
        ranks = {
            f"rank_{endpoint}": F.xxhash64(F.lit(len(contractions)), endpoint)
            for endpoint in "ab"
        }
        leaders = checkpoint_reliably(
            edges.coalesce(math.ceil(n_edges / edges_per_task))
            .withColumns(ranks)
            .mapInPandas(_find_local_roots, "node long, leader long, rank long")
            .groupBy("node")
            .agg(F.min_by("leader", "rank").alias("leader"))
        )
        for endpoint in "ab":
            edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        contracted = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = checkpoint_reliably(contracted.distinct())
        contractions.append(leaders)
    for leaders in reversed(contractions):
        labelled = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node connected to it within a bounded chunk of edges."""
    while chunk := list(islice(batches, MAX_BUFFERED_BATCHES)):
        edges = pd.concat(chunk)
        ranks, first_indices, endpoint_indices = np.unique(
            np.concatenate([edges["rank_a"], edges["rank_b"]]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
        parent = np.arange(len(nodes))
        union_sets(parent, *np.split(endpoint_indices, 2))
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
        )


def union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets containing ``a[i]`` and ``b[i]`` in place (vectorised union-find).

    ``parent`` maps each index to the smallest index in its set.
    """
    while (is_disjoint := parent[a] != parent[b]).any():
        a = parent[a[is_disjoint]]
        b = parent[b[is_disjoint]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent[:] = grandparent
