"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from freshet.functions import exprs
from freshet.operators.joins import salted_lookup_join
from freshet.session import materialize

# Contraction stops at this many edges (a few megabytes), and a single task resolves the rest.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with the smallest node in its ``component``.

    Each iteration ranks the nodes by a reseeded hash and merges every node into the lowest-ranked
    one reachable within a batch of edges. This removes a constant fraction of the nodes regardless
    of partitioning, so even a long chain takes a logarithmic number of iterations.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    leader_maps = []
    for iteration in itertools.count():
        edges = materialize(
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.count() <= EDGES_PER_TASK:
            break
        leader_map = materialize(
            edges.selectExpr(
                "*",
                *(
                    f"xxhash64({endpoint}, {iteration}) AS rank_{endpoint}"
                    for endpoint in "ab"
                ),
            )
            .mapInPandas(
                _merge_batches, f"node {node_type}, leader {node_type}, rank BIGINT"
            )
            .groupBy("node")
            .agg(*exprs("min_by(leader, rank) AS leader"))
        )
        leader_maps.append(leader_map)
        edges = (
            edges.join(leader_map.toDF("a", "leader_a"), "a")
            .join(leader_map.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )

    remaining_components = edges.coalesce(1).mapInPandas(
        _resolve_remaining_components, f"node {node_type}, component {node_type}"
    )
    components = materialize(remaining_components)
    if not leader_maps:
        return components

    # Propagate labels back from the last, smallest iteration to join the full node set only once.
    for leader_map in reversed(leader_maps):
        leader_components = components.toDF("leader", "component")
        components = salted_lookup_join(leader_map, leader_components, "leader", "node")
        components = components.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    components = materialize(components)
    min_nodes = components.groupBy("component").agg(*exprs("min(node) AS smallest"))
    labelled_nodes = salted_lookup_join(components, min_nodes, "component", "node")
    return labelled_nodes.selectExpr("node", "smallest AS component")


def union_components(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges ``a``, ``b`` to a copy of the union-find array ``leader``.

    The result maps each node to the smallest node in its component.
    """
    leader = leader.copy()
    while (leader[a] != leader[b]).any():
        roots = leader[a], leader[b]
        np.minimum.at(leader, np.maximum(*roots), np.minimum(*roots))
        while (leader != leader[leader]).any():
            leader = leader[leader]
    return leader


def _resolve_remaining_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Label every node of the remaining edges with the smallest node in its component."""
    if edge_arrays := [batch.to_numpy() for batch in batches]:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        leader = union_components(np.arange(len(nodes)), *node_indices.reshape(-1, 2).T)
        yield pd.DataFrame({"node": nodes, "component": nodes[leader]})


def _merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map every node to the lowest-ranked node connected to it within each batch of edges."""
    for batch in batches:
        ranks = pd.concat(
            [batch.set_index("a")["rank_a"], batch.set_index("b")["rank_b"]]
        )
        ranks = ranks[~ranks.index.duplicated()].sort_values()
        a = ranks.index.get_indexer(batch["a"])
        b = ranks.index.get_indexer(batch["b"])
        leader = union_components(np.arange(len(ranks)), a, b)
        yield pd.DataFrame(
            {
                "node": ranks.index,
                "leader": ranks.index[leader],
                "rank": ranks.to_numpy()[leader],
            }
        )
