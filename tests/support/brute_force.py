"""Brute-force reference implementations of the algorithms that have no reference SQL."""

from collections.abc import Hashable, Iterable

import numpy as np


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def exact_page_rank(nodes: list, edges: Iterable[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by solving its linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - damping * transition_matrix.T,
                np.full(num_nodes, (1 - damping) / num_nodes),
            ),
        )
    )


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float(
        np.mean(np.sign(scores[labels][:, None] - scores[~labels][None, :])) / 2 + 0.5
    )


def is_quantile(
    estimate: int, values: list[int], probability: float, tolerance: float
) -> bool:
    values = np.array(values)
    fraction_below = np.mean(values < estimate)
    fraction_at_or_below = np.mean(values <= estimate)
    return (
        estimate in values
        and fraction_below - tolerance
        <= probability
        <= fraction_at_or_below + tolerance
    )
