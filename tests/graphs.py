"""Brute-force checks for community detection and nearest-neighbour results."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd


def modularity(edges: dict[tuple, float], membership: dict) -> float:
    volumes = Counter()
    total_weight = sum(edges.values())
    for edge, weight in edges.items():
        for node in edge:
            volumes[membership[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def best_modularity_gain(edges: dict[tuple, float], membership: dict) -> float:
    """Return the largest modularity gain from moving one node or merging two communities."""
    labels = set(membership.values())
    moves = (
        membership | {node: label} for node in membership for label in [*labels, None]
    )
    merges = (
        {
            node: target if label == source else label
            for node, label in membership.items()
        }
        for target, source in itertools.combinations(labels, 2)
    )
    return max(
        modularity(edges, trial) for trial in itertools.chain(moves, merges)
    ) - modularity(edges, membership)


def neighbour_shortfalls(
    vectors: pd.DataFrame, results: list[tuple], k: int
) -> np.ndarray:
    """Return each (id, rank, neighbour, similarity) result's similarity gap to the exact neighbour at that rank.

    Asserts that every vector has ``k`` distinct neighbours with correct cosine similarities, in descending order.
    """
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    ids, ranks, neighbours, similarities = map(np.array, zip(*sorted(results)))
    row_idx = vectors.index.get_indexer(ids)
    col_idx = vectors.index.get_indexer(neighbours)
    assert list(zip(ids, ranks)) == list(
        itertools.product(sorted(vectors.index), range(1, k + 1))
    )
    assert len(set(zip(ids, neighbours))) == len(results)
    assert np.allclose(similarities, cosines[row_idx, col_idx])
    assert (np.diff(similarities.reshape(-1, k)) <= 0).all()
    return -np.sort(-cosines)[row_idx, ranks - 1] - similarities
