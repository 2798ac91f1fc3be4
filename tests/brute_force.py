"""Brute-force reference implementations of the graph algorithms: slow, but easy to verify."""

import math
from collections import Counter

import numpy as np


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def stationary_distribution(flows: dict[tuple, int], damping: float) -> dict:
    nodes = sorted({node for edge in flows for node in edge})
    counts = np.array(
        [[flows.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = damping * counts / counts.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.matrix_power(transition_matrix, 512)[0].tolist(),
            strict=True,
        )
    )


def shortest_paths(costs: dict[tuple, int], origin) -> dict:
    best, changed = {origin: (0, 0)}, True
    while changed:
        changed = False
        for (a, b), cost in costs.items():
            if a in best and (
                candidate := (best[a][0] + cost, best[a][1] + 1)
            ) < best.get(b, (math.inf,)):
                best[b], changed = candidate, True
    return best


def modularity(weights: dict[tuple, int], community: dict) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for (a, b), weight in weights.items():
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def distance_km(origin: tuple, destination: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def compute_net_outflows(transfers: list[tuple]) -> dict:
    """Return each site's net outflow, given (source, target, units) transfers."""
    net_outflows = Counter()
    for source, target, units in transfers:
        net_outflows.update({source: units})
        net_outflows.subtract({target: units})
    return dict(net_outflows)


def has_negative_cycle(transfers: list[tuple], coordinates: dict) -> bool:
    """Check the residual graph for a negative-cost cycle. A plan without one minimizes total distance."""
    sources = {row[0] for row in transfers}
    targets = {row[1] for row in transfers}
    site_index = {site: i for i, site in enumerate([*sources, *targets])}
    cost = np.full((len(site_index), len(site_index)), np.inf)
    for source in sources:
        for target in targets:
            cost[site_index[source], site_index[target]] = (
                distance_km(coordinates[source], coordinates[target]) + 0.002
            )
    for source, target, _ in transfers:
        cost[site_index[target], site_index[source]] = -distance_km(
            coordinates[source], coordinates[target]
        )
    for via in range(len(site_index)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
        if (np.diag(cost) < 0).any():
            return True
    return False
