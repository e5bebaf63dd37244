"""Minimum-cost flow solver for the transportation problem."""

import numpy as np


def min_cost_flow(supplies, capacities, costs) -> np.ndarray:
    """Return the integer ``flow[i, j]`` that routes all supply and minimizes ``sum(flow * costs)``.

    Uses successive shortest paths: each augmenting path may cancel earlier flow along reverse edges
    with negated cost. Costs must be integers.
    """
    remaining_supply = np.array(supplies, np.int64)
    remaining_capacity = np.array(capacities, np.int64)
    if remaining_supply.sum() > remaining_capacity.sum():
        raise ValueError("The capacities are too small for the supplies")
    costs = np.asarray(costs, np.int64)
    flow = np.zeros(costs.shape, np.int64)
    while remaining_supply.any():
        sources, sinks = _find_shortest_augmenting_path(
            remaining_supply > 0, remaining_capacity > 0, flow, costs
        )
        reverse_edges = sources[:-1], sinks[1:]
        bottleneck = min(
            remaining_supply[sources[-1]],
            remaining_capacity[sinks[0]],
            *flow[reverse_edges]
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        remaining_supply[sources[-1]] -= bottleneck
        remaining_capacity[sinks[0]] -= bottleneck
    return flow


def _find_shortest_augmenting_path(
    has_supply, has_capacity, flow, costs
) -> tuple[list[int], list[int]]:
    """Return the forward edges of a minimum-cost augmenting path, ordered from sink to source."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    prev_source = np.zeros(len(has_capacity), int)
    prev_sink = np.full(len(has_supply), -1)
    updated_sources = np.flatnonzero(has_supply)
    while len(updated_sources):
        forward_dist = source_dist[updated_sources, None] + costs[updated_sources]
        updated_sinks = forward_dist.min(axis=0) < sink_dist
        sink_dist[updated_sinks] = forward_dist.min(axis=0)[updated_sinks]
        prev_source[updated_sinks] = updated_sources[
            forward_dist.argmin(axis=0)[updated_sinks]
        ]
        reverse_dist = np.where(flow > 0, sink_dist - costs, np.inf)
        updated_sources = np.flatnonzero(reverse_dist.min(axis=1) < source_dist)
        source_dist[updated_sources] = reverse_dist[updated_sources].min(axis=1)
        prev_sink[updated_sources] = reverse_dist[updated_sources].argmin(axis=1)
    sources, sinks = [], []
    sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.append(sink)
        sources.append(prev_source[sink])
        sink = prev_sink[sources[-1]]
    return sources, sinks
