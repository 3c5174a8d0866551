"""A fast heuristic solver for small transportation problems, meant to run inside a single task."""

import numpy as np

TransportPlan = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_transport_plan(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray, min_saving: float
) -> TransportPlan:
    """Ship the smaller of total supply and total demand at low cost; return (source, sink, amount) per shipment.

    Greedy allocation matches the cheapest pairs first. This leaves the last pairs expensive, so a local search swaps
    sinks between shipments until a pass saves at most the fraction ``min_saving`` of the total cost. A dummy source
    and sink, more expensive than any real one, absorb the excess.
    """
    if not cost.size:
        return (np.empty(0, np.int64),) * 3
    excess = supply.sum() - demand.sum()
    padded_cost = np.full(
        (len(supply) + 1, len(demand) + 1), cost.max() + 1, np.float32
    )
    padded_cost[:-1, :-1] = cost
    flow = _allocate_greedily(
        padded_cost,
        np.append(supply, max(-excess, 0)),
        np.append(demand, max(excess, 0)),
    )
    real_flow = flow[:-1, :-1]
    while _swap_sinks(padded_cost, flow) > min_saving * (real_flow * cost).sum():
        pass
    sources, sinks = np.nonzero(real_flow)
    return sources, sinks, real_flow[sources, sinks]


def improve_transport_plan(
    cost: np.ndarray, amounts: np.ndarray, min_saving: float
) -> TransportPlan:
    """Improve the plan that ships ``amounts[i]`` from source i to sink i. The total cost never increases."""
    flow = np.diag(amounts)
    while _swap_sinks(cost, flow) > min_saving * (flow * cost).sum():
        pass
    sources, sinks = np.nonzero(flow)
    return sources, sinks, flow[sources, sinks]


def _allocate_greedily(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        sources = np.flatnonzero(supply)
        sinks = np.flatnonzero(demand)
        active_cost = cost[sources][:, sinks]
        cheapest_sink = active_cost.argmin(axis=1)
        is_mutual = active_cost.argmin(axis=0)[cheapest_sink] == np.arange(len(sources))
        source = sources[is_mutual]
        sink = sinks[cheapest_sink[is_mutual]]
        flow[source, sink] = amount = np.minimum(supply[source], demand[sink])
        supply[source] -= amount
        demand[sink] -= amount
    return flow


def _swap_sinks(cost: np.ndarray, flow: np.ndarray) -> float:
    """Apply each shipment's best sink swap to ``flow`` in place, largest savings first, and return the total saved."""
    source, sink = np.nonzero(flow)
    pairwise_cost = cost[source][:, sink]
    cost_delta = pairwise_cost - pairwise_cost.diagonal()[:, None]
    savings = -(cost_delta + cost_delta.T)
    best_partner = savings.argmax(axis=1)
    best_saving = savings.max(axis=1)
    total_saved = 0.0
    for i in np.argsort(-best_saving, kind="stable")[
        : np.count_nonzero(best_saving > 1e-6)
    ]:
        j = best_partner[i]
        amount = min(flow[source[i], sink[i]], flow[source[j], sink[j]])
        for from_idx, to_idx in ((i, j), (j, i)) if amount else ():
            flow[source[from_idx], sink[from_idx]] -= amount
            flow[source[from_idx], sink[to_idx]] += amount
        total_saved += amount * best_saving[i]
    return total_saved
