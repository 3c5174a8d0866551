"""Brute-force reference implementations of the operators."""

import re
from itertools import combinations


def components(edges, nodes=()) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {
        node: {node}
        for node in [*nodes, *(endpoint for edge in edges for endpoint in edge)]
    }
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_pairs(sets: dict, threshold_pct: int = 75) -> dict:
    """Return the Jaccard similarity of each pair of keys whose sets overlap and meet the threshold."""
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in sizes
        if 100 * overlap >= threshold_pct * union
    }
