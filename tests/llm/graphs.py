"""Naive reference implementation of connected components, for checking similarity join results."""

from collections import Counter
from collections.abc import Iterable


def find_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> list[tuple]:
    """Return (id, degree, root, is_root) per node, where root is its component's smallest id."""
    roots = {id: id for id in ids}
    degree = Counter(id for edge in edges for id in edge)
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return sorted((id, degree[id], root, id == root) for id, root in roots.items())
