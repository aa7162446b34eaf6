"""Naive reference implementation of connected components."""

from collections.abc import Iterable


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted([component_ids[src], component_ids[dst]])
        if min_root != max_root:
            component_ids = {
                node: min_root if root == max_root else root
                for node, root in component_ids.items()
            }
    return component_ids
