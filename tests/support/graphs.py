"""Brute-force edit distance and connected components."""

from collections.abc import Iterable
from os.path import commonprefix


def within_two_edits(a: str, b: str, max_edits: int = 2) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        within_two_edits(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
