"""Shortest path through a lattice using bidirectional Dijkstra, with ties broken lexicographically by edge labels.

Nodes are integers. Each edge has a cost and a one-character label. A node's outgoing edges must have distinct
labels, and a zero-cost edge must lead to a higher-numbered node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from heapq import heappop, heappush
from math import inf

# Maps a node to its edges in one direction, as (offset to the neighboring node, cost, label) tuples.
Edges = Callable[[int], Iterable[tuple[int, int, str]]]


def find_shortest_path(
    start: int, goals: Iterable[int], out_edges: Edges, in_edges: Edges
) -> tuple[int, str] | None:
    """Return the cost and labels of the shortest path from ``start`` to any of ``goals``, or None if there is none.

    The forward and reverse searches settle each node with its minimum cost and the smallest label string at that
    cost. A *crossing edge* connects a node settled by one search to a node settled by the other. The search stops
    early only when the two heap minimums sum to more than the best cost through a crossing edge. By then every node on
    a shortest path is settled, so all crossing edges of that cost have been seen and the smallest concatenated label
    string is the result.
    """
    # Each heap breaks cost ties in its search direction, so zero-cost edges into a node are relaxed before it settles.
    forward_heap = [(0, start, "")]
    reverse_heap = sorted((0, -goal, "") for goal in goals)
    forward_settled: dict[int, tuple[int, str]] = {}
    reverse_settled: dict[int, tuple[int, str]] = {}
    best: tuple[float, str] = (inf, "")
    while (
        forward_heap
        and reverse_heap
        and forward_heap[0][0] + reverse_heap[0][0] <= best[0]
    ):
        if forward_heap[0][0] < reverse_heap[0][0]:
            best = _settle_forward(
                forward_heap, forward_settled, reverse_settled, out_edges, best
            )
        else:
            best = _settle_reverse(
                reverse_heap, reverse_settled, forward_settled, in_edges, best
            )
    # If the reverse heap is exhausted, every node that can reach a goal has been settled.
    best = min(best, reverse_settled.get(start, best))
    return None if best[0] == inf else best


def _settle_forward(
    heap: list, settled: dict, reverse_settled: dict, out_edges: Edges, best: tuple
) -> tuple:
    cost, node, labels = heappop(heap)
    if node not in settled:
        settled[node] = cost, labels
        for offset, edge_cost, label in out_edges(node):
            if (
                suffix := reverse_settled.get(node + offset)
            ) and cost + edge_cost + suffix[0] <= best[0]:
                best = min(
                    best, (cost + edge_cost + suffix[0], labels + label + suffix[1])
                )
            if node + offset not in settled:
                heappush(heap, (cost + edge_cost, node + offset, labels + label))
    return best


def _settle_reverse(
    heap: list, settled: dict, forward_settled: dict, in_edges: Edges, best: tuple
) -> tuple:
    cost, negated_node, labels = heappop(heap)
    if (node := -negated_node) not in settled:
        settled[node] = cost, labels
        for offset, edge_cost, label in in_edges(node):
            if (prefix := forward_settled.get(node - offset)) and prefix[
                0
            ] + edge_cost + cost <= best[0]:
                best = min(
                    best, (prefix[0] + edge_cost + cost, prefix[1] + label + labels)
                )
            if node - offset not in settled:
                heappush(heap, (edge_cost + cost, offset - node, label + labels))
    return best
