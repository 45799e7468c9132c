"""Minimum-cost maximum flow for networks with roughly one node per shard."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Hashable

Path = tuple[list[Hashable], int]


class FlowNetwork:
    """A directed graph with integer capacities and costs. Every cycle must have positive cost."""

    def __init__(self) -> None:
        # Forward arcs have even indices. Each is followed by its reverse arc, whose residual
        # capacity equals the forward arc's flow.
        self._leaving: dict[Hashable, list[int]] = defaultdict(list)
        self._heads: list[Hashable] = []
        self._room: list[int] = []
        self._costs: list[int] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        """Add an arc from ``tail`` to ``head`` with the given capacity and per-unit cost."""
        self._leaving[tail].append(len(self._heads))
        self._leaving[head].append(len(self._heads) + 1)
        self._heads += head, tail
        self._room += capacity, 0
        self._costs += cost, -cost

    def cheapest_flow(self, source: Hashable, sink: Hashable) -> list[Path]:
        """Return the minimum-cost maximum flow as ``(intermediate nodes, amount)`` per path.

        Each phase saturates all shortest augmenting paths at once, so the number of phases depends
        on the number of distinct path costs rather than the size of the network.
        """
        while admissible_arcs := self._shortest_arcs(source, sink):
            self._fill(source, sink, admissible_arcs.__contains__)
        reverse_paths = self._fill(sink, source, lambda arc: arc % 2 == 1)
        return [(nodes[::-1], amount) for nodes, amount in reverse_paths]

    def _shortest_arcs(self, source: Hashable, sink: Hashable) -> set[int]:
        """Return the residual arcs on shortest paths, compared by cost and then by hop count.

        The result is empty if the sink is unreachable.
        """

        def distance_via(tail: Hashable, arc: int) -> tuple[int, int]:
            return distances[tail][0] + self._costs[arc], distances[tail][1] + 1

        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            tail = queue.popleft()
            for arc in filter(self._room.__getitem__, self._leaving[tail]):
                head = self._heads[arc]
                if head not in distances or distance_via(tail, arc) < distances[head]:
                    distances[head] = distance_via(tail, arc)
                    queue.append(head)
        return {
            arc
            for tail in (distances if sink in distances else ())
            for arc in self._leaving[tail]
            if self._room[arc]
            and distance_via(tail, arc) == distances[self._heads[arc]]
        }

    def _fill(
        self, start: Hashable, end: Hashable, is_admissible: Callable[[int], bool]
    ) -> list[Path]:
        """Push a blocking flow along the admissible arcs, which must not form a cycle."""
        pending_arcs = {node: arcs[::-1] for node, arcs in self._leaving.items()}
        flow_paths, path = [], []
        while pending_arcs.get(start):
            node = self._heads[path[-1]] if path else start
            if node == end:
                amount = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= amount
                    self._room[arc ^ 1] += amount
                flow_paths.append(([self._heads[arc] for arc in path[:-1]], amount))
                path.clear()
            elif not pending_arcs[node]:
                path.pop()
            else:
                arc = pending_arcs[node][-1]
                can_advance = self._heads[arc] == end or pending_arcs[self._heads[arc]]
                if self._room[arc] and is_admissible(arc) and can_advance:
                    path.append(arc)
                else:
                    pending_arcs[node].pop()
        return flow_paths
