"""Plan a resharding from sizes alone: byte transfers between shards and their exact split points."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from liftgate.llm.flow import FlowNetwork

# Per-byte cost of a move, and the surcharge for crossing sites. Exceeding a shard's minimum size
# costs more than any move, so that no shard is left underfilled while another keeps a surplus.
MOVE_COST = 2
REMOTE_SURCHARGE = 1
OVERFILL_COST = 4


class Transfer(NamedTuple):
    """A block of ``size`` consecutive bytes of the old shard ``source``, assigned to ``target``."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    tolerance: float = 0.0,
    site_of: Callable[[int], Hashable] | None = None,
) -> list[Transfer]:
    """Return the min-cost transfers that fill the new shards in proportion to ``capacities``.

    Bytes flow from each old shard to the new shard with the same id at zero cost, or through a hub
    to any other, so the network has a few arcs per shard and none per pair of shards. The
    transfers cover all bytes and are ordered by source, with each source's unmoved block first.

    Args:
        sizes: The size of each old shard, in bytes.
        capacities: The capacity of each new shard, in any unit.
        tolerance: The fraction by which a shard may deviate from its target size to reduce data
            movement.
        site_of: Maps a shard to its rack or zone. Of the plans that move the fewest bytes, the one
            with the least cross-site traffic is chosen.
    """
    total_bytes = sum(sizes.values())
    total_capacity = sum(capacities.values())
    slack = Fraction(tolerance)
    hubs = {
        shard: ("hub", site_of(shard) if site_of else None)
        for shard in (*sizes, *capacities)
    }
    network = FlowNetwork()
    for shard, size in sizes.items():
        network.add("corpus", ("old", shard), size)
        network.add(("old", shard), ("new", shard), size)
        network.add(("old", shard), hubs[shard], size, MOVE_COST)
    for hub in dict.fromkeys(hubs.values()):
        network.add(hub, "backbone", total_bytes, REMOTE_SURCHARGE)
        network.add("backbone", hub, total_bytes)
    for shard, capacity in capacities.items():
        quota = Fraction(total_bytes * capacity, total_capacity)
        min_size = math.floor(quota * (1 - slack))
        max_size = math.ceil(quota * (1 + slack))
        network.add(hubs[shard], ("new", shard), max_size)
        network.add(("new", shard), "stored", min_size)
        network.add(("new", shard), "stored", max_size - min_size, OVERFILL_COST)
    flows = Counter()
    for ((_, source), *_, (_, target)), size in network.cheapest_flow(
        "corpus", "stored"
    ):
        flows[source, source != target, target] += size
    return [
        Transfer(source, target, size)
        for (source, _, target), size in sorted(flows.items())
    ]


def settle_split_rows(
    transfers: Sequence[Transfer], row_ranges: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Map each row that spans a transfer boundary to the index of one transfer it overlaps.

    A row is identified by its byte range in the concatenated transfers. Split rows link the shards
    into trees. Each tree is traversed from its root, and a shard accepts or rejects each row so as
    to offset its accumulated surplus or deficit. A shard therefore ends within one row of its
    planned size, however many transfers it receives.
    """
    offsets = [0, *accumulate(transfer.size for transfer in transfers)]
    overlaps, rows_by_shard = {}, defaultdict(list)
    for start, end in sorted(set(row_ranges)):
        indices = range(bisect_right(offsets, start) - 1, bisect_left(offsets, end))
        overlaps[start, end] = {
            i: min(end, offsets[i + 1]) - max(start, offsets[i]) for i in indices
        }
        for index in indices:
            rows_by_shard[transfers[index].target].append(((start, end), index))
    assignments = {}
    surplus = Counter()
    stack = sorted(rows_by_shard, reverse=True)
    while stack:
        shard = stack.pop()
        for row, candidate in rows_by_shard.pop(shard, ()):
            if row in assignments:
                continue
            size = row[1] - row[0]
            alternatives = [index for index in overlaps[row] if index != candidate]
            surplus_without_row = surplus[shard] - overlaps[row][candidate]
            accepts_row = not alternatives or abs(surplus_without_row + size) <= abs(
                surplus_without_row
            )
            assignments[row] = (
                candidate if accepts_row else max(alternatives, key=overlaps[row].get)
            )
            for index, overlap in overlaps[row].items():
                surplus[transfers[index].target] += (
                    size * (index == assignments[row]) - overlap
                )
                stack.append(transfers[index].target)
    return assignments
