"""Plan data transfers from old shards to new shards as a minimum-cost flow problem.

The network has a few nodes and arcs for each shard and none for rows or files, so it stays small at any data size.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

Edge = tuple[Hashable, Hashable]


class Transfer(NamedTuple):
    """An assignment of `size` bytes from old shard `origin` to new shard `target`. No data moves if they are equal."""

    origin: int
    target: int
    size: int


def plan_transfers(
    shard_sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers from old shards with `shard_sizes` to shards 0, 1, ... with `capacities`, minimizing bytes moved.

    If `zones` maps shards to zones, cross-zone traffic is also minimized. Transfers are grouped by origin, starting
    with the data that stays in place.
    """
    total_bytes = sum(shard_sizes.values())
    zones = zones or {}
    if min(capacities, default=0) < 0 or total_bytes > sum(capacities):
        raise ValueError(f"{total_bytes} bytes do not fit into the capacities")
    # Route transfers through per-zone egress and ingress nodes to avoid an arc for every pair of shards.
    arcs = {}
    for shard, size in sorted(shard_sizes.items()):
        arcs["source", ("old", shard)] = size, 0
        arcs[("old", shard), ("out", zones.get(shard))] = total_bytes, 1
    for shard, capacity in enumerate(capacities):
        arcs[("old", shard), ("new", shard)] = total_bytes, 0
        arcs[("in", zones.get(shard)), ("new", shard)] = total_bytes, 0
        arcs[("new", shard), "sink"] = capacity, 0
    for zone in dict.fromkeys([None, *zones.values()]):
        arcs[("out", zone), ("in", zone)] = total_bytes, 0
        arcs[("out", zone), "between zones"] = total_bytes, 1
        arcs["between zones", ("in", zone)] = total_bytes, 0

    transfer_sizes = Counter()
    for path, size in _decompose_flow(
        min_cost_flow(arcs, "source", "sink"), "source", "sink"
    ):
        transfer_sizes[path[1][1], path[-2][1]] += size
    transfers = [
        Transfer(origin, target, size)
        for (origin, target), size in transfer_sizes.items()
    ]
    return sorted(
        transfers,
        key=lambda transfer: (
            transfer.origin,
            transfer.target != transfer.origin,
            transfer.target,
        ),
    )


def min_cost_flow(
    arcs: Mapping[Edge, tuple[int, int]], source: Hashable, sink: Hashable
) -> dict[Edge, int]:
    """Return the minimum-cost maximum flow of an acyclic network. `arcs` maps each arc to its (capacity, cost).

    Uses successive shortest paths, augmenting along all paths of equal cost and length after each search.
    """
    residual, neighbours = {}, defaultdict(list)
    for (tail, head), (capacity, cost) in arcs.items():
        residual[tail, head], residual[head, tail] = capacity, 0
        neighbours[tail].append((head, cost))
        neighbours[head].append((tail, -cost))
    while True:
        distances, queue, predecessors = (
            {source: (0, 0)},
            deque([source]),
            defaultdict(list),
        )
        while queue:
            tail = queue.popleft()
            for head, cost in neighbours[tail]:
                new_distance = distances[tail][0] + cost, distances[tail][1] + 1
                if residual[tail, head] and (
                    head not in distances or new_distance < distances[head]
                ):
                    distances[head], predecessors[head] = new_distance, [tail]
                    queue.append(head)
                elif residual[tail, head] and new_distance == distances[head]:
                    predecessors[head].append(tail)
        if sink not in distances:
            return {
                (tail, head): residual[head, tail]
                for tail, head in arcs
                if residual[head, tail]
            }
        admissible_arcs = {
            (tail, head): residual[tail, head]
            for head, tails in predecessors.items()
            for tail in tails
        }
        for path, path_flow in _decompose_flow(admissible_arcs, source, sink):
            for tail, head in pairwise(path):
                residual[tail, head] -= path_flow
                residual[head, tail] += path_flow


def _decompose_flow(
    arc_flows: Mapping[Edge, int], source: Hashable, sink: Hashable
) -> Iterator[tuple[list, int]]:
    """Yield source-to-sink paths with their flow until no path remains. `arc_flows` must be positive and acyclic."""
    remaining = dict(arc_flows)
    successors = defaultdict(deque)
    for tail, head in arc_flows:
        successors[tail].append(head)
    path = [source]
    while path:
        if path[-1] == sink:
            path_flow = min(remaining[arc] for arc in pairwise(path))
            for tail, head in pairwise(path):
                remaining[tail, head] -= path_flow
                if not remaining[tail, head]:
                    successors[tail].popleft()
            yield path, path_flow
            path = [source]
        elif successors[path[-1]]:
            path.append(successors[path[-1]][0])
        else:
            path.pop()
            if path:
                successors[path[-1]].popleft()
