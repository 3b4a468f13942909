"""Plan byte transfers from old shards to new shards by solving a minimum-cost flow problem."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

# Data left in place is free. Two intra-zone moves cost more than one cross-zone move, so bytes moved stay minimal.
COST_WITHIN_ZONE = 2
COST_ACROSS_ZONES = 3


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> dict[int, dict[int, int]]:
    """Return the number of bytes each old shard sends to each new shard, including itself.

    New shard ``i`` is old shard ``i`` with capacity ``capacities[i]``. The plan minimizes total bytes moved, then
    cross-zone bytes. Transfers are routed through hub nodes, so the network is linear in the number of shards.
    """
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities):
        raise ValueError(
            f"the new shards hold {sum(capacities)} bytes, but there are {total}"
        )

    def get_hubs(shard: int) -> list[tuple[tuple, int]]:
        zone_hubs = (
            [(("zone", zones[shard]), COST_WITHIN_ZONE)] if shard in zones else []
        )
        return [*zone_hubs, (("anywhere",), COST_ACROSS_ZONES)]

    network = FlowNetwork()
    in_place_arcs = {}
    senders_by_hub = defaultdict(list)
    receivers_by_hub = defaultdict(list)
    for old, size in sorted(sizes.items()):
        network.add("source", ("old", old), size)
        if old < len(capacities):
            in_place_arcs[old] = network.add(("old", old), ("new", old), size)
        for hub, cost in get_hubs(old):
            senders_by_hub[hub].append(
                (old, network.add(("old", old), hub, size, cost))
            )
    for new, capacity in enumerate(capacities):
        network.add(("new", new), "sink", capacity)
        for hub, _ in get_hubs(new):
            receivers_by_hub[hub].append(
                (new, network.add(hub, ("new", new), capacity))
            )
    network.saturate("source", "sink")

    transfers = {old: defaultdict(int) for old in sizes}
    for old, arc in in_place_arcs.items():
        transfers[old][old] = network.flow(arc)
    for hub, senders in senders_by_hub.items():
        receivers, demand = iter(receivers_by_hub[hub]), 0
        for old, arc in senders:
            supply = network.flow(arc)
            while supply:
                while not demand:
                    new, receiver_arc = next(receivers)
                    demand = network.flow(receiver_arc)
                amount = min(supply, demand)
                transfers[old][new] += amount
                supply, demand = supply - amount, demand - amount
    return {
        old: {new: amount for new, amount in targets.items() if amount}
        for old, targets in transfers.items()
    }


class FlowNetwork:
    """A flow network. Arcs are numbered so that ``arc ^ 1`` is the reverse arc in the residual graph."""

    def __init__(self) -> None:
        self.leaving: dict[Hashable, list[int]] = defaultdict(list)
        self.head: list[Hashable] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> int:
        arc = len(self.head)
        self.leaving[tail].append(arc)
        self.leaving[head].append(arc + 1)
        self.head += [head, tail]
        self.room += [capacity, 0]
        self.cost += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        return self.room[arc ^ 1]

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute the min-cost max flow by successive shortest paths, augmenting all paths of one length per phase."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self.leaving[node]
                    if distances.get(self.head[arc]) == self._beyond(distance, arc)
                ]
                for node, distance in distances.items()
            }
            path: list[int] = []
            while admissible_arcs[source]:
                node = self.head[path[-1]] if path else source
                if node == sink:
                    bottleneck = min(self.room[arc] for arc in path)
                    for arc in path:
                        self.room[arc] -= bottleneck
                        self.room[arc ^ 1] += bottleneck
                    path.clear()
                elif not admissible_arcs[node]:
                    admissible_arcs[self.head[path.pop() ^ 1]].pop()
                elif self.room[admissible_arcs[node][-1]]:
                    path.append(admissible_arcs[node][-1])
                else:
                    admissible_arcs[node].pop()

    def _beyond(self, distance: tuple[int, int], arc: int) -> tuple[int, int]:
        return distance[0] + self.cost[arc], distance[1] + 1

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hop count)`` to each node reachable over arcs with residual capacity."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in self.leaving[node]:
                head = self.head[arc]
                new_distance = self._beyond(distances[node], arc)
                if self.room[arc] and (
                    head not in distances or new_distance < distances[head]
                ):
                    distances[head] = new_distance
                    queue.append(head)
        return distances
