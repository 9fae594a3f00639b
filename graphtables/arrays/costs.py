"""One iteration of a batch of shortest-path searches, with search ids below `width`.

Each vertex has two nodes: `2 * slot` for forward searches and `2 * slot + 1` for backward
searches. A label is the lowest cost a search has found for a node so far. Its key is
`node * width + search`, and each block keeps its labels sorted by key.
"""

from collections.abc import Callable, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from graphtables.arrays.blocks import (
    Block,
    Messages,
    Parts,
    split_by_block,
    reduce_by_key,
    expand_ranges,
)
from graphtables.arrays.parcels import from_byte_planes, to_byte_planes

# Holds `nodes`, `searches`, `costs` and search metadata (`notes`), plus `senders` before sending.
Candidates = SimpleNamespace
# Returns a boolean mask of the candidates to keep.
AcceptanceRule = Callable[[Block, Candidates], np.ndarray]
Labels = tuple[np.ndarray, np.ndarray]

# Bounds are compared as doubles; this relative tolerance errs towards keeping a candidate.
_TOLERANCE = 1e-12


def start(block: Block, width: int) -> Parts:
    """Initialize labels from the `forward, search, cost` and metadata columns in `placed`."""
    slots, forward, searches, costs, *metadata = block.placed
    keys = (2 * slots + ~forward) * width + searches
    block.labels = keys[:0], costs[:0]
    return _accept_candidates(block, width, None, keys, costs, *metadata)


def offer(block: Block, width: int, rule: AcceptanceRule | None) -> Messages:
    """Expand the frontier along its edges, sending only the block's best candidate per label."""
    links, (keys, costs, *metadata) = block.links, block.frontier
    nodes, searches = np.divmod(keys, width)
    source_idx, edges = expand_ranges(links.starts[nodes], links.starts[nodes + 1])
    new_costs = sum(links.weights[:, edges], costs[source_idx])
    if (new_costs < costs[source_idx]).any():
        raise OverflowError("a cost does not fit into 64 bits")
    targets = 2 * links.targets[edges].astype(np.int64) + nodes[source_idx] % 2
    if rule:
        candidates = Candidates(
            senders=nodes[source_idx],
            nodes=targets,
            searches=searches[source_idx],
            costs=new_costs,
        )
        candidates.notes = [column[source_idx] for column in metadata]
        mask = rule(block, candidates)
        source_idx, targets, new_costs = (
            source_idx[mask],
            targets[mask],
            new_costs[mask],
        )
    unique_idx, new_costs = reduce_by_key(
        targets * width + searches[source_idx], new_costs, np.minimum
    )
    source_idx, (targets, directions) = source_idx[unique_idx], np.divmod(
        targets[unique_idx], 2
    )
    keys = (2 * links.slots[targets] + directions) * width + searches[source_idx]
    planes = to_byte_planes(
        keys, new_costs, *(column[source_idx] for column in metadata)
    )
    return split_by_block(planes, np.searchsorted(targets, links.bounds))


def accept(block: Block, width: int, rule: AcceptanceRule | None) -> Parts:
    """Update the labels and build the next frontier from candidates that improve on them."""
    candidates = from_byte_planes(
        block.inbox.values(), [column.dtype for column in block.frontier]
    )
    return _accept_candidates(block, width, rule, *candidates)


def list_labels(block: Block, width: int) -> Sequence[np.ndarray]:
    """Return each label's slot, direction, search and cost, and whether it is on the frontier."""
    keys, costs = block.labels
    nodes, searches = np.divmod(keys, width)
    is_active = np.zeros(len(keys), bool)
    is_active[np.searchsorted(keys, block.frontier[0])] = True
    return nodes // 2, nodes % 2 == 0, searches, costs, is_active


def leaves_no_other_hub(_: Block, offers: Candidates, hubs: int) -> np.ndarray:
    """Stop a hub's search from expanding through other hubs. Its search id is the hub's slot."""
    slots = offers.senders // 2
    return (slots >= hubs) | (slots == offers.searches)


def no_hub_is_better(block: Block, offers: Candidates, hubs: int) -> np.ndarray:
    """Prune a hub's search where a path through another hub is known to be cheaper."""
    labels = _upsert_labels(
        block.labels, offers.nodes * hubs + offers.searches, offers.costs
    )
    return offers.costs <= _hub_costs(
        _marks(labels, hubs), offers.searches, offers.nodes
    )


def keep_marks(block: Block, hubs: int) -> Parts:
    """Store the completed hub searches as `marks`, the landmark index used by the functions below."""
    return {"marks": _marks(block.labels, hubs)}


def list_marks(block: Block) -> Sequence:
    """Return each `placed` slot with lists of its costs from and to every hub."""
    (slots,), hubs, cost_lists = block.placed, block.marks.hubs, []
    for nodes in (2 * slots, 2 * slots + 1):
        costs_by_hub = [
            _hub_costs(block.marks, np.full(len(nodes), hub), nodes)
            for hub in range(hubs)
        ]
        costs = np.column_stack(costs_by_hub).ravel()
        offsets = np.arange(len(slots) + 1, dtype=np.int32) * hubs
        cost_lists.append(
            pa.ListArray.from_arrays(
                offsets, pa.array(costs, mask=_is_unreachable(costs))
            )
        )
    return slots, *cost_lists


def is_affordable_without_hubs(_: Block, offers: Candidates, hubs: int) -> np.ndarray:
    """Accept non-hub candidates within the cost limit in `notes[0]`; NaN means no limit."""
    exceeds_limit = offers.costs * (1 - _TOLERANCE) > offers.notes[0]
    return (offers.nodes // 2 >= hubs) & ~exceeds_limit


def is_hopeful(block: Block, offers: Candidates) -> np.ndarray:
    """Prune by landmark bounds, given two hubs and a limit for each in `notes[1:]`."""
    _, behind_hubs, ahead_hubs, behind_limit, ahead_limit = offers.notes

    def get_distances(hubs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        costs = _hub_costs(block.marks, hubs.astype(np.int64), nodes)
        return np.where(_is_unreachable(costs), np.inf, costs)

    path_costs = offers.costs * (1 - _TOLERANCE)
    from_hub = get_distances(behind_hubs, offers.nodes) * (1 + _TOLERANCE)
    to_hub = get_distances(ahead_hubs, offers.nodes + 1) * (1 - _TOLERANCE)
    return ~(
        (path_costs - from_hub > behind_limit) | (path_costs + to_hub > ahead_limit)
    )


def heads_for_its_hub(block: Block, offers: Candidates) -> np.ndarray:
    """Accept only candidates on a shortest path to the search's hub.

    Each search must start at the negated distance to its hub.
    """
    return offers.costs == -_hub_costs(block.marks, offers.searches, offers.nodes ^ 1)


def _accept_candidates(
    block: Block,
    width: int,
    rule: AcceptanceRule | None,
    keys: np.ndarray,
    *columns: np.ndarray,
) -> Parts:
    existing_keys, existing_costs = block.labels
    unique_idx, costs = reduce_by_key(keys, columns[0], np.minimum)
    positions, exists = _search_sorted_keys(existing_keys, keys[unique_idx])
    improved = ~exists
    improved[exists] = costs[exists] < existing_costs[positions[exists]]
    frontier = [
        keys[unique_idx[improved]],
        costs[improved],
        *(column[unique_idx[improved]] for column in columns[1:]),
    ]
    if rule:
        nodes, searches = np.divmod(frontier[0], width)
        candidates = Candidates(
            nodes=nodes, searches=searches, costs=frontier[1], notes=frontier[2:]
        )
        mask = rule(block, candidates)
        frontier = [column[mask] for column in frontier]
    labels = _upsert_labels(block.labels, *frontier[:2])
    return {
        "labels": labels,
        "frontier": frontier,
        "report": (len(frontier[0]), len(labels[0])),
    }


def _search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_keys, keys)
    return positions, positions < np.searchsorted(sorted_keys, keys, side="right")


def _upsert_labels(labels: Labels, keys: np.ndarray, costs: np.ndarray) -> Labels:
    positions, exists = _search_sorted_keys(labels[0], keys)
    updated, is_new = labels[1].copy(), ~exists
    updated[positions[exists]] = costs[exists]
    return np.insert(labels[0], positions[is_new], keys[is_new]), np.insert(
        updated, positions[is_new], costs[is_new]
    )


def _marks(labels: Labels, hubs: int) -> SimpleNamespace:
    """Return the labels and all-pairs costs `between` hubs in both directions (Floyd-Warshall)."""
    keys, costs = labels
    hub_slice = slice(np.searchsorted(keys, 2 * hubs * hubs))
    nodes, origins = np.divmod(keys[hub_slice], hubs)
    distances = np.full((2, hubs, hubs), _unreachable_cost(costs), costs.dtype)
    distances[nodes % 2, origins, nodes // 2] = costs[hub_slice]
    for hub in range(hubs):
        distances = np.minimum(
            distances,
            _saturating_add(distances[:, :, hub, None], distances[:, None, hub]),
        )
    return SimpleNamespace(keys=keys, costs=costs, between=distances, hubs=hubs)


def _hub_costs(
    landmarks: SimpleNamespace, hubs: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the minimum cost for each (hub, node) pair, via any hub with a label at that node."""
    bounds = (
        np.searchsorted(landmarks.keys, node * landmarks.hubs)
        for node in (nodes, nodes + 1)
    )
    query_idx, label_idx = expand_ranges(*bounds)
    to_last_hub = landmarks.between[
        nodes[query_idx] % 2,
        hubs[query_idx],
        landmarks.keys[label_idx] % landmarks.hubs,
    ]
    min_costs = np.full(
        len(nodes), _unreachable_cost(landmarks.costs), landmarks.costs.dtype
    )
    np.minimum.at(
        min_costs, query_idx, _saturating_add(to_last_hub, landmarks.costs[label_idx])
    )
    return min_costs


def _unreachable_cost(costs: np.ndarray) -> float:
    """Return the sentinel cost of an unreachable node for the dtype of `costs`."""
    return np.inf if costs.dtype.kind == "f" else np.iinfo(costs.dtype).max


def _is_unreachable(costs: np.ndarray) -> np.ndarray:
    return costs == _unreachable_cost(costs)


def _saturating_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if left.dtype.kind == "f":
        return left + right
    return left + np.minimum(right, _unreachable_cost(left) - left)
