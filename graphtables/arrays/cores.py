"""One k-core iteration: lower each vertex's value to the h-index of its neighbours' values.

`tallies` holds a histogram of neighbour values per vertex. Bins run from 0 to the vertex's initial
value, and the last bin also counts all higher values. `width` is greater than every value.
"""

import numpy as np

from graphtables.arrays.blocks import (
    Block,
    Messages,
    Parts,
    split_by_block,
    reduce_by_key,
    expand_ranges,
)
from graphtables.arrays.parcels import from_byte_planes, to_byte_planes


def start(block: Block) -> Parts:
    """Initialize `cores` from the `placed` values and mark them all as changed."""
    slots, values = block.placed
    cores = np.zeros(block.size, np.int64)
    cores[slots] = values
    starts = np.concatenate([[0], np.cumsum(cores + 1)])
    histograms = np.zeros(starts[-1], np.int64)
    changed = (slots, np.zeros_like(slots))
    return {
        "cores": cores,
        "starts": starts,
        "tallies": histograms,
        "changed": changed,
        "report": 1,
    }


def announce(block: Block, width: int) -> Messages:
    """Send histogram deltas to the neighbours of the `changed` vertices."""
    links, (slots, prev_cores) = block.links, block.changed
    source_idx, edges = expand_ranges(links.starts[slots], links.starts[slots + 1])
    base_keys = links.targets[edges].astype(np.int64) * width
    keys = np.concatenate(
        [base_keys + block.cores[slots][source_idx], base_keys + prev_cores[source_idx]]
    )
    is_nonzero = keys % width > 0
    keys = keys[is_nonzero]
    deltas = np.repeat([1, -1], len(edges))[is_nonzero]
    unique_idx, deltas = reduce_by_key(keys, deltas, np.add)
    targets, levels = np.divmod(keys[unique_idx], width)
    planes = to_byte_planes(
        links.slots[targets].astype(np.int64) * width + levels, deltas
    )
    return split_by_block(planes, np.searchsorted(targets, links.bounds))


def lower(block: Block, width: int) -> Parts:
    """Apply histogram deltas, recompute the affected cores, and report how many decreased."""
    keys, deltas = from_byte_planes(block.inbox.values(), [np.int64, np.int64])
    starts = block.starts
    histograms = block.tallies.copy()
    cores = block.cores.copy()
    slots, levels = np.divmod(keys, width)
    np.add.at(
        histograms, np.minimum(starts[slots] + levels, starts[slots + 1] - 1), deltas
    )
    affected = np.flatnonzero(np.bincount(slots))
    vertex_idx, bins = expand_ranges(starts[affected] + 1, starts[affected + 1])
    prefix_sums = np.concatenate([[0], np.cumsum(histograms)])
    suffix_sums = prefix_sums[starts[affected + 1]][vertex_idx] - prefix_sums[bins]
    cores[affected] = np.bincount(
        vertex_idx[suffix_sums >= bins - starts[affected][vertex_idx]],
        None,
        len(affected),
    )
    decreased = np.flatnonzero(cores < block.cores)
    updates = {"changed": (decreased, block.cores[decreased]), "report": len(decreased)}
    return {"cores": cores, "starts": starts, "tallies": histograms, **updates}


def list_cores(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return all slots and their core numbers."""
    return np.arange(len(block.cores)), block.cores
