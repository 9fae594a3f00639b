"""One iteration of score propagation. Score arrays have a row per ranking and a column per slot."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from graphtables.arrays.blocks import (
    Block,
    Messages,
    Parts,
    split_by_block,
    lookup_slots,
)


def scatter_scores(
    block: Block, scores: np.ndarray, dtype: type = np.float64
) -> Messages:
    """Send each target the weighted sum of its sources' scores. Messages carry no ids."""
    links = block.links
    contributions = np.repeat(scores, np.diff(links.starts), axis=1) * links.weights
    sums = [np.bincount(links.targets, row, len(links.slots)) for row in contributions]
    return split_by_block(np.array(sums, dtype), links.bounds)


def gather_scores(block: Block, rows: int = 1) -> np.ndarray:
    """Sum the contributions that all blocks sent to this one with `scatter_scores`."""
    total = np.zeros((rows, block.size))
    for sender, sums in block.inbox.items():
        slots = block.asked.get(sender, np.arange(0))
        total[
            :, np.concatenate([np.arange(block.hubs), slots[slots >= block.hubs]])
        ] += sums
    return total


def weigh_hubs(block: Block, hubs: int) -> tuple[np.ndarray, bool]:
    """Return each hub's outgoing weight in this block, and whether the block has a NaN weight."""
    return _sum_outgoing_weights(block)[:, :hubs], np.isnan(block.links.weights).any()


def as_shares(block: Block, hub_totals: np.ndarray) -> Parts:
    """Normalize each edge weight by the total outgoing weight of its source."""
    links = block.links
    totals = _sum_outgoing_weights(block)
    totals[:, : hub_totals.shape[1]] = hub_totals
    totals[totals == 0] = 1
    links.weights = links.weights / np.repeat(totals, np.diff(links.starts), axis=1)
    return {"links": links}


def start_ranks(block: Block, rows: int, source: int | str | None) -> Parts:
    """Initialize `restart` to 1 for every vertex, or only for `source` if given.

    `ranks` starts with the same values, except where `placed` overrides them.
    """
    restart = 1.0
    if source is not None:
        restart = np.arange(len(block.ids)) == lookup_slots(
            pa.array([source], block.ids.type), block
        )
    ranks = np.ones((rows, len(block.ids))) * restart
    if hasattr(block, "placed"):
        ranks[:, block.placed[0]] = block.placed[1:]
    return {"ranks": ranks, "restart": restart}


def send_ranks(block: Block, rough: bool) -> Messages:
    """Scatter the ranks, or their latest deltas in single precision if `rough` is set."""
    return (
        scatter_scores(block, block.changes, np.float32)
        if rough
        else scatter_scores(block, block.ranks)
    )


def receive_ranks(
    block: Block, reset_prob: float, rough: bool, then: Callable[[Block], Parts] | None
) -> Parts:
    """Compute the next `ranks` and their `changes`, plus any parts from the `then` callback."""
    contributions = (1 - reset_prob) * gather_scores(block, len(block.ranks))
    ranks = (block.ranks if rough else reset_prob * block.restart) + contributions
    parts = {"ranks": ranks, "changes": ranks - block.ranks, "restart": block.restart}
    return parts | then(Block(**vars(block) | parts)) if then else parts


def send_newest(block: Block) -> Messages:
    """Scatter the first of two `ranks` rows that are alternately computed from each other."""
    return scatter_scores(block, block.ranks[:1])


def receive_newest(block: Block, unit: float) -> Parts:
    """Divide the gathered sums by `unit`, prepend them to the sent row, and report their total."""
    new_scores = gather_scores(block) / unit
    return {
        "ranks": np.concatenate([new_scores, block.ranks[:1]]),
        "report": new_scores.sum(),
    }


def report_max_deltas(block: Block) -> Parts:
    """Report the maximum absolute and relative deltas, preserving the `marked` baseline ranks."""
    deltas = np.abs(block.changes)
    max_deltas = deltas.max(initial=0), (deltas / block.ranks).max(initial=0)
    return {"report": max_deltas, "marked": getattr(block, "marked", None)}


def report_delta_stats(block: Block, hubs: int) -> Parts:
    """Report the count, sum, L1 norm and max norm of the deltas. Only block 0 counts the hubs."""
    deltas = block.changes[0, hubs if block.number else 0 :]
    stats = deltas.sum(), np.abs(deltas).sum(), np.abs(deltas).max(initial=0)
    return {"report": (len(deltas), *map(float, stats))}


def add_to_mixes(
    block: Block, factors: Sequence[float], initial: Sequence[float]
) -> Parts:
    """Accumulate the ranks into the weighted sums in `mixes`, using one factor per sum."""
    weighted_sums = getattr(block, "mixes", np.array(initial)[:, None])
    return {"mixes": weighted_sums + np.array(factors)[:, None] * block.ranks}


def save_baseline_ranks(block: Block) -> Parts:
    """Save the current ranks as `marked`, the baseline for extrapolation."""
    return {"marked": block.ranks}


def extrapolate_ranks(block: Block, decay: float, min_rank: float) -> Parts:
    """Extrapolate the ranks, assuming that a fraction `decay` of the baseline's error remains."""
    ranks = np.maximum((block.ranks - decay * block.marked) / (1 - decay), min_rank)
    return {"ranks": ranks, "restart": block.restart}


def send_weights(block: Block) -> Messages:
    """Send each target the total weight of its incoming edges. Weights must be whole numbers."""
    return scatter_scores(block, np.ones((1, len(block.links.starts) - 1)), np.uint32)


def list_degrees(block: Block, hub_totals: np.ndarray) -> Sequence[np.ndarray]:
    """Return all slots with their weighted in-degrees and out-degrees."""
    out_degrees = _sum_outgoing_weights(block)
    out_degrees[:, : hub_totals.shape[1]] = hub_totals
    return np.arange(block.size), gather_scores(block)[0], out_degrees[0]


def list_scores(block: Block, part: str) -> Sequence[np.ndarray]:
    """Return all slots, followed by each row of the score array named by `part`."""
    return np.arange(len(block.ids)), *getattr(block, part)


def _sum_outgoing_weights(block: Block) -> np.ndarray:
    degrees = np.diff(block.links.starts)
    sources = np.repeat(np.arange(len(degrees)), degrees)
    return np.array(
        [np.bincount(sources, row, len(degrees)) for row in block.links.weights], float
    )
