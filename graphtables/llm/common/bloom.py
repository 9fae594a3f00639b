"""Bloom filters built with Spark to prefilter one side of a join before the shuffle."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    get,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from graphtables.plans.skew import skew_join

# Caps the filter at 32 MB. Having more keys than slots only raises the false positive rate.
MAX_SLOTS = 2**22

# Each key sets four bits in one 64-bit slot. Its low bits select the bits; the rest select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12, 18), 24

# Slots per row when the filter is stored as a DataFrame, giving at most 262,144 rows.
_ROW_SLOTS = 16


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes."""

    slots: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned key for membership. May give false positives, never false negatives."""
        slot_values = self.slots[
            keys >> np.uint64(_SLOT_SHIFT) & np.uint64(len(self.slots) - 1)
        ]
        all_bits_set = np.ones_like(keys)
        for shift in _BIT_SHIFTS:
            all_bits_set &= slot_values >> (keys >> np.uint64(shift) & np.uint64(63))
        return all_bits_set.astype(bool)


def build_bloom_filter(rows: DataFrame, key: str, expected_count: int) -> BloomFilter:
    """Build a Bloom filter from the hashes in column `key`, sized for `expected_count` items."""
    slots = np.zeros(_slot_count(expected_count), np.int64)
    slot, mask = _place(key, len(slots))
    slot_masks = (
        rows.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("mask")).toArrow()
    )
    slots[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
    return BloomFilter(slots.view(np.uint64))


def with_keys(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Semi-join wide `rows` with the materialized `listed` table, using a Bloom prefilter."""
    _, candidates_df = _split_by_bloom_filter(rows, listed, key)
    return skew_join(candidates_df, listed.select(key), key, "left_semi").select(
        *rows.columns
    )


def without_keys(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Anti-join wide `rows` with the materialized `listed` table, keeping rows with a null `key`.

    Only Bloom filter matches are joined. The rest are read in a second scan and are not shuffled.
    """
    unmatched_df, candidates_df = _split_by_bloom_filter(rows, listed, key)
    return unmatched_df.unionByName(
        skew_join(candidates_df, listed.select(key), key, "left_anti")
    )


def _split_by_bloom_filter(
    rows: DataFrame, listed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and candidate matches against `listed` on `key`."""
    slot, mask = _place(f"xxhash64({key})", _slot_count(listed.count()))
    row_index = floor(slot / _ROW_SLOTS).alias("_line")
    slot_offset = (slot % _ROW_SLOTS).cast("int")
    masks_df = listed.select(row_index, slot_offset.alias("at"), mask.alias("mask"))
    slot_aggs = (bit_or(when(col("at") == n, col("mask"))) for n in range(_ROW_SLOTS))
    bloom_df = masks_df.groupBy("_line").agg(array(*slot_aggs).alias("_slots"))
    joined_df = rows.select("*", row_index).join(broadcast(bloom_df), "_line", "left")
    is_candidate = zeroifnull(get("_slots", slot_offset)).bitwiseAND(mask) == mask
    return tuple(
        joined_df.filter(condition).select(*rows.columns)
        for condition in (~is_candidate, is_candidate)
    )


def _slot_count(expected_count: int) -> int:
    return min(MAX_SLOTS, 2 ** expected_count.bit_length())


def _place(hash_expr: str, num_slots: int) -> tuple[Column, Column]:
    """Return the slot index and bitmask for the SQL expression `hash_expr`."""
    bits = [
        expr(f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))")
        for shift in _BIT_SHIFTS
    ]
    slot = shiftrightunsigned(expr(hash_expr), _SLOT_SHIFT).bitwiseAND(num_slots - 1)
    return slot, reduce(lambda a, b: a.bitwiseOR(b), bits)
