"""A tiled join that co-locates the two rows of each pair without shuffling a row once per pair.

In each pair, the lower-degree endpoint is the build side and the other is the probe side. Build
rows with the same highest-degree neighbor tend to share their other neighbors, so they are grouped
into shared tiles. Each build row is then sent once, and each probe row once per tile it matches.
"""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from graphtables.operators.structure import both_ways
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join, union_all

# Target build row count and total weight per tile. Tiles with heavy rows hold fewer of them.
TILE_HOSTS, TILE_WEIGHT = 512, 2**20

TileRow = dict[str, Any]


def partition_into_tiles(
    scratch: ScratchSpace, pairs_df: DataFrame, rows: DataFrame, weight: Column
) -> DataFrame:
    """Partition and sort the `rows` referenced by `pairs_df` for `iter_probe_matches`.

    `pairs_df` holds distinct `src, dst` pairs of row `id` values. `weight` is the integer row size.
    Each output row has a `tile`, and probe rows list their build row IDs for that tile in `hosts`.
    """
    join_sides_df = scratch.store(_assign_join_sides(scratch.store(pairs_df).rows)).rows
    build_df = scratch.store(_assign_build_tiles(join_sides_df, rows, weight)).rows
    probe_df = (
        skew_join(join_sides_df, build_df, "id")
        .groupBy("tile", col("guest.id"))
        .agg(collect_list("id"))
        .toDF("tile", "id", "hosts")
    )
    tiled_df = skew_join(union_all([probe_df, build_df]), rows, "id")
    return tiled_df.repartition("tile").sortWithinPartitions("tile", isnotnull("hosts"))


def iter_probe_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TileRow, list[TileRow]]]:
    """Yield each probe row in a `partition_into_tiles` partition with its matching build rows.

    Only one tile's build rows are buffered at a time.
    """
    current_tile, build_rows = None, {}
    for batch in batches:
        column_names = batch.schema.names
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for values in zip(*columns, strict=True):
            row = dict(zip(column_names, values, strict=True))
            if row["tile"] != current_tile:
                current_tile, build_rows = row["tile"], {}
            if row["hosts"] is None:
                build_rows[row["id"]] = row
            else:
                yield row, [build_rows[build_id] for build_id in row["hosts"]]


def _assign_join_sides(pairs_df: DataFrame) -> DataFrame:
    """Return each pair's build-side `id` and probe-side `guest` struct of `pairs` (degree), `id`."""
    degree_struct = struct(count("*").alias("pairs"), col("src").alias("id"))
    degrees_df = both_ways(pairs_df).groupBy("src").agg(degree_struct)
    for join_key, alias in (("src", "a"), ("dst", "b")):
        pairs_df = skew_join(pairs_df, degrees_df.toDF(join_key, alias), join_key)
    return pairs_df.select(
        least("a", "b")["id"].alias("id"), greatest("a", "b").alias("guest")
    )


def _assign_build_tiles(
    join_sides_df: DataFrame, rows: DataFrame, weight: Column
) -> DataFrame:
    """Assign each build row to a tile and return `id, tile`."""
    weights_df = rows.select("id", greatest(weight, lit(TILE_WEIGHT // TILE_HOSTS)))
    build_df = join_sides_df.groupBy("id").agg(F.max("guest")["id"].alias("busiest"))
    build_df = build_df.join(weights_df.toDF("id", "weight"), "id")
    tile_counts_df = build_df.groupBy("busiest").agg(
        ceil(F.sum("weight") / TILE_WEIGHT).alias("tiles")
    )
    tile_id = xxhash64("busiest", pmod(xxhash64("id"), col("tiles")))
    return skew_join(build_df, tile_counts_df, "busiest").select(
        "id", tile_id.alias("tile")
    )
