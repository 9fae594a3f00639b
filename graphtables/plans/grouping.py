"""Aggregation over mostly unique keys, where map-side combining does not reduce the shuffle."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from graphtables.arrays.parcels import merged_and_packed, aggregate_payloads
from graphtables.plans.packed import choose_block_count


def aggregate_packed(rows: DataFrame, count: int, **aggregates: str) -> DataFrame:
    """Compute the "sum", "min" or "max" of each named bigint column, grouped by all other columns.

    The roughly `count` rows are shuffled as serialized batches into blocks that need no sort or spill.
    """
    keys = rows.drop(*aggregates).columns
    block_id = pmod(F.hash(*keys), lit(choose_block_count(rows.sparkSession, count)))
    pack = partial(merged_and_packed, aggregates=aggregates)
    payloads = rows.select(block_id.alias("_block"), "*").mapInArrow(
        pack, "block int, parcel binary"
    )
    return payloads.groupBy("block").applyInArrow(
        lambda block: aggregate_payloads(block, aggregates), rows.schema.toNullable()
    )
