"""Skew-resistant joins, rankings and running totals that spread hot keys across tasks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    log2,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from graphtables.plans.partitioning import get_shuffle_partitions
from graphtables.plans.scratch import materialize

SortOrder = Sequence[Column | str]

_FIRST_PAGE_SIZE = 32
_POSITION_BATCH_SIZE = 2**16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build an equi-join that adaptive query execution can always split on hot keys in `left`.

    Spark splits a skewed join only if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the join key, before or after,
    silently prevents that. Adding a hash of the key to the condition forces dedicated shuffles.
    The hash is not a column, so it adds no shuffle data. A small side is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        types = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(types) > 1:
            raise ValueError(f"join key {key} has differing types {sorted(types)}")
    left_keys, right_keys = (
        [f"_{side}_{n}" for n in range(len(keys))] for side in ("ours", "theirs")
    )
    left = left.withColumnsRenamed(dict(zip(keys, left_keys, strict=True)))
    right = right.withColumnsRenamed(dict(zip(keys, right_keys, strict=True)))
    conditions = [
        col(lhs) == col(rhs) for lhs, rhs in zip(left_keys, right_keys, strict=True)
    ]
    joined = left.join(
        right, [*conditions, F.hash(*left_keys) == F.hash(*right_keys)], how
    )
    # A plain alias of the key would propagate this join's output partitioning to the next join.
    key_mappings = zip(
        keys,
        left_keys,
        left_keys if how.endswith(("semi", "anti")) else right_keys,
        strict=True,
    )
    output_keys = (least(lhs, rhs).alias(key) for key, lhs, rhs in key_mappings)
    return joined.select(*output_keys, "*").drop(*left_keys, *right_keys)


def with_group_size(rows: DataFrame, key: str, output_col: str = "size") -> DataFrame:
    """Add the number of rows that share each row's `key`, without a window over the group."""
    group_sizes = rows.groupBy(key).agg(count("*").alias(output_col))
    return skew_join(rows, group_sizes, key).select(*rows.columns, output_col)


def top_k(
    rows: DataFrame, order: SortOrder, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `order`, globally or `per` group, with a 1-based `position`.

    Each task limits its rows to `k` per group before the shuffle (`TakeOrderedAndProject`, or a
    partial `WindowGroupLimit`), so a huge group costs no more than a small one. If `k` is too
    large for that optimization, rows are numbered using range partitions instead.
    For deterministic results, `order` must be a total ordering.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if not per:
        rows = rows.orderBy(*order).limit(k)
    elif k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_running_total(rows, order, lit(1), "position", per)
        position = col("position")
        return ranked.filter(position <= k).withColumn("position", position.cast("int"))
    position = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= k)


def with_running_total(
    rows: DataFrame,
    order: SortOrder,
    value: Column,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of `value` by `order`, globally or `per` group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    and summed within each range, then offset by the group's total from the preceding ranges.
    The `per` columns must not be null.
    """
    partitioned = _materialize_range_partitions(rows, [*per, *order])
    range_keys = [*per, "_range"]
    offset_window = (
        Window.partitionBy(*per)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value).alias("_amount"))
        .select(*range_keys, F.sum("_amount").over(offset_window).alias("_offset"))
        .filter(col("_offset").isNotNull())
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a range's first group can start in an earlier range, so the broadcast holds at most
    # one offset per shuffle partition.
    return (
        partitioned.join(broadcast(offsets), range_keys, "left")
        .withColumn(
            output_col, zeroifnull("_offset") + F.sum(value).over(running_window)
        )
        .drop("_range", "_offset")
    )


def with_lag(
    rows: DataFrame,
    order: Sequence[str],
    input_col: str,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the lag of a non-null `input_col`, using range partitions like `with_running_total`."""
    partitioned = _materialize_range_partitions(rows, [*per, *order])
    range_keys = [*per, "_range"]
    last_values = partitioned.groupBy(*range_keys).agg(
        max_by(input_col, struct(*order)).alias("_last")
    )
    boundary_lag = (
        lag("_last").over(Window.partitionBy(*per).orderBy("_range")).alias("_handed")
    )
    boundary_values = last_values.select(*range_keys, boundary_lag).filter(
        col("_handed").isNotNull()
    )
    local_lag = lag(input_col).over(Window.partitionBy(*range_keys).orderBy(*order))
    joined = partitioned.join(broadcast(boundary_values), range_keys, "left")
    return joined.withColumn(output_col, coalesce(local_lag, "_handed")).drop(
        "_range", "_handed"
    )


def join_top_n_per_key(
    requests: DataFrame,
    entries: DataFrame,
    on: Sequence[str],
    order: SortOrder,
    limit_col: str,
) -> DataFrame:
    """Join each request to the top N entries by `order` that match its join key `on`.

    N comes from the `limit_col` column of `requests`. Each key's entries are split into pages that
    double in size, and a request joins only the pages it needs. The cost therefore scales with the
    requested limits rather than with the product of a key's entry and request counts.
    """

    def get_page_index(position_col: str) -> Column:
        return greatest(ceil(log2(col(position_col) / _FIRST_PAGE_SIZE)), lit(0))

    ranked = with_running_total(entries, order, lit(1), "_position", per=on)
    paged_entries = ranked.withColumn("_page", get_page_index("_position"))
    paged_requests = requests.withColumn(
        "_page", explode(sequence(lit(0), get_page_index(limit_col)))
    )
    joined = skew_join(paged_requests, paged_entries, [*on, "_page"])
    return joined.filter(col("_position") <= col(limit_col)).drop(
        "_page", "_position", limit_col
    )


def join_global_top_n(
    requests: DataFrame, entries: DataFrame, order: SortOrder, limit_col: str
) -> DataFrame:
    """Join each request to the global top N entries, like `join_top_n_per_key` without a key.

    The join key is the entry's position. Position `p` accounts for at most `1 / p` of all requested
    positions, so salting it across that fraction of the partitions avoids hot keys.
    """
    num_salts = ceil(get_shuffle_partitions(requests.sparkSession) / col("_position"))
    ranked = with_running_total(entries, order, lit(1), "_position")
    salted_entries = ranked.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    batch_start = explode(
        sequence(lit(1), col(limit_col).cast("bigint"), lit(_POSITION_BATCH_SIZE))
    )
    batch_end = least(col("_first") + _POSITION_BATCH_SIZE - 1, limit_col)
    salted_requests = (
        requests.filter(col(limit_col) > 0)
        .withColumn("_first", batch_start)
        .withColumn("_position", explode(sequence("_first", batch_end)))
        .withColumn("_salt", pmod(xxhash64(*requests.columns), num_salts))
    )
    return salted_requests.join(salted_entries, ["_position", "_salt"]).drop(
        "_first", "_position", "_salt", limit_col
    )


def _materialize_range_partitions(rows: DataFrame, order: SortOrder) -> DataFrame:
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
