"""Root a forest and query its subtrees in a number of passes independent of tree depth.

An Euler tour traverses every edge once down and once up. Tour positions number the vertices so that
each subtree is a contiguous range (the Euler tour technique of Tarjan and Vishkin, 1985).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from graphtables.operators.jumping import find_roots
from graphtables.operators.structure import both_ways
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join, union_all, with_running_total


def euler_tour(scratch: ScratchSpace, forest: DataFrame) -> DataFrame:
    """Return `id, parent, tree, enter, leave` per vertex of the undirected edges `src, dst, tree`.

    `tree` is the root's id, and the root has `enter` 0. Subtree size is `(leave - enter + 1) / 2`.
    """
    arcs = with_running_total(
        both_ways(forest).drop("forward"), ["src", "dst"], lit(1), "arc"
    )
    arcs = scratch.store(arcs)
    arc_ranges = arcs.rows.groupBy("src").agg(
        F.min("arc").alias("first"), F.max("arc").alias("last")
    )

    # After an arc's reverse, the tour takes the vertex's next arc. It starts at the root's first arc.
    is_last_arc = col("arc") == col("last")
    arc_info = struct(
        "arc",
        when(is_last_arc, col("first") - col("arc")).otherwise(1).alias("turn"),
        (is_last_arc & (col("src") == col("tree"))).alias("ends"),
    )
    edge_key = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    is_forward = col("src") < col("dst")
    arc_columns = when(is_forward, arc_info).alias("there"), when(
        ~is_forward, arc_info
    ).alias("back")
    edges = skew_join(arcs.rows, arc_ranges, "src").select(
        *edge_key, "tree", *arc_columns
    )
    edges = edges.groupBy("src", "dst", "tree").agg(F.max("there"), F.max("back"))
    edges = scratch.store(edges.toDF("src", "dst", "tree", "there", "back")).rows

    def build_link(arc: Column, reverse_arc: Column) -> Column:
        next_arc = arc["arc"] + arc["turn"]
        return struct(
            next_arc.alias("id"), when(~arc["ends"], reverse_arc["arc"]).alias("parent")
        )

    forward, backward = col("there"), col("back")
    links = edges.select(
        inline(array(build_link(forward, backward), build_link(backward, forward)))
    )
    positions = find_roots(scratch, links, arcs.count).select("id", col("depth") + 1)
    ranked_edges = edges.withColumns({"there": forward["arc"], "back": backward["arc"]})
    for name in ("there", "back"):
        ranked_edges = ranked_edges.join(positions.toDF(name, "place"), name).drop(name)
        ranked_edges = ranked_edges.withColumnRenamed("place", name)
    non_roots = ranked_edges.select(
        when(forward < backward, col("dst")).otherwise(col("src")).alias("id"),
        when(forward < backward, col("src")).otherwise(col("dst")).alias("parent"),
        "tree",
        least(forward, backward).alias("enter"),
        greatest(forward, backward).alias("leave"),
    )
    root_range = lit(0).alias("enter"), (2 * count("*") + 1).alias("leave")
    return union_all(
        [
            non_roots,
            edges.groupBy("tree").agg(*root_range).withColumn("id", col("tree")),
        ]
    )


def compute_subtree_min_max(
    tour: DataFrame, marks: DataFrame, max_positions: int
) -> DataFrame:
    """Return `id, low, high`: the minimum and maximum `mark` in each subtree that has one.

    `marks` has columns `tree, enter, mark`, and no tour is longer than `max_positions`. Marks are
    aggregated into aligned power-of-two blocks, and a range needs at most two blocks of each size.
    """
    sizes = lit([2**level for level in range(max_positions.bit_length() + 1)]).cast(
        "array<bigint>"
    )
    min_max = F.min("low").alias("low"), F.max("high").alias("high")
    marks = marks.withColumns({"low": col("mark"), "high": col("mark")})
    points = marks.groupBy("tree", "enter").agg(*min_max)
    # Co-locate adjacent positions so most of their blocks are aggregated before the shuffle.
    points = points.repartitionByRange("tree", "enter").withColumn(
        "size", explode(sizes)
    )
    blocks = points.groupBy("tree", "size", expr("enter div size").alias("block")).agg(
        *min_max
    )

    def fits_in_range(size: Column) -> Column:
        return size <= col("leave") - col("enter")

    start = expr("(enter + size - 1) div size")
    end = expr("leave div size")
    boundary_blocks = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    queries = tour.dropna(subset="parent").withColumn(
        "size", explode(F.filter(sizes, fits_in_range))
    )
    queries = queries.filter(start < end).withColumn(
        "block", explode(array_compact(boundary_blocks))
    )
    return (
        skew_join(queries, blocks, ["tree", "size", "block"])
        .groupBy("id")
        .agg(*min_max)
    )
