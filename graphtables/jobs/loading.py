"""Jobs that load graphs and incrementally update the stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct

from graphtables.datasets import read_link_graph, read_social_graph
from graphtables.graph import Graph
from graphtables.operators.changes import (
    apply_changes,
    invalid_changes,
    build_link_table,
    upsert_titles,
)
from graphtables.operators.numbering import assign_contiguous_ids
from graphtables.operators.social import FRIEND, MAX_AGE
from graphtables.operators.structure import (
    drop_isolated_vertices,
    remap_endpoints,
    subgraph,
    flag_known_endpoints,
)
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join, union_all
from graphtables.sources.dumps import (
    EDGE_FIELDS,
    VERTEX_FIELDS,
    get_malformed_lines,
    parse_line_table,
    parse_lines,
    read_lines,
)
from graphtables.sources.snapshots import Snapshot, SnapshotStore
from graphtables.sources.tables import read_table

# Possible load outcomes for each kind of line in a dump.
OUTCOMES = {
    "vertex": ("loaded", "duplicate", "malformed"),
    "edge": ("loaded", "orphan", "malformed"),
}


def store_social_graph(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Build the property graph of people and relationships and write it without cleaning.

    Publishes the tables `vertices` and `edges`.
    """
    graph = read_social_graph(spark, input_dir)
    with SnapshotStore(spark, output_dir).publish() as output:
        output.write("vertices", graph.vertices)
        output.write("edges", graph.edges)
    return output


def store_friend_subgraph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_age: int = 30,
    max_age: int = MAX_AGE,
) -> Snapshot:
    """Write the friendship subgraph for an age range, excluding isolated vertices.

    Publishes the tables `vertices` and `edges` with all their columns.
    """
    in_age_range = col("age").between(min_age, max_age)
    is_friend = col("relationship") == FRIEND
    friend_graph = subgraph(
        read_social_graph(spark, input_dir), in_age_range, is_friend
    )
    with SnapshotStore(spark, output_dir).publish(
        min_age=min_age, max_age=max_age
    ) as output:
        edges = output.write("edges", friend_graph.edges).rows
        output.write(
            "vertices", drop_isolated_vertices(friend_graph.with_edges(edges)).vertices
        )
    return output


def number_link_graph(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Write the link graph with contiguous integer ids assigned in string id order.

    Publishes the `dictionary` (id, number) and the remapped `edges` (src, dst).
    Duplicate links and self-loops are kept; orphan edges are dropped.
    """
    graph = read_link_graph(spark, input_dir)
    with SnapshotStore(spark, output_dir).publish() as output:
        id_mapping = output.write("dictionary", assign_contiguous_ids(graph)).rows
        output.write("edges", remap_endpoints(graph.edges, id_mapping))
    return output


def read_snapshot_graph(snapshot: Snapshot) -> Graph:
    """Read a graph from the snapshot's `vertices` and `edges` tables."""
    return Graph(snapshot.read("vertices"), snapshot.read("edges"))


def load_link_dump(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Validate a tab-separated dump, write the clean graph and quarantine the rejected lines.

    Reads `<input_dir>/vertices` and `<input_dir>/edges`. Publishes `vertices` (one row per id),
    `edges` (no orphans) and `quarantine` (kind, reason, file, line, copies).
    """
    vertex_lines = read_lines(spark, f"{input_dir}/vertices")
    edge_lines = read_lines(spark, f"{input_dir}/edges")
    is_orphan = ~(col("src_known") & col("dst_known"))
    with ScratchSpace(spark) as scratch, SnapshotStore(
        spark, output_dir
    ).publish() as output:
        variants = scratch.store(_count_vertex_variants(vertex_lines)).rows
        vertices = output.write(
            "vertices", variants.filter("chosen").select(*VERTEX_FIELDS)
        ).rows
        duplicate_counts = variants.withColumn(
            "copies", col("count") - col("chosen").cast("bigint")
        )

        parsed_edges = parse_lines(edge_lines, EDGE_FIELDS, "drop")
        edges = scratch.store(flag_known_endpoints(parsed_edges, vertices)).rows
        output.write("edges", edges.filter(~is_orphan).select(*EDGE_FIELDS))

        rejected_dfs = [
            _build_rejected_rows(
                "vertex", "malformed", get_malformed_lines(vertex_lines), ("line",)
            ),
            _build_rejected_rows(
                "vertex",
                "duplicate",
                duplicate_counts.filter(col("copies") > 0),
                VERTEX_FIELDS,
            ),
            _build_rejected_rows(
                "edge", "malformed", get_malformed_lines(edge_lines), ("line",)
            ),
            _build_rejected_rows(
                "edge", "orphan", edges.filter(is_orphan), EDGE_FIELDS
            ),
        ]
        output.write("quarantine", union_all(rejected_dfs))
    return output


def summarize_load(snapshot: Snapshot) -> DataFrame:
    """Return line counts (kind, outcome, lines) for all outcomes of a `load_link_dump` snapshot."""

    def label_rows(
        rows: DataFrame, kind: str, outcome: str, line_count: int
    ) -> DataFrame:
        return rows.select(lit(kind), lit(outcome), lit(line_count))

    count_dfs = [
        snapshot.read("quarantine").select("kind", "reason", "copies"),
        label_rows(snapshot.read("vertices"), "vertex", "loaded", 1),
        label_rows(snapshot.read("edges"), "edge", "loaded", 1),
    ]
    single_row = snapshot.spark.range(1, numPartitions=1)
    count_dfs += [
        label_rows(single_row, kind, outcome, 0)
        for kind, outcomes in OUTCOMES.items()
        for outcome in outcomes
    ]
    counts = union_all(df.toDF("kind", "outcome", "lines") for df in count_dfs)
    return counts.groupBy("kind", "outcome").agg(F.sum("lines").alias("lines"))


def upsert_articles(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Upsert the dump in `article_lines` into the stored articles table.

    The first run initialises the table from `articles`; later runs build on the latest snapshot.
    Publishes `articles` (id, title, action).
    """

    def load_initial_articles() -> DataFrame:
        articles = read_table(spark, input_dir, "articles").dropna(subset="id")
        return articles.groupBy("id").agg(F.min("title").alias("title"))

    incoming = parse_line_table(
        read_table(spark, input_dir, "article_lines"), VERTEX_FIELDS
    )
    store = SnapshotStore(spark, output_dir)
    existing = _read_current_table(store, "articles", load_initial_articles)
    with store.publish() as output:
        output.write("articles", upsert_titles(existing, incoming))
    return output


def merge_link_changes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Apply the change feed in `link_changes` to the stored link table.

    The first run initialises the table from `links`; later runs build on the latest snapshot.
    Publishes the link table `links` and a `quarantine` of invalid changes.
    """
    changes = read_table(spark, input_dir, "link_changes")
    store = SnapshotStore(spark, output_dir)
    existing = _read_current_table(
        store, "links", lambda: build_link_table(read_table(spark, input_dir, "links"))
    )
    with store.publish() as output:
        output.write("links", apply_changes(existing, changes))
        output.write("quarantine", invalid_changes(changes))
    return output


def _read_current_table(
    store: SnapshotStore, table_name: str, load_initial: Callable[[], DataFrame]
) -> DataFrame:
    snapshot = store.latest()
    if snapshot is None:
        with store.publish() as snapshot:
            snapshot.write(table_name, load_initial())
    return snapshot.read(table_name)


def _count_vertex_variants(lines: DataFrame) -> DataFrame:
    """Count rows per (id, title, file) and flag each id's minimum (title, file) as `chosen`."""
    variants = (
        parse_lines(lines, VERTEX_FIELDS, "drop").groupBy("id", "title", "file").count()
    )
    variant_key = struct("title", "file")
    min_variants = variants.groupBy("id").agg(F.min(variant_key).alias("least"))
    flagged = skew_join(variants, min_variants, "id").withColumn(
        "chosen", variant_key == col("least")
    )
    return flagged.drop("least")


def _build_rejected_rows(
    kind: str, reason: str, rows: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    return rows.select(
        lit(kind).alias("kind"),
        lit(reason).alias("reason"),
        "file",
        concat_ws("\t", *fields).alias("line"),
        "copies" if "copies" in rows.columns else lit(1).alias("copies"),
    )
