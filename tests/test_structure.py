"""Tests for the graph model, data cleaning, vertex degrees and integrity audits."""

import pytest
from pyspark.sql.functions import col

from graphtables import Graph
from graphtables.operators import audit, degrees, structure
from tests.support import (
    LINKS_SCHEMA,
    assert_same_rows,
    collect_by_id,
    make_graph,
    track_shuffle_rows,
    table,
)


@pytest.fixture(scope="module")
def dirty(spark):
    vertices = [("7", 1), ("7", 2), ("07", None), ("", 4), (None, 5), ("alone", 6)]
    edges = [
        ("7", "07"),
        ("7", "07"),
        ("", ""),
        ("7", "7 "),
        (None, "07"),
        ("x", None),
        ("x", "7"),
    ]
    return Graph(
        table(spark, vertices, "id string, value int"),
        table(spark, edges, LINKS_SCHEMA),
    )


@pytest.mark.parametrize(
    ("vertex_schema", "edge_schema", "complaint"),
    [
        ("name string", "src string, dst string", "id"),
        ("id string", "src string", "dst"),
        ("id bigint", "src bigint, dst string", "dst is string"),
        ("id double", "src double, dst double", "integers or strings"),
    ],
)
def test_graph_rejects_invalid_schemas(spark, vertex_schema, edge_schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        Graph(table(spark, [], vertex_schema), table(spark, [], edge_schema))


def test_reversed_preserves_edge_properties(spark):
    assert_same_rows(
        make_graph(spark, [1, 2], [(1, 2, 9)]).reversed().edges, [(2, 1, 9)]
    )


def test_drop_orphan_edges_does_not_fan_out_on_duplicate_ids(dirty):
    valid_edges = structure.drop_orphan_edges(dirty).edges
    assert_same_rows(valid_edges, [("7", "07"), ("7", "07"), ("", "")])


def test_fill_missing_vertices_adds_each_once_and_preserves_existing_nulls(dirty):
    filled = structure.fill_missing_vertices(dirty, {"value": 1})
    assert_same_rows(filled.vertices, [*dirty.vertices.collect(), ("7 ", 1), ("x", 1)])
    assert structure.fill_missing_vertices(filled).vertices.count() == 8


def test_out_edges_do_not_fan_out_on_duplicate_ids(dirty):
    outgoing_edges = structure.out_edges(dirty, col("value") <= 2)
    assert_same_rows(outgoing_edges, [("7", "07"), ("7", "07"), ("7", "7 ")])


def test_triplets_include_source_edge_and_destination(roads):
    rows = structure.triplets(roads).filter("edge.weight = 11").collect()
    assert [row.asDict(True) for row in rows] == [
        {
            "src": {"id": 4, "label": "D"},
            "edge": {"src": 4, "dst": 6, "weight": 11},
            "dst": {"id": 6, "label": "F"},
        }
    ]


def test_in_degrees_count_every_edge_with_non_null_dst(dirty):
    assert collect_by_id(degrees.in_degrees(dirty.edges), "in_degree") == {
        "07": 3,
        "": 1,
        "7 ": 1,
        "7": 1,
    }


def test_top_in_degrees_break_ties_by_id(circle):
    top_vertices = degrees.top_in_degrees(circle.edges, k=3)
    assert_same_rows(top_vertices, [(1, "b", 2), (2, "c", 2), (3, "a", 1)])


def test_classify_by_degree_ignores_orphan_edges(dirty):
    roles = collect_by_id(
        degrees.classify_by_degree(structure.deduplicate_vertices(dirty)), "role"
    )
    assert roles == {
        "7": "unlinked",
        "07": "dead_end",
        "": "inner",
        "alone": "isolated",
    }


def test_integrity_report_counts_each_defect(dirty):
    assert audit.integrity_report(dirty).first().asDict() == {
        "vertex_rows": 6,
        "null_ids": 1,
        "surplus_ids": 1,
        "isolated": 1,
        "edge_rows": 7,
        "null_ends": 2,
        "orphans": 2,
        "self_loops": 1,
        "surplus_edges": 1,
        "bad_weights": None,
    }


def test_integrity_report_of_empty_graph_is_all_zeros(spark):
    assert set(audit.integrity_report(make_graph(spark, [], []), "weight").first()) == {
        0
    }


def test_integrity_report_counts_each_orphan_edge_once(spark, as_on_a_cluster):
    orphan_edges = [
        (1, 8, 1),
        (1, 8, -1),
        (8, 1, 1),
        (8, 9, None),
        (8, 9, 1),
        (9, 9, 1),
    ]
    other_edges = [
        (1, 1, 0),
        (8, None, 1),
        (None, 9, -2),
        (None, None, 1),
        (None, 2, 1),
    ]
    graph = make_graph(spark, [1, 1, 2, 3, 3, None, None], orphan_edges + other_edges)
    assert tuple(audit.integrity_report(graph, "weight").first()) == (
        7,
        2,
        2,
        1,
        11,
        4,
        6,
        2,
        2,
        3,
    )
    assert (
        audit.integrity_report(
            make_graph(spark, [], orphan_edges + other_edges)
        ).first()["orphans"]
        == 7
    )
    assert (
        audit.integrity_report(make_graph(spark, [1, 1, None], [])).first()["isolated"]
        == 1
    )


def test_integrity_report_shuffles_each_edge_once(spark, as_on_a_cluster, tmp_path):
    # Link every pair of 200 ids; two of the ids are missing from the vertex table.
    pairs = spark.range(200, numPartitions=2).crossJoin(
        spark.range(200, numPartitions=1)
    )
    pairs.toDF("src", "dst").write.parquet(str(tmp_path / "links"))
    graph = Graph(spark.range(198), spark.read.parquet(str(tmp_path / "links")))
    original_conf = spark.conf.getAll
    with track_shuffle_rows(spark) as shuffled_rows:
        report = audit.integrity_report(graph).first()
    assert (report["edge_rows"], report["orphans"]) == (200**2, 200**2 - 198**2)
    assert 0 < shuffled_rows() < 1.3 * 200**2
    assert spark.conf.getAll == original_conf
