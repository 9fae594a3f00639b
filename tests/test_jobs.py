"""End-to-end job tests: published output, resuming after a stop, and reruns."""

from datetime import datetime
from pathlib import Path

import pytest

from graphtables import cli
from graphtables.jobs import run_job
from graphtables.jobs.loading import summarize_load
from graphtables.operators.changes import get_active_links
from graphtables.sources.snapshots import SnapshotStore
from tests import brute_force
from tests.support import assert_same_rows, collect_by_id, write_tables


def read_snapshot_lines(snapshot, name):
    parts = sorted(Path(snapshot.folder(name)).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def change(change_id, day, op, src, dst):
    return change_id, datetime(2025, 3, day), datetime(2025, 3, day), op, src, dst


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def chain_tables(spark, tmp_path):
    return write_tables(
        tmp_path / "in",
        valued_vertices=[(i, -i) for i in range(1, 11)],
        weighted_edges=[(i, i + 1, 2) for i in range(1, 9)]
        + [(1, 10, -1), (11, 1, None)],
        vertex_labels=[(i, f"v{i}") for i in range(1, 11)],
    )


@pytest.mark.parametrize("name", [None, "", "no_such_job"])
def test_rejects_missing_or_unknown_job_name(spark, name):
    with pytest.raises(ValueError, match="choose one of"):
        run_job(name, spark, "in", "out")


@pytest.mark.parametrize(
    "arguments", [[], ["no_such_job", "a", "b"], ["pagerank", "a", "b", "--top=3"]]
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_partial_costs_are_not_published(spark, chain_tables, out):
    assert run_job("shortest_costs", spark, chain_tables, out, stop_after=3) is None
    assert SnapshotStore(spark, out).latest() is None
    with pytest.raises(ValueError, match="was made with"):
        run_job("shortest_costs", spark, chain_tables, out, source=2)
    for _ in range(2):
        costs = collect_by_id(
            run_job("shortest_costs", spark, chain_tables, out).read("costs"), "cost"
        )
        assert costs == {i: 2 * i - 2 for i in range(1, 10)} | {10: None}


@pytest.mark.parametrize("job", ["shortest_costs", "pagerank"])
def test_completed_job_reuses_snapshot_and_rejects_changed_input(
    spark, tmp_path, out, job
):
    def write_inputs(name, pairs):
        return write_tables(
            tmp_path / name,
            valued_vertices=[(i, 0) for i in (1, 2, 3)],
            weighted_edges=[(*pair, 1) for pair in pairs],
            articles=[(i, None) for i in "123"],
            links=[tuple(map(str, pair)) for pair in pairs],
        )

    first_output = run_job(job, spark, write_inputs("first", [(1, 2), (2, 3)]), out)
    assert (
        run_job(job, spark, write_inputs("reordered", [(2, 3), (1, 2)]), out).path
        == first_output.path
    )
    with pytest.raises(ValueError, match="made with the inputs"):
        run_job(job, spark, write_inputs("changed", [(1, 2), (3, 2)]), out)
    assert SnapshotStore(spark, out).latest().path == first_output.path


def test_subgraph_output_preserves_all_columns(spark, tmp_path, out):
    people = [("a", "Ann", 30), ("b", None, 120), ("c", "Cy", 29), ("d", "Di", 50)]
    expected_edges = [("a", "b", "friend")] * 2
    excluded_edges = [("a", "c", "friend"), ("a", "d", "follow")]
    input_dir = write_tables(
        tmp_path / "in", people=people, relationships=expected_edges + excluded_edges
    )
    output = run_job("social_subgraph", spark, input_dir, out)
    assert_same_rows(output.read("vertices"), people[:2])
    assert_same_rows(output.read("edges"), expected_edges)


def test_pagerank_resumes_from_last_complete_checkpoint(spark, tmp_path, out):
    ids = list("abcd")
    edges = ["ab", "bc", "cb", "cd"]
    input_dir = write_tables(
        tmp_path / "in", articles=[(i, None) for i in ids], links=edges
    )
    assert (
        run_job(
            "pagerank", spark, input_dir, out, max_iter=5, save_every=2, stop_after=3
        )
        is None
    )
    # Simulate a partially written checkpoint with a higher sequence number but no manifest.
    partial_checkpoint = Path(out, "progress", "0000000099-0badf00d", "state")
    partial_checkpoint.mkdir(parents=True)
    (partial_checkpoint / "part-00000.parquet").write_bytes(b"PAR1 cut off")

    with pytest.raises(ValueError, match="was made with"):
        run_job("pagerank", spark, input_dir, out, reset_prob=0.3)
    with pytest.raises(ValueError, match="already past"):
        run_job("pagerank", spark, input_dir, out, max_iter=2)
    output = run_job("pagerank", spark, input_dir, out, max_iter=5)
    assert output.notes["resumed_after"] == 3
    expected = brute_force.pagerank(ids, edges, max_iter=5)
    assert collect_by_id(output.read("ranks"), "pagerank") == pytest.approx(expected)


def test_dump_load_is_idempotent_and_classifies_each_line_once(spark, tmp_path, out):
    # Synthetic dump files with deliberately invalid records.
    files = {
        "vertices": "1\tB\n1\tA\n1\tA\n\tempty id\ncut\n",
        "edges": "1\t\r\n1\t\r\n1\t2\tx\r\n",
    }
    for subdir, text in files.items():
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "0.txt").write_bytes(text.encode())
    for _ in range(2):
        run_job("load_link_dump", spark, str(tmp_path), out)
    output = SnapshotStore(spark, out).latest()
    assert_same_rows(output.read("vertices"), [("1", "A"), ("", "empty id")])
    assert collect_by_id(output.read("quarantine"), "reason", key="line") == {
        "1\tB": "duplicate",
        "1\tA": "duplicate",
        "cut": "malformed",
        "1\t2\tx": "orphan",
    }
    vertex_counts = [
        ("vertex", "loaded", 2),
        ("vertex", "duplicate", 2),
        ("vertex", "malformed", 1),
    ]
    edge_counts = [
        ("edge", "loaded", 2),
        ("edge", "orphan", 1),
        ("edge", "malformed", 0),
    ]
    assert_same_rows(summarize_load(output), vertex_counts + edge_counts)


def test_repeated_upsert_leaves_titles_unchanged(spark, tmp_path, out):
    lines = ["a\tnew", "a\t\r", "b\tB", "tabless", "d\tD"]
    input_dir = write_tables(
        tmp_path / "in",
        articles=[("a", None), ("b", "Z"), ("b", "B"), ("c", None), (None, "lost")],
        article_lines=[(i, "f", line) for i, line in enumerate(lines)],
    )
    first_df, second_df = (
        run_job("upsert_articles", spark, input_dir, out).read("articles") for _ in "12"
    )
    actions = {"a": "updated", "b": "unchanged", "c": "kept", "d": "inserted"}
    titles = {"a": "", "b": "B", "c": None, "d": "D"}
    assert collect_by_id(first_df, "action") == actions
    assert (
        collect_by_id(first_df, "title") == collect_by_id(second_df, "title") == titles
    )
    assert set(collect_by_id(second_df, "action").values()) == {"unchanged", "kept"}


def test_late_arriving_older_change_does_not_restore_deleted_link(spark, tmp_path, out):
    links = ["ab", "ab", "bc", "bc", "cd", "cd", (None, "a")]
    early_feed = [
        change(1, 5, "remove", *"ab"),
        change(2, 5, "add", *"bc"),
        change(3, 5, "ADD", *"xy"),
    ]
    late_feed = [
        *early_feed,
        *early_feed,
        change(4, 1, "add", *"ab"),
        change(5, 1, "remove", *"zz"),
    ]
    for name, feed in (("early", early_feed), ("late", late_feed)):
        input_dir = write_tables(tmp_path / name, links=links, link_changes=feed)
        output = run_job("merge_link_changes", spark, input_dir, out)
        active_links_df = get_active_links(output.read("links")).drop("changed_at")
        assert_same_rows(active_links_df, [("b", "c", 1, 2), ("c", "d", 2, None)])
        assert collect_by_id(output.read("quarantine"), "reason", key="change_id") == {
            3: "bad_op"
        }
