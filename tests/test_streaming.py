"""Tests for streaming jobs with late data, duplicate delivery and batch failures."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from graphtables.sources.folders import HadoopPath
from graphtables.sources.snapshots import SnapshotStore
from graphtables.sources.tables import table_schema
from graphtables.streaming import relaxing
from graphtables.streaming.change_feed import (
    ChangeValidationStream,
    DailyTopTargetsStream,
    LinkStateStream,
)
from graphtables.streaming.edge_files import InDegreeStream, TopPageRankStream
from graphtables.streaming.inbox import replay_rows, stream_lines
from graphtables.streaming.job import IncrementalTable
from graphtables.streaming.relaxing import MaxPropagationStream, ShortestCostStream
from tests import brute_force
from tests.support import assert_same_rows, collect_by_id, make_graph, table


def change(change_id, day, op, src, dst, minutes_late=0):
    event_time = datetime(2025, 3, day, 22)
    return (
        change_id,
        event_time,
        event_time + timedelta(minutes=minutes_late),
        op,
        src,
        dst,
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_in_degrees_accumulate_and_malformed_lines_are_quarantined(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, text in enumerate(["a\tb\nstray\n", "", "a\tb\r\nb\t\r\n"]):
        (input_dir / f"{i}.txt").write_bytes(text.encode())
    job = InDegreeStream(spark, folder)
    assert job.result().isEmpty()
    job.catch_up(stream_lines(spark, str(input_dir), files_per_batch=1))
    assert job.store.latest().number == 2
    assert collect_by_id(job.result(), "in_degree") == {"b": 2, "": 1}
    assert_same_rows(job.malformed.read(), [("stray",)])


class FailsBeforePublishing(LinkStateStream):
    def apply(self, batch, draft):
        super().apply(batch, draft)
        raise InterruptedError


class FailsAfterPublishing(LinkStateStream):
    def _apply_once(self, batch, batch_id):
        super()._apply_once(batch, batch_id)
        raise InterruptedError


@pytest.mark.parametrize("failing", [FailsBeforePublishing, FailsAfterPublishing])
def test_failed_batch_is_applied_exactly_once(spark, deliver, folder, failing):
    newer = change(1, 9, "remove", *"ab")
    older = change(2, 1, "add", *"ab")
    with pytest.raises(StreamingQueryException):
        failing(spark, folder).catch_up(deliver("link_changes", [newer]))
    job = LinkStateStream(spark, folder)
    job.catch_up(deliver("link_changes", [older, newer, change(3, 1, None, *"ab")]))
    assert_same_rows(job.result(), [("a", "b", False, 1, 2)])


def test_late_changes_update_past_days_in_any_time_zone(
    spark, configure, deliver, folder
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    first_batch = [change(1, 1, "add", *"ab"), change(2, 9, "add", *"ab")]
    late_batch = [
        first_batch[0],
        change(3, 1, "add", *"ac"),
        change(4, 1, "add", *"bc"),
    ]
    for batch in (first_batch, late_batch, [change(5, 9, "remove", *"ab")]):
        job = DailyTopTargetsStream(spark, folder, k=1)
        job.catch_up(deliver("link_changes", batch))
    assert_same_rows(
        job.result(), [(date(2025, 3, 1), 1, "c", 2), (date(2025, 3, 9), 1, "b", 1)]
    )


def test_change_validation_deduplicates_across_batches(spark, deliver, folder):
    rows = [
        change(1, 1, "add", "a", "", minutes_late=60),
        change(2, 1, "Add", None, "a", minutes_late=61),
        change(3, 1, "add", "x", None),
        change(4, 1, "remove", "x", "y"),
        change(5, 1, "remove", "a", "a "),
    ]
    for batch in (rows[:3], rows):
        job = ChangeValidationStream(
            spark, folder, table(spark, [["a"], ["a"], [""]], "id string")
        )
        job.catch_up(deliver("link_changes", batch))
    assert collect_by_id(job.accepted.read(), "late", key="change_id") == {1: False}
    assert collect_by_id(job.quarantine.read(), "verdict", "late", key="change_id") == {
        2: ("bad_op", True),
        3: ("null_end", False),
        4: ("unknown_src", False),
        5: ("unknown_dst", False),
    }


def test_shortest_path_costs_are_correct_after_each_batch(spark, deliver, folder):
    batches = [
        ([(2, 3, 1), (1, 2, -1), (1, 9, 1)], {1: (0, 0)}),
        ([(1, 2, 5)], {1: (0, 0), 2: (5, 1), 3: (6, 2)}),
        ([(1, 3, 6), (1, 2, 7)], {1: (0, 0), 2: (5, 1), 3: (6, 1)}),
    ]
    for edges, expected in batches:
        job = ShortestCostStream(
            spark, folder, make_graph(spark, [1, 2, 3, 4], []).vertices
        )
        job.catch_up(deliver("weighted_edges", edges))
        assert collect_by_id(job.result(), "cost", "hops") == expected


def test_max_propagation_batch_writes_only_increased_values(spark, deliver, folder):
    edges = make_graph(spark, [], [(1, 2), (2, 3)]).edges
    for batch in ([(1, 5), (7, -1), (8, None)], [(1, 2), (2, 6), (7, -3)]):
        job = MaxPropagationStream(spark, folder, edges)
        job.catch_up(deliver("valued_vertices", batch))
    assert collect_by_id(job.result(), "value") == {1: 5, 2: 6, 3: 6, 7: -1}
    assert collect_by_id(job.store.latest().read("values"), "value") == {2: 6, 3: 6}


def test_compaction_limits_parts_merged_on_read(spark, folder):
    store = SnapshotStore(spark, folder)
    sums = IncrementalTable(
        store, "sums", "n bigint", lambda df: df.agg(F.sum("n").alias("n")), 3
    )
    for n in range(1, 6):
        with store.publish() as draft:
            sums.add(draft, table(spark, [(n,)], "n bigint"))
    assert sums.read().first()["n"] == 15
    assert len({path.rsplit("/", 1)[0] for path in sums.read().inputFiles()}) == 2


def test_append_only_table_reads_one_manifest_and_old_parts_are_deleted(spark, folder):
    store = SnapshotStore(spark, folder)
    log = IncrementalTable(store, "log", "n bigint", compact_every=2)
    for n in range(28):
        with store.publish() as draft:
            log.add(draft, table(spark, [(n,)], "n bigint"))
        store.drop_superseded()
    with patch.object(
        HadoopPath, "read_text", autospec=True, side_effect=HadoopPath.read_text
    ) as read_spy:
        assert_same_rows(log.read(), [(n,) for n in range(28)])
    assert (read_spy.call_count, len(list(Path(folder).iterdir()))) == (1, 2)


def test_top_pagerank_results_are_replaced_after_each_batch(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for top_id, lines in (("b", "a\tb\n"), ("c", "a\tc\nb\tc\n")):
        (input_dir / f"{top_id}.txt").write_text(lines)
        job = TopPageRankStream(spark, folder, k=1, max_iter=2)
        job.catch_up(stream_lines(spark, str(input_dir)))
        assert_same_rows(job.result().drop("pagerank"), [(1, top_id)])


def test_replay_delivers_duplicates_after_restart(spark, folder):
    feed = table(spark, [change(1, 1, "add", *"ab")] * 30, table_schema("link_changes"))
    result = replay_rows(feed, partial(LinkStateStream, spark), folder)
    assert_same_rows(result, [("a", "b", True, 1, 1)])
    assert all(pq.read_table(path).num_rows for path in Path(folder, "inbox").iterdir())


def test_running_job_appends_new_edges_to_existing_layout(spark, deliver, folder):
    ids, edges = brute_force.make_messy_graph(seed=14)
    ids = [*ids, 70, 71]
    new_edges = [(70, 71, 1), (3, 70, 0), (0, 3, 0)]
    for batch in (edges, *([edge] for edge in new_edges)):
        stream = deliver("weighted_edges", batch)
    job = ShortestCostStream(spark, folder, make_graph(spark, ids, []).vertices)
    with patch.object(relaxing, "EdgeLayout", wraps=relaxing.EdgeLayout) as layout_spy:
        job.catch_up(stream)
    expected = brute_force.best_paths(ids, edges + new_edges, 0)
    assert collect_by_id(job.result(), "cost", "hops") == {
        vertex: expected[vertex][:2] for vertex in expected
    }
    assert (job.store.latest().number, layout_spy.call_count) == (3, 1)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_restarted_job_does_not_recompute_static_tables(spark, deliver, folder):
    edges = make_graph(spark, [], [(1, 2)]).edges
    MaxPropagationStream(spark, folder, edges)
    unreadable_edges = edges.filter(raise_error("read again").isNull())
    job = MaxPropagationStream(spark, folder, unreadable_edges)
    job.catch_up(deliver("valued_vertices", [(1, 5)]))
    assert collect_by_id(job.result(), "value") == {1: 5, 2: 5}


def test_running_job_reuses_state_but_discards_failed_batch_state(
    spark, as_on_a_cluster, deliver, folder
):
    job = MaxPropagationStream(
        spark, folder, make_graph(spark, [], [(1, 2), (2, 3)]).edges
    )
    with patch.object(relaxing, "VertexState", wraps=relaxing.VertexState) as state_spy:
        for batch in ([(1, 5), (7, 1)], [(2, 6), (1, 4)]):
            stream = deliver("valued_vertices", batch)
        job.start(stream, availableNow=True).awaitTermination()
        assert collect_by_id(job.store.latest().read("values"), "value") == {2: 6, 3: 6}
        stream = deliver("valued_vertices", [(3, 9)])
        with patch.object(
            HadoopPath, "create_text", side_effect=OSError("made-up failure")
        ):
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                job.start(stream, availableNow=True).awaitTermination()
        assert state_spy.call_count == 1
        job.catch_up(stream)
    assert collect_by_id(job.result(), "value") == {1: 5, 2: 6, 3: 9, 7: 1}
