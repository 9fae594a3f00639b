"""Tests for reading dumps and tables and for publishing snapshots."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from graphtables.sources import dumps
from graphtables.sources.snapshots import SnapshotStore
from graphtables.sources.tables import read_table
from tests.support import assert_same_rows, table, write_tables


def test_lines_split_on_first_tab_without_trimming(spark, tmp_path):
    # Synthetic lines that cover parsing edge cases.
    text = '1\tA\tB\n2\t"Q" x\r\n3\n\n4\t\r\t\n 07\t é😀 \n# c\td'
    (tmp_path / "vertices.txt").write_bytes(text.encode())
    assert_same_rows(
        dumps.read_vertices(spark, str(tmp_path), malformed="drop"),
        [
            ("1", "A\tB"),
            ("2", '"Q" x'),
            ("4", ""),
            ("", ""),
            (" 07", " é😀 "),
            ("# c", "d"),
        ],
    )


def test_strict_read_fails_on_missing_tab_even_for_count(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("1\t2\n3\n")
    with pytest.raises(PySparkException, match="line without a tab: 3"):
        dumps.read_edges(spark, str(tmp_path / "edges.txt")).count()


def test_read_dump_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        dumps.read_dump(spark, str(tmp_path))


def test_restore_files_round_trips_lines_for_any_file_name(spark, tmp_path):
    rows = [("_hidden", "a\tb"), ("../up", "c\td\r"), ("", ""), (".dot", " e ")]
    dumps.restore_files(
        table(spark, rows, "file_name string, line string"), str(tmp_path / "dump")
    )
    lines = dumps.read_lines(spark, str(tmp_path / "dump")).select("line")
    assert_same_rows(lines, [("a\tb",), ("c\td",), ("",), (" e ",)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_leading_byte_order_mark_is_preserved_on_any_line(spark, tmp_path, partitions):
    ids = ["\ufeff" * (i % 3) + str(i // 2) for i in range(1, 300)]
    rows = [
        (["a", "b", "", None][i % 4], f"{vertex}\tt") for i, vertex in enumerate(ids)
    ]
    lines = table(spark, rows * 2, "file_name string, line string").repartition(
        partitions
    )
    dumps.restore_files(lines, str(tmp_path / "dump"))
    for read in (dumps.read_vertices, dumps.read_edges):
        assert_same_rows(
            read(spark, str(tmp_path / "dump")), [(vertex, "t") for vertex in ids * 2]
        )


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [("id bigint", "lacks"), ("id string, value int", "must be bigint")],
)
def test_read_table_rejects_missing_columns_and_wrong_types(
    spark, tmp_path, schema, complaint
):
    table(spark, [], schema).write.parquet(str(tmp_path / "valued_vertices.parquet"))
    with pytest.raises(ValueError, match=complaint):
        read_table(spark, str(tmp_path), "valued_vertices")


def test_empty_table_preserves_schema(spark, tmp_path):
    links = read_table(spark, write_tables(tmp_path, links=[]), "links")
    assert (links.columns, links.count()) == (["src", "dst"], 0)


def test_failed_publish_leaves_latest_snapshot_unchanged(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "out"))
    assert store.latest() is None
    with store.publish(size="small") as first:
        first.write("rows", spark.range(1))
    with pytest.raises(InterruptedError), store.publish() as second:
        second.write("rows", spark.range(2))
        raise InterruptedError
    assert (store.latest().notes, store.latest().read("rows").count()) == (
        {"size": "small"},
        1,
    )
    with store.publish() as third:
        third.write("rows", spark.range(3))
    assert (store.latest().number, store.latest().read("rows").count()) == (1, 3)


def test_store_drops_only_its_own_superseded_snapshots(spark, tmp_path):
    previous_store = SnapshotStore(spark, str(tmp_path))
    store = SnapshotStore(spark, str(tmp_path))
    paths = []
    for publisher in (previous_store, store, store):
        with publisher.publish() as snapshot:
            paths.append(Path(snapshot.path))
    store.drop_superseded()
    assert [path.exists() for path in paths] == [True, False, True]
