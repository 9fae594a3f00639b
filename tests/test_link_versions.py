"""Tests for joining links to their change records in packed blocks."""

from datetime import datetime

from graphtables.operators.changes import copies_before_and_after
from graphtables.sources.tables import table_schema
from tests.support import LINKS_SCHEMA, assert_same_rows, track_shuffle_rows, table

LINK_CHANGES_SCHEMA = table_schema("link_changes")


def test_counts_copies_without_shuffling_one_row_per_link(spark, as_on_a_cluster):
    unchanged_links = [(str(n), str(n + 1)) for n in range(5000)]
    timestamp = datetime(2025, 3, 1)
    links_df = table(
        spark,
        [*unchanged_links, *["ab"] * 3, "cd", "ef", "ef", ("a", None)],
        LINKS_SCHEMA,
    )
    changes = [
        ("remove", *"ab"),
        ("add", *"ab"),
        ("remove", *"cd"),
        ("ADD", *"ef"),
        ("add", *"gh"),
    ]
    changes_df = table(
        spark,
        [(n, timestamp, timestamp, *change) for n, change in enumerate(changes)],
        LINK_CHANGES_SCHEMA,
    )
    with track_shuffle_rows(spark) as shuffled_rows:
        actual = copies_before_and_after(links_df, changes_df).collect()
    feed_link_counts = [(*"ab", 3, 1), (*"cd", 1, 0), (*"ef", 2, 2), (*"gh", 0, 1)]
    assert_same_rows(
        actual, [(*link, 1, 1) for link in unchanged_links] + feed_link_counts
    )
    assert shuffled_rows() < len(unchanged_links) / 2


def test_empty_inputs_return_no_rows(spark):
    assert copies_before_and_after(
        table(spark, [], LINKS_SCHEMA), table(spark, [], LINK_CHANGES_SCHEMA)
    ).isEmpty()
