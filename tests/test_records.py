"""Tests for link history and shortest paths against pure Python reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import product

from graphtables.jobs import run_job
from graphtables.operators.connections import find_pair_shortest_paths
from tests import brute_force
from tests.support import assert_same_rows, make_graph, table, write_tables

# Start of the hour skipped by the daylight saving time transition in America/New_York.
START = datetime(2025, 3, 9, 2)


def reference_link_periods(links, changes):
    periods = {link: [[None] * 4] for link in links if None not in link}
    deduplicated = {
        (timestamp, *link): (change_id, op)
        for change_id, timestamp, _, op, *link in sorted(changes)
    }
    for (timestamp, *link), (change_id, op) in sorted(deduplicated.items()):
        link_periods = periods.setdefault(tuple(link), [])
        is_present = bool(link_periods) and link_periods[-1][1] is None
        if op == "add" and not is_present:
            link_periods.append([timestamp, None, change_id, None])
        elif op == "remove" and is_present:
            link_periods[-1][1::2] = timestamp, change_id
    return [
        (*link, n, *period)
        for link in periods
        for n, period in enumerate(periods[link], 1)
    ]


def test_link_history_with_hot_key_matches_reference(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    rng = random.Random(3)
    pairs = list(product(["", "7", "07", "7 "], repeat=2))
    links = [*pairs[::3], pairs[0], ("only", "stored"), (None, "7")]
    changes = []
    for change_id in range(900):
        timestamp = START + timedelta(
            seconds=rng.randrange(200), microseconds=rng.randrange(2)
        )
        link = pairs[0] if change_id % 2 else rng.choice(pairs)
        changes.append(
            (change_id, timestamp, START, rng.choice(["add", "remove"]), *link)
        )
    invalid = [
        (900, START, START, "ADD", "7", "7"),
        (901, START, START, "add", "7", None),
    ]
    input_dir = write_tables(
        tmp_path / "in", links=links, link_changes=2 * (changes + invalid)
    )
    output = run_job("link_history", spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(output.read("periods"), reference_link_periods(links, changes))
    reasons = output.read("quarantine").select("change_id", "reason")
    assert_same_rows(reasons, [(900, "bad_op"), (901, "null_end")])


def test_all_pairs_shortest_paths_match_dijkstra(spark, as_on_a_cluster):
    ids, edges = brute_force.make_messy_graph(seed=9)
    pairs = table(
        spark, [*product(ids, ids), (1, 2), (1, 999), (None, 1)], "src long, dst long"
    )
    expected = [
        (src, dst, cost, path)
        for src in ids
        for dst, (cost, _, path) in brute_force.best_paths(ids, edges, src).items()
    ]
    assert_same_rows(
        find_pair_shortest_paths(make_graph(spark, ids, edges), pairs, hubs=3), expected
    )
