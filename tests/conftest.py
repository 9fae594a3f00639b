"""Shared fixtures: a local Spark session and small graphs with known results."""

import os
import time
from itertools import count

import pyarrow.parquet as pq
import pytest

from graphtables import Graph
from graphtables.plans.partitioning import TASK_ROWS_SETTING
from graphtables.session import build_session
from graphtables.sources.tables import table_schema
from graphtables.streaming.inbox import stream_rows
from tests.support import LINKS_SCHEMA, arrow_table, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "graphtables tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Force large-graph query plans on small graphs: salt hubs and disable auto-broadcast joins."""
    configure({TASK_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a table's rows to a new inbox file and returns the stream."""
    inbox, file_ids = tmp_path / "inbox", count()
    inbox.mkdir()

    def write_to_inbox(name, rows):
        pq.write_table(
            arrow_table(rows, table_schema(name)), inbox / f"{next(file_ids)}.parquet"
        )
        return stream_rows(spark, str(inbox), table_schema(name), files_per_batch=1)

    return write_to_inbox


@pytest.fixture(scope="session")
def roads(spark):
    """Return a directed graph with six labelled vertices and seven weighted edges."""
    edges = [
        (1, 2, 4),
        (1, 3, 2),
        (2, 3, 5),
        (2, 4, 10),
        (3, 5, 3),
        (5, 4, 4),
        (4, 6, 11),
    ]
    return Graph(
        table(spark, enumerate("ABCDEF", start=1), "id bigint, label string"),
        table(spark, edges, "src bigint, dst bigint, weight int"),
    )


@pytest.fixture(scope="session")
def circle(spark):
    """Return a graph of seven vertices with string ids, one of them isolated."""
    edges = ["ab", "bc", "cb", "fc", "ef", "ed", "da", "ae"]
    return Graph(
        table(spark, "abcdefg", "id string"), table(spark, edges, LINKS_SCHEMA)
    )
