"""Tests that a micro-batch runs only the tasks its graph needs, as each adds driver overhead."""

from graphtables.operators.relaxation import Relaxation
from graphtables.streaming.relaxing import ShortestCostStream
from tests.support import collect_by_id, stage_totals


def test_extra_shuffle_partitions_do_not_add_tasks(
    spark, configure, deliver, tmp_path, monkeypatch
):
    task_counts = []
    original_improve = Relaxation.improve

    def improve_and_count_tasks(*args):
        with stage_totals(spark, "numCompleteTasks") as completed_tasks:
            original_improve(*args)
        task_counts.append(completed_tasks())

    monkeypatch.setattr(Relaxation, "improve", improve_and_count_tasks)
    stream = deliver("weighted_edges", [(0, 1, 5), (1, 2, 1), (0, 2, 9)])
    for factor in (1, 3):
        partitions = str(factor * spark.sparkContext.defaultParallelism)
        configure({"spark.sql.shuffle.partitions": partitions})
        job = ShortestCostStream(spark, str(tmp_path / partitions), spark.range(4))
        job.catch_up(stream)
        assert collect_by_id(job.result(), "cost", "hops") == {
            0: (0, 0),
            1: (5, 1),
            2: (6, 2),
        }
        assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert 0 < task_counts[1] < 1.2 * task_counts[0]
