"""Broadcast an object once per executor instead of serializing it with every task."""

from typing import Any, Self

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastValue:
    """A broadcast variable that uses cloudpickle to serialize classes, as task closures do.

    When used as a context manager, it destroys the broadcast on exit to free executor memory.
    """

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._broadcast.destroy()

    def open(self) -> Any:
        """Deserialize and return a task-local copy of the value."""
        return cloudpickle.loads(self._broadcast.value)
