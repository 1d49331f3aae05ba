"""Broadcast a bounded-size model or lookup table to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_by_value[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast ``value`` with its class definitions, so executors do not need this package."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
