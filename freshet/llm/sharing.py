"""Broadcast models to executors that may not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Workers load it once and reuse it in tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
