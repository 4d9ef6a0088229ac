"""Control task parallelism where Spark's size-based partitioning is a poor fit."""

import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import pmod, spark_partition_id

_Result = TypeVar("_Result")

# Maps (session, config key) to the original value followed by the active overrides.
_active_conf_overrides: dict[tuple[SparkSession, str], list] = {}
_conf_lock = threading.Lock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps every core busy. More tasks would only add startup overhead.

    With dynamic allocation, executors scale with the task count, so the shuffle partition count is used.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return min(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores, for rows that are small but expensive to process, such as file paths."""
    return rows.repartition(get_target_parallelism(rows.sparkSession), *keys)


def spread_thinly(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across a third of the cores, for lock-bound work where more tasks would only block."""
    return rows.repartition(
        max(get_target_parallelism(rows.sparkSession) // 6, 3), *keys
    )


def run_concurrently(
    spark: SparkSession, funcs: Sequence[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent ``funcs`` concurrently to make use of idle cores, and return their results.

    Their Spark jobs inherit the caller's job group. A failure is raised only after all have finished.
    """
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def group_by_task_bucket(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` and a bucket derived from the input partition ID, for two-stage aggregation.

    Each input task builds a sketch per group, and a large scan can have a million tasks. Merging sketches
    within each bucket first, then across buckets, avoids sending them all to a single task.
    """
    task_bucket = pmod(spark_partition_id(), get_shuffle_partitions(rows.sparkSession))
    return rows.withColumn("_lane", task_bucket).groupBy(*keys, "_lane")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config for which Spark has no equivalent hint or option.

    Overrides from multiple threads may overlap. The original value is restored when the last one exits.
    """
    with _conf_lock:
        values = _active_conf_overrides.get((spark, name)) or [
            spark.conf.get(name, None)
        ]
        spark.conf.set(name, value)
        _active_conf_overrides[spark, name] = [*values, value]
    try:
        yield
    finally:
        with _conf_lock:
            values = _active_conf_overrides.pop((spark, name))
            del values[
                max(index for index, entry in enumerate(values) if entry == value)
            ]
            if len(values) > 1:
                _active_conf_overrides[spark, name] = values
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
