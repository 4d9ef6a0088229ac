"""Helpers for measuring Spark execution cost."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    job_group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
