"""Scratch space that every executor can reach, under the folder named in spark.checkpoint.dir."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adloom.storage.folders import FileSystemClient


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir, or else a stand-in for it."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _default_shared_dir(spark)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _default_shared_dir(spark: SparkSession) -> str:
    """Return a directory under the warehouse, which is on the cluster's file system unless left unset."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/adloom-scratch"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Workspace:
    """A unique directory and matching catalog table names for the outputs of one run."""

    def __init__(self, spark: SparkSession):
        self._name = f"adloom_{uuid.uuid4().hex[:16]}"
        self.root = FileSystemClient(spark).qualify(
            f"{get_shared_dir(spark)}/{self._name}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self._name}_{name}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory and delete it on exit. These are the only paths adloom deletes."""
    root = Workspace(spark).root
    try:
        yield root
    finally:
        filesystem, path = FileSystemClient(spark).open(root)
        filesystem.delete(path, True)
