"""Exactly-once loads that append rows to several datasets in a single commit.

A load stages all its files and then writes one commit marker. Only then are the files renamed into
the datasets. A failure before the commit leaves the datasets untouched; after the commit, the next
run completes the renames. Existing files are never read or rewritten.
"""

import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from adloom.functions.paths import base_name, is_hidden
from adloom.operators.tasks import spread
from adloom.sinks.datasets import (
    finish_rewrite,
    write_partitioned_dataset,
    write_snapshot,
)
from adloom.sinks.files import rename_files
from adloom.sources.files import list_files
from adloom.sources.tables import create_empty_df
from adloom.storage.folders import FileSystemClient


def append_load(
    spark: SparkSession,
    root: str,
    outputs: Mapping[str, DataFrame],
    partition_cols: Mapping[str, Sequence[str]] | None = None,
    load_id: int | str | None = None,
    indexed: bool = False,
) -> None:
    """Append each output to its named dataset under ``root``, unless the load is already committed.

    Streaming jobs pass their batch ID as ``load_id``. Without one, the load is treated as new, and the
    caller must call ``finish_loads`` and then filter out rows that are already stored. An ``indexed``
    load records a list of its files, which ``read_load_rows`` uses to find them.
    """
    load_key = uuid.uuid4().hex if load_id is None else str(load_id)
    fs = FileSystemClient(spark)
    finish_loads(spark, root)
    if fs.exists(f"{root}/_loads/done/{load_key}"):
        return
    for name, df in outputs.items():
        staging_path = f"{root}/_loads/files/{load_key}/{name}"
        if partition_cols and name in partition_cols:
            write_partitioned_dataset(df, staging_path, partition_cols[name])
        else:
            write_snapshot(df, staging_path)
    if indexed:
        write_snapshot(
            _list_staged_files(spark, root, load_key).hint("rebalance"),
            f"{root}/_loads/index/{load_key}",
        )
    fs.touch(f"{root}/_loads/pending/{load_key}")
    finish_loads(spark, root)


def finish_loads(spark: SparkSession, root: str) -> None:
    """Rename the remaining staged files of committed loads into their datasets, on executors."""
    fs = FileSystemClient(spark)
    for marker in fs.glob(f"{root}/_loads/pending/*"):
        load_id = posixpath.basename(marker)
        staging_path = f"{root}/_loads/files/{load_id}"
        for staged_dataset in fs.glob(f"{staging_path}/*"):
            finish_rewrite(spark, f"{root}/{posixpath.basename(staged_dataset)}")
        index = _read_load_index(spark, root, load_id)
        files = (
            _list_staged_files(spark, root, load_id)
            if index is None
            else spread(index, "path")
        )
        rename_files(files.withColumn("target", col("path")), staging_path, root)
        fs.rename(marker, f"{root}/_loads/done/{load_id}")


def list_finished_loads(spark: SparkSession, root: str) -> list[str]:
    """Return the IDs of completed loads."""
    return [
        posixpath.basename(marker)
        for marker in FileSystemClient(spark).glob(f"{root}/_loads/done/*")
    ]


def read_load_rows(
    spark: SparkSession,
    root: str,
    load_id: int | str,
    dataset_name: str,
    schema: StructType,
) -> DataFrame | None:
    """Read the rows that a load added to a dataset, without listing or opening other loads' files.

    Returns None if the load has no index, or if a compaction has since merged its files with others.
    """
    index = _read_load_index(spark, root, load_id)
    path = col("path")
    if index is None:
        return None
    dataset_files = index.filter(path.startswith(f"{dataset_name}/") & ~is_hidden(path))
    file_paths = [f"{root}/{row.path}" for row in dataset_files.collect()]
    reader = spark.read.schema(schema).option("basePath", f"{root}/{dataset_name}")
    try:
        return (
            reader.parquet(*file_paths).select(*schema.names)
            if file_paths
            else create_empty_df(spark, schema)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _list_staged_files(spark: SparkSession, root: str, load_id: str) -> DataFrame:
    is_data = base_name(col("path")).rlike(r"\A\.?part-")
    return (
        list_files(spark, f"{root}/_loads/files/{load_id}")
        .filter(is_data)
        .select("path")
    )


def _read_load_index(
    spark: SparkSession, root: str, load_id: int | str
) -> DataFrame | None:
    index_path = f"{root}/_loads/index/{load_id}"
    return (
        spark.read.schema("path string").parquet(index_path)
        if FileSystemClient(spark).exists(index_path)
        else None
    )
