"""Parquet dataset writers for full snapshots and partition-level overwrites."""

import io
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_if,
    isnotnull,
    lit,
    nullif,
    regexp_extract_all,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.functions.numbers import sum_or_zero
from adloom.functions.paths import is_hidden
from adloom.operators.tasks import session_setting, get_shuffle_partitions
from adloom.sinks.transfers import transfer_files
from adloom.sources.tables import read_dataset
from adloom.storage.folders import FileSystemClient

FILE_NUMBER_COLUMN = "_file_number"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``rows``."""
    rows.write.mode("overwrite").parquet(path)


def store_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Write a snapshot and read it back, so that downstream steps do not recompute it."""
    write_snapshot(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_snapshots(
    rows: DataFrame, column: str, root: str, folders: Mapping[str, str]
) -> None:
    """Overwrite each of ``folders`` under ``root`` with the rows whose ``column`` matches its key.

    The folders are registered as partitions of a temporary table, which allows a single write and
    arbitrary folder names. A folder with no rows gets a schema-only file. Rows with any other key
    are dropped.
    """
    if not folders:
        return
    spark = rows.sparkSession
    temp_table = f"adloom_{uuid.uuid4().hex}"
    fs = FileSystemClient(rows.sparkSession)
    locations = {
        f"place_{n}": fs.qualify(f"{root}/{folder}")
        for n, folder in enumerate(folders.values())
    }
    folder_index = (array_position(lit(list(folders)), col(column)) - 1).cast("int")
    indexed_df = rows.where(col(column).isin(*folders)).withColumn(
        "_folder", folder_index
    )
    spark.sql(
        f"CREATE TABLE {temp_table} ({indexed_df.schema.toNullable().toDDL()}) USING parquet"
        " OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY (_folder) LOCATION :staging",
        {"staging": fs.qualify(f"{root}/_staging")},
    )
    try:
        clauses = " ".join(
            f"PARTITION (_folder = {n}) LOCATION :{param}"
            for n, param in enumerate(locations)
        )
        spark.sql(f"ALTER TABLE {temp_table} ADD {clauses}", locations)
        indexed_df.hint("rebalance", "_folder").write.insertInto(
            temp_table, overwrite=True
        )
    finally:
        spark.sql(f"DROP TABLE {temp_table}")
    empty_parquet = io.BytesIO()
    pq.write_table(to_arrow_schema(rows.schema).empty_table(), empty_parquet)
    for location in locations.values():
        if not fs.glob(f"{location}/part-*"):
            fs.write_note(f"{location}/part-empty.parquet", empty_parquet.getvalue())


def write_partitioned_dataset(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite ``path`` with a dataset partitioned by ``partition_cols``.

    A small partition gets one file and a large one is split across tasks. If ``FILE_NUMBER_COLUMN``
    is present, at most one file is written per partition and file number instead. The values '' and
    ``NULL_PARTITION`` are written to the null partition and read back as null.
    """
    spark = rows.sparkSession
    # Null and NULL_PARTITION share a folder, so a task writing both would collide with its own file.
    string_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name in partition_cols
    ]
    rows = rows.withColumns(
        {name: nullif(name, lit(NULL_PARTITION)) for name in string_cols}
    )
    if FILE_NUMBER_COLUMN in rows.columns:
        repartitioned_df = rows.repartition(
            get_shuffle_partitions(spark), *partition_cols, FILE_NUMBER_COLUMN
        ).drop(FILE_NUMBER_COLUMN)
    else:
        repartitioned_df = rows.hint("rebalance", *partition_cols)
    options = {"partitionOverwriteMode": "static", **options}
    # Opening a file has a fixed cost regardless of row count, so use all cores for small partitions too.
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    ):
        repartitioned_df.write.save(
            path, file_format, "overwrite", list(partition_cols), **options
        )


def write_partitions(
    rows: DataFrame, target: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others untouched."""
    finish_rewrite(rows.sparkSession, target)
    _overwrite_partitions(rows, target, partition_cols)


def rewrite_partitions(
    rows: DataFrame, target: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite partitions like ``write_partitions``, with rows read from those same partitions.

    Spark deletes a partition just before moving in its replacement, so a failure in between would lose
    the only copy. The rows are therefore staged next to the data, where ``finish_rewrite`` can recover
    them. Call ``finish_rewrite`` before reading the rows. The staged copy remains until the next rewrite.
    """
    spark = rows.sparkSession
    write_snapshot(rows, f"{target}/_rewrite/rows")
    FileSystemClient(spark).touch(
        f"{target}/_rewrite/rows/_pending/{','.join(partition_cols)}"
    )
    finish_rewrite(spark, target)


def finish_rewrite(spark: SparkSession, target: str) -> None:
    """Complete an interrupted ``rewrite_partitions``, if any."""
    fs = FileSystemClient(spark)
    staging_path = f"{target}/_rewrite/rows"
    for marker in fs.glob(f"{staging_path}/_pending/*"):
        partition_cols = posixpath.basename(marker).split(",")
        _overwrite_partitions(spark.read.parquet(staging_path), target, partition_cols)
        fs.rename(marker, f"{staging_path}/_applied")


def retire_partition(
    spark: SparkSession, target: str, column: str, value: date | int | None
) -> None:
    """Move a partition to '_retired' if it exists, since a dynamic overwrite cannot empty a partition."""
    FileSystemClient(spark).retire(f"{target}/{partition_folder(column, value)}")


def partition_folder(column: str, value: date | int | None) -> str:
    """Return the Hive-style folder name that Spark uses for a partition."""
    return f"{column}={NULL_PARTITION if value is None else value}"


def _overwrite_partitions(
    rows: DataFrame, target: str, partition_cols: Sequence[str]
) -> None:
    write_partitioned_dataset(
        rows, target, partition_cols, partitionOverwriteMode="dynamic"
    )


def flatten_partitions(
    spark: SparkSession, source: str, schema: StructType, target: str
) -> None:
    """Overwrite ``target`` with an unpartitioned copy that stores partition values as regular columns."""
    write_snapshot(read_dataset(spark, source, schema), target)


class MirrorSummary(NamedTuple):
    """Summary of a mirrored dataset, excluding files hidden from Spark.

    ``rows`` comes from the Parquet footers. ``layouts`` lists the partition columns of each distinct
    path layout.
    """

    rows: int
    layouts: list[list[str]]
    other_files: int
    damaged_file: str | None


def mirror_dataset(
    spark: SparkSession, source: str, target: str, keep_equal: bool = False
) -> MirrorSummary:
    """Replace ``target`` with a verified copy of a Parquet dataset, which may be in another store.

    Executors copy all files byte for byte, regardless of name or depth, so no rows are decoded. With
    ``keep_equal``, files that are already identical in ``target`` are not rewritten.
    """
    transfer_results = transfer_files(spark, source, "", target, keep_equal)
    is_data = isnotnull("row_count")
    layout = regexp_extract_all("path", lit(r"([^/=]+)=[^/]*/"))
    totals = transfer_results.where(
        ~is_hidden(col("path")) & (col("size_bytes") > 0)
    ).agg(
        sum_or_zero("row_count"),
        collect_set(when(is_data, layout)),
        count_if(~is_data),
        F.min(when(col("damaged"), col("path"))),
    )
    return MirrorSummary(*totals.first())
