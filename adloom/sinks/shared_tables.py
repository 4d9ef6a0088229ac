"""In-place rewrites for tables that an external writer keeps appending files to.

These tables cannot switch to a new generation, because the external writer would keep writing to a
location that is no longer read. They are rewritten in place, replacing only the files that were read.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, pmod, regexp_extract

from adloom.functions.dates import to_utc
from adloom.functions.paths import is_hidden, relative_path, decode_source_path
from adloom.operators.tasks import session_setting
from adloom.schemas import FILE_LISTING_SCHEMA, conform_to_schema
from adloom.sinks.files import move_files, rename_files
from adloom.sinks.tables import (
    GENERATIONS_DIR,
    Table,
    set_table_location,
    get_table_location,
)
from adloom.sources.files import list_files
from adloom.sources.tables import create_empty_df, validate_file_schema
from adloom.storage.folders import RETIRED_DIR, FileSystemClient
from adloom.storage.workspace import materialize

BUCKET_ROWS = 1 << 22


def rewrite_in_place(
    spark: SparkSession,
    table: Table,
    key: str,
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite ``table`` by applying ``change`` to its current rows, and point it at its root directory.

    The output has one file per hash bucket of ``key``, and each replaces the bucket's previous file in
    a single rename. Only then are the remaining input files moved to '_retired'. Files that are added or
    modified concurrently stay in the table. An interrupted run leaves each key with its old rows, new
    rows or both, so ``change`` must produce the same result in all three cases, as compaction does.
    """
    fs = FileSystemClient(spark)
    root = fs.qualify(table.root)
    current_df = table.read(spark)
    rows, manifest_df = _read_rows_and_file_manifest(spark, table, root)
    if get_table_location(spark, table.name) != root:
        rows = rows.union(current_df)

    num_buckets = 1 << (rows.count() // BUCKET_ROWS).bit_length()
    written_df = _replace_bucket_files(
        conform_to_schema(change(rows), table.schema), root, key, num_buckets
    )
    set_table_location(spark, table.name, root)
    fs.retire(f"{root}/{GENERATIONS_DIR}")
    superseded_df = manifest_df.join(written_df, "path", "left_anti").withColumn(
        "target", col("path")
    )
    move_files(superseded_df, root, f"{root}/{RETIRED_DIR}/{uuid.uuid4().hex}")
    spark.catalog.refreshTable(table.name)


def _read_rows_and_file_manifest(
    spark: SparkSession, table: Table, root: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows under ``root`` and a manifest of their files, both from the same file listing."""
    if not FileSystemClient(spark).exists(root):
        return create_empty_df(spark, table.schema), create_empty_df(
            spark, FILE_LISTING_SCHEMA
        )
    validate_file_schema(spark, root, table.schema)
    rows = (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(root)
    )
    file_cols = relative_path(decode_source_path(), f"{root}/"), "_metadata.file_size"
    manifest_df = rows.select(
        *file_cols, to_utc(col("_metadata.file_modification_time"))
    ).distinct()
    return rows, materialize(manifest_df.toDF(*FILE_LISTING_SCHEMA.names))


def _replace_bucket_files(
    rows: DataFrame, root: str, key: str, num_buckets: int
) -> DataFrame:
    """Stage one file per bucket and rename it into ``root``. Return each file's relative ``path``."""
    spark = rows.sparkSession
    staging_dir = f"{root}/_draft"
    bucketed_df = rows.repartition(num_buckets, key).withColumn(
        "_bucket", pmod(F.hash(key), num_buckets)
    )
    writer = bucketed_df.write.options(
        maxRecordsPerFile=0, partitionOverwriteMode="static"
    )
    # Match shuffle partitions to the bucket count so that grouping and bucketing by key share one shuffle.
    with session_setting(spark, "spark.sql.shuffle.partitions", num_buckets):
        writer.parquet(staging_dir, "overwrite", ["_bucket"])
    name = format_string(
        f"compacted-%s-of-{num_buckets}.parquet", regexp_extract("path", r"=(\d+)/", 1)
    )
    plan_df = materialize(
        list_files(spark, staging_dir)
        .filter(~is_hidden(col("path")))
        .withColumn("target", name)
    )
    rename_files(plan_df, staging_dir, root)
    return plan_df.select(col("target").alias("path"))
