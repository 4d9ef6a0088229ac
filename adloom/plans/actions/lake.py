"""Data lake maintenance: upserting restated rows and compacting the small files left by loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import StructType

from adloom.functions.dates import parse_date
from adloom.functions.paths import base_name, parent_folder, path_matches
from adloom.functions.predicates import in_allow_list
from adloom.operators.joins import join_summary
from adloom.operators.promotion import upsert_lake
from adloom.operators.versions import get_latest_versions
from adloom.plans.actions.warehouse import (
    to_action_table_schema,
    daily_total_aggregates,
)
from adloom.plans.inbox.layout import LAKE_PREFIX
from adloom.schemas import ACTION_TABLE_SCHEMA
from adloom.sinks.datasets import (
    FILE_NUMBER_COLUMN,
    finish_rewrite,
    rewrite_partitions,
    write_partitions,
    write_snapshot,
)
from adloom.sources.files import list_files
from adloom.sources.tables import read_dataset, read_input
from adloom.storage.workspace import Workspace, materialize

SMALL_FILE_BYTES = 16 << 20
TARGET_FILE_BYTES = 128 << 20


def compute_folder_file_counts(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the current and target file counts for each directory containing Parquet data files."""
    path = col("path")
    data_files = listing.filter(
        path.endswith(".parquet") & ~base_name(path).rlike(r"\A[._]")
    )
    files_needed = expr(f"(total_bytes + {target_bytes - 1}) div {target_bytes}")
    folder_stats = data_files.groupBy(parent_folder(path).alias("folder")).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        count_if(col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
        F.max("modified_at").alias("last_modified_at"),
    )
    with_targets = folder_stats.withColumn(
        "target_files", greatest(files_needed, lit(1))
    )
    needs_compaction = (col("small_files") >= 2) & (col("files") > col("target_files"))
    return with_targets.withColumn("needs_compaction", needs_compaction)


def compact_lake(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partition_col: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact fragmented date partitions, and return each partition's file counts before and after.

    Partitions that are already compact are neither read nor rewritten.
    """

    def get_partition_stats() -> DataFrame:
        listing = list_files(spark, root, f"{partition_col}=")
        partition_date = parse_date(substring_index("folder", "=", -1))
        return materialize(
            compute_folder_file_counts(listing, target_bytes).withColumn(
                partition_col, partition_date
            )
        )

    finish_rewrite(spark, root)
    stats_before = get_partition_stats()
    fits_one_file = (col("target_files") == 1) & (col("files") > 1)
    fragmented_partitions = stats_before.filter(col("needs_compaction") | fits_one_file)
    dates_to_compact = [
        day for (day,) in fragmented_partitions.select(partition_col).collect()
    ]
    if dates_to_compact:
        lake = (
            spark.read.schema(schema)
            .parquet(root)
            .filter(in_allow_list(col(partition_col), dates_to_compact))
        )
        targets = fragmented_partitions.select(partition_col, "target_files")
        with_targets = join_summary(
            lake, targets, [partition_col], "inner", null_safe=True
        )
        file_number = pmod(spark_partition_id(), "target_files").alias(
            FILE_NUMBER_COLUMN
        )
        rewrite_partitions(
            with_targets.select(*schema.names, file_number), root, [partition_col]
        )

    stats_after = get_partition_stats().select(
        "folder", col("files").alias("files_after")
    )
    files_before = col("files").alias("files_before")
    return stats_before.join(stats_after, "folder").select(
        partition_col, files_before, "files_after"
    )


def compact_action_lake(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Compact an action lake, and return control totals and file counts for each date."""
    file_counts = compact_lake(spark, root, schema, "action_date")
    totals = (
        read_dataset(spark, root, schema)
        .groupBy("action_date")
        .agg(*daily_total_aggregates())
    )
    join_condition = totals["action_date"].eqNullSafe(file_counts["action_date"])
    return totals.join(file_counts, join_condition).drop(file_counts["action_date"])


def merge_exports(
    history: DataFrame, root: str, quarantine_path: str
) -> list[date | None]:
    """Upsert the latest version of each action into the lake, and return the rewritten partition dates.

    Rows with a null ``action_id`` are quarantined. Pass only the exports since the last merge to
    minimize the number of partitions rewritten.
    """
    write_snapshot(history.filter(isnull("action_id")), quarantine_path)
    staging = materialize(
        to_action_table_schema(get_latest_versions(history, "action_id"))
    )
    return upsert_lake(staging, root, ["action_id"], "action_date")


def action_lake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's history into a lake seeded from the published table, and return daily totals."""
    workspace = Workspace(spark)
    root = workspace.path("lake")
    write_partitions(read_input(spark, data_dir, "action_main"), root, ["action_date"])
    merge_exports(
        read_input(spark, data_dir, "action_history"),
        root,
        workspace.path("quarantine"),
    )
    return (
        read_dataset(spark, root, ACTION_TABLE_SCHEMA)
        .groupBy("action_date")
        .agg(*daily_total_aggregates())
    )


def lake_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts and sizes per lake partition to show which ones need compaction."""
    listing = read_input(spark, data_dir, "object_listing")
    return compute_folder_file_counts(
        listing.filter(path_matches(col("path"), LAKE_PREFIX))
    )
