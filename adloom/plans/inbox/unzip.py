"""Extract archives into a table of members, and detect member name collisions and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from adloom.functions.dates import seconds_between
from adloom.operators.archives import expand_zip, list_members
from adloom.operators.joins import join_skewed
from adloom.plans.inbox.layout import NAME_PREFIX, load_inbox_archives, is_archive
from adloom.sinks.datasets import store_snapshot
from adloom.sources.files import compute_checksums, list_files, to_stored_files
from adloom.storage.workspace import Workspace, materialize

MAX_NESTING_DEPTH = 10


def unzip_archives(archives: DataFrame, target: str, max_depth: int = 1) -> DataFrame:
    """Write member contents to ``target``, and return one row per member or unreadable archive.

    Rows are keyed by archive and member, so same-named members of different archives do not collide.
    """
    extracted = store_snapshot(expand_zip(archives, max_depth), target)
    has_member_or_error = col("member").isNotNull() | col("error").isNotNull()
    first_chunks = extracted.filter((col("piece") == 0) & has_member_or_error)
    return first_chunks.withColumn("readable", col("error").isNull()).drop(
        "piece", "content"
    )


def unzip_folder(
    spark: SparkSession, folder: str, target: str, prefix: str = NAME_PREFIX
) -> DataFrame:
    """Run ``unzip_archives`` on the archives in ``folder`` whose relative path starts with ``prefix``."""
    archives = materialize(list_files(spark, folder, prefix).filter(is_archive(prefix)))
    return unzip_archives(to_stored_files(archives, folder), target)


def find_member_collisions(archives: DataFrame) -> DataFrame:
    """Report member names shared by several archives, and what unzipping into one folder would overwrite."""
    members = list_members(archives).filter(col("member").isNotNull())
    versions = members.groupBy("member", "sha256").agg(
        F.max("path").alias("last_path"),
        count("*").alias("copies"),
        F.sum("size_bytes").alias("bytes"),
    )
    last_version = F.max(struct("last_path", "copies", "bytes"))
    member_stats = versions.groupBy("member").agg(
        F.sum("copies").alias("archives"),
        count("*").alias("contents"),
        last_version["last_path"].alias("surviving_path"),
        (F.sum("copies") - last_version["copies"]).alias("lost_members"),
        (F.sum("bytes") - last_version["bytes"]).alias("lost_bytes"),
    )
    return member_stats.filter(col("archives") > 1)


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Find archives that duplicate an earlier delivery under another name. Shuffles checksums, not contents."""
    deliveries = materialize(compute_checksums(archives).filter(col("size_bytes") > 0))
    first_delivery = F.min(struct("modified_at", "path")).alias("original")
    checksum_groups = deliveries.groupBy("sha256").agg(
        first_delivery, count("*").alias("copies")
    )
    with_original = join_skewed(
        deliveries, checksum_groups.filter(col("copies") > 1), ["sha256"], "inner"
    )
    return with_original.filter(col("path") != col("original.path")).select(
        "path",
        col("original.path").alias("original_path"),
        "size_bytes",
        seconds_between(col("original.modified_at"), col("modified_at")).alias(
            "delay_seconds"
        ),
    )


def zip_nested_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively extract nested archives to recover the files that a single-level unzip misses."""
    target = Workspace(spark).path("members")
    members = unzip_archives(
        load_inbox_archives(spark, data_dir), target, MAX_NESTING_DEPTH
    )
    member_path = col("member").alias("member_path")
    return members.filter("readable").select(
        "path", member_path, "depth", "size_bytes", "sha256"
    )


def zip_member_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member name collisions in the inbox, which are why members must be keyed by archive."""
    return find_member_collisions(load_inbox_archives(spark, data_dir))


def action_file_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that were redelivered under a new name, before they are loaded twice."""
    return find_duplicate_archives(load_inbox_archives(spark, data_dir))
