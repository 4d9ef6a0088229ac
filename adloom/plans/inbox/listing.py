"""Reports built from object store listings, without reading file contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from adloom.functions.numbers import sum_or_zero
from adloom.functions.paths import path_matches, path_segment, build_target_key
from adloom.operators.archives import ARCHIVE_SUFFIX
from adloom.operators.joins import join_skewed
from adloom.plans.inbox.layout import (
    ARCHIVE_PREFIX,
    INBOX_PREFIX,
    LANDED_PREFIX,
    NAME_PREFIX,
    STAGING_PREFIX,
    is_archive,
)
from adloom.sources.files import select_files
from adloom.sources.tables import read_input


def pending_files(listing: DataFrame) -> DataFrame:
    """Summarize the listed files in one row, with a flag for whether a load has to run."""
    return listing.agg(
        count("*").alias("pending_files"),
        count_if(col("path").endswith(ARCHIVE_SUFFIX)).alias("pending_archives"),
        sum_or_zero("size_bytes").alias("pending_bytes"),
        F.min("modified_at").alias("oldest_at"),
        F.max("modified_at").alias("newest_at"),
        (count("*") > 0).alias("should_load"),
    )


def plan_archive_moves(listing: DataFrame) -> DataFrame:
    """Return each landed archive's destination path, its source inbox path, and the state of both.

    An inbox file may be removed only if its ETag matches the landed copy. A changed file is a new delivery.
    """
    path = col("path")

    def select_objects(prefix: str, zone: str) -> DataFrame:
        objects = listing.filter(path.startswith(prefix))
        return objects.select(
            path.alias(f"{zone}_path"), col("etag").alias(f"{zone}_etag")
        )

    def compare_etag(zone: str) -> Column:
        etag = col(f"{zone}_etag")
        return (
            when(etag.isNull(), "absent")
            .when(etag == col("etag"), "same")
            .otherwise("changed")
        )

    landed = listing.filter(is_archive(LANDED_PREFIX + NAME_PREFIX)).select(
        "path",
        "etag",
        build_target_key(ARCHIVE_PREFIX, path).alias("archive_path"),
        build_target_key(
            INBOX_PREFIX, path_segment(path, LANDED_PREFIX.count("/"))
        ).alias("inbox_path"),
    )
    # All archives in a subfolder share an inbox path, so the join key can be skewed.
    with_inbox = join_skewed(
        landed, select_objects(INBOX_PREFIX, "inbox"), ["inbox_path"], "left"
    )
    return with_inbox.join(
        select_objects(ARCHIVE_PREFIX, "archive"), "archive_path", "left"
    ).select(
        "path",
        "archive_path",
        "inbox_path",
        compare_etag("archive").alias("archive_state"),
        compare_etag("inbox").alias("inbox_state"),
        (compare_etag("archive") != "same").alias("needs_copy"),
        (compare_etag("inbox") == "same").alias("remove_from_inbox"),
    )


def trace_deliveries(listing: DataFrame) -> DataFrame:
    """Count the inbox, staging and archive copies of each delivered file name, and derive its state."""
    in_inbox, in_staging, in_archive = (
        col("path").startswith(prefix)
        for prefix in (INBOX_PREFIX, LANDED_PREFIX, ARCHIVE_PREFIX)
    )
    delivered = select_files(
        listing.filter(in_inbox | in_staging | in_archive), NAME_PREFIX
    )
    copy_counts = delivered.groupBy("file_name").agg(
        count_if(in_inbox).alias("in_inbox"),
        count_if(in_staging).alias("in_staging"),
        count_if(in_archive).alias("in_archive"),
        count_distinct("etag").alias("versions"),
        F.max("modified_at").alias("last_modified_at"),
    )
    state = (
        when(col("in_inbox") + col("in_staging") == 0, "done")
        .when(col("in_archive") > 0, "leftover")
        .when(col("in_staging") > 0, "landed")
        .otherwise("waiting")
    )
    return copy_counts.withColumn("state", state)


def inbox_pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vendor's pending files to decide whether a load has to run."""
    listing = read_input(spark, data_dir, "object_listing")
    return pending_files(
        listing.filter(path_matches(col("path"), INBOX_PREFIX + NAME_PREFIX))
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all action archives under the staging root, with their path components."""
    staged = read_input(spark, data_dir, "object_listing").filter(
        col("path").startswith(STAGING_PREFIX)
    )
    zone = path_segment(col("path"), 1).alias("zone")
    archives = select_files(staged, NAME_PREFIX, ARCHIVE_SUFFIX)
    return archives.select(
        "path", "file_name", "stem", zone, "size_bytes", "modified_at"
    )


def archive_move_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the archive step, reporting which files would be copied and removed from the inbox."""
    return plan_archive_moves(read_input(spark, data_dir, "object_listing"))


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck files and incomplete moves."""
    return trace_deliveries(read_input(spark, data_dir, "object_listing"))
