"""List and read raw files as DataFrames, distributed across executors.

Spark's binaryFile source skips empty files and names starting with '_' or '.', and has a 2 GB file limit.
Ingestion must account for every delivered file, so these readers access the store directly.
"""

import hashlib
import io
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, octet_length, sha2

from adloom.functions.paths import base_name, file_stem, path_matches
from adloom.operators.tasks import spread
from adloom.schemas import BIGINT, BINARY, FILE_LISTING_SCHEMA, STRING, build_schema
from adloom.sources.tables import union_frames
from adloom.storage.folders import FileSystemClient
from adloom.storage.objects import (
    INCOMING_DIR,
    Store,
    get_byte_source_column,
    map_files,
    map_file_partitions,
    open_file,
    to_arrow_uri,
)
from adloom.storage.pages import KEY_RANGE_SCHEMA, PagedFolder
from adloom.storage.workspace import materialize


def list_files(
    spark: SparkSession, root: str, prefix: str = "", drafts: bool = False
) -> DataFrame:
    """Recursively list the ``path``, ``size_bytes`` and ``modified_at`` of files matching a path prefix.

    Paths are relative to ``root``. For object stores in ``pages.CLIENT_FACTORIES``, ``prefix`` is pushed
    down and the key space is split across tasks. In-progress ``Store.create`` files are included only if
    ``drafts`` is set. A directory can change at any time, so materialize the listing before reusing it.
    """
    # Use an RDD, which has no size estimate. Spark would broadcast anything derived from a one-row range.
    full_range_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(None, None)], 1), KEY_RANGE_SCHEMA
    )
    if paged_folder := PagedFolder.at(FileSystemClient(spark).qualify(root)):
        listing_df = _list_by_ranges(full_range_df, paged_folder, prefix)
    else:
        listing_df = _list_by_folders(full_range_df, Store.at(spark, root), prefix)
    return spread(
        (
            listing_df
            if drafts
            else listing_df.filter(~col("path").startswith(f"{INCOMING_DIR}/"))
        ),
        "path",
    )


def _list_by_ranges(
    ranges_df: DataFrame, paged_folder: PagedFolder, prefix: str
) -> DataFrame:
    """List files in a few passes, each reading the start of every pending key range and splitting the rest."""
    list_ranges = partial(paged_folder.list_ranges, prefix)
    listing_dfs = []
    while not listing_dfs or not ranges_df.isEmpty():
        results_df = materialize(
            map_file_partitions(
                ranges_df,
                list_ranges,
                build_schema(FILE_LISTING_SCHEMA, KEY_RANGE_SCHEMA),
            )
        )
        listing_dfs.append(results_df.filter(isnotnull("path")))
        ranges_df = spread(
            results_df.filter(isnull("path")).select(*KEY_RANGE_SCHEMA.names), "after"
        )
    return union_frames(listing_dfs, FILE_LISTING_SCHEMA)


def _list_by_folders(seed_df: DataFrame, store: Store, prefix: str) -> DataFrame:
    """List the prefix's directory in one task, then stat its entries and walk subdirectories in parallel."""

    def list_top_level(_: dict) -> Iterator[dict]:
        entries = store.entries(prefix.rpartition("/")[0])
        return (entry for entry in entries if entry["path"].startswith(prefix))

    return map_files(
        spread(map_files(seed_df, list_top_level, FILE_LISTING_SCHEMA), "path"),
        store.walk,
        FILE_LISTING_SCHEMA,
    )


def select_files(
    listing_df: DataFrame, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Filter a listing by file name prefix and suffix, adding ``file_name`` and ``stem`` columns."""
    path = col("path")
    files_df = listing_df.withColumns(
        {"file_name": base_name(path), "stem": file_stem(path)}
    )
    return files_df.filter(path_matches(col("file_name"), prefix, suffix))


def build_file_manifest(
    spark: SparkSession, root: str, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Recursively list files under ``root`` whose names match the prefix and suffix, without reading them."""
    return select_files(list_files(spark, root), prefix, suffix)


def to_stored_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Add a ``root`` URI column to a listing, so file contents can be read from the store on demand."""
    return listing_df.withColumn(
        "root", lit(to_arrow_uri(listing_df.sparkSession, root))
    )


def read_files(files_df: DataFrame) -> DataFrame:
    """Load each stored file's bytes into a ``content`` column. Intended for small files."""

    def read_file(file: dict) -> Iterator[dict]:
        with open_file(file) as stream:
            yield {**file, "content": stream.read()}

    return map_files(
        files_df, read_file, build_schema(files_df.drop("root").schema, content=BINARY)
    )


def compute_checksums(files_df: DataFrame) -> DataFrame:
    """Compute each file's ``size_bytes`` and ``sha256``, and drop its ``content`` or ``root`` column."""
    files_df = files_df.drop("size_bytes")
    if get_byte_source_column(files_df) == "content":
        size = octet_length("content").cast(BIGINT)
        return files_df.withColumns(
            {"size_bytes": size, "sha256": sha2("content", 256)}
        ).drop("content")

    def hash_file(file: dict) -> Iterator[dict]:
        with open_file(file) as stream:
            sha256 = hashlib.file_digest(stream, "sha256").hexdigest()
            yield {**file, "size_bytes": stream.seek(0, io.SEEK_END), "sha256": sha256}

    return map_files(
        files_df,
        hash_file,
        build_schema(files_df.drop("root").schema, size_bytes=BIGINT, sha256=STRING),
    )
