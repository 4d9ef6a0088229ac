"""Checksum-verified file transfers between stores.

Executors hash the source files while copying them. A second pass re-lists the destination, hashes its
files and reads the Parquet footers. The two listings are then reconciled, so a missing, mismatched or
unexpected file fails the transfer before any data is loaded from it.

Transfers can also be incremental. Files are compared by content only, never by timestamps or saved state,
so the result does not depend on who wrote the existing files or where an earlier run was interrupted.
"""

import hashlib
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, lit, when

from adloom.functions.paths import is_checksum
from adloom.operators.tasks import spread
from adloom.schemas import BIGINT, FILE_LISTING_SCHEMA, BOOLEAN, STRING, build_schema
from adloom.sinks.files import move_files
from adloom.sources.files import compute_checksums, list_files, to_stored_files
from adloom.storage.folders import FileSystemClient
from adloom.storage.footers import CorruptParquetError, open_parquet
from adloom.storage.objects import BUFFER_BYTES, Store, map_files
from adloom.storage.workspace import materialize

_SOURCE_FILE_SCHEMA = build_schema(
    path=STRING, listed_bytes=BIGINT, source_sha256=STRING
)
_TARGET_FILE_SCHEMA = build_schema(
    path=STRING,
    size_bytes=BIGINT,
    row_count=BIGINT,
    damaged=BOOLEAN,
    target_sha256=STRING,
)


class TransferVerificationError(OSError):
    """Raised when the destination files do not exactly match the source files."""


def transfer_files(
    spark: SparkSession,
    source: str,
    prefix: str,
    destination: str,
    keep_equal: bool = False,
) -> DataFrame:
    """Clear ``destination``, then copy in every file under ``source`` whose path starts with ``prefix``.

    Relative paths are preserved for files of any name, size and depth. Returns a manifest with ``path``,
    ``size_bytes``, ``source_sha256``, ``target_sha256`` and, for Parquet files, ``row_count`` (or ``damaged``
    if the source had no readable footer). Raises ``TransferVerificationError`` if verification fails.

    The destination is cleared with a single rename into a sibling '_retired' directory. With
    ``keep_equal``, files that already match the source stay in place and only the rest are copied. The
    result is the same, but an interrupted transfer resumes and only changed files move to '_retired'.
    """
    fs = FileSystemClient(spark)
    if not fs.exists(source):
        raise FileNotFoundError(source)
    source_prefix = f"{fs.qualify(source).rstrip('/')}/{prefix}"
    target_prefix = f"{fs.qualify(destination)}/"
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"{destination} overlaps the files that are to be copied")
    source_store = Store.at(spark, source)
    target_store = Store.at(spark, destination)
    is_data_file = ~(
        is_checksum(col("path")) & (source_store.is_mounted or target_store.is_mounted)
    )

    source_df = list_files(spark, source, prefix).filter(is_data_file)
    if keep_equal and fs.exists(destination):
        source_df = materialize(source_df)
        unchanged_df = _retire_mismatched_files(source_df, source, destination)
        copied_df = _copy(
            spread(source_df.join(unchanged_df, "path", "left_anti"), "path"),
            source_store,
            target_store,
        )
        expected_df = materialize(
            copied_df.union(unchanged_df.select("path", "size_bytes", "source_sha256"))
        )
        target_df = spread(
            list_files(spark, destination).join(
                unchanged_df, FILE_LISTING_SCHEMA.names, "left"
            ),
            "path",
        )
    else:
        fs.retire(destination)
        expected_df = materialize(_copy(source_df, source_store, target_store))
        target_df = list_files(spark, destination)
    manifest_df = materialize(
        expected_df.join(
            _inspect_files(target_df.filter(is_data_file), target_store), "path", "full"
        )
    )
    _validate_receipts(manifest_df)
    return manifest_df.drop("listed_bytes")


def _retire_mismatched_files(
    source_df: DataFrame, source: str, destination: str
) -> DataFrame:
    """Archive destination files that do not match the source, and return a manifest of the rest.

    The manifest includes the listing columns. Files that differ in size are archived without being read.
    """
    spark = source_df.sparkSession
    existing_df = materialize(list_files(spark, destination, drafts=True))
    same_size_df = spread(
        existing_df.join(source_df, ["path", "size_bytes"], "left_semi"), "path"
    )
    checksums_df = compute_checksums(
        to_stored_files(
            _inspect_files(same_size_df, Store.at(spark, destination)), source
        )
    )
    matched_df = existing_df.join(
        checksums_df.filter(col("sha256") == col("target_sha256")),
        ["path", "size_bytes"],
    )
    unchanged_df = materialize(matched_df.withColumnRenamed("sha256", "source_sha256"))
    mismatched_df = existing_df.join(unchanged_df, "path", "left_anti").withColumn(
        "target", col("path")
    )
    move_files(
        mismatched_df, destination, FileSystemClient(spark).place_to_retire(destination)
    )
    return unchanged_df


def _copy(files_df: DataFrame, source_store: Store, target_store: Store) -> DataFrame:
    def copy_file(file: dict) -> Iterator[dict]:
        digest = hashlib.sha256()
        with source_store.open(file["path"]) as reader, target_store.create(
            file["path"]
        ) as writer:
            while chunk := reader.read(BUFFER_BYTES):
                digest.update(chunk)
                writer.write(chunk)
        yield {
            "path": file["path"],
            "listed_bytes": file["size_bytes"],
            "source_sha256": digest.hexdigest(),
        }

    return map_files(files_df, copy_file, _SOURCE_FILE_SCHEMA)


def _inspect_files(files_df: DataFrame, store: Store) -> DataFrame:
    """Return each file's checksum, size and Parquet footer stats. Files already hashed are not reread."""

    def inspect_file(file: dict) -> Iterator[dict]:
        if file.get("target_sha256"):
            yield file
            return
        with store.open(file["path"]) as stream:
            file_info = {
                **file,
                "target_sha256": hashlib.file_digest(stream, "sha256").hexdigest(),
            }
            file_info["size_bytes"] = stream.seek(0, io.SEEK_END)
            try:
                parquet = open_parquet(stream, file["path"])
                yield {
                    **file_info,
                    "row_count": parquet and parquet.metadata.num_rows,
                    "damaged": False,
                }
            except CorruptParquetError:
                yield {**file_info, "damaged": True}

    return map_files(files_df, inspect_file, _TARGET_FILE_SCHEMA)


def _validate_receipts(manifest_df: DataFrame) -> None:
    failure_reason = (
        when(isnull("target_sha256"), "is missing")
        .when(isnull("source_sha256"), "has no original")
        .when(col("source_sha256") != col("target_sha256"), "differs from its original")
        .when(
            col("listed_bytes") != col("size_bytes"),
            "was taken while its original changed",
        )
    )
    failure_message = concat("path", lit(" "), failure_reason)
    failure_count, sample_failure = manifest_df.agg(
        count(failure_message), F.min(failure_message)
    ).first()
    if failure_count:
        raise TransferVerificationError(
            f"the copy {sample_failure}; {failure_count} in all are at fault"
        )
