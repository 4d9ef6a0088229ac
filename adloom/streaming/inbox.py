"""Streaming file ingestion from the vendor's inbox."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, isnotnull, isnull, lit, struct

from adloom.functions.dates import to_utc, epoch_microseconds
from adloom.functions.paths import relative_path, build_target_key
from adloom.operators.archives import expand_zip
from adloom.operators.tasks import spread
from adloom.plans.inbox.layout import INBOX_PREFIX, NAME_PREFIX, is_archive
from adloom.plans.inbox.parse import ActionLake
from adloom.schemas import (
    ACTION_TABLE_SCHEMA,
    BIGINT,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from adloom.sinks.datasets import write_snapshot
from adloom.sinks.files import move_files
from adloom.sources.files import list_files, to_stored_files
from adloom.sources.tables import file_stream_options, read_dataset, stream_input
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace, materialize
from adloom.streaming.batches import process_available_batches

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_OUTCOME_SCHEMA = build_schema(
    path=STRING, modified_at=TIMESTAMP_NTZ, file_bytes=BIGINT, error=STRING
)


def stream_files(
    spark: SparkSession, inbox: str, glob: str = "*", **options: str
) -> DataFrame:
    """Stream one row per new non-empty file under ``inbox``, with ``path`` relative to that directory.

    Spark's file source is used only for discovery. File contents stay in the store, so large files
    and unusual names cannot block the stream.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=glob)
    files = reader.options(**file_stream_options(options)).load(inbox)
    listing_df = files.select(
        relative_path(col("path"), f"{FileSystemClient(spark).qualify(inbox)}/").alias(
            "path"
        ),
        to_utc(col("modificationTime")).alias("modified_at"),
        col("length").alias("size_bytes"),
    )
    return to_stored_files(listing_df, inbox)


def ingest_new_files(
    spark: SparkSession,
    inbox: str,
    glob: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    **options: str,
) -> None:
    """Pass new files in ``inbox`` to ``sink``. Do nothing if there are none."""
    if FileSystemClient(spark).exists(inbox):
        process_available_batches(
            stream_files(spark, inbox, glob, **options), checkpoint, sink
        )


def stream_archives_to_lake(
    files: DataFrame, lake: ActionLake, prefix: str = INBOX_PREFIX + NAME_PREFIX
) -> None:
    """Load each action archive in a stream of files into the lake, exactly once."""
    process_available_batches(
        files.filter(is_archive(prefix)),
        f"{lake.root}/checkpoint",
        lambda batch_df, _: lake.load(batch_df),
    )


def archive_processed(members: DataFrame, inbox: str, archive: str) -> None:
    """Move the ZIP files whose ``members`` were extracted successfully to 'inbox/<path>' under ``archive``.

    Spark's built-in file source cleanup lags one batch behind and would also move unreadable files.
    """
    extracted_df = (
        members.filter(isnull("error"))
        .select("path", "modified_at", "file_bytes")
        .distinct()
    )
    move_plan_df = extracted_df.select(
        "path",
        "modified_at",
        col("file_bytes").alias("size_bytes"),
        build_target_key(INBOX_PREFIX, col("path")).alias("target"),
    )
    move_files(move_plan_df, inbox, archive)


def unzip_and_archive(
    spark: SparkSession,
    inbox: str,
    root: str,
    archive: str,
    prefix: str = NAME_PREFIX,
    **options: str,
) -> None:
    """Extract each new ZIP file into '<root>/members', then move it out of the inbox.

    A batch replayed after its members were written only completes its moves, since some of its
    source files are already gone. Unreadable ZIP files and unrelated files are left in place.

    Spark's file source skips empty files, names starting with '_' or '.', and new content at a path
    it has already processed. The inbox is therefore listed afterwards, and remaining ZIP files not
    known to be unreadable are processed as a catch-up batch. Catch-up batches have negative IDs.
    """
    fs_client = FileSystemClient(spark)
    members_dir = f"{root}/members"
    if f"{fs_client.qualify(archive)}/".startswith(f"{fs_client.qualify(inbox)}/"):
        raise ValueError("the archive has to lie outside the inbox")

    def process_batch(files: DataFrame, batch_id: int) -> None:
        batch_dir = f"{members_dir}/batch={batch_id}"
        if not fs_client.exists(f"{batch_dir}/_STORED"):
            archives_df = files.filter(is_archive(prefix)).withColumn(
                "file_bytes", col("size_bytes")
            )
            members = expand_zip(
                spread(archives_df, "path"), carried=["modified_at", "file_bytes"]
            )
            write_snapshot(members, batch_dir)
            fs_client.touch(f"{batch_dir}/_STORED")
        archive_processed(
            read_dataset(spark, batch_dir, _OUTCOME_SCHEMA), inbox, archive
        )

    num_catchup_batches = len(fs_client.glob(f"{members_dir}/batch=-*/_STORED"))
    if num_catchup_batches:
        archive_processed(
            read_dataset(
                spark, f"{members_dir}/batch={-num_catchup_batches}", _OUTCOME_SCHEMA
            ),
            inbox,
            archive,
        )
    ingest_new_files(
        spark, inbox, "*zip", f"{root}/checkpoint", process_batch, **options
    )

    # A catch-up batch that was interrupted before committing is rerun, so ignore its rows.
    outcomes_df = read_dataset(
        spark, members_dir, build_schema(_OUTCOME_SCHEMA, batch=BIGINT)
    ).filter(col("batch") >= -num_catchup_batches)
    unreadable_df = outcomes_df.filter(isnotnull("error")).select(
        _file_version("file_bytes")
    )
    listing_df = (
        list_files(spark, inbox, prefix)
        .filter(is_archive(prefix))
        .select("*", _file_version("size_bytes"))
    )
    missed_df = materialize(
        listing_df.join(unreadable_df, "version", "left_anti").drop("version")
    )
    if not missed_df.isEmpty():
        process_batch(to_stored_files(missed_df, inbox), -num_catchup_batches - 1)


def _file_version(size: str) -> Column:
    """Build a file version key from path, size and mtime, truncated to Hadoop's millisecond precision."""
    modified_at_ms = call_function(
        "div", epoch_microseconds(col("modified_at")), lit(1000)
    )
    return struct("path", col(size).alias("size"), modified_at_ms.alias("time")).alias(
        "version"
    )


def stream_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox files into a new lake, and return its actions with their source archive paths."""
    lake = ActionLake(Workspace(spark).root)
    stream_archives_to_lake(stream_input(spark, data_dir, "inbox_files"), lake)
    return lake.actions(spark).select("path", *ACTION_TABLE_SCHEMA.names)
