"""Erase the rows with given keys from every Parquet file under a set of root directories.

Tables and lakes keep older generations, retired partitions and saved rewrites in directories that readers
skip. Erasure must cover those too, so it operates on files. Executors read the key column of each file, a
join with the erasure requests identifies the affected files, and each one is rewritten without the matching
rows and replaced in a single rename. No file is added or removed, and the remaining rows are always present.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from adloom.functions.numbers import sum_or_zero
from adloom.functions.paths import is_checksum
from adloom.operators.joins import join_summary
from adloom.operators.tasks import spread
from adloom.schemas import BIGINT, STRING, build_schema
from adloom.sources.files import list_files, to_stored_files
from adloom.sources.tables import union_frames
from adloom.storage.folders import RETIRED_DIR, FileSystemClient
from adloom.storage.footers import CorruptParquetError, open_parquet
from adloom.storage.objects import INCOMING_DIR, Store, map_files, get_store
from adloom.storage.workspace import materialize

log = logging.getLogger(__name__)

_FILE_KEYS_SCHEMA = build_schema(
    root=STRING, path=STRING, keys=ArrayType(BIGINT), error=STRING
)
# Temporary directories where writers keep in-progress files.
_TEMP_PATH_PATTERN = rf"(\A|/)({INCOMING_DIR}|_temporary|\.spark-staging-[^/]*)/"
_COLUMN_BUFFER_BYTES = 256 << 10
_BATCH_ROWS = 1 << 18


def erase_keys(requests_df: DataFrame, key_column: str, roots: Sequence[str]) -> int:
    """Delete the rows whose integer ``key_column`` occurs in ``requests_df``, and return the number deleted.

    Null keys never match. Files with no matching rows are left untouched, and an interrupted run is
    completed by rerunning it. A corrupt Parquet file cannot be verified, so it raises after all other files
    are processed. An incomplete temporary file left by a failed writer is only logged.
    """
    files_df = _list_unique_files(requests_df.sparkSession, roots)
    file_keys_df = map_files(
        files_df, lambda file: _read_keys(file, key_column), _FILE_KEYS_SCHEMA
    )
    keys_df = file_keys_df.select(
        "root", "path", "error", explode_outer("keys").alias("key")
    )
    requested_df = requests_df.select(
        col(key_column).cast(BIGINT).alias("key"), lit(True).alias("wanted")
    ).distinct()
    matched_df = join_summary(keys_df, requested_df, ["key"], "left").filter(
        col("wanted") | isnotnull("error")
    )
    affected_df = materialize(
        matched_df.groupBy("root", "path", "error").agg(
            collect_set("key").alias("keys")
        )
    )

    readable_df = spread(affected_df.filter(isnull("error")), "root", "path")
    rewritten_df = map_files(
        readable_df,
        lambda file: _rewrite_file(file, key_column),
        build_schema(erased=BIGINT),
    )
    erased_count = rewritten_df.agg(sum_or_zero("erased")).first()[0]

    full_path = concat_ws("/", "root", "path")
    is_temp_file = col("path").rlike(_TEMP_PATH_PATTERN)
    example_aggs = [
        F.min(when(condition, full_path)) for condition in (is_temp_file, ~is_temp_file)
    ]
    temp_path, corrupt_path = (
        affected_df.filter(isnotnull("error")).agg(*example_aggs).first()
    )
    if temp_path:
        log.warning(
            "unfinished files such as %s cannot be read, and may hold erased rows",
            temp_path,
        )
    if corrupt_path:
        raise CorruptParquetError(
            f"{corrupt_path} cannot be read, and may hold erased rows"
        )
    return erased_count


def _list_unique_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List the files under ``roots`` without duplicates, even if one root is nested in another."""
    root_dirs = {f"{FileSystemClient(spark).qualify(root)}/" for root in roots}
    top_level_dirs = [
        root_dir
        for root_dir in sorted(root_dirs)
        if sum(map(root_dir.startswith, root_dirs)) == 1
    ]
    files_df = union_frames(
        to_stored_files(list_files(spark, root, drafts=True), root)
        for root in top_level_dirs
    )
    return files_df.filter((col("size_bytes") > 0) & ~is_checksum(col("path"))).select(
        "root", "path"
    )


def _read_keys(file: dict, key_column: str) -> Iterator[dict]:
    with get_store(file["root"]).open(file["path"], _COLUMN_BUFFER_BYTES) as stream:
        try:
            parquet_file = open_parquet(stream, file["path"])
        except CorruptParquetError as error:
            yield {**file, "error": str(error)}
            return
        if parquet_file and key_column in parquet_file.schema_arrow.names:
            for batch in parquet_file.iter_batches(
                _BATCH_ROWS, columns=[key_column], use_threads=False
            ):
                yield {
                    **file,
                    "keys": batch[key_column]
                    .cast(pa.int64())
                    .drop_null()
                    .unique()
                    .to_numpy(),
                }


def _rewrite_file(file: dict, key_column: str) -> Iterator[dict]:
    store = get_store(file["root"])
    keys = pa.array(file["keys"], pa.int64())
    erased_count = 0
    with store.open(file["path"]) as input_stream, store.create(
        file["path"]
    ) as output_stream:
        parquet_file = open_parquet(input_stream, file["path"])
        schema = _get_output_schema(parquet_file)
        with pq.ParquetWriter(output_stream, schema) as writer:
            for batch in parquet_file.iter_batches(_BATCH_ROWS, use_threads=False):
                filtered_batch = batch.filter(
                    pc.invert(pc.is_in(batch[key_column].cast(pa.int64()), keys))
                )
                erased_count += batch.num_rows - filtered_batch.num_rows
                if filtered_batch.num_rows:
                    writer.write_batch(filtered_batch.cast(schema))
        _remove_stale_checksum(store, file["path"])
    yield {"erased": erased_count}


def _get_output_schema(parquet_file: pq.ParquetFile) -> pa.Schema:
    """Return the file's schema with INT96 columns typed as UTC timestamps.

    Spark reads INT96 values as instants, but Arrow would write them back as timezone-naive timestamps.
    """
    schema = parquet_file.schema_arrow
    for name in {
        leaf.path for leaf in parquet_file.schema if leaf.physical_type == "INT96"
    } & set(schema.names):
        schema = schema.set(
            schema.names.index(name),
            schema.field(name).with_type(pa.timestamp("us", "UTC")),
        )
    return schema


def _remove_stale_checksum(store: Store, key: str) -> None:
    """Retire the old ``.crc`` file, which Hadoop would use to verify the new contents on a mounted disk."""
    parent_dir, file_name = posixpath.split(key)
    checksum_info = store.system.get_file_info(
        store.locate(posixpath.join(parent_dir, f".{file_name}.crc"))
    )
    if checksum_info.is_file:
        store.move_in(
            checksum_info.path, f"{RETIRED_DIR}/checksums/.{uuid.uuid4().hex}.crc"
        )
