"""Executor-side file access, and helpers for mapping a Python function over a DataFrame of files.

A DataFrame of files has one row per file. It either holds the bytes inline in ``content``, which
suits small files, or references them in the store by ``root``, ``path`` and ``size_bytes``.
Referenced files have no size limit.
"""

import io
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import chain
from typing import IO, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.storage.folders import FileSystemClient

INCOMING_DIR = "_incoming"
BUFFER_BYTES = 8 << 20

_MAX_BATCH_BYTES = 16 << 20
_MAX_BATCH_ROWS = 10_000
_NUM_TEMP_DIRS = 256
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_store_cache: dict[str, "Store"] = {}

_Result = TypeVar("_Result")


class StoreError(Exception):
    """Raised when a store read fails. Not an OSError, so parsers do not mistake it for corrupt data."""


@dataclass(frozen=True)
class Store:
    """A directory of files, addressed by keys relative to its base path."""

    system: fs.FileSystem
    base: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Store":
        """Create a store from a Spark path. The store can be serialized to executors."""
        return cls(*fs.FileSystem.from_uri(to_arrow_uri(spark, root)))

    @property
    def is_mounted(self) -> bool:
        return isinstance(self.system, fs.LocalFileSystem)

    def locate(self, key: str) -> str:
        """Return the full path of ``key``. Keys come from input data, so path traversal is rejected."""
        if key.startswith("/") or ".." in key.split("/"):
            raise ValueError(f"{key!r} leads out of {self.base}")
        return f"{self.base}/{key}" if key else self.base

    def describe(self, file_info: fs.FileInfo) -> dict:
        """Convert Arrow file metadata to a file listing row."""
        modified_at = datetime(1970, 1, 1) + timedelta(
            microseconds=(file_info.mtime_ns or 0) // 1000
        )
        key = file_info.path[len(self.base) + 1 :]
        return {"path": key, "size_bytes": file_info.size, "modified_at": modified_at}

    def entries(self, folder: str = "") -> Iterator[dict]:
        """List a subdirectory non-recursively. Entries without a size still need a metadata lookup.

        Mounted directories are scanned lazily for names only. For other stores, Arrow lists the whole directory at once.
        """
        dir_path = self.locate(folder)
        if not self.is_mounted:
            file_infos = self.system.get_file_info(
                fs.FileSelector(dir_path, allow_not_found=True)
            )
            yield from map(self.describe, file_infos)
        elif os.path.isdir(dir_path):
            with os.scandir(dir_path) as dir_entries:
                yield from (
                    {"path": posixpath.join(folder, entry.name)}
                    for entry in dir_entries
                )

    def walk(self, entry: dict) -> Iterator[dict]:
        """Yield a listing row for each file in an item from ``entries``, recursing into directories."""
        if entry.get("size_bytes") is not None:
            yield entry
            return
        file_info = self.system.get_file_info(self.locate(entry["path"]))
        if file_info.is_file:
            yield self.describe(file_info)
        elif file_info.type == fs.FileType.Directory:
            yield from chain.from_iterable(map(self.walk, self.entries(entry["path"])))

    def open(self, key: str, buffer_bytes: int | None = None) -> IO[bytes]:
        """Open a file as a seekable stream. Files that fit in the buffer are fetched in a single request."""
        file = self.system.open_input_file(self.locate(key))
        buffer_bytes = buffer_bytes or BUFFER_BYTES
        if file.size() > buffer_bytes:
            return io.BufferedReader(_RangeReader(file), buffer_bytes)
        with file:
            return io.BytesIO(file.read())

    def move_in(self, source: str, key: str) -> None:
        self._in_its_folder(key, lambda target: self.system.move(source, target))

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and move it to ``key`` once complete, so tasks are safe to retry.

        File creation in a mounted directory is serialized, so processes use separate temp directories there.
        """
        temp_dir = (
            f"{INCOMING_DIR}/{os.getpid() % _NUM_TEMP_DIRS}"
            if self.is_mounted
            else INCOMING_DIR
        )
        temp_key = f"{temp_dir}/{uuid.uuid4().hex}"
        with self.overwrite(temp_key) as stream:
            yield stream
        self.move_in(self.locate(temp_key), key)

    def overwrite(self, key: str) -> pa.NativeFile:
        """Write a file in place. Unlike with ``create``, readers may see a partial write."""
        return self._in_its_folder(
            key, lambda path: self.system.open_output_stream(path, compression=None)
        )

    def _in_its_folder(self, key: str, operation: Callable[[str], _Result]) -> _Result:
        """Call ``operation`` with the full path of ``key``, creating the parent directory if needed.

        On mounted file systems, mkdir locks its parent even if the directory exists, so try the operation first.
        """
        path = self.locate(key)
        if self.is_mounted:
            with suppress(FileNotFoundError):
                return operation(path)
        self.system.create_dir(posixpath.dirname(path))
        return operation(path)


class _RangeReader(io.RawIOBase):
    """A seekable reader that fetches byte ranges from the store and raises ``StoreError`` on failure."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise ValueError("cannot seek to before the start")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        if self._position >= self._size:
            return 0
        try:
            data = self._file.read_at(len(buffer), self._position)
        except OSError as exc:
            raise StoreError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert a Spark path to a fully qualified Arrow URI."""
    scheme, _, rest = FileSystemClient(spark).qualify(root).partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def get_byte_source_column(files: DataFrame) -> str:
    """Return the name of the column used to read the files' bytes: 'content' or 'root'."""
    return "content" if "content" in files.columns else "root"


def file_size(files: DataFrame) -> Column:
    """Return the size of each file in bytes."""
    return octet_length("content") if "content" in files.columns else col("size_bytes")


def get_store(uri: str) -> Store:
    """Return the store for a ``root`` URI, cached so that a task connects only once."""
    if uri not in _store_cache:
        _store_cache[uri] = Store(*fs.FileSystem.from_uri(uri))
    return _store_cache[uri]


def open_file(file: dict, buffer_bytes: int | None = None) -> IO[bytes]:
    """Open a row's file as a seekable stream, popping ``content`` or ``root`` from the row."""
    if "content" in file:
        return io.BytesIO(file.pop("content"))
    return get_store(file.pop("root")).open(file["path"], buffer_bytes)


def map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each row of ``files`` on the executors and return its output as a DataFrame."""
    return map_file_partitions(
        files, lambda rows: chain.from_iterable(map(func, rows)), schema
    )


def map_file_partitions(
    files: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition of ``files`` and return its output as a DataFrame.

    Output batches are bounded in size, regardless of how much a single file yields. Columns missing
    from an output row are null.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in func(file for batch in batches for file in batch.to_pylist()):
            rows.append(row)
            batch_bytes += sum(map(_estimate_size_bytes, row.values()))
            if batch_bytes >= _MAX_BATCH_BYTES or len(rows) >= _MAX_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(process_partition, schema)


def _estimate_size_bytes(value: object) -> int:
    return (
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 0)
    )
