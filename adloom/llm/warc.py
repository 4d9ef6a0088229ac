"""Streaming reads and writes of WARC files (ISO 28500) on executors.

Each file is scanned once to build an index with one row per record, holding its headers and location but
not its payload. Payloads are fetched by location on demand, so they are never shuffled.
Files may be uncompressed, gzipped per record, or gzipped as a whole.
"""

import io
import re
import sys
import zlib
from collections.abc import Generator, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    lit,
    lower,
    spark_partition_id,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from adloom.llm.batches import Ragged, slice_by_size
from adloom.schemas import BIGINT, BINARY, INT, STRING, build_schema
from adloom.sources.files import list_files, to_stored_files
from adloom.storage.objects import Store, map_files, open_file

HEADERS_TYPE = ArrayType(build_schema(name=STRING, value=STRING))
# To reach a payload, seek to ``offset`` in the file, then skip ``skip`` uncompressed bytes.
LOCATION_SCHEMA = build_schema(path=STRING, offset=BIGINT, skip=BIGINT, length=BIGINT)
INDEX_SCHEMA = build_schema(
    warc_headers=HEADERS_TYPE,
    status=INT,
    http_headers=HEADERS_TYPE,
    place=LOCATION_SCHEMA,
    error=STRING,
)

_READ_BYTES = 16 << 10
_LINE_START_BYTES = 64
_FETCH_BYTES = 8 << 20
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_VERSION_LINE = re.compile(rb"WARC/[0-9.]+\r?\n")
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error)


def index_warc(spark: SparkSession, root: str) -> DataFrame:
    """Index the '.warc' and '.warc.gz' files under ``root`` as ``INDEX_SCHEMA`` rows.

    ``status`` and ``http_headers`` are null unless a record holds an HTTP response. Headers may be of any
    length. A corrupt byte range produces one row with the ``error`` and its location, and reading resumes
    at the next record or gzip member. A file that is gzipped as a whole cannot be read past the corruption.
    """
    files_df = list_files(spark, root).filter(col("path").rlike(r"\.warc(\.gz)?$"))
    return map_files(to_stored_files(files_df, root), _index_file, INDEX_SCHEMA)


def with_payloads(df: DataFrame, root: str, location_col: str = "place") -> DataFrame:
    """Add a ``payload`` column with the raw bytes at each row's location, or null if the location is null.

    Rows are first range-partitioned and sorted by location, so each task reads a few files sequentially.
    """
    store = Store.at(df.sparkSession, root)
    df = df.drop("payload")

    def fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _PayloadReader(store) as reader:
            for batch in batches:
                locations = batch[location_col].to_pylist()
                sizes = pa.array(
                    [location["length"] if location else 0 for location in locations],
                    pa.int64(),
                )
                for row_slice in slice_by_size(sizes.to_numpy(), _FETCH_BYTES):
                    payloads = [
                        reader.read(**location) if location else None
                        for location in locations[row_slice]
                    ]
                    yield batch[row_slice].append_column(
                        "payload", pa.array(payloads, pa.binary())
                    )

    # Salt the range key with a row hash to avoid skew: one location may account for a third of all rows.
    nested_df = df.select(struct("*").alias("row"))
    partitioned_df = nested_df.repartitionByRange(
        col("row")[location_col], xxhash64("row")
    )
    sorted_df = partitioned_df.select("row.*").sortWithinPartitions(location_col)
    return sorted_df.mapInArrow(fetch_payloads, build_schema(df.schema, payload=BINARY))


def build_warc_record(warc_headers: Column, block: Column) -> Column:
    """Serialize a record from a ``HEADERS_TYPE`` column and a binary block, adding its Content-Length."""
    header_text = concat(
        lit("WARC/1.1\r\n"), format_headers(warc_headers), lit("Content-Length: ")
    )
    header_text = concat(header_text, F.length(block).cast("string"), lit("\r\n\r\n"))
    return concat(header_text.cast("binary"), block, lit(b"\r\n\r\n"))


def format_headers(headers: Column) -> Column:
    """Format a ``HEADERS_TYPE`` column as lines, omitting null values and replacing line breaks with spaces."""

    def format_line(header: Column) -> Column:
        return concat(
            header["name"],
            lit(": "),
            translate(header["value"], "\r\n", "  "),
            lit("\r\n"),
        )

    return array_join(transform(headers, format_line), "")


def get_header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null."""
    return get(
        F.filter(headers, lambda header: lower(header["name"]) == name.lower()), 0
    )["value"]


def write_warc(records_df: DataFrame, root: str, compression_level: int = 1) -> None:
    """Write the binary ``record`` column, gzipped per record, to one file per non-empty partition.

    Files are named by partition id and written atomically, so task retries do not create duplicates.
    """
    store = Store.at(records_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is not None:
            with store.create(f"part-{batch['task'][0].as_py():05d}.warc.gz") as stream:
                while batch is not None:
                    records = Ragged.of_arrow(batch["record"])
                    for start, end in zip(records.offsets, records.offsets[1:]):
                        stream.write(
                            zlib.compress(
                                records.values[start:end], compression_level, wbits=31
                            )
                        )
                    batch = next(batches, None)
        yield from ()

    output_df = records_df.filter(col("record").isNotNull()).select(
        "record", spark_partition_id().alias("task")
    )
    output_df.mapInArrow(write_partition, "task int").write.format("noop").mode(
        "append"
    ).save()


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses the gzip member starting at ``offset``."""

    def __init__(self, file: IO[bytes], offset: int):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self._position = 0
        file.seek(offset)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def end(self) -> int:
        """Return the file offset after the member. Only valid once the member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)


def _is_gzip(file: IO[bytes], path: str) -> bool:
    """Detect gzip from the magic bytes, falling back to the file extension if they are corrupt."""
    file.seek(0)
    magic = file.read(len(_RECORD_START))
    return magic.startswith(_GZIP_START) or (
        path.endswith(".gz") and magic != _RECORD_START
    )


def _index_file(listed: dict) -> Iterator[dict]:
    path, offset = listed["path"], 0
    with io.BufferedReader(open_file(listed)) as file:
        is_gzipped = _is_gzip(file, path)
        size = file.seek(0, io.SEEK_END)
        while offset < size:
            try:
                offset = yield from (_index_member if is_gzipped else _index_record)(
                    file, path, offset
                )
            except _CORRUPTION_ERRORS as exc:
                resume_offset = _find_next_record_offset(file, offset + 1, is_gzipped)
                error = (
                    f"bytes {offset} to {resume_offset} of {path} are skipped: {exc}"
                )
                yield _with_location({"error": error}, path, offset, 0, 0)
                offset = resume_offset


def _index_member(
    file: IO[bytes], path: str, offset: int
) -> Generator[dict, None, int]:
    """Yield a gzip member's records, the last only after the checksum passes, and return its end offset."""
    member = _GzipMemberReader(file, offset)
    stream = io.BufferedReader(member)
    has_more = _skip_blank_lines(stream)
    while has_more:
        record, start, length = _read_record(stream)
        has_more = _skip_blank_lines(stream)
        if has_more and not stream.peek(1).startswith(_RECORD_START[:1]):
            raise ValueError("a record is followed by something else")
        yield _with_location(record, path, offset, start, length)
    return member.end()


def _index_record(
    file: io.BufferedReader, path: str, offset: int
) -> Generator[dict, None, int]:
    """Yield the next record of an uncompressed file and return the offset of the following one."""
    file.seek(offset)
    if _skip_blank_lines(file):
        record, start, length = _read_record(file)
        yield _with_location(record, path, start, 0, length)
        _skip_blank_lines(file)
    return file.tell()


def _with_location(record: dict, *location: str | int) -> dict:
    return {**record, "place": dict(zip(LOCATION_SCHEMA.names, location))}


def _find_next_record_offset(file: IO[bytes], offset: int, is_gzipped: bool) -> int:
    """Return the offset of the first record at or after ``offset``, or the end of the file if none."""
    magic = _GZIP_START if is_gzipped else _RECORD_START
    while True:
        file.seek(offset)
        chunk = file.read(_READ_BYTES)
        if (match_index := chunk.find(magic)) < 0:
            if len(chunk) < _READ_BYTES:
                return offset + len(chunk)
            offset += len(chunk) - len(magic)
        elif _is_record_start(file, offset + match_index, is_gzipped):
            return offset + match_index
        else:
            offset += match_index + 1


def _is_record_start(file: IO[bytes], offset: int, is_gzipped: bool) -> bool:
    file.seek(offset)
    try:
        return bool(
            _VERSION_LINE.match(
                (_GzipMemberReader(file, offset) if is_gzipped else file).read(
                    _LINE_START_BYTES
                )
            )
        )
    except _CORRUPTION_ERRORS:
        return False


def _skip_blank_lines(stream: io.BufferedReader) -> bool:
    """Skip blank lines and return whether any data remains."""
    while (lookahead := stream.peek(1)[:_LINE_START_BYTES]) and lookahead[:1].isspace():
        stream.read(len(lookahead) - len(lookahead.lstrip()))
    return bool(lookahead)


def _read_record(stream: io.BufferedReader) -> tuple[dict, int, int]:
    """Read one record and return its headers, and the stream position and length of its payload."""
    if not stream.readline(_LINE_START_BYTES).startswith(_RECORD_START):
        raise ValueError("a record does not start with 'WARC/'")
    record = {"warc_headers": _read_headers(stream, sys.maxsize)}
    fields = {
        header["name"].lower(): header["value"]
        for header in reversed(record["warc_headers"])
    }
    if (
        not fields.get("content-length", "").isdecimal()
        or int(fields["content-length"]) > sys.maxsize
    ):
        raise ValueError("a record has no valid Content-Length")
    start = stream.tell()
    end = start + int(fields["content-length"])
    if fields.get("warc-type") in ("response", "revisit"):
        line = stream.readline(min(end - start, _LINE_START_BYTES))
        if status_match := _STATUS_LINE.match(line):
            if not line.endswith(b"\n"):
                stream.readline(end - stream.tell())
            record |= {
                "status": int(status_match[1]),
                "http_headers": _read_headers(stream, end - stream.tell()),
            }
            start = stream.tell()
    _skip_bytes(stream, end - stream.tell())
    if stream.peek(1)[:1] not in b"\r\n":
        raise ValueError("a record does not end where its Content-Length says")
    return record, start, end - start


def _read_headers(stream: IO[bytes], limit: int) -> list[dict]:
    """Parse header fields up to an empty line or ``limit`` bytes, joining folded lines."""
    fields = []
    while (line := stream.readline(limit)).strip():
        limit -= len(line)
        name, colon, value = line.decode(errors="replace").partition(":")
        if line[:1] in b" \t" and fields:
            fields[-1]["value"] += f" {(name + colon + value).strip()}"
        elif colon:
            fields.append({"name": name.strip(), "value": value.strip()})
    return fields


def _skip_bytes(stream: IO[bytes], count: int) -> None:
    while count > 0:
        if not (data := stream.read(min(count, _FETCH_BYTES))):
            raise EOFError("the file ends inside a record")
        count -= len(data)


class _PayloadReader:
    """Reads payloads from sorted locations, caching the most recent file, gzip member and payload."""

    def __init__(self, store: Store):
        self._store = store
        self._file = io.BytesIO()
        self._last = (None,) * 4
        self._payload = b""

    def __enter__(self) -> "_PayloadReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def read(self, path: str, offset: int, skip: int, length: int) -> bytes:
        if (path, offset, skip, length) == self._last:
            return self._payload
        if path != self._last[0]:
            self._file.close()
            self._file = self._store.open(path)
            self._zipped = _is_gzip(self._file, path)
        if not self._zipped:
            self._file.seek(offset)
            self._payload = self._file.read(length)
        else:
            if (path, offset) != self._last[:2] or skip < self._member.tell():
                self._member = io.BufferedReader(_GzipMemberReader(self._file, offset))
            _skip_bytes(self._member, skip - self._member.tell())
            self._payload = self._member.read(length)
        self._last = (path, offset, skip, length)
        return self._payload
