"""Extract ZIP archives into DataFrames of member rows.

The input is a DataFrame of files. Each output row has its archive's ``path`` and ``carried``
columns. An archive is valid only if every entry decompresses. A corrupt archive produces a single row
with ``error``, and a valid one without members a single row with neither ``member`` nor ``error``.
Directory entries are excluded, and entries with the same name are deduplicated by keeping the last.

Large members are streamed in pieces of about a megabyte, so memory use does not grow with their size.
Member names are treated as data and never used as paths. A large archive in a store is divided into splits
that are extracted in parallel with range reads. An archive stored inline in a row is read by a single task.
"""

import gzip
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import IO, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from adloom.operators.archive_splits import (
    ROUTE_SCHEMA,
    SPLIT_SCHEMA,
    ArchiveBuckets,
    apply_verification_results,
    plan_archive_splits,
)
from adloom.operators.tasks import spread, get_shuffle_partitions
from adloom.schemas import BIGINT, BINARY, INT, STRING, build_schema
from adloom.storage.objects import (
    get_byte_source_column,
    file_size,
    map_files,
    map_file_partitions,
    open_file,
)

ARCHIVE_SUFFIX = "zip"
MEMBER_SCHEMA = build_schema(
    member=STRING, depth=INT, size_bytes=BIGINT, sha256=STRING, error=STRING, piece=INT
)

PIECE_SIZE = 1 << 20
# Archives up to this uncompressed size are buffered in memory until fully verified.
KEPT_BYTES = 32 << 20
# Files above this size have too many lines to parse in the task that reads them.
LARGE_ARCHIVE_BYTES = 8 << 20

_DIRECTORY_BUFFER_BYTES = 64 << 10
_MAX_DEFLATE_RATIO = 1032

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_BLOCK_SCHEMA = build_schema(
    file_sha256=STRING, header=STRING, first_line=BIGINT, text=STRING
)

PieceReader = Callable[[str, IO[bytes]], Iterator[dict]]


class _Member(NamedTuple):
    size_bytes: int
    sha256: str | None
    open: Callable[[], IO[bytes]]


ArchiveVerifier = Callable[[IO[bytes]], tuple[dict[str, _Member], str | None]]


@dataclass(frozen=True)
class _ReadSpec:
    """Specifies how to read each member: ``pieces`` converts its bytes to rows with the given ``columns``."""

    pieces: PieceReader
    columns: StructType
    max_depth: int = 1
    hashed: bool = True

    def schema(self, origin: DataFrame) -> StructType:
        return build_schema(origin.schema, MEMBER_SCHEMA, self.columns)

    def file_digest(self, source: IO[bytes]) -> str | None:
        if "file_sha256" not in self.columns.names:
            return None
        source.seek(0)
        return hashlib.file_digest(source, "sha256").hexdigest()

    def walk(
        self, members: dict[str, _Member], prefix: str = "", depth: int = 1
    ) -> Iterator[dict]:
        """Yield the rows of verified members, recursing into nested archives up to ``max_depth``."""
        for name, member in members.items():
            if depth < self.max_depth and name.endswith(ARCHIVE_SUFFIX):
                nested_members, error = _verify_zip(member.open())
                if error is None:
                    yield from self.walk(nested_members, f"{prefix}{name}!", depth + 1)
                    continue
            row = {"member": prefix + name, "depth": depth}
            row |= {"size_bytes": member.size_bytes, "sha256": member.sha256}
            with member.open() as stream:
                for piece_index, piece in enumerate(self.pieces(name, stream)):
                    yield {**row, "piece": piece_index, **piece}

    def stream(self, name: str, open_member: Callable[[], IO[bytes]]) -> Iterator[dict]:
        """Yield a member's rows as it is decompressed, then a metadata row with its size and digest."""
        digest, size = hashlib.sha256(), 0

        def read_chunks() -> Iterator[bytes]:
            nonlocal size
            with open_member() as stream:
                while chunk := stream.read(PIECE_SIZE):
                    size += len(chunk)
                    if self.hashed:
                        digest.update(chunk)
                    yield chunk

        chunks = read_chunks()
        for piece_index, piece in enumerate(
            self.pieces(name, io.BufferedReader(_ChunkStream(chunks)))
        ):
            yield {"member": name, "depth": 1, "piece": piece_index, **piece}
        deque(chunks, maxlen=0)
        yield {
            "member": name,
            "size_bytes": size,
            "sha256": digest.hexdigest() if self.hashed else None,
        }

    def entry(self, archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[dict]:
        """Yield an entry's rows, ending with an ``error`` row if it is corrupt. Every entry is read in full."""
        name = entry.filename
        open_member = partial(archive.open, entry)
        try:
            if name.endswith("/") or archive.getinfo(name) is not entry:
                _scan_member(open_member, keep=False, hashed=False)
            elif self.max_depth > 1 and name.endswith(ARCHIVE_SUFFIX):
                keep = entry.file_size <= KEPT_BYTES
                yield from self.walk(
                    {name: _scan_member(open_member, keep, self.hashed)}
                )
            else:
                yield from self.stream(name, open_member)
        except _CORRUPTION_ERRORS as exc:
            yield {"error": _format_error(exc), "piece": 0}


def list_members(archives: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return one row per member, with the size and SHA-256 of its uncompressed bytes."""
    return _extract_archives(
        archives, carried, _ReadSpec(lambda name, stream: iter([{}]), build_schema())
    )


def expand_zip(
    archives: DataFrame, max_depth: int = 1, carried: Sequence[str] = ()
) -> DataFrame:
    """Extract each member's bytes as ``content``, in one or more rows numbered by ``piece`` from 0.

    Up to ``max_depth``, a member that ends in 'zip' and is a valid archive is replaced by its own
    members, whose names are joined to the parent's name with '!'.
    """

    def read_pieces(name: str, stream: IO[bytes]) -> Iterator[dict]:
        yield {"content": stream.read(PIECE_SIZE)}
        while content := stream.read(PIECE_SIZE):
            yield {"content": content}

    return _extract_archives(
        archives,
        carried,
        _ReadSpec(read_pieces, build_schema(content=BINARY), max_depth),
    )


def read_headers(
    archives: DataFrame, suffix: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per member. Those ending in ``suffix`` have their first non-empty line as ``header``."""

    def read_pieces(name: str, stream: IO[bytes]) -> Iterator[dict]:
        yield (
            {"header": _read_header(_open_text_stream(stream))[0]}
            if name.endswith(suffix)
            else {}
        )

    return _extract_archives(
        archives, carried, _ReadSpec(read_pieces, build_schema(header=STRING))
    )


def read_text_blocks(
    archives: DataFrame, suffix: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per member, plus blocks of data lines for members ending in ``suffix``.

    A block holds complete lines in ``text``, its starting line number in ``first_line``, and its file's
    ``header``, so it can be parsed independently. The first row of an archive has its ``file_sha256``;
    members are not hashed.
    """
    if get_byte_source_column(archives) == "root":
        return _extract_archives(archives, carried, _build_block_read_spec(suffix))
    return _read_blocks(archives, suffix, carried, partial(_verify_zip, hashed=False))


def read_plain_blocks(files: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Like ``read_text_blocks``, for standalone files. Each is treated as one member with an empty name.

    A file that ends in '.gz' or '.gzip' is valid only if it decompresses in full.
    """
    is_gzipped = col("path").rlike(r"\.gz(ip)?\z")
    verifiers = {False: _verify_plain, True: _verify_gzip}
    plain_df, gzip_df = (
        _read_blocks(files.filter(is_gzipped == flag), "", carried, verifiers[flag])
        for flag in verifiers
    )
    return plain_df.unionByName(gzip_df)


def read_stored_blocks(members: DataFrame) -> DataFrame:
    """Like ``read_plain_blocks``, for files stored as pieces in the format returned by ``expand_zip``.

    Rows with the same ``path`` and ``sha256`` form one file, which a single task streams in piece order.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (path, sha256), file_rows in groupby(rows, itemgetter("path", "sha256")):
            contents = (
                next(duplicates)["content"]
                for _, duplicates in groupby(file_rows, itemgetter("piece"))
            )
            yield {"path": path, "member": "", "file_sha256": sha256}
            for block in _read_text_blocks(io.BufferedReader(_ChunkStream(contents))):
                yield {"path": path, "member": "", **block}

    pieces_df = spread(members.select("path", "sha256", "piece", "content"), "path")
    schema = build_schema(build_schema(path=STRING), MEMBER_SCHEMA, _BLOCK_SCHEMA)
    return map_file_partitions(
        pieces_df.sortWithinPartitions("path", "sha256", "piece"),
        read_partition,
        schema,
    )


def _build_block_read_spec(suffix: str) -> _ReadSpec:
    def read_pieces(name: str, stream: IO[bytes]) -> Iterator[dict]:
        yield {}
        if name.endswith(suffix):
            yield from _read_text_blocks(stream)

    return _ReadSpec(read_pieces, _BLOCK_SCHEMA, hashed=False)


def _read_blocks(
    files: DataFrame, suffix: str, carried: Sequence[str], verify: ArchiveVerifier
) -> DataFrame:
    """Read text blocks, shuffling those of large files to distribute their parsing across the cluster.

    With a file listing, filtering by size is free, so small files are parsed without a shuffle. With inline
    content, that would cost a second scan of the bytes, and the table may be a single partition, so all
    blocks are repartitioned.
    """

    def extract_blocks(files_df: DataFrame, *extra_cols: str) -> DataFrame:
        return _extract_whole_files(
            files_df, [*carried, *extra_cols], _build_block_read_spec(suffix), verify
        )

    is_large = file_size(files) > LARGE_ARCHIVE_BYTES
    if get_byte_source_column(files) == "content":
        blocks_df = extract_blocks(files.withColumn("is_large", is_large), "is_large")
        return spread(
            blocks_df, "path", when(col("is_large"), F.struct("member", "piece"))
        ).drop("is_large")
    large_file_blocks_df = spread(
        extract_blocks(files.filter(is_large)), "path", "member", "piece"
    )
    return extract_blocks(files.filter(~is_large)).unionByName(large_file_blocks_df)


def _read_text_blocks(stream: IO[bytes]) -> Iterator[dict]:
    text = _open_text_stream(stream)
    header, lines_read = _read_header(text)
    while block := text.read(PIECE_SIZE) + text.readline():
        yield {"header": header, "first_line": lines_read + 1, "text": block}
        lines_read += block.count("\n")


class _ChunkStream(io.RawIOBase):
    """Readable stream over an iterator of byte chunks. Closing it leaves the underlying source open."""

    def __init__(self, chunks: Iterator[bytes]):
        self._runs, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._rest = self._rest or memoryview(next(filter(None, self._runs), b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _open_text_stream(stream: IO[bytes]) -> IO[str]:
    return io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline="\n"
    )


def _read_header(text: IO[str]) -> tuple[str | None, int]:
    """Return the first non-empty line and its line number."""
    for line_number, line in enumerate(iter(text.readline, ""), start=1):
        if header := line.removesuffix("\r\n").removesuffix("\n"):
            return header, line_number
    return None, 0


def _extract_archives(
    archives: DataFrame, carried: Sequence[str], read_spec: _ReadSpec
) -> DataFrame:
    verify = partial(_verify_zip, hashed=read_spec.hashed)
    if get_byte_source_column(archives) == "content":
        return _extract_whole_files(archives, carried, read_spec, verify)
    small_archive_rows_df = _extract_whole_files(
        archives, carried, read_spec, verify, skip=_list_entries_if_large
    )
    return small_archive_rows_df.unionByName(
        _extract_large_archives(archives, carried, read_spec)
    )


def _extract_whole_files(
    archives: DataFrame,
    carried: Sequence[str],
    read_spec: _ReadSpec,
    verify: ArchiveVerifier,
    skip: Callable[[IO[bytes]], object] | None = None,
) -> DataFrame:
    """Extract each file in a single task, verifying it in full before emitting any rows."""

    def extract_file(file: dict) -> Iterator[dict]:
        with open_file(file) as source:
            if skip and skip(source):
                return
            file_sha256 = read_spec.file_digest(source)
            members, error = verify(source)
            for row in (
                read_spec.walk(members) if members else [{"error": error, "piece": 0}]
            ):
                yield {**file, **row, "file_sha256": file_sha256}
                file_sha256 = None

    # Select only the required columns, because Spark cannot prune the input of a Python function.
    files = archives.select("path", *carried, get_byte_source_column(archives))
    return map_files(
        files, extract_file, read_spec.schema(archives.select("path", *carried))
    )


def _extract_large_archives(
    archives: DataFrame, carried: Sequence[str], read_spec: _ReadSpec
) -> DataFrame:
    """Extract large archives in parallel splits. For other archives, only the central directory is read."""
    max_splits = 4 * get_shuffle_partitions(archives.sparkSession)

    def plan_splits(file: dict) -> Iterator[dict]:
        with open_file(dict(file), _DIRECTORY_BUFFER_BYTES) as source:
            entries = _list_entries_if_large(source)
        if entries:
            with open_file(dict(file)) as source:
                file["file_sha256"] = read_spec.file_digest(source)
            yield from (
                {**file, **split}
                for split in plan_archive_splits(entries, KEPT_BYTES // 2, max_splits)
            )

    def extract_split(split: dict) -> Iterator[dict]:
        file_sha256 = split.pop("file_sha256")
        with open_file(split) as source, zipfile.ZipFile(source) as archive:
            entries = archive.infolist()
            buckets = ArchiveBuckets(entries, PIECE_SIZE)
            first_member = next(
                name for name in archive.namelist() if not name.endswith("/")
            )
            for entry_index in range(split["first_entry"], split["end_entry"]):
                for row in read_spec.entry(archive, entries[entry_index]):
                    if "error" in row or (row["member"], row.get("piece")) == (
                        first_member,
                        0,
                    ):
                        row["file_sha256"] = file_sha256
                    yield from buckets.route(entry_index, {**split, **row})
                    if "error" in row:
                        return

    files = archives.filter(_may_be_large(file_size(archives))).select(
        "path", *carried, "root"
    )
    splits_df = spread(
        map_files(
            files,
            plan_splits,
            build_schema(files.schema, SPLIT_SCHEMA, file_sha256=STRING),
        )
    )
    return apply_verification_results(
        map_files(
            splits_df,
            extract_split,
            build_schema(read_spec.schema(files.drop("root")), ROUTE_SCHEMA),
        )
    )


def _may_be_large(size_bytes: int | Column) -> bool | Column:
    return size_bytes > KEPT_BYTES // _MAX_DEFLATE_RATIO


def _list_entries_if_large(source: IO[bytes]) -> list[zipfile.ZipInfo]:
    """Return the archive's entries if its members are too large to buffer, otherwise an empty list."""
    try:
        entries = (
            zipfile.ZipFile(source).infolist()
            if _may_be_large(source.seek(0, io.SEEK_END))
            else []
        )
    except _CORRUPTION_ERRORS:
        return []
    return (
        entries
        if sum(e.file_size for e in entries if not e.filename.endswith("/"))
        > KEPT_BYTES
        else []
    )


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _verify_zip(
    source: IO[bytes], hashed: bool = True
) -> tuple[dict[str, _Member], str | None]:
    """Verify an archive in one pass. Return its members by name, or an error message if it is corrupt."""
    try:
        archive = zipfile.ZipFile(source)
        keep = sum(entry.file_size for entry in archive.infolist()) <= KEPT_BYTES
        members = {
            e.filename: _scan_member(partial(archive.open, e), keep, hashed)
            for e in archive.infolist()
        }
    except _CORRUPTION_ERRORS as exc:
        return {}, _format_error(exc)
    return {
        name: member for name, member in members.items() if not name.endswith("/")
    }, None


def _verify_plain(source: IO[bytes]) -> tuple[dict[str, _Member], None]:
    return {
        "": _Member(source.seek(0, io.SEEK_END), None, partial(_rewind_stream, source))
    }, None


def _verify_gzip(source: IO[bytes]) -> tuple[dict[str, _Member], str | None]:
    if not source.seek(0, io.SEEK_END):
        return {}, "EOFError: the file is empty"
    try:
        return {
            "": _scan_member(
                lambda: gzip.open(_rewind_stream(source)), keep=False, hashed=False
            )
        }, None
    except _CORRUPTION_ERRORS as exc:
        return {}, _format_error(exc)


def _rewind_stream(source: IO[bytes]) -> IO[bytes]:
    source.seek(0)
    return io.BufferedReader(_ChunkStream(iter(partial(source.read, PIECE_SIZE), b"")))


def _scan_member(
    open_member: Callable[[], IO[bytes]], keep: bool, hashed: bool
) -> _Member:
    digest = hashlib.sha256()
    size = 0
    buffered_chunks = []
    with open_member() as stream:
        while chunk := stream.read(PIECE_SIZE):
            size += len(chunk)
            if hashed:
                digest.update(chunk)
            if keep:
                buffered_chunks.append(chunk)
    reopen = partial(io.BytesIO, b"".join(buffered_chunks)) if keep else open_member
    return _Member(size, digest.hexdigest() if hashed else None, reopen)
