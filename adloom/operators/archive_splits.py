"""Split a large ZIP archive using its central directory, so that it can be extracted in parallel.

A split is a contiguous range of entries. Its task decompresses each entry once and emits pieces as they are
read, before the member is verified or its digest is known. Pieces are therefore shuffled into buckets (the
``lane`` column), each covering a range of the uncompressed archive, and verification results follow as
metadata rows: a member's size and digest go to that member's buckets, and an error goes to every bucket of
the archive.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from zipfile import ZipInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from adloom.operators.tasks import spread
from adloom.schemas import INT, build_schema

SPLIT_SCHEMA = build_schema(first_entry=INT, end_entry=INT)
ROUTE_SCHEMA = build_schema(entry=INT, lane=INT)

_PIECES_PER_BUCKET = 16
# Cap the bucket count: a corrupt directory may report any size, and errors are replicated to every bucket.
_MAX_BUCKETS = 1 << 16
# Fixed overhead per entry, so that an archive with a million empty entries is still distributed.
_ENTRY_BYTES = 256


def plan_archive_splits(
    entries: Sequence[ZipInfo], min_split_bytes: int, max_splits: int
) -> Iterator[dict]:
    """Group entries into splits of similar uncompressed size, capped because each task reads the directory."""
    offsets = _compute_entry_offsets(entries)
    split_bytes = max(min_split_bytes, offsets[-1] // max_splits + 1)
    split_starts = [
        next(group)
        for _, group in groupby(
            range(len(entries)), lambda entry_index: offsets[entry_index] // split_bytes
        )
    ]
    return (
        dict(zip(SPLIT_SCHEMA.names, bounds))
        for bounds in pairwise([*split_starts, len(entries)])
    )


class ArchiveBuckets:
    """Shuffle buckets of one archive, derived from its central directory so that all tasks agree on them."""

    def __init__(self, entries: Sequence[ZipInfo], piece_size: int):
        offsets = _compute_entry_offsets(entries)
        bucket_bytes = max(
            _PIECES_PER_BUCKET * piece_size, offsets[-1] // _MAX_BUCKETS + 1
        )
        self._firsts = [offset // bucket_bytes for offset in offsets]

    def route(self, entry_index: int, row: dict) -> Iterator[dict]:
        """Add the ``ROUTE_SCHEMA`` fields, emitting a piece once and a metadata row per affected bucket."""
        buckets = range(self._firsts[entry_index], self._firsts[entry_index + 1] + 1)
        if "error" in row:
            buckets = range(self._firsts[-1] + 1)
        elif "piece" in row:
            buckets = [buckets[row["piece"] // _PIECES_PER_BUCKET % len(buckets)]]
        return ({**row, "entry": entry_index, "lane": bucket} for bucket in buckets)


def apply_verification_results(routed_df: DataFrame) -> DataFrame:
    """Return the pieces of valid archives with size and digest, and the first error of each corrupt one."""
    bucket_window = Window.partitionBy("path", "lane")
    member_window = Window.partitionBy("path", "lane", "entry", "member")
    is_error = isnotnull("error")
    verification_cols = {
        name: F.max(name).over(member_window) for name in ("size_bytes", "sha256")
    }
    verification_cols["damaged_entry"] = F.min(when(is_error, col("entry"))).over(
        bucket_window
    )
    is_first_error = (
        is_error & (col("entry") == col("damaged_entry")) & (col("lane") == 0)
    )
    should_keep = when(isnull("damaged_entry"), isnotnull("piece")).otherwise(
        is_first_error
    )
    annotated_df = spread(routed_df, "path", "lane").withColumns(verification_cols)
    return annotated_df.filter(should_keep).drop("damaged_entry", *ROUTE_SCHEMA.names)


def _compute_entry_offsets(entries: Sequence[ZipInfo]) -> list[int]:
    """Return each entry's start offset in the uncompressed archive, followed by the last one's end offset."""
    return list(
        accumulate((entry.file_size + _ENTRY_BYTES for entry in entries), initial=0)
    )
