"""Detect Parquet files by their magic bytes, since exported files can have arbitrary names."""

from typing import IO

import pyarrow as pa
import pyarrow.parquet as pq

_PARQUET_MAGIC = b"PAR1"


class CorruptParquetError(ValueError):
    """Raised when a file has the Parquet magic bytes or extension but no readable footer."""


def open_parquet(stream: IO[bytes], file_name: str) -> pq.ParquetFile | None:
    """Open ``stream`` as a Parquet file, or return None if it is empty or in another format."""
    stream.seek(0)
    header = stream.read(len(_PARQUET_MAGIC))
    if header != _PARQUET_MAGIC and not (header and file_name.endswith(".parquet")):
        return None
    try:
        return pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
    except (pa.ArrowException, OSError) as error:
        raise CorruptParquetError(str(error)) from error
