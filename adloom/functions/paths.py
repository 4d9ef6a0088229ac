"""Column expressions for '/'-separated object keys. Matching is literal and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    left,
    length,
    lit,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last '/'."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last '/', or an empty string if there is none."""
    return left(path, length(path) - length(base_name(path)) - 1)


def path_segment(path: Column, index: int) -> Column:
    """Return the segment at the zero-based ``index``, or null if it is out of range."""
    return get(split(path, "/"), index)


def file_stem(path: Column) -> Column:
    """Return the base name up to its first dot."""
    return substring_index(base_name(path), ".", 1)


def build_target_key(prefix: str, name: Column) -> Column:
    """Build the object key for ``name`` under ``prefix``."""
    return concat(lit(prefix), name)


def relative_path(path: Column, prefix: str) -> Column:
    """Strip ``prefix`` from a path that is known to start with it."""
    return substr(path, lit(len(prefix) + 1))


def path_matches(
    path: Column, prefix: str = "", suffix: str = "", contains: str = ""
) -> Column:
    """Check whether ``path`` starts with ``prefix``, ends with ``suffix`` and includes ``contains``."""
    matches = path.startswith(prefix)
    if suffix:
        matches &= path.endswith(suffix)
    if contains:
        matches &= path.contains(contains)
    return matches


def is_hidden(path: Column) -> Column:
    """Check whether Spark's readers ignore the file, as they do marker files and in-progress writes."""
    return path.rlike(r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_\z")


def is_checksum(path: Column) -> Column:
    """Check whether the file is named like a .crc sidecar that Hadoop writes on local file systems."""
    return path_matches(base_name(path), ".", ".crc")


def decode_source_path(path_column: str = "_metadata.file_path") -> Column:
    """Return the URL-decoded path of a scanned row's source file."""
    return url_decode(replace(col(path_column), lit("+"), lit("%2B")))
