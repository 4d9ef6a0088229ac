"""Marker file and rename operations that jobs use to commit their output.

These operations handle paths and small metadata files, never table data. They use the Hadoop FileSystem
API, so they accept the same locations and credentials as Spark's own readers and writers.
"""

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

RETIRED_DIR = "_retired"


class FileSystemClient:
    """Metadata operations on any file system accessible to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._settings = spark._jsc.hadoopConfiguration()

    def open(self, location: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def qualify(self, location: str) -> str:
        """Return ``location`` as a fully qualified URI, in the form Spark reports."""
        fs, path = self.open(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self.open(location)
        return fs.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match ``pattern``."""
        fs, path = self.open(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )

    def touch(self, location: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        fs, path = self.open(location)
        fs.create(path).close()

    def write_note(self, location: str, content: str | bytes) -> None:
        """Atomically write a small file to ``location``, which must not already exist."""
        temp_location = f"{posixpath.dirname(location)}/.{uuid.uuid4().hex}"
        fs, path = self.open(temp_location)
        with closing(fs.create(path)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self.rename(temp_location, location)

    def read_note(self, location: str) -> str:
        fs, path = self.open(location)
        with closing(fs.open(path)) as stream:
            return bytes(self._streams.toByteArray(stream)).decode()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory to ``target``, which must not already exist."""
        fs, path = self.open(source)
        fs.mkdirs(self._path(posixpath.dirname(target)))
        if not fs.rename(path, self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def retire(self, directory: str) -> None:
        """Archive ``directory``, if it exists, by moving it into a sibling '_retired' directory."""
        if self.exists(directory):
            self.rename(directory, self.place_to_retire(directory))

    def place_to_retire(self, directory: str) -> str:
        """Return a unique path under the sibling '_retired' for archiving all or part of ``directory``."""
        parent, name = posixpath.split(self.qualify(directory))
        return f"{parent}/{RETIRED_DIR}/{name}-{uuid.uuid4().hex}"
