"""Catalog tables with atomic commits, so readers never see a partial write."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from adloom.functions.numbers import checksum
from adloom.functions.paths import relative_path
from adloom.schemas import INPUT_TABLE_SCHEMAS, conform_to_schema
from adloom.sinks.datasets import write_snapshot
from adloom.sinks.files import copy_files
from adloom.sources.tables import (
    ensure_database,
    ensure_table,
    input_path,
    validate_file_schema,
    scan_table,
)
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace

GENERATIONS_DIR = "_generations"
MANIFESTS_DIR = "_manifests"

_GENERATION_MARKER_PREFIX = "_GENERATION-"


class StagingValidationError(ValueError):
    """Raised when staged rows cannot be promoted. The target table is left unchanged."""


@dataclass(frozen=True)
class Table:
    """A catalog table backed by plain Parquet, with one directory per retained generation.

    The table initially reads any existing files in ``root``. New data is written to a separate
    directory and committed with a generation marker before the table location is updated. A failed run
    leaves the old data readable, and new data can be derived from the old. The markers also let a
    session with an empty catalog recover the table. After the first commit it no longer reads ``root``,
    so use ``shared_tables`` to rewrite a table that an external writer appends to.

    Writes rotate through ``kept_generations`` directories. This bounds storage and lets a slow reader
    finish, as long as fewer than that many newer generations are started in the meantime.
    """

    name: str
    root: str
    schema: StructType
    kept_generations: int = 4

    @classmethod
    def scratch(cls, workspace: Workspace, name: str, schema: StructType) -> "Table":
        """Return a new, empty table in a workspace."""
        return cls(workspace.table_name(name), workspace.path(name), schema)

    @classmethod
    def over_input(cls, spark: SparkSession, data_dir: str, name: str) -> "Table":
        """Create a table backed by an input table's files, without copying them.

        Call ``replace`` to move it to its own directory before appending to it.
        """
        table = cls.scratch(Workspace(spark), name, INPUT_TABLE_SCHEMAS[name])
        table._declare(spark, input_path(data_dir, name))
        return table

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current data. If the table does not exist, create it over the files in ``root``."""
        self._attach(spark)
        return scan_table(spark, self.name)

    def generation(self, spark: SparkSession) -> int:
        """Return the generation number of the latest completed ``replace``, or 0 if there is none."""
        return self._live(spark)[0]

    def replace(
        self, df: DataFrame, generation: int | None = None, stored_at: str | None = None
    ) -> None:
        """Atomically overwrite the table with ``df``.

        If ``df`` is already stored in the flat directory ``stored_at`` and matches the table schema, its
        files are copied instead of rewritten.
        """
        spark = df.sparkSession
        # After an interrupted run, the catalog may still point at the directory about to be overwritten.
        current_generation, active_dir = self._attach(spark)
        next_slot = int(active_dir.rpartition("/")[2]) + 1 if current_generation else 0
        next_dir = (
            f"{self.root}/{GENERATIONS_DIR}/{next_slot % max(self.kept_generations, 2)}"
        )
        schema_matches = df.schema.simpleString() == self.schema.simpleString()
        if (
            stored_at
            and schema_matches
            and not FileSystemClient(spark).glob(f"{stored_at}/*/*")
        ):
            _write_snapshot_by_copy(df, stored_at, next_dir)
        else:
            write_snapshot(conform_to_schema(df, self.schema), next_dir)
        FileSystemClient(spark).touch(
            f"{next_dir}/{_GENERATION_MARKER_PREFIX}{generation or current_generation + 1}"
        )
        self._attach(spark)

    def insert(self, df: DataFrame) -> None:
        """Append ``df`` non-atomically. Use only when a retry can identify the rows already written."""
        self._attach(df.sparkSession)
        conform_to_schema(df, self.schema).write.insertInto(self.name)

    def append_batch(self, df: DataFrame, batch_id: str) -> bool:
        """Atomically append the rows of ``df`` not yet written for ``batch_id`` since the last ``replace``.

        Retries are idempotent, and a batch that has grown appends only its new rows. A batch missing a
        previously written row is rejected, since a corrected row would coexist with its old version.
        Returns whether rows were appended. The commit is a single directory rename, which is atomic on
        HDFS and similar file systems.
        """
        spark = df.sparkSession
        df = conform_to_schema(df, self.schema)
        fs = FileSystemClient(spark)
        _, active_dir = self._attach(spark)
        if get_table_location(spark, self.name) != active_dir:
            raise ValueError(
                f"{self.name} lies outside {self.root}; replace it once to move it"
            )
        if (
            new_df := self._rest_of_batch(
                df, batch_id, fs.glob(f"{active_dir}/batch-{batch_id}/*")
            )
        ) is None:
            return False
        staging_dir = f"{self.root}/_draft"
        write_snapshot(new_df, staging_dir)
        fs.rename(staging_dir, f"{active_dir}/batch-{batch_id}/{uuid.uuid4().hex}")
        spark.catalog.refreshTable(self.name)
        return True

    def _rest_of_batch(
        self, df: DataFrame, batch_id: str, part_paths: list[str]
    ) -> DataFrame | None:
        """Return the rows of ``df`` not yet stored in ``part_paths``, or None if the batch is unchanged."""
        if not part_paths:
            return df
        stored_df = df.sparkSession.read.schema(self.schema).parquet(*part_paths)
        fingerprints = [
            frame.agg(count("*"), checksum(*self.schema.names)).first()
            for frame in (stored_df, df)
        ]
        if fingerprints[0] == fingerprints[1]:
            return None
        if not stored_df.exceptAll(df).isEmpty():
            raise StagingValidationError(
                f"the batch {batch_id} has come again without some of its rows"
            )
        return df.exceptAll(stored_df)

    def _live(self, spark: SparkSession) -> tuple[int, str]:
        """Return the latest generation number and its directory."""
        fs = FileSystemClient(spark)
        markers = fs.glob(
            f"{self.root}/{GENERATIONS_DIR}/*/{_GENERATION_MARKER_PREFIX}*"
        )
        parsed_markers = [
            marker.rpartition(f"/{_GENERATION_MARKER_PREFIX}") for marker in markers
        ]
        initial_generation = 0, fs.qualify(self.root)
        return max(
            ((int(number), path) for path, _, number in parsed_markers),
            default=initial_generation,
        )

    def _declare(self, spark: SparkSession, location: str) -> None:
        ensure_table(
            spark, self.name, self.schema, location, recursiveFileLookup="true"
        )

    def _attach(self, spark: SparkSession) -> tuple[int, str]:
        """Sync the catalog to the latest generation, and return its number and directory."""
        if FileSystemClient(spark).glob(f"{self.root}/{MANIFESTS_DIR}/*.json"):
            raise ValueError(
                f"{self.name} is kept day by day since an upsert, and needs a DailyTable"
            )
        generation, active_dir = self._live(spark)
        if not generation and not spark.catalog.tableExists(self.name):
            validate_file_schema(spark, active_dir, self.schema)
        self._declare(spark, active_dir)
        if generation:
            set_table_location(spark, self.name, active_dir)
        return generation, active_dir


def _write_snapshot_by_copy(df: DataFrame, stored_at: str, path: str) -> None:
    """Write a snapshot without decoding rows: write a schema-only file, then copy the files Spark reads."""
    spark = df.sparkSession
    write_snapshot(df.limit(0), path)
    file_name = relative_path(
        col("path"), f"{FileSystemClient(spark).qualify(stored_at)}/"
    )
    plan_df = spark.read.load(stored_at, "binaryFile").select(
        file_name.alias("path"), file_name.alias("target")
    )
    copy_files(plan_df, stored_at, path)


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata."""
    query = "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
    ((metadata_json,),) = spark.sql(query, {"name": name}).collect()
    return json.loads(metadata_json)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's fully qualified location from the catalog."""
    return FileSystemClient(spark).qualify(describe_table(spark, name)["location"])


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Point an external table at ``location``, leaving its old files untouched."""
    location = FileSystemClient(spark).qualify(location)
    if get_table_location(spark, name) != location:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
            {"name": name, "folder": location},
        )


def load_staging(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create or overwrite the staging table with ``df``, and return the stored data."""
    ensure_database(df.sparkSession, name)
    df.write.mode("overwrite").option("path", location).saveAsTable(
        name, format="parquet"
    )
    return scan_table(df.sparkSession, name)
