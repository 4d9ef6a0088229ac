"""Register external catalog tables over existing Parquet files.

Spark's in-memory catalog only lasts for the session, so table locations are also saved as JSON manifests.
A later session can restore the same tables from them without a metastore. Data files are never modified.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from adloom.schemas import ACTION_TABLE_SCHEMA, BONUS_EXPORT_SCHEMA, LEDGER_SCHEMA
from adloom.sinks.daily_tables import ensure_daily_table
from adloom.sinks.tables import Table, get_table_location
from adloom.sources.tables import validate_file_schema
from adloom.storage.folders import FileSystemClient


@dataclass(frozen=True)
class TableLocations:
    """Storage locations of a database's tables. 'actions' is partitioned by ``action_date``."""

    database: str
    ledger: str
    actions: str
    snapshot: str

    def ledger_table(self) -> Table:
        """Return the ledger as the ``Table`` that the bonus export expects."""
        return Table(f"{self.database}.ledger", self.ledger, LEDGER_SCHEMA)


def adopt_tables(
    spark: SparkSession, locations: TableLocations, catalog_dir: str | None = None
) -> None:
    """Register any missing tables, and refresh metadata to pick up new files and partitions.

    A missing directory yields an empty table. Raises an error if files do not match the table schema or
    a table is already registered at a different location.
    """
    fs = FileSystemClient(spark)
    database, *paths = asdict(locations).values()
    qualified_locations = TableLocations(database, *map(fs.qualify, paths))
    manifest_path = f"{catalog_dir or default_catalog_folder(spark)}/{database}.json"
    if fs.exists(manifest_path) and json.loads(fs.read_note(manifest_path)) != asdict(
        qualified_locations
    ):
        raise ValueError(f"{manifest_path} declares {database} over other folders")
    validate_file_schema(spark, qualified_locations.ledger, LEDGER_SCHEMA)
    validate_file_schema(spark, qualified_locations.snapshot, BONUS_EXPORT_SCHEMA)
    validate_file_schema(
        spark, qualified_locations.actions, StructType(ACTION_TABLE_SCHEMA.fields[:-1])
    )
    for entry in fs.glob(f"{qualified_locations.actions}/[^_.]*"):
        if not entry.startswith(f"{qualified_locations.actions}/action_date="):
            raise ValueError(
                f"{entry} is no folder of a day, so its rows would not be read"
            )
    _declare(spark, qualified_locations)
    if not fs.exists(manifest_path):
        fs.write_note(manifest_path, json.dumps(asdict(qualified_locations)))


def restore_tables(spark: SparkSession, catalog_dir: str | None = None) -> None:
    """Register all tables from the manifests that earlier sessions saved with ``adopt_tables``."""
    fs = FileSystemClient(spark)
    for manifest_path in fs.glob(
        f"{catalog_dir or default_catalog_folder(spark)}/*.json"
    ):
        _declare(spark, TableLocations(**json.loads(fs.read_note(manifest_path))))


def default_catalog_folder(spark: SparkSession) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/adloom-catalog"


def _declare(spark: SparkSession, locations: TableLocations) -> None:
    actions_table = f"{locations.database}.actions"
    locations.ledger_table().read(spark)
    Table(
        f"{locations.database}.snapshot", locations.snapshot, BONUS_EXPORT_SCHEMA
    ).read(spark)
    ensure_daily_table(spark, actions_table, ACTION_TABLE_SCHEMA, locations.actions)
    for name in ("ledger", "actions", "snapshot"):
        actual_location = get_table_location(spark, f"{locations.database}.{name}")
        if not f"{actual_location}/".startswith(f"{getattr(locations, name)}/"):
            raise ValueError(
                f"{locations.database}.{name} is already declared over {actual_location}"
            )
    if FileSystemClient(spark).exists(locations.actions):
        spark.catalog.recoverPartitions(actions_table)
    spark.catalog.refreshTable(actions_table)
