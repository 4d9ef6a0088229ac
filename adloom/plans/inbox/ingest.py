"""Twice-daily ingestion from the inbox through staging, lake and flat copy to the warehouse. Archiving runs last."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from adloom.functions.paths import base_name, build_target_key
from adloom.operators.promotion import Mode, promote
from adloom.operators.tasks import spread
from adloom.operators.versions import get_max_row_per_key
from adloom.plans.actions.warehouse import Warehouse, publish_export
from adloom.plans.inbox.layout import (
    ARCHIVE_PREFIX,
    FLAT_PREFIX,
    INBOX_PREFIX,
    LAKE_PREFIX,
    LANDED_PREFIX,
    NAME_PREFIX,
    load_inbox_archives,
    is_archive,
)
from adloom.plans.inbox.parse import (
    ActionLake,
    prune_for_cache,
    parse_archives,
    rejects,
    valid_lines,
)
from adloom.schemas import ACTION_TABLE_SCHEMA, conform_to_schema
from adloom.sinks.daily_tables import DailyTable
from adloom.sinks.datasets import flatten_partitions, write_snapshot
from adloom.sinks.files import copy_files, move_files
from adloom.sources.files import list_files, to_stored_files
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace, cached, materialize


@dataclass(frozen=True)
class IngestSpec:
    """Paths, tables and settings for the ingestion job.

    Processed files are moved, never deleted, so each archive folder has to be in the same store as
    its source folder. ``inbox_archive`` is needed only if the inbox is in another store.

    ``mode`` sets how the main table is written: replace it with the whole lake, append each load, or
    upsert the latest delivery of each action. Replacing it with an empty lake requires ``allow_empty``.
    """

    inbox: str
    staging: str
    archive: str
    lake: ActionLake
    flat_copy: str
    warehouse: Warehouse
    name_prefix: str = NAME_PREFIX
    inbox_archive: str | None = None
    mode: Mode = "replace"
    allow_empty: bool = False

    @classmethod
    def below(
        cls, root: str, inbox: str, warehouse: Warehouse, **settings
    ) -> "IngestSpec":
        """Build a spec with the default layout: staging, archive, lake and flat copy under ``root``."""
        staging, archive, lake, flat_copy = (
            f"{root}/{f}"
            for f in (LANDED_PREFIX, ARCHIVE_PREFIX, LAKE_PREFIX, FLAT_PREFIX)
        )
        return cls(
            inbox, staging, archive, ActionLake(lake), flat_copy, warehouse, **settings
        )


def land_files(
    spark: SparkSession,
    inbox: str,
    prefix: str,
    target: str,
    keep_folders: bool = False,
) -> DataFrame:
    """Copy the inbox files whose path starts with ``prefix`` unchanged, and return their listing.

    Each file is copied to its base name, recorded in the ``target`` column. If names collide, only the
    greatest path is copied. ``keep_folders`` preserves the full paths instead, so no file is skipped.
    """
    pending = list_files(spark, inbox, prefix)
    if keep_folders:
        copy_plan = pending.withColumn("target", col("path"))
    else:
        with_target = pending.withColumn("target", base_name(col("path")))
        copy_plan = get_max_row_per_key(with_target, ["target"], ["path"])
    copy_plan = materialize(copy_plan)
    copy_files(copy_plan, inbox, target)
    return copy_plan


def ingest_actions(spark: SparkSession, spec: IngestSpec) -> bool:
    """Ingest pending archives into the main table. Return False if there were none.

    An interrupted run is safe to retry: files are moved out of the inbox and staging last, the lake
    tracks which files it has loaded, and promotion is idempotent.
    """
    delivered = land_files(
        spark, spec.inbox, spec.name_prefix, spec.staging, keep_folders=True
    )
    landed = list_files(spark, spec.staging, spec.name_prefix).filter(
        is_archive(spec.name_prefix)
    )
    # A landed file's modified_at is its copy time, but deliveries are ordered by inbox arrival time.
    arrivals = landed.join(
        delivered.select("path", col("modified_at").alias("arrived_at")), "path", "left"
    )
    staged = materialize(spread(arrivals, "path"))
    if staged.isEmpty():
        return False
    files = staged.withColumn("modified_at", coalesce("arrived_at", "modified_at"))
    load_results = spec.lake.load(to_stored_files(files, spec.staging))
    _promote_loads(spark, spec)

    load_results = materialize(load_results.select("path", "readable"))
    _move_to_archive(
        delivered,
        load_results,
        spec.inbox,
        spec.inbox_archive or spec.archive,
        INBOX_PREFIX,
    )
    _move_to_archive(staged, load_results, spec.staging, spec.archive, LANDED_PREFIX)
    return True


def _promote_loads(spark: SparkSession, spec: IngestSpec) -> None:
    """Promote pending loads from the lake to the main table, in load order."""
    fs = FileSystemClient(spark)
    warehouse = spec.warehouse
    marker_dir = f"{warehouse.root}/_promoted"
    promoted = {
        int(posixpath.basename(marker)) for marker in fs.glob(f"{marker_dir}/*")
    }
    if spec.mode == "replace":
        flatten_partitions(
            spark, spec.lake.actions_folder, ACTION_TABLE_SCHEMA, spec.flat_copy
        )
        publish_export(spark, spec.flat_copy, warehouse, spec.allow_empty)
    for load_no in sorted(set(spec.lake.load_numbers(spark)) - promoted):
        if spec.mode != "replace":
            lines = spec.lake.actions_of_load(spark, load_no)
            actions = (
                _deduplicate_deliveries(lines)
                if spec.mode == "upsert"
                else conform_to_schema(lines, ACTION_TABLE_SCHEMA)
            )
            promote(
                warehouse.stage(actions),
                warehouse.main,
                spec.mode,
                ["action_id"],
                f"load-{load_no}",
            )
        fs.touch(f"{marker_dir}/{load_no}")


def _deduplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``action_id``, keeping the last line from the latest file."""
    delivery_order = ["modified_at", "path", "member", "line_no"]
    versions = lines.select(*delivery_order, *ACTION_TABLE_SCHEMA.names)
    return conform_to_schema(
        get_max_row_per_key(versions, ["action_id"], delivery_order),
        ACTION_TABLE_SCHEMA,
    )


def _move_to_archive(
    listing: DataFrame, load_results: DataFrame, folder: str, archive: str, zone: str
) -> None:
    key = build_target_key(zone, col("path"))
    target = when(col("readable"), key).otherwise(build_target_key("unreadable/", key))
    move_plan = listing.join(load_results, "path").withColumn("target", target)
    move_files(move_plan, folder, archive)


def upsert_archives(archives: DataFrame, warehouse: Warehouse, quarantine: str) -> None:
    """Upsert the actions in ``archives`` into the main table, keeping the latest delivery of each."""
    with cached(prune_for_cache(parse_archives(archives, "modified_at"))) as parsed:
        write_snapshot(rejects(parsed), quarantine)
        staging = warehouse.stage(_deduplicate_deliveries(valid_lines(parsed)))
    promote(staging, warehouse.main, "upsert", ["action_id"])


def action_ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inbox's actions into the published table, and return that table."""
    workspace = Workspace(spark)
    warehouse = Warehouse.scratch(
        workspace, DailyTable.over_input(spark, data_dir, "action_main")
    )
    upsert_archives(
        load_inbox_archives(spark, data_dir), warehouse, workspace.path("quarantine")
    )
    return warehouse.main.read(spark)
