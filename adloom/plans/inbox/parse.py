"""Idempotent loading of action files into the lake from archives, plain files or extracted members."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, to_date, when

from adloom.operators.archives import (
    read_plain_blocks,
    read_stored_blocks,
    read_text_blocks,
)
from adloom.operators.joins import join_summary
from adloom.operators.records import parse_records
from adloom.plans.inbox.layout import ACTION_FILE_SUFFIX, load_inbox_archives
from adloom.schemas import (
    ACTION_SCHEMA,
    ACTION_TABLE_SCHEMA,
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP_NTZ,
    conform_to_schema,
    build_schema,
)
from adloom.sinks.datasets import store_snapshot
from adloom.sinks.loads import (
    append_load,
    finish_loads,
    list_finished_loads,
    read_load_rows,
)
from adloom.sources.files import compute_checksums, list_files, to_stored_files
from adloom.sources.tables import read_dataset
from adloom.storage.workspace import Workspace, cached, materialize

_LINEAGE_SCHEMA = build_schema(path=STRING, member=STRING, line_no=BIGINT)
LAKE_SCHEMA = build_schema(_LINEAGE_SCHEMA, ACTION_TABLE_SCHEMA)
QUARANTINE_SCHEMA = build_schema(
    _LINEAGE_SCHEMA, line=STRING, reason=STRING, error=STRING
)
LOADED_ARCHIVES_SCHEMA = build_schema(path=STRING, sha256=STRING, readable=BOOLEAN)

_DELIVERED_ROWS_SCHEMA = build_schema(
    LAKE_SCHEMA, modified_at=TIMESTAMP_NTZ, load_no=BIGINT
)
_NUMBERED_ARCHIVES_SCHEMA = build_schema(LOADED_ARCHIVES_SCHEMA, load_no=BIGINT)


def parse_archives(archives: DataFrame, *carried: str) -> DataFrame:
    """Parse archives into one row per member, per data line and per unreadable archive.

    Data lines have a ``line_no``, and rejected rows have a ``reason``. The archive's ``path`` and
    ``carried`` columns are passed through to every row.
    """
    return _parse_blocks(read_text_blocks(archives, ACTION_FILE_SUFFIX, carried))


def parse_plain_files(files: DataFrame, *carried: str) -> DataFrame:
    """Parse plain or gzipped action files of any name, with the same output as ``parse_archives``."""
    return _parse_blocks(read_plain_blocks(files, carried))


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    parsed = parse_records(blocks, ACTION_SCHEMA, required=("action_id", "action_ts"))
    reason = when(col("error").isNotNull(), "unreadable_archive").otherwise(
        col("reason")
    )
    return parsed.withColumns({"reason": reason, "action_date": to_date("action_ts")})


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid action rows from the output of ``parse_archives``."""
    return parsed.filter(col("line_no").isNotNull() & col("reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines and unreadable archives from the output of ``parse_archives``."""
    return conform_to_schema(
        parsed.filter(col("reason").isNotNull()), QUARANTINE_SCHEMA
    )


def prune_for_cache(parsed: DataFrame) -> DataFrame:
    """Drop the parsed columns and raw line text that neither ``valid_lines`` nor ``rejects`` needs."""
    rejected_text = when(col("reason").isNotNull(), col("line"))
    return parsed.withColumn("line", rejected_text).drop(
        "depth", "size_bytes", "sha256", "piece"
    )


@dataclass(frozen=True)
class ActionLake:
    """A lake of actions partitioned by date, with a quarantine and a manifest of loaded archives."""

    root: str

    @property
    def actions_folder(self) -> str:
        return f"{self.root}/actions"

    def actions(self, spark: SparkSession) -> DataFrame:
        return read_dataset(spark, self.actions_folder, LAKE_SCHEMA)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_dataset(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA)

    def archives(self, spark: SparkSession) -> DataFrame:
        return read_dataset(spark, f"{self.root}/archives", LOADED_ARCHIVES_SCHEMA)

    def load_numbers(self, spark: SparkSession) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(map(int, list_finished_loads(spark, self.root)))

    def actions_of_load(self, spark: SparkSession, load_no: int) -> DataFrame:
        """Return the rows added by one load, with the ``modified_at`` of their source files.

        Reads only that load's files, falling back to a lake scan if they have been compacted.
        """
        actions = read_load_rows(
            spark, self.root, load_no, "actions", _DELIVERED_ROWS_SCHEMA
        )
        if actions is None:
            actions = read_dataset(spark, self.actions_folder, _DELIVERED_ROWS_SCHEMA)
        return actions.filter(col("load_no") == load_no).drop("load_no")

    def load(
        self, files: DataFrame, parse: Callable[..., DataFrame] = parse_archives
    ) -> DataFrame:
        """Load any new files, and return the ``readable`` status of every input file.

        Files are identified by path and checksum, so identical content at a new path is loaded again,
        as is a corrected file at an existing path. Late-arriving files only append to their date
        partitions. Only files at previously loaded paths are read twice, as they must be hashed first.
        """
        spark = files.sparkSession
        finish_loads(spark, self.root)
        loaded = self.archives(spark)
        if self.load_numbers(spark):
            loaded_paths = files.select("path").join(loaded, "path", "left_semi")
            files_to_hash = join_summary(files, loaded_paths, ["path"], "left_semi")
            loaded = materialize(
                compute_checksums(files_to_hash)
                .select("path", "sha256")
                .join(loaded, ["path", "sha256"])
            )
            files = join_summary(files, loaded.select("path"), ["path"], "left_anti")
        if files.select("path").isEmpty():
            return loaded
        return loaded.unionByName(self._append(parse(files, "modified_at")))

    def load_folder(self, spark: SparkSession, folder: str) -> DataFrame:
        """Recursively ``load`` every file under ``folder`` as a plain or gzipped action file."""
        return self.load(
            to_stored_files(materialize(list_files(spark, folder)), folder),
            parse_plain_files,
        )

    def load_members(self, members: DataFrame) -> None:
        """Load the action files extracted by an unzip job, using '<archive>/<member>' as their path."""
        spark = members.sparkSession
        finish_loads(spark, self.root)
        action_members = members.filter(col("member").endswith(ACTION_FILE_SUFFIX))
        files = action_members.withColumn("path", concat_ws("/", "path", "member"))
        new_files = files.join(self.archives(spark), ["path", "sha256"], "left_anti")
        if not new_files.select("path").isEmpty():
            self._append(
                _parse_blocks(read_stored_blocks(new_files)).withColumn(
                    "modified_at", lit(None)
                )
            )

    def _append(self, parsed: DataFrame) -> DataFrame:
        """Commit parsed files as the next load, and return their manifest entries."""
        spark = parsed.sparkSession
        load_no = len(self.load_numbers(spark)) + 1
        with cached(prune_for_cache(parsed)) as pruned:
            batch = pruned.withColumn("load_no", lit(load_no))
            checksum_rows = batch.filter(isnotnull("file_sha256"))
            manifest_entries = checksum_rows.withColumns(
                {"sha256": col("file_sha256"), "readable": isnull("error")}
            )
            outputs = {
                "actions": conform_to_schema(
                    valid_lines(batch), _DELIVERED_ROWS_SCHEMA
                ),
                "quarantine": rejects(batch),
                "archives": conform_to_schema(
                    manifest_entries, _NUMBERED_ARCHIVES_SCHEMA
                ),
            }
            append_load(
                spark,
                self.root,
                outputs,
                {"actions": ["action_date"]},
                load_no,
                indexed=True,
            )
        manifest = read_dataset(
            spark, f"{self.root}/archives", _NUMBERED_ARCHIVES_SCHEMA
        )
        return manifest.filter(col("load_no") == load_no).drop("load_no")


def action_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's action files into a new lake, and return its rows with lineage columns."""
    lake = ActionLake(Workspace(spark).root)
    lake.load(load_inbox_archives(spark, data_dir))
    return lake.actions(spark)


def action_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their lineage and rejection reason, for the vendor to fix."""
    parsed = parse_archives(load_inbox_archives(spark, data_dir))
    quarantined = store_snapshot(rejects(parsed), Workspace(spark).path("quarantine"))
    return quarantined.filter(col("line_no").isNotNull()).drop("error")
