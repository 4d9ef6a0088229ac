"""Daily export of unsent bonus rows to a snapshot table and a dated partner file."""

import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.plans.bonus.ledger import record_delivered
from adloom.plans.bonus.selection import (
    PartnerConfig,
    load_feed_and_ledger,
    parse_posting_date,
    find_undated_rows,
    unsent_rows,
)
from adloom.schemas import BONUS_EXPORT_SCHEMA, LEDGER_SCHEMA
from adloom.sinks.datasets import write_snapshot
from adloom.sinks.partner_files import write_feed
from adloom.sinks.tables import Table, set_table_location
from adloom.sources.partner_files import read_partner_lines
from adloom.sources.tables import ensure_table, read_input, scan_table
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace, cached


@dataclass(frozen=True)
class ExportSpec:
    """Input and output locations of an export.

    ``output_root`` contains the 'snapshot', 'rejects' and 'files' (partner files) directories.
    """

    feed_table: str
    ledger: Table
    snapshot_table: str
    output_root: str
    partner: PartnerConfig = PartnerConfig()

    @property
    def snapshot_folder(self) -> str:
        return f"{self.output_root}/snapshot"

    @property
    def files_root(self) -> str:
        return f"{self.output_root}/files"


def export_feed(
    spark: SparkSession, start: date, end: date, run_date: date, spec: ExportSpec
) -> DataFrame:
    """Overwrite the snapshot and the run date's file with the unsent rows, and return the snapshot.

    The file is generated from the stored snapshot, so the two are always consistent. ``run_date``
    only determines the file name. The ledger is created if missing, but never modified. A single
    scan of the feed reads both the rows in the window and those without a valid date.
    """
    feed = scan_table(spark, spec.feed_table)
    partner = spec.partner
    in_scope = partner.covers_publisher() & (
        partner.covers_days(start, end) | parse_posting_date().isNull()
    )
    with cached(feed.filter(in_scope)) as filtered_df:
        write_snapshot(find_undated_rows(filtered_df), f"{spec.output_root}/rejects")
        write_snapshot(
            unsent_rows(filtered_df, spec.ledger.read(spark), start, end, partner),
            spec.snapshot_folder,
        )
    snapshot = _read_snapshot(spark, spec)
    write_feed(
        snapshot, spec.files_root, run_date, partner.file_suffix, partner.preamble
    )
    return snapshot


def deliver_feed(
    spark: SparkSession, start: date, end: date, run_date: date, spec: ExportSpec
) -> None:
    """Export the feed and, once the file is complete, record its orders in the ledger.

    A run interrupted during the ledger update is first recovered from its snapshot. Each run date
    is delivered only once, because a re-export would overwrite its file with one that omits the
    orders already recorded.
    """
    fs = FileSystemClient(spark)
    delivered_dir = f"{spec.snapshot_folder}/_delivered"
    recorded_dir = f"{spec.output_root}/_recorded"

    def commit_pending_deliveries() -> None:
        for marker in fs.glob(f"{delivered_dir}/*"):
            record_delivered(_read_snapshot(spark, spec), spec.ledger)
            fs.rename(marker, f"{recorded_dir}/{posixpath.basename(marker)}")

    commit_pending_deliveries()
    if not fs.exists(f"{recorded_dir}/{run_date}"):
        export_feed(spark, start, end, run_date, spec)
        fs.touch(f"{delivered_dir}/{run_date}")
        commit_pending_deliveries()


def _read_snapshot(spark: SparkSession, spec: ExportSpec) -> DataFrame:
    ensure_table(spark, spec.snapshot_table, BONUS_EXPORT_SCHEMA, spec.snapshot_folder)
    set_table_location(spark, spec.snapshot_table, spec.snapshot_folder)
    return scan_table(spark, spec.snapshot_table)


def _build_export_spec(spark: SparkSession, data_dir: str, ledger: Table) -> ExportSpec:
    workspace = Workspace(spark)
    feed_table = Table.over_input(spark, data_dir, "bonus_feed")
    return ExportSpec(
        feed_table.name, ledger, workspace.table_name("bonus_export"), workspace.root
    )


def bonus_feed_export(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 2, 1),
    end: date = date(2021, 4, 1),
) -> DataFrame:
    """Export the unsent bonus rows and return the stored snapshot."""
    spec = _build_export_spec(
        spark, data_dir, Table.over_input(spark, data_dir, "bonus_transmitted")
    )
    return export_feed(spark, start, end, run_date=end, spec=spec)


def bonus_partner_file(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 1, 29),
    end: date = date(2021, 3, 1),
) -> DataFrame:
    """Write only the partner file and return its lines."""
    partner = PartnerConfig()
    unsent_df = unsent_rows(*load_feed_and_ledger(spark, data_dir), start, end, partner)
    path = write_feed(
        unsent_df, Workspace(spark).root, end, partner.file_suffix, partner.preamble
    )
    return read_partner_lines(spark, path, len(partner.preamble))


def bonus_ledger_append(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 2, 1),
    end: date = date(2021, 4, 1),
) -> DataFrame:
    """Deliver an export and return the ledger with the delivered orders appended."""
    ledger = Table.scratch(Workspace(spark), "ledger", LEDGER_SCHEMA)
    ledger.insert(read_input(spark, data_dir, "bonus_transmitted"))
    deliver_feed(
        spark,
        start,
        end,
        run_date=end,
        spec=_build_export_spec(spark, data_dir, ledger),
    )
    return ledger.read(spark)
