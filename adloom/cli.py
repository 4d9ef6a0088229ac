"""Command-line interface for the scheduled jobs. Each runs as one Spark application and is safe to rerun.

A SOURCE is a catalog table name or, if it contains a '/', the path to a Parquet directory.
The exit status is 0 on success, and 1 if the job or a quality check fails.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adloom.catalog import discover_queries
from adloom.functions.predicates import in_date_range
from adloom.operators.promotion import Mode
from adloom.plans.actions.erasure import erase_users
from adloom.plans.actions.lake import compact_lake, merge_exports
from adloom.plans.actions.warehouse import Warehouse, publish_export
from adloom.plans.adoption import TableLocations, adopt_tables, restore_tables
from adloom.plans.bonus.catchup import catch_up_exports
from adloom.plans.bonus.export import ExportSpec, deliver_feed, export_feed
from adloom.plans.bonus.ledger import compact_ledger, rebuild_ledger
from adloom.plans.bonus.selection import PartnerConfig
from adloom.plans.channels.checks import check_channel_quality
from adloom.plans.channels.results import (
    summarize_failures_by_channel,
    report_stored_results,
    get_suite_channels,
)
from adloom.plans.history.backfill import load_history, refresh_actions
from adloom.plans.inbox.ingest import IngestSpec, ingest_actions
from adloom.plans.inbox.layout import NAME_PREFIX
from adloom.plans.inbox.parse import ActionLake
from adloom.plans.spend import DAILY_SPEND_SCHEMA, publish_spend
from adloom.schemas import ACTION_TABLE_SCHEMA, LEDGER_SCHEMA
from adloom.sinks.daily_tables import DailyTable
from adloom.sinks.datasets import write_snapshot
from adloom.sinks.tables import Table
from adloom.sinks.transfers import transfer_files
from adloom.sources.suites import load_suites
from adloom.sources.tables import scan_table

Options = argparse.Namespace

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_SOURCE_ARG = {"required": True, "metavar": "SOURCE"}
_TABLE_ARG = {"required": True, "metavar": "TABLE"}
_SKIP_IDENTICAL_ARG = {
    "action": "store_true",
    "help": "write only the files of which there is no equal copy yet",
}
_FOLDER_ARG = {"required": True, "metavar": "FOLDER"}


def run_export(spark: SparkSession, options: Options) -> None:
    """Export bonus rows not yet in the ledger to a snapshot table and a dated partner file."""
    _read_source(spark, options.feed).createOrReplaceTempView("adloom_feed")
    spec = ExportSpec(
        "adloom_feed",
        _build_ledger_table(options),
        options.snapshot,
        options.output_root,
        _build_partner(options),
    )
    job = deliver_feed if options.record else export_feed
    job(spark, options.start, options.end, options.run_date, spec)


def run_catch_up(spark: SparkSession, options: Options) -> None:
    """Backfill missed daily exports and record their orders in the ledger."""
    feed_df = _read_source(spark, options.feed)
    run_range = (options.first_run, options.last_run)
    catch_up_exports(
        feed_df,
        _build_ledger_table(options),
        *run_range,
        options.output_root,
        _build_partner(options),
    )


def run_ledger_compaction(spark: SparkSession, options: Options) -> None:
    """Compact the ledger to one row per order."""
    compact_ledger(spark, _build_ledger_table(options))


def run_ledger_rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild a lost ledger from the orders in the delivered partner files."""
    rebuild_ledger(spark, options.files, _build_ledger_table(options))


def run_ingest(spark: SparkSession, options: Options) -> None:
    """Load the vendor's zipped action files into the lake and the main table, and archive them."""
    warehouse = _build_warehouse(spark, options, by_day=options.mode == "upsert")
    spec_kwargs = {
        name: getattr(options, name)
        for name in ("name_prefix", "inbox_archive", "mode")
    }
    if not ingest_actions(
        spark, IngestSpec.below(options.root, options.inbox, warehouse, **spec_kwargs)
    ):
        print("No archive is waiting.")


def run_transfer(spark: SparkSession, options: Options) -> None:
    """Clear the destination, copy all files matching a prefix to it, and verify each copy against its source."""
    receipts_df = transfer_files(
        spark, options.source, options.prefix, options.destination, options.keep_equal
    )
    if options.receipts:
        write_snapshot(receipts_df, options.receipts)
    print(f"Verified {receipts_df.count()} files.")


def run_publish(spark: SparkSession, options: Options) -> None:
    """Atomically replace the main actions table with a Parquet export."""
    if not publish_export(
        spark,
        options.export,
        _build_warehouse(spark, options),
        keep_equal=options.keep_equal,
    ):
        print("The export has no rows.")


def run_erasure(spark: SparkSession, options: Options) -> None:
    """Erase users from action directories and tables, including their retained earlier versions."""
    tables = {
        name: DailyTable(name, root, ACTION_TABLE_SCHEMA)
        for name, root in options.table
    }
    stores = {path: path for path in options.folder} | tables
    daily_stats_df = erase_users(
        _read_source(spark, options.users), stores, options.copies
    )
    for store, erased_count in (
        daily_stats_df.groupBy("store").sum("erased_rows").orderBy("store").collect()
    ):
        print(f"{store}: erased {erased_count} rows")


def run_file_load(spark: SparkSession, options: Options) -> None:
    """Load unzipped action files into a lake, skipping files that are already loaded."""
    lake = ActionLake(options.lake)
    if options.files:
        lake.load_folder(spark, options.files)
    else:
        lake.load_members(_read_source(spark, options.members))


def run_adoption(spark: SparkSession, options: Options) -> None:
    """Register the ledger, action lake and export snapshot directories as tables for all sessions."""
    table_roots = options.ledger_root, options.actions_root, options.snapshot_root
    adopt_tables(spark, TableLocations(options.database, *table_roots), options.catalog)


def run_spend(spark: SparkSession, options: Options) -> None:
    """Overwrite the daily spend table for TV, digital channels and affiliates."""
    source_dfs = [
        _read_source(spark, source)
        for source in (options.spots, options.facts, options.feed)
    ]
    mart = Table(options.mart, f"{options.root}/mart", DAILY_SPEND_SCHEMA)
    publish_spend(*source_dfs, mart, f"{options.root}/quarantine")


def run_history_load(spark: SparkSession, options: Options) -> None:
    """Backfill daily partitions of the spot lake, then the action lake, from the vendor's history."""
    spots_df = _read_source(spark, options.spots)
    actions_df = _read_source(spark, options.actions)
    daily_stats_df = load_history(
        spots_df, actions_df, options.lake, options.start, options.end
    )
    daily_stats_df.groupBy("dataset").agg(
        F.sum("loaded_rows"), F.sum("rejected_rows")
    ).show()


def run_refresh(spark: SparkSession, options: Options) -> None:
    """Reload only the action lake partitions affected by the vendor's recent exports."""
    reloaded_days = refresh_actions(
        _read_source(spark, options.actions), options.lake, options.exported_since
    )
    print(f"Reloaded {len(reloaded_days)} days.")


def run_merge(spark: SparkSession, options: Options) -> None:
    """Merge exports into a deduplicated action lake, rewriting only the partitions that change."""
    is_recent = in_date_range(col("exported_at"), options.exported_since, None)
    days = merge_exports(
        _read_source(spark, options.actions).filter(is_recent),
        options.lake,
        options.quarantine,
    )
    print(f"Rewrote {len(days)} days.")


def run_lake_compaction(spark: SparkSession, options: Options) -> None:
    """Compact the daily lake partitions that frequent loads have split into small files."""
    schema = spark.read.parquet(options.lake).schema
    daily_stats_df = compact_lake(spark, options.lake, schema, options.day_column)
    daily_stats_df.agg(F.sum("files_before"), F.sum("files_after")).show()


def run_checks(spark: SparkSession, options: Options) -> int:
    """Run each channel's quality check suite and store the results. Fails unless all channels pass."""
    facts_df = _read_source(spark, options.facts)
    results_df = check_channel_quality(
        facts_df, options.suites, options.output_root, options.channel
    )
    expected_channels = options.channel or get_suite_channels(
        load_suites(spark, options.suites)
    )
    return _print_channel_statuses(
        summarize_failures_by_channel(results_df, expected_channels)
    )


def run_failure_report(spark: SparkSession, options: Options) -> int:
    """Report on the stored results of previous quality checks. Fails unless all channels pass."""
    failed_df, report_df = report_stored_results(
        spark, options.output_root, options.suites, options.channel
    )
    if options.failed_checks:
        write_snapshot(failed_df, options.failed_checks)
    return _print_channel_statuses(report_df)


def _print_channel_statuses(status_df: DataFrame) -> int:
    rows = status_df.orderBy("channel").collect()
    for row in rows:
        print(f"{row.channel}: {row.verdict} {row.failed_constraints}".rstrip())
    return int(any(row.verdict != "passing" for row in rows))


def run_query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a directory of input tables, and write or show its result."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        write_snapshot(result_df, options.output)
    else:
        result_df.show()


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(source) if "/" in source else scan_table(spark, source)


def _build_warehouse(
    spark: SparkSession, options: Options, by_day: bool = False
) -> Warehouse:
    """Build the warehouse. After its first upsert, the main table stays partitioned by day in every mode."""
    table_args = options.main, f"{options.root}/main", ACTION_TABLE_SCHEMA
    table_cls = (
        DailyTable if by_day or DailyTable(*table_args).generation(spark) else Table
    )
    return Warehouse(
        f"{options.root}/warehouse", options.staging, table_cls(*table_args)
    )


def _build_ledger_table(options: Options) -> Table:
    return Table(options.ledger, options.ledger_root, LEDGER_SCHEMA)


def _build_partner(options: Options) -> PartnerConfig:
    partner_args = (
        options.first_day,
        options.lookback_days,
        options.account_id,
        options.sub_id,
    )
    return PartnerConfig(tuple(options.publishers), *partner_args)


def _build_ledger_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--ledger", **_TABLE_ARG, help="the orders already sent; created if missing"
    )
    parser.add_argument(
        "--ledger-root",
        **_FOLDER_ARG,
        help="holds the ledger's files, if it has any yet",
    )
    return parser


def _build_feed_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_ledger_parser()])
    parser.add_argument("--feed", **_SOURCE_ARG, help="the bonus rows")
    parser.add_argument("--output-root", **_FOLDER_ARG)
    group = parser.add_argument_group("the agreement with the partner")
    group.add_argument(
        "--publishers",
        type=int,
        nargs="+",
        default=PartnerConfig.publishers,
        metavar="ID",
    )
    group.add_argument(
        "--first-day",
        **_DATE_ARG,
        default=PartnerConfig.first_day,
        help="nothing older is sent",
    )
    group.add_argument(
        "--lookback-days", type=int, default=PartnerConfig.lookback_days, metavar="N"
    )
    group.add_argument(
        "--account-id", type=int, default=PartnerConfig.account_id, metavar="ID"
    )
    group.add_argument("--sub-id", type=int, default=PartnerConfig.sub_id, metavar="ID")
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``run``."""
    formatter_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="adloom", description=__doc__, **formatter_kwargs
    )
    parser.add_argument(
        "--catalog",
        metavar="FOLDER",
        help="keeps adopted tables; by default the warehouse",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **kwargs,
        )
        subparser.set_defaults(run=handler)
        return subparser

    export = add_command("export-feed", run_export, _build_feed_parser())
    export.add_argument(
        "--snapshot", **_TABLE_ARG, help="shows the rows of the latest export"
    )
    export.add_argument(
        "--start",
        **_DATE_ARG,
        required=True,
        help="the lookback reaches back from here",
    )
    export.add_argument(
        "--end", **_DATE_ARG, required=True, help="the first day that is left out"
    )
    export.add_argument(
        "--run-date", **_DATE_ARG, required=True, help="names the partner's file"
    )
    export.add_argument(
        "--record", action="store_true", help="add the sent orders to the ledger"
    )

    catch_up = add_command("catch-up", run_catch_up, _build_feed_parser())
    catch_up.add_argument("--first-run", **_DATE_ARG, required=True)
    catch_up.add_argument("--last-run", **_DATE_ARG, required=True)

    add_command("compact-ledger", run_ledger_compaction, _build_ledger_parser())
    rebuild = add_command("rebuild-ledger", run_ledger_rebuild, _build_ledger_parser())
    rebuild.add_argument(
        "--files", **_FOLDER_ARG, help="holds the partner's dated folders"
    )

    ingest = add_command("ingest-actions", run_ingest)
    ingest.add_argument(
        "--inbox", **_FOLDER_ARG, help="where the vendor puts its files"
    )
    ingest.add_argument(
        "--root", **_FOLDER_ARG, help="holds staging, archive, lake and warehouse"
    )
    ingest.add_argument("--staging", **_TABLE_ARG)
    ingest.add_argument("--main", **_TABLE_ARG)
    ingest.add_argument(
        "--name-prefix", default=NAME_PREFIX, help="how the vendor's names start"
    )
    ingest.add_argument(
        "--inbox-archive", metavar="FOLDER", help="for an inbox in another store"
    )
    ingest.add_argument(
        "--mode", choices=get_args(Mode), default="replace", help="how loads reach main"
    )

    transfer = add_command("transfer-files", run_transfer)
    transfer.add_argument("--source", **_FOLDER_ARG)
    transfer.add_argument(
        "--prefix", default="", help="how the paths below the source start"
    )
    transfer.add_argument(
        "--destination", **_FOLDER_ARG, help="its old files go to '_retired' beside it"
    )
    transfer.add_argument(
        "--receipts",
        metavar="FOLDER",
        help="is replaced by each file's size and digests",
    )
    transfer.add_argument("--keep-equal", **_SKIP_IDENTICAL_ARG)

    publish = add_command("publish-export", run_publish)
    publish.add_argument(
        "--export", **_FOLDER_ARG, help="holds Parquet files, flat or partitioned"
    )
    publish.add_argument("--root", **_FOLDER_ARG, help="as for ingest-actions")
    publish.add_argument("--staging", **_TABLE_ARG)
    publish.add_argument("--main", **_TABLE_ARG)
    publish.add_argument("--keep-equal", **_SKIP_IDENTICAL_ARG)

    erasure = add_command("erase-users", run_erasure)
    erasure.add_argument("--users", **_SOURCE_ARG, help="has the column user_id")
    erasure.add_argument(
        "--folder",
        action="append",
        default=[],
        help="a lake or a flat copy; repeatable",
    )
    erasure.add_argument(
        "--table", action="append", default=[], nargs=2, metavar=("TABLE", "ROOT")
    )
    erasure.add_argument(
        "--copies",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="erased, but not counted",
    )

    load = add_command("load-files", run_file_load)
    load.add_argument(
        "--lake",
        **_FOLDER_ARG,
        help="holds 'actions', 'quarantine' and the record of files",
    )
    input_group = load.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--files", metavar="FOLDER", help="holds plain or gzipped action files"
    )
    input_group.add_argument(
        "--members", metavar="SOURCE", help="the members that an unzip job has stored"
    )

    adoption = add_command("adopt-tables", run_adoption)
    adoption.add_argument(
        "--database", required=True, help="gets the tables ledger, actions and snapshot"
    )
    for table in ("ledger", "actions", "snapshot"):
        adoption.add_argument(f"--{table}-root", **_FOLDER_ARG)

    spend = add_command("publish-spend", run_spend)
    for source in ("spots", "facts", "feed"):
        spend.add_argument(f"--{source}", **_SOURCE_ARG)
    spend.add_argument("--mart", **_TABLE_ARG)
    spend.add_argument("--root", **_FOLDER_ARG, help="holds 'mart' and 'quarantine'")

    history = add_command("load-history", run_history_load)
    history.add_argument("--spots", **_SOURCE_ARG)
    history.add_argument("--actions", **_SOURCE_ARG)
    history.add_argument(
        "--lake", **_FOLDER_ARG, help="holds 'spots', 'actions' and their rejects"
    )
    history.add_argument(
        "--start", **_DATE_ARG, help="the first day to load; by default no limit"
    )
    history.add_argument("--end", **_DATE_ARG, help="the first day that is left out")

    refresh = add_command("refresh-actions", run_refresh)
    refresh.add_argument("--actions", **_SOURCE_ARG)
    refresh.add_argument("--lake", **_FOLDER_ARG, help="as for load-history")
    refresh.add_argument(
        "--exported-since", **_DATE_ARG, required=True, help="the day of the last load"
    )

    merge = add_command("merge-actions", run_merge)
    merge.add_argument("--actions", **_SOURCE_ARG)
    merge.add_argument(
        "--lake", **_FOLDER_ARG, help="holds one folder per day; created if missing"
    )
    merge.add_argument(
        "--quarantine", **_FOLDER_ARG, help="is replaced by the rows without an id"
    )
    merge.add_argument(
        "--exported-since",
        **_DATE_ARG,
        help="the day of the last merge; by default no limit",
    )

    compaction = add_command("compact-lake", run_lake_compaction)
    compaction.add_argument("--lake", **_FOLDER_ARG, help="holds one folder per day")
    compaction.add_argument("--day-column", default="action_date")

    checks = add_command("check-channels", run_checks)
    checks.add_argument("--facts", **_SOURCE_ARG, help="the channels' delivery reports")
    checks.add_argument(
        "--suites", **_FOLDER_ARG, help="holds one <channel>.json per channel"
    )
    checks.add_argument("--output-root", **_FOLDER_ARG)
    checks.add_argument("--channel", nargs="+", help="by default all that have a suite")

    report = add_command("report-failures", run_failure_report)
    report.add_argument(
        "--suites", **_FOLDER_ARG, help="holds one <channel>.json per channel"
    )
    report.add_argument(
        "--output-root",
        **_FOLDER_ARG,
        help="holds the results in 'outputs', and gets 'alerts'",
    )
    report.add_argument("--channel", nargs="+", help="by default all that have a suite")
    report.add_argument(
        "--failed-checks",
        metavar="FOLDER",
        help="is replaced by the failed checks in full",
    )

    queries = discover_queries()
    summaries = [
        f"{name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in queries.items()
    ]
    query = add_command(
        "query", run_query, epilog="\n".join(summaries), **formatter_kwargs
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    query.add_argument(
        "--data-dir", **_FOLDER_ARG, help="holds one <table>.parquet per input table"
    )
    query.add_argument("--output", metavar="FOLDER", help="is replaced by the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    # Let Spark clean up checkpoints once they are no longer referenced.
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    spark = SparkSession.getActiveSession() or builder.appName("adloom").getOrCreate()
    restore_tables(spark, options.catalog)
    return options.run(spark, options) or 0
