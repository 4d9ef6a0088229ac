"""Backfill missed daily exports in a single pass.

Each daily run appends to the ledger that the next one reads, which would suggest one Spark job per
day. However, a row is eligible for a contiguous range of run dates, and an order is sent on the first
date on which any of its rows is eligible. All runs can therefore be computed with one aggregation
and one join.
"""

import posixpath
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, to_date

from adloom.functions.dates import shift_days
from adloom.functions.predicates import in_date_range, in_lookback_window
from adloom.operators.bloom import bloom_prefilter
from adloom.operators.joins import join_skewed
from adloom.operators.ledger import ORDER_KEY, get_sent_keys
from adloom.plans.bonus.ledger import record_delivered
from adloom.plans.bonus.selection import (
    PartnerConfig,
    filter_eligible,
    parse_posting_date,
    project_feed,
)
from adloom.schemas import BONUS_EXPORT_SCHEMA, DATE, LEDGER_SCHEMA, build_schema
from adloom.sinks.datasets import write_partitions
from adloom.sinks.partner_files import write_feeds
from adloom.sinks.tables import Table
from adloom.sources.tables import read_dataset, read_input
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace, cached

SENT_ROWS_SCHEMA = build_schema(build_schema(run_date=DATE), BONUS_EXPORT_SCHEMA)
_ONE_DAY = timedelta(days=1)


def compute_daily_exports(
    feed: DataFrame,
    ledger: DataFrame,
    first_run: date,
    last_run: date,
    partner: PartnerConfig,
) -> DataFrame:
    """Return the rows each daily run from ``first_run`` to ``last_run`` sends, with their ``run_date``.

    A run covers the previous day plus the lookback, and only sees rows loaded before its run date.
    Rows with a null order id are never recorded in the ledger, so every run covering them resends them.
    """
    in_window = in_lookback_window(
        col("posting_date"), first_run - _ONE_DAY, last_run, partner.lookback_days
    )
    eligible_from = shift_days(greatest(parse_posting_date(), to_date("loaded_at")), 1)
    eligible_until = shift_days(parse_posting_date(), partner.lookback_days + 1)
    run_date_bounds = {
        "run_date": greatest(eligible_from, lit(first_run)),
        "until": least(eligible_until, lit(last_run)),
    }
    eligible_df = project_feed(
        filter_eligible(feed, partner).filter(in_window).withColumns(run_date_bounds),
        build_schema(SENT_ROWS_SCHEMA, until=DATE),
    ).filter(col("run_date") <= col("until"))

    keyed_df = eligible_df.filter(col("order_id").isNotNull()).drop("until")
    first_run_dates = keyed_df.groupBy("order_id").agg(
        F.min("run_date").alias("run_date")
    )
    filtered_ledger = bloom_prefilter(ledger, keyed_df, ORDER_KEY, keyed_df.count())
    unsent_orders = first_run_dates.join(
        get_sent_keys(filtered_ledger), "order_id", "left_anti"
    )
    sent_once_df = join_skewed(
        keyed_df, unsent_orders, [*ORDER_KEY, "run_date"], "left_semi"
    )

    exploded_run_date = explode(sequence("run_date", "until"))
    null_key_df = eligible_df.filter(col("order_id").isNull()).withColumn(
        "run_date", exploded_run_date
    )
    return sent_once_df.unionByName(null_key_df.drop("until"))


def catch_up_exports(
    feed: DataFrame,
    ledger: Table,
    first_run: date,
    last_run: date,
    output_root: str,
    partner: PartnerConfig = PartnerConfig(),
    days_per_step: int = 92,
) -> DataFrame:
    """Backfill the daily exports from ``first_run`` to ``last_run`` and return the rows sent.

    Rows are written to 'sent', partitioned by run date, and partner files to 'files'. A progress
    marker is written after every ``days_per_step`` dates, so an interrupted backfill resumes from
    the first unmarked date.
    """
    spark = feed.sparkSession
    fs = FileSystemClient(spark)
    sent_root = f"{output_root}/sent"
    progress_root = f"{output_root}/_progress"

    def read_sent_rows(first: date, last: date) -> DataFrame:
        sent_df = read_dataset(spark, sent_root, SENT_ROWS_SCHEMA)
        return sent_df.filter(in_date_range(col("run_date"), first, last + _ONE_DAY))

    def commit_step(sent_df: DataFrame, first: date, last: date) -> None:
        record_delivered(sent_df, ledger)
        fs.rename(
            f"{progress_root}/written/{first}_{last}",
            f"{progress_root}/done/{first}_{last}",
        )

    for first, last in _steps(fs, f"{progress_root}/written"):
        commit_step(read_sent_rows(first, last), first, last)

    completed_days = {
        day
        for step in _steps(fs, f"{progress_root}/done")
        for day in _date_range(*step)
    }
    for first, last in _get_pending_ranges(
        _date_range(first_run, last_run), completed_days, days_per_step
    ):
        with cached(
            compute_daily_exports(feed, ledger.read(spark), first, last, partner)
        ) as export_df:
            write_partitions(export_df, sent_root, ["run_date"])
            files_root = f"{output_root}/files"
            write_feeds(
                export_df,
                files_root,
                partner.file_suffix,
                partner.preamble,
                _date_range(first, last),
            )
        fs.touch(f"{progress_root}/written/{first}_{last}")
        commit_step(read_sent_rows(first, last), first, last)
    return read_sent_rows(first_run, last_run)


def _date_range(first: date, last: date) -> list[date]:
    return [first + offset * _ONE_DAY for offset in range((last - first).days + 1)]


def _steps(fs: FileSystemClient, folder: str) -> list[tuple[date, date]]:
    date_pairs = [
        posixpath.basename(marker).split("_") for marker in fs.glob(f"{folder}/*")
    ]
    return [
        (date.fromisoformat(first), date.fromisoformat(last))
        for first, last in date_pairs
    ]


def _get_pending_ranges(
    days: list[date], completed_days: set[date], length: int
) -> list[tuple[date, date]]:
    """Group the pending days into contiguous ranges of at most ``length`` days."""
    ranges = []
    for day in days:
        if day in completed_days:
            continue
        if (
            ranges
            and ranges[-1][1] == day - _ONE_DAY
            and (day - ranges[-1][0]).days < length
        ):
            ranges[-1] = ranges[-1][0], day
        else:
            ranges.append((day, day))
    return ranges


def bonus_export_catchup(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2021, 1, 28),
    last_run: date = date(2021, 4, 1),
) -> DataFrame:
    """Backfill two months of daily exports and return the rows sent on each run date."""
    workspace = Workspace(spark)
    ledger = Table.scratch(workspace, "ledger", LEDGER_SCHEMA)
    ledger.insert(read_input(spark, data_dir, "bonus_transmitted"))
    feed = read_input(spark, data_dir, "bonus_feed")
    return catch_up_exports(
        feed, ledger, first_run, last_run, workspace.path("exports")
    )
