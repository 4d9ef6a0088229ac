"""Append to, compact and rebuild the ledger of sent orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from adloom.functions.dates import US_DATE, format_date, parse_date
from adloom.functions.numbers import sum_commissions
from adloom.operators.bloom import bloom_prefilter
from adloom.operators.ledger import ORDER_KEY, get_sent_keys
from adloom.plans.bonus.selection import PartnerConfig, parse_posting_date
from adloom.sinks.shared_tables import rewrite_in_place
from adloom.sinks.tables import Table
from adloom.sources.partner_files import read_partner_records
from adloom.storage.workspace import materialize


def _first_paid_day() -> Column:
    return F.min(parse_date(col("paid_order_ts"), US_DATE))


def record_delivered(delivered: DataFrame, ledger: Table) -> None:
    """Idempotently append one row per delivered order that is not yet in the ledger."""
    orders = (
        delivered.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(format_date(_first_paid_day()).alias("posting_date"))
    )
    filtered_ledger = bloom_prefilter(
        ledger.read(delivered.sparkSession), delivered, ORDER_KEY, delivered.count()
    )
    ledger.insert(orders.join(get_sent_keys(filtered_ledger), "order_id", "left_anti"))


def compact_ledger(spark: SparkSession, ledger: Table) -> None:
    """Deduplicate the ledger to one row per order, keeping its earliest valid date.

    Old orders are never expired, since exports match on order id regardless of date. The ledger is
    rewritten in place, so an external writer can keep appending files, even during compaction.
    """

    def deduplicate_orders(ledger_df: DataFrame) -> DataFrame:
        earliest_date = format_date(F.min(parse_posting_date())).alias("posting_date")
        return (
            ledger_df.filter(isnotnull("order_id"))
            .groupBy("order_id")
            .agg(earliest_date)
        )

    rewrite_in_place(spark, ledger, "order_id", deduplicate_orders)


def summarize_delivered_orders(records: DataFrame) -> DataFrame:
    """Aggregate partner file records per order: dates, file and record counts, and total commission."""
    per_file_totals = (
        records.filter(col("order_id") != "")
        .groupBy("order_id", "run_date")
        .agg(
            _first_paid_day().alias("first_day"),
            count("*").alias("records"),
            F.sum("commission_usd_amt").alias("commission"),
        )
    )
    return per_file_totals.groupBy("order_id").agg(
        format_date(F.min("first_day")).alias("posting_date"),
        F.max("run_date").alias("last_run_date"),
        count("*").alias("files"),
        F.sum("records").alias("records"),
        sum_commissions("commission").alias("commission"),
    )


def rebuild_ledger(
    spark: SparkSession,
    files_root: str,
    ledger: Table,
    partner: PartnerConfig = PartnerConfig(),
) -> DataFrame:
    """Rebuild a lost ledger from the delivered files and return the per-order summary.

    Order ids in the files are whitespace-trimmed, so the rebuilt ledger contains trimmed ids.
    """
    records = read_partner_records(spark, files_root, partner.file_suffix)
    orders = materialize(summarize_delivered_orders(records))
    rewrite_in_place(spark, ledger, "order_id", lambda _: orders)
    return orders


def bonus_ledger_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and return the ledger. This does not affect which rows an export selects."""
    ledger = Table.over_input(spark, data_dir, "bonus_transmitted")
    compact_ledger(spark, ledger)
    return ledger.read(spark)
