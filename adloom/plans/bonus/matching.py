"""Detect duplicate payments and underpayments caused by matching only on the exact order id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lower, when

from adloom.functions.delimited import trim_whitespace
from adloom.operators.joins import hot_keys, join_skewed
from adloom.operators.ledger import ORDER_KEY, exclude_sent, get_sent_keys
from adloom.plans.bonus.selection import (
    AMOUNT_COLUMN,
    TRACE_COLUMNS,
    PartnerConfig,
    filter_eligible,
    load_feed_and_ledger,
    parse_posting_date,
)


def find_near_matches(
    feed: DataFrame, ledger: DataFrame, partner: PartnerConfig = PartnerConfig()
) -> DataFrame:
    """Find unsent rows whose order id differs from a sent id only in case or surrounding whitespace.

    The next export would send these rows, and the partner would pay the order again. ``sent_as`` is
    the smallest matching id in the ledger. ``difference`` is 'blanks' if the ids differ only in
    whitespace, and 'case' otherwise.
    """
    normalized_id = lower(trim_whitespace(col("order_id"))).alias("plain_id")
    sent_ids = (
        get_sent_keys(ledger)
        .groupBy(normalized_id)
        .agg(F.min("order_id").alias("sent_as"))
    )
    eligible_df = (
        filter_eligible(feed, partner)
        .filter(isnotnull("order_id"))
        .select(*TRACE_COLUMNS)
    )
    unsent_df = exclude_sent(eligible_df, ledger).select("*", normalized_id)
    matches_after_trim = trim_whitespace(col("order_id")) == trim_whitespace(
        col("sent_as")
    )
    difference = (
        when(matches_after_trim, "blanks").otherwise("case").alias("difference")
    )
    skewed_keys = hot_keys(eligible_df.select(normalized_id), ["plain_id"])
    matched_df = join_skewed(
        unsent_df, sent_ids, ["plain_id"], "inner", hot=skewed_keys
    )
    return matched_df.select(*TRACE_COLUMNS, "sent_as", difference)


def find_withheld_rows(
    feed: DataFrame, ledger: DataFrame, partner: PartnerConfig = PartnerConfig()
) -> DataFrame:
    """Find rows posted after their order's latest ledger date, which no export will send.

    A 'reversal' leaves the partner overpaid, and an 'addition' leaves it underpaid. If the ledger
    has no parsable date for an order, any of its rows may have been withheld, so all of them are
    reported as 'undated_order' with a null ``last_sent_date``.
    """
    ledger_entries = ledger.filter(isnotnull("order_id"))
    last_sent_dates = ledger_entries.groupBy("order_id").agg(
        F.max(parse_posting_date()).alias("last_sent_date")
    )
    eligible_df = filter_eligible(feed, partner).select(*TRACE_COLUMNS)
    is_undated = isnull("last_sent_date")
    matched_df = join_skewed(eligible_df, last_sent_dates, ORDER_KEY, "inner")
    kind = (
        when(is_undated, "undated_order")
        .when(col(AMOUNT_COLUMN) < 0, "reversal")
        .otherwise("addition")
    )
    return matched_df.filter(
        is_undated | (parse_posting_date() > col("last_sent_date"))
    ).withColumn("kind", kind)


def bonus_near_miss_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that would be paid twice because the ledger formats their order id differently."""
    return find_near_matches(*load_feed_and_ledger(spark, data_dir))


def bonus_withheld_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reversals and additions that are never exported because their order is in the ledger."""
    return find_withheld_rows(*load_feed_and_ledger(spark, data_dir))
