"""Audit reports on commissions that the export would miss, delay or pay twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from adloom.functions.numbers import sum_commissions, sum_or_zero
from adloom.operators.ledger import exclude_sent, flag_sent, match_ledger, get_sent_keys
from adloom.plans.bonus.selection import (
    AMOUNT_COLUMN,
    TRACE_COLUMNS,
    PartnerConfig,
    days_late,
    filter_eligible,
    load_feed_and_ledger,
    parse_posting_date,
    project_feed,
    find_undated_rows,
)
from adloom.schemas import BONUS_EXPORT_SCHEMA, INT, build_schema
from adloom.sinks.datasets import store_snapshot
from adloom.sources.tables import read_input, union_frames
from adloom.storage.workspace import Workspace


def quarantine_undated(
    feed: DataFrame,
    ledger: DataFrame,
    quarantine_path: str,
    partner: PartnerConfig = PartnerConfig(),
) -> DataFrame:
    """Quarantine rows with an unparseable date, keeping all columns plus a reason and a ``payable`` flag."""
    flagged_df = flag_sent(find_undated_rows(feed), ledger)
    is_payable = partner.covers_publisher() & ~col("was_sent")
    return store_snapshot(
        flagged_df.withColumn("payable", is_payable).drop("was_sent"), quarantine_path
    )


def reconcile_orders(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each order's feed and ledger row counts, and whether the posting dates match.

    The tables are unioned and aggregated rather than joined, so duplicate keys cannot cause fan-out.
    """
    combined_df = union_frames(
        [
            feed.select(
                "order_id", "posting_date", AMOUNT_COLUMN, lit(True).alias("in_feed")
            ),
            ledger.select("order_id", "posting_date", lit(False).alias("in_feed")),
        ]
    )
    order_date_totals = (
        combined_df.filter(col("order_id").isNotNull())
        .groupBy("order_id", "posting_date")
        .agg(
            count_if("in_feed").alias("feed_rows"),
            count_if(~col("in_feed")).alias("ledger_rows"),
            F.sum(AMOUNT_COLUMN).alias(AMOUNT_COLUMN),
        )
    )
    feed_rows = col("feed_rows")
    ledger_rows = col("ledger_rows")
    date_in_both = col("posting_date").isNotNull() & (feed_rows > 0) & (ledger_rows > 0)
    status = (
        when(F.sum(ledger_rows) == 0, "feed_only")
        .when(F.sum(feed_rows) == 0, "ledger_only")
        .when(bool_or(date_in_both), "matched")
        .otherwise("date_mismatch")
    )
    return order_date_totals.groupBy("order_id").agg(
        F.sum(feed_rows).alias("feed_rows"),
        F.sum(ledger_rows).alias("ledger_rows"),
        sum_commissions(AMOUNT_COLUMN).alias("commission"),
        status.alias("status"),
    )


def summarize_unsent_backlog(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Roll up sent and unsent rows and commission by publisher and month, with subtotals and a grand total."""
    month = trunc(parse_posting_date(), "month").alias("month")
    flagged_df = flag_sent(
        feed.select("order_id", "publisher_cid", month, AMOUNT_COLUMN), ledger
    )
    was_sent = col("was_sent")
    monthly_totals = flagged_df.groupBy("publisher_cid", "month").agg(
        count_if(was_sent).alias("sent_rows"),
        count_if(~was_sent).alias("unsent_rows"),
        F.sum(when(was_sent, col(AMOUNT_COLUMN))).alias("sent_commission"),
        F.sum(when(~was_sent, col(AMOUNT_COLUMN))).alias("unsent_commission"),
    )
    # A rollup over empty input has no grand total row, so add a placeholder row and filter it out afterwards.
    placeholder = feed.sparkSession.range(1).select(
        lit(0).cast("bigint").alias("sent_rows")
    )
    level = (
        when(grouping("publisher_cid") == 1, "total")
        .when(grouping("month") == 1, "publisher")
        .otherwise("month")
    )
    totals = (
        union_frames([monthly_totals, placeholder])
        .rollup("publisher_cid", "month")
        .agg(
            level.alias("level"),
            *[sum_or_zero(name).alias(name) for name in ("sent_rows", "unsent_rows")],
            *[
                sum_commissions(name).alias(name)
                for name in ("sent_commission", "unsent_commission")
            ],
        )
    )
    is_total_or_nonempty = (col("level") == "total") | (
        col("sent_rows") + col("unsent_rows") > 0
    )
    return totals.filter(is_total_or_nonempty).select("level", *monthly_totals.columns)


def find_missed_by_lookback(
    feed: DataFrame, ledger: DataFrame, partner: PartnerConfig = PartnerConfig()
) -> DataFrame:
    """Return unsent rows that arrived too late for the lookback window of any daily export."""
    eligible_df = filter_eligible(feed, partner).withColumn("days_late", days_late())
    late_df = eligible_df.filter(col("days_late") > partner.lookback_days)
    return exclude_sent(
        project_feed(late_df, build_schema(BONUS_EXPORT_SCHEMA, days_late=INT)), ledger
    )


def evaluate_lookback_windows(feed: DataFrame, max_days: int = 30) -> DataFrame:
    """Return the rows and commission missed per publisher for each lookback window up to ``max_days``."""
    required_lookback = least(greatest(days_late(), lit(0)), lit(max_days + 1)).alias(
        "lookback_days"
    )
    histogram = (
        feed.filter(parse_posting_date().isNotNull())
        .groupBy("publisher_cid", required_lookback)
        .agg(count("*").alias("rows"), F.sum(AMOUNT_COLUMN).alias(AMOUNT_COLUMN))
    )
    window_lengths = explode(sequence(lit(0), lit(max_days))).alias("length")
    is_in_window = col("lookback_days") <= col("length")
    window_stats = (
        histogram.select("*", window_lengths)
        .groupBy("publisher_cid", "length")
        .agg(
            sum_or_zero(when(is_in_window, col("rows"))).alias("caught_rows"),
            sum_or_zero(when(~is_in_window, col("rows"))).alias("missed_rows"),
            sum_commissions(when(~is_in_window, col(AMOUNT_COLUMN))).alias(
                "missed_commission"
            ),
        )
    )
    coverage = col("caught_rows") / (col("caught_rows") + col("missed_rows"))
    return window_stats.select(
        "publisher_cid",
        col("length").alias("lookback_days"),
        "caught_rows",
        "missed_rows",
        coverage.alias("caught_share"),
        "missed_commission",
    )


def find_duplicate_claims(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return orders with duplicate rows or multiple publishers, and the excess commission from duplicates."""
    dedup_cols = [name for name in feed.columns if name != "loaded_at"]
    row_counts = feed.filter(col("order_id").isNotNull()).groupBy(*dedup_cols).count()
    duplicate_count = col("count") - 1
    orders = row_counts.groupBy("order_id").agg(
        F.sum("count").alias("feed_rows"),
        count_distinct("publisher_cid").alias("publishers"),
        F.sum(duplicate_count).alias("surplus_rows"),
        sum_commissions(col(AMOUNT_COLUMN) * duplicate_count).alias(
            "surplus_commission"
        ),
    )
    duplicate_orders = orders.filter(
        (col("surplus_rows") > 0) | (col("publishers") > 1)
    )
    sent_keys = get_sent_keys(ledger).withColumn("was_sent", lit(True))
    return duplicate_orders.join(sent_keys, "order_id", "left").fillna(
        {"was_sent": False}
    )


def bonus_ledger_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bonus row to its order's ledger entries to trace what was sent and when."""
    feed, ledger = load_feed_and_ledger(spark, data_dir)
    return match_ledger(feed.select(*TRACE_COLUMNS), ledger)


def bonus_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with an unparseable date so that payable ones are not silently dropped."""
    quarantined_df = quarantine_undated(
        *load_feed_and_ledger(spark, data_dir), Workspace(spark).path("quarantine")
    )
    return quarantined_df.select(*TRACE_COLUMNS, "loaded_at", "reason", "payable")


def bonus_ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed and the ledger by order, including orders found in only one of them."""
    return reconcile_orders(*load_feed_and_ledger(spark, data_dir))


def bonus_unsent_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sent and unsent bonuses by publisher and month."""
    return summarize_unsent_backlog(*load_feed_and_ledger(spark, data_dir))


def bonus_missed_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payable rows that no daily export will ever pick up."""
    return find_missed_by_lookback(*load_feed_and_ledger(spark, data_dir))


def bonus_lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each lookback window from 0 to 30 days would miss, to help choose a window length."""
    return evaluate_lookback_windows(read_input(spark, data_dir, "bonus_feed"))


def bonus_double_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that would be paid twice."""
    return find_duplicate_claims(*load_feed_and_ledger(spark, data_dir))
