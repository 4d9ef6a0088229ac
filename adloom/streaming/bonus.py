"""Streaming jobs for the bonus feed. Unlike the daily export, they need no lookback window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit

from adloom.functions.numbers import sum_commissions
from adloom.operators.ledger import exclude_sent
from adloom.plans.bonus.selection import (
    PartnerConfig,
    filter_eligible,
    parse_posting_date,
    project_feed,
    find_undated_rows,
)
from adloom.schemas import (
    BIGINT,
    BONUS_EXPORT_SCHEMA,
    COMMISSION_TOTAL_TYPE,
    DATE,
    STRING,
    conform_to_schema,
    build_schema,
)
from adloom.sinks.loads import append_load
from adloom.sinks.tables import Table
from adloom.sources.tables import read_dataset, read_input, stream_input, union_frames
from adloom.storage.workspace import Workspace, cached
from adloom.streaming.batches import process_available_batches
from adloom.streaming.deltas import TableWithDeltas

OUTSTANDING_SCHEMA = build_schema(
    order_id=STRING,
    feed_rows=BIGINT,
    commission=COMMISSION_TOTAL_TYPE,
    first_posted=DATE,
)


def queue_unsent(
    feed_df: DataFrame,
    ledger_df: DataFrame,
    root: str,
    partner: PartnerConfig = PartnerConfig(),
) -> None:
    """Append unsent rows from the ``feed_df`` stream to 'queue', and undated rows to 'quarantine'."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            "queue": exclude_sent(
                project_feed(filter_eligible(batch_df, partner)), ledger_df
            ),
            "quarantine": find_undated_rows(batch_df),
        }
        append_load(batch_df.sparkSession, root, outputs, load_id=batch_id)

    process_available_batches(feed_df, f"{root}/checkpoint", process_batch)


def read_outstanding_orders(
    spark: SparkSession, root: str, outstanding_table: Table
) -> DataFrame:
    """Return the orders maintained by ``track_outstanding``, merging the table with its pending deltas."""
    return TableWithDeltas(
        outstanding_table, root, "order_id", _aggregate_outstanding_orders
    ).read(spark)


def track_outstanding(
    feed_df: DataFrame,
    ledger_df: DataFrame,
    root: str,
    outstanding_table: Table,
    partner: PartnerConfig = PartnerConfig(),
    max_delta_share: float = 0.25,
) -> None:
    """Maintain a table of orders that are in the ``feed_df`` stream but not in the ``ledger_df`` stream.

    Either side may arrive arbitrarily late, so all ledger order IDs are retained in 'settled'. Each batch's
    delta contains its unsettled claims and its ledger order IDs, which act as tombstones for earlier claims.
    """
    orders_table = TableWithDeltas(
        outstanding_table,
        root,
        "order_id",
        _aggregate_outstanding_orders,
        max_delta_share,
    )
    claims_df = filter_eligible(feed_df, partner).select(
        "order_id",
        lit(1).alias("feed_rows"),
        col("commission_usd_amt").alias("commission"),
        parse_posting_date().alias("first_posted"),
    )
    events = union_frames([claims_df, ledger_df.select("order_id")]).filter(
        isnotnull("order_id")
    )
    is_claim = isnotnull("feed_rows")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if orders_table.holds(spark, batch_id):
            return
        ledger_entries_df = batch_df.filter(~is_claim).distinct()
        append_load(
            spark,
            root,
            {"settled": ledger_entries_df.select("order_id")},
            load_id=batch_id,
        )
        settled_df = read_dataset(
            spark, f"{root}/settled", build_schema(order_id=STRING)
        )
        with cached(
            exclude_sent(batch_df.filter(is_claim), settled_df).unionByName(
                ledger_entries_df
            )
        ) as changes_df:
            orders_table.add(
                conform_to_schema(changes_df, OUTSTANDING_SCHEMA), batch_id
            )

    process_available_batches(events, f"{root}/checkpoint", process_batch)


def _aggregate_outstanding_orders(events: DataFrame) -> DataFrame:
    """Return totals for orders with no ledger entry. Ledger entries are rows with null ``feed_rows``."""
    orders_df = events.groupBy("order_id").agg(
        F.sum("feed_rows").alias("feed_rows"),
        sum_commissions("commission").alias("commission"),
        F.min("first_posted").alias("first_posted"),
        bool_or(isnull("feed_rows")).alias("settled"),
    )
    return orders_df.filter(~col("settled")).drop("settled")


def stream_bonus_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bonus feed into a queue for the partner, and return the queue."""
    root = Workspace(spark).root
    ledger_df = read_input(spark, data_dir, "bonus_transmitted")
    queue_unsent(stream_input(spark, data_dir, "bonus_feed"), ledger_df, root)
    return read_dataset(spark, f"{root}/queue", BONUS_EXPORT_SCHEMA)


def stream_bonus_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feed and ledger, and return the orders that are still outstanding."""
    workspace = Workspace(spark)
    outstanding_table = Table.scratch(workspace, "outstanding", OUTSTANDING_SCHEMA)
    feed_df, ledger_df = (
        stream_input(spark, data_dir, name)
        for name in ("bonus_feed", "bonus_transmitted")
    )
    track_outstanding(feed_df, ledger_df, workspace.root, outstanding_table)
    return read_outstanding_orders(spark, workspace.root, outstanding_table)
