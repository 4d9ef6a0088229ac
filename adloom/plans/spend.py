"""Daily advertising spend across TV, digital channels and affiliates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from adloom.functions.numbers import dollars_to_cents, sum_or_zero
from adloom.operators.versions import get_max_row_per_key, get_latest_versions
from adloom.plans.bonus.selection import AMOUNT_COLUMN, parse_posting_date
from adloom.schemas import BIGINT, DATE, STRING, build_schema
from adloom.sinks.datasets import write_snapshot
from adloom.sinks.tables import Table
from adloom.sources.tables import read_input, union_frames
from adloom.storage.workspace import Workspace

DAILY_SPEND_SCHEMA = build_schema(
    source=STRING,
    channel=STRING,
    day=DATE,
    items=BIGINT,
    unpriced_items=BIGINT,
    spend_cents=BIGINT,
)


def daily_spend(
    spots: DataFrame, channel_facts: DataFrame, bonus_feed: DataFrame
) -> DataFrame:
    """Aggregate item counts and spend by source, channel and day, deduplicating restated airings and reports.

    Items with an unparseable or non-USD amount are counted as unpriced. Items with an unparseable date
    are grouped under a null day. Rows with a null id cannot be deduplicated and are excluded; bonus
    rows have no id and are all included.
    """

    def select_spend_items(
        df: DataFrame, source: str, day: Column, cents: Column, *channel_columns: str
    ) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            *channel_columns,
            day.alias("day"),
            cents.alias("cents"),
        )

    airings = get_latest_versions(spots, "spot_id")
    reports = get_max_row_per_key(
        channel_facts.filter(isnotnull("row_id")), ["channel", "row_id"], ["loaded_at"]
    )
    usd_spend_cents = when(col("currency").isin("USD", "usd"), col("spend_cents"))
    sources = [
        select_spend_items(
            airings, "tv", to_date("aired_at"), dollars_to_cents(col("cost_usd"))
        ),
        select_spend_items(
            reports, "digital", col("report_date"), usd_spend_cents, "channel"
        ),
        select_spend_items(
            bonus_feed,
            "affiliate",
            parse_posting_date(),
            (col(AMOUNT_COLUMN) * 100).cast(BIGINT),
        ),
    ]
    return (
        union_frames(sources)
        .groupBy("source", "channel", "day")
        .agg(
            count("*").alias("items"),
            count_if(isnull("cents")).alias("unpriced_items"),
            sum_or_zero("cents").alias("spend_cents"),
        )
    )


def publish_spend(
    spots: DataFrame,
    channel_facts: DataFrame,
    bonus_feed: DataFrame,
    mart: Table,
    quarantine: str,
) -> None:
    """Overwrite ``mart`` with the daily spend, and write rows with a null id under ``quarantine``."""
    write_snapshot(spots.filter(isnull("spot_id")), f"{quarantine}/spots")
    write_snapshot(
        channel_facts.filter(isnull("row_id")), f"{quarantine}/channel_facts"
    )
    mart.replace(daily_spend(spots, channel_facts, bonus_feed))


def ad_spend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily spend mart from airings, channel reports and bonuses."""
    workspace = Workspace(spark)
    mart = Table.scratch(workspace, "daily_spend", DAILY_SPEND_SCHEMA)
    inputs = [
        read_input(spark, data_dir, name)
        for name in ("spot_history", "channel_facts", "bonus_feed")
    ]
    publish_spend(*inputs, mart, workspace.path("quarantine"))
    return mart.read(spark)
