"""TV spot cost and performance metrics, based on vendor attribution and response windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from adloom.functions.dates import epoch_seconds
from adloom.functions.numbers import dollars_to_cents, sum_or_zero
from adloom.functions.predicates import all_not_null
from adloom.operators.joins import join_skewed
from adloom.operators.versions import get_max_row_per_key, get_latest_versions
from adloom.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from adloom.sinks.tables import Table
from adloom.sources.tables import read_input, union_frames
from adloom.storage.workspace import Workspace

NETWORK_WEEKLY_SCHEMA = build_schema(
    network=STRING,
    week=DATE,
    spots=BIGINT,
    cost_cents=BIGINT,
    actions=BIGINT,
    revenue_cents=BIGINT,
    cents_per_action=DOUBLE,
)


def network_weeks(spot_history: DataFrame, action_history: DataFrame) -> DataFrame:
    """Aggregate cost, attributed actions and revenue by network and week, using each row's latest version.

    Actions are aggregated per spot before the join, so a spot with many actions remains one row and
    its cost is counted once.
    """
    # page_url is the widest column and the last tiebreaker, so dropping it cannot affect the sums.
    actions = get_latest_versions(action_history.drop("page_url"), "action_id")
    attributed_totals = (
        actions.filter(col("spot_id").isNotNull())
        .groupBy("spot_id")
        .agg(count("*").alias("actions"), F.sum("revenue_cents").alias("revenue_cents"))
    )
    spots = get_latest_versions(spot_history, "spot_id").join(
        attributed_totals, "spot_id", "left"
    )
    weekly_totals = spots.groupBy(
        "network", trunc(to_date("aired_at"), "week").alias("week")
    ).agg(
        count("*").alias("spots"),
        sum_or_zero(dollars_to_cents(col("cost_usd"))).alias("cost_cents"),
        sum_or_zero("actions").alias("actions"),
        sum_or_zero("revenue_cents").alias("revenue_cents"),
    )
    return weekly_totals.withColumn(
        "cents_per_action", try_divide("cost_cents", "actions")
    )


def find_cost_restatements(spot_history: DataFrame) -> DataFrame:
    """Return spots whose latest cost differs from their first export, with the change in reported spend.

    Unparseable costs are returned as null and treated as zero in ``change_cents``.
    """
    exports = get_max_row_per_key(
        spot_history.filter(isnotnull("spot_id")),
        ["spot_id", "exported_at"],
        ranking=[],
    )
    cents = dollars_to_cents(col("cost_usd")).alias("cents")
    export_struct = struct("exported_at", cents, "network")
    first_export = F.min(export_struct)
    last_export = F.max(export_struct)
    spots = exports.groupBy("spot_id").agg(
        last_export["network"].alias("network"),
        first_export["exported_at"].alias("first_exported_at"),
        last_export["exported_at"].alias("last_exported_at"),
        first_export["cents"].alias("first_cost_cents"),
        last_export["cents"].alias("cost_cents"),
    )
    cost_change = coalesce("cost_cents", lit(0)) - coalesce("first_cost_cents", lit(0))
    restated = spots.filter(~col("cost_cents").eqNullSafe(col("first_cost_cents")))
    return restated.withColumn("change_cents", cost_change)


def count_response_window_actions(
    spots: DataFrame, actions: DataFrame, minutes: int = 10
) -> DataFrame:
    """Count the actions in each airing's market during the ``minutes`` before and after its air time.

    Avoids a range join between airings and actions. Time is split into buckets of one window length,
    so each window is the suffix of one bucket plus the prefix of the next. Both counts come from a
    running total within the bucket, probed at the air time and one window length before and after it.
    """
    airing_cols = ("spot_id", "aired_at", "market")
    action_cols = ("action_id", "action_ts", "market")
    airings = spots.filter(all_not_null(*airing_cols)).select(*airing_cols).distinct()
    action_counts = (
        actions.filter(all_not_null(*action_cols))
        .select(*action_cols)
        .distinct()
        .groupBy("market", col("action_ts").alias("at"))
        .agg(count("*").alias("arrivals"))
    )
    offset = col("side")
    probes = (
        airings.select("market", "aired_at")
        .distinct()
        .withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("at", col("aired_at") + make_dt_interval(mins=offset * minutes))
    )
    bucket_window = Window.partitionBy(
        "market", floor(epoch_seconds(col("at")) / (60 * minutes))
    )
    # Sort probes before actions with the same timestamp, because the window start is inclusive.
    running_window = bucket_window.orderBy(
        "at", col("arrivals").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    action_count = coalesce("arrivals", lit(0))
    running_totals = union_frames([action_counts, probes]).withColumns(
        {
            "start": F.sum(action_count).over(running_window),
            "whole": F.sum(action_count).over(bucket_window),
        }
    )
    prefix_count = col("start")
    suffix_count = col("whole") - col("start")
    window_counts = (
        running_totals.filter(offset.isNotNull())
        .groupBy("market", "aired_at")
        .agg(
            F.sum(
                when(offset == -1, suffix_count).when(offset == 0, prefix_count)
            ).alias("actions_before"),
            F.sum(
                when(offset == 0, suffix_count).when(offset == 1, prefix_count)
            ).alias("actions_after"),
        )
    )
    responses = join_skewed(airings, window_counts, ["market", "aired_at"], "inner")
    return responses.withColumn(
        "difference", col("actions_after") - col("actions_before")
    )


def spot_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the mart of weekly performance per TV network."""
    mart = Table.scratch(Workspace(spark), "network_weeks", NETWORK_WEEKLY_SCHEMA)
    spots = read_input(spark, data_dir, "spot_history")
    mart.replace(network_weeks(spots, read_input(spark, data_dir, "action_history")))
    return mart.read(spark)


def spot_cost_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airings whose cost the vendor restated after first reporting it."""
    return find_cost_restatements(read_input(spark, data_dir, "spot_history"))


def spot_response_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions in the ten minutes before and after each airing to cross-check vendor attribution."""
    spots = read_input(spark, data_dir, "spot_history")
    return count_response_window_actions(
        spots, read_input(spark, data_dir, "action_history")
    )
