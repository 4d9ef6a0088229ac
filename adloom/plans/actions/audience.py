"""Approximate audience metrics, computed with sketches to avoid shuffling one row per user."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    to_date,
    when,
)

from adloom.functions.dates import shift_days
from adloom.functions.numbers import sum_or_zero
from adloom.functions.predicates import all_not_null
from adloom.functions.sketches import distinct_sketch, estimate_distinct_count
from adloom.operators.tasks import group_by_task_bucket
from adloom.schemas import BIGINT, BINARY, DATE, STRING, build_schema
from adloom.sinks.loads import append_load
from adloom.sources.tables import read_dataset, read_input, union_frames
from adloom.storage.workspace import Workspace

REACH_SKETCH_SCHEMA = build_schema(
    market=STRING, action_date=DATE, row_count=BIGINT, users=BINARY
)


def append_reach_sketches(actions: DataFrame, root: str, load_id: str) -> DataFrame:
    """Append one load's distinct-user sketches per market and day, and return the sketches of all loads."""
    spark = actions.sparkSession
    daily_sketches = (
        actions.filter(all_not_null("action_ts", "user_id"))
        .groupBy("market", to_date("action_ts").alias("action_date"))
        .agg(count("*").alias("row_count"), distinct_sketch("user_id").alias("users"))
    )
    append_load(spark, root, {"summaries": daily_sketches}, load_id=load_id)
    return read_dataset(spark, f"{root}/summaries", REACH_SKETCH_SCHEMA)


def estimate_trailing_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and trailing ``days``-day distinct users for each market and date with actions."""
    exploded_df = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    is_same_day = col("age") == 0
    reach = exploded_df.groupBy(
        "market", shift_days(col("action_date"), col("age")).alias("action_date")
    ).agg(
        sum_or_zero(when(is_same_day, col("row_count"))).alias("row_count"),
        estimate_distinct_count(when(is_same_day, col("users"))).alias("users_1d"),
        estimate_distinct_count("users").alias(f"users_{days}d"),
    )
    return reach.filter(col("row_count") > 0)


def find_heavy_users(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all users with at least ``min_share`` of the rows, and none with less than half that share.

    Builds a frequent-items sketch in a single pass. The sketch tracks enough users to keep the count
    error below a tenth of ``min_share``, and the cutoff is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    user_actions = actions.filter(col("user_id").isNotNull())
    agg_exprs = [
        expr(f"approx_top_k_accumulate(user_id, {max_items_tracked})").alias("users"),
        count("*").alias("rows"),
    ]
    # Merging requires at least one sketch, so add an empty one.
    partial_sketches = union_frames(
        [
            group_by_task_bucket(user_actions).agg(*agg_exprs),
            user_actions.limit(0).agg(*agg_exprs),
        ]
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(users, {max_items_tracked}), {top_k})"
    top_k_df = partial_sketches.agg(
        expr(top_k_sql).alias("users"), F.sum("rows").alias("total_rows")
    )
    users = top_k_df.select(
        inline("users").alias("user_id", "estimated_rows"), "total_rows"
    )
    return users.filter(col("estimated_rows") >= col("total_rows") * 0.75 * min_share)


def action_approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users per market from stored daily sketches."""
    actions = read_input(spark, data_dir, "action_history")
    return estimate_trailing_reach(
        append_reach_sketches(actions, Workspace(spark).root, load_id="history")
    )


def action_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user IDs, such as monitors and bots, that account for a large share of actions."""
    return find_heavy_users(read_input(spark, data_dir, "action_history"))
