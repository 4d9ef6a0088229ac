"""Vendor history audits: lake reconciliation, orphaned spot references and action versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    when,
)

from adloom.functions.predicates import all_not_null
from adloom.operators.versions import build_version_history
from adloom.sinks.datasets import store_snapshot
from adloom.sources.tables import read_input, union_frames
from adloom.storage.workspace import Workspace


def find_lake_gaps(history: DataFrame, lake: DataFrame) -> DataFrame:
    """Reconcile the lake against the history, counting missing and surplus action IDs per day."""
    history_ids = history.select("action_id", to_date("action_ts").alias("action_date"))
    lake_ids = lake.select("action_id", "action_date")
    tagged_sources = [
        history_ids.withColumn("stored", lit(False)),
        lake_ids.withColumn("stored", lit(True)),
    ]
    id_presence = (
        union_frames(tagged_sources)
        .filter(all_not_null("action_id", "action_date"))
        .groupBy("action_date", "action_id")
        .agg(
            bool_or(~col("stored")).alias("in_history"),
            bool_or("stored").alias("in_lake"),
        )
    )
    daily_counts = id_presence.groupBy("action_date").agg(
        count_if("in_history").alias("history_ids"),
        count_if("in_lake").alias("lake_ids"),
        count_if(~col("in_lake")).alias("missing_ids"),
        count_if(~col("in_history")).alias("surplus_ids"),
    )
    status = (
        when(col("lake_ids") == 0, "absent")
        .when(col("missing_ids") + col("surplus_ids") == 0, "complete")
        .otherwise("differs")
    )
    return daily_counts.withColumn("status", status)


def find_orphan_spots(actions: DataFrame, spots: DataFrame) -> DataFrame:
    """Return the spots that have attributed actions but no airing record in ``spots``."""
    attributed_spots = (
        actions.filter(col("spot_id").isNotNull())
        .groupBy("spot_id")
        .agg(
            count("*").alias("action_rows"),
            count_distinct("action_id").alias("action_ids"),
            F.min("action_ts").alias("first_action_ts"),
            F.max("action_ts").alias("last_action_ts"),
        )
    )
    return attributed_spots.join(
        spots.select("spot_id").distinct(), "spot_id", "left_anti"
    )


def backfill_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published table with the history to find the days that need a backfill."""
    history = read_input(spark, data_dir, "action_history")
    return find_lake_gaps(history, read_input(spark, data_dir, "action_main"))


def action_spot_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spots referenced by actions but missing from the spot history."""
    actions = read_input(spark, data_dir, "action_history")
    return find_orphan_spots(actions, read_input(spark, data_dir, "spot_history"))


def action_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each action's version history for point-in-time queries."""
    versions = build_version_history(
        read_input(spark, data_dir, "action_history"), "action_id"
    )
    return store_snapshot(versions, Workspace(spark).path("action_versions"))
