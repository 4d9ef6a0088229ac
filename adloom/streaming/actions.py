"""Streaming jobs for exported actions, whose restatements may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
)

from adloom.functions.dates import hour_start
from adloom.functions.predicates import all_not_null
from adloom.operators.versions import get_latest_versions
from adloom.schemas import (
    ACTION_HISTORY_SCHEMA,
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from adloom.sinks.loads import append_load
from adloom.sinks.tables import Table
from adloom.sources.tables import stream_input
from adloom.storage.workspace import Workspace
from adloom.streaming.batches import process_available_batches, maintain_daily_report
from adloom.streaming.deltas import TableWithDeltas

HOURLY_COUNTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ,
    market=STRING,
    actions=BIGINT,
    late_actions=BIGINT,
    action_date=DATE,
)


def read_current_actions(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Return the latest version of each action by merging ``table`` with its pending deltas."""
    return _build_actions_table(table, root).read(spark)


def upsert_actions(
    stream_df: DataFrame,
    root: str,
    table: Table,
    max_delta_share: float = 0.25,
    max_deltas: int = 16,
) -> None:
    """Upsert the latest version of each action, and quarantine rows with a null ``action_id``.

    Batches are written through ``TableWithDeltas``, so read the table with ``read_current_actions``. Existing
    and incoming versions are compared, so a late or replayed row cannot overwrite a newer one.
    """
    actions_table = _build_actions_table(table, root, max_delta_share, max_deltas)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        append_load(
            spark,
            root,
            {"quarantine": batch_df.filter(isnull("action_id"))},
            load_id=batch_id,
        )
        if not actions_table.holds(spark, batch_id):
            actions_table.add(batch_df, batch_id)

    process_available_batches(stream_df, f"{root}/checkpoint", process_batch)


def _build_actions_table(
    table: Table, root: str, *compaction_thresholds: float
) -> TableWithDeltas:
    return TableWithDeltas(
        table,
        root,
        "action_id",
        lambda df: get_latest_versions(df, "action_id"),
        *compaction_thresholds,
    )


def maintain_hourly_counts(
    stream_df: DataFrame, root: str, counts_table: Table, late_after_hours: int = 24
) -> None:
    """Maintain action counts per hour and market. Deduplicate on ID and timestamp, keeping the first export."""

    def get_earliest_exports(df: DataFrame) -> DataFrame:
        earliest_export = F.max(
            struct((col("action_ts") - col("exported_at")).alias("lead"), "market")
        )
        actions_df = df.groupBy("action_id", "action_ts").agg(
            F.min("exported_at").alias("exported_at"),
            earliest_export["market"].alias("market"),
        )
        return actions_df.withColumn("action_date", to_date("action_ts"))

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        return get_earliest_exports(
            batch_df.filter(all_not_null("action_id", "action_ts"))
        )

    def merge_summaries(summaries_df: DataFrame) -> DataFrame:
        late_threshold = make_dt_interval(hours=lit(late_after_hours))
        hour = hour_start(col("action_ts")).alias("hour_start")
        return (
            get_earliest_exports(summaries_df)
            .groupBy(hour, "market", "action_date")
            .agg(
                count("*").alias("actions"),
                count_if(col("exported_at") - col("action_ts") > late_threshold).alias(
                    "late_actions"
                ),
            )
        )

    maintain_daily_report(
        stream_df, root, counts_table, "action_date", summarize_batch, merge_summaries
    )


def stream_action_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vendor's action history into a new table of current actions, and return it."""
    workspace = Workspace(spark)
    table = Table.scratch(workspace, "current", ACTION_HISTORY_SCHEMA)
    upsert_actions(
        stream_input(spark, data_dir, "action_history"), workspace.root, table
    )
    return read_current_actions(spark, workspace.root, table)


def stream_action_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vendor's action history and return the counts per hour and market."""
    workspace = Workspace(spark)
    counts_table = Table.scratch(workspace, "hourly_counts", HOURLY_COUNTS_SCHEMA)
    maintain_hourly_counts(
        stream_input(spark, data_dir, "action_history"), workspace.root, counts_table
    )
    return counts_table.read(spark).drop("action_date")
