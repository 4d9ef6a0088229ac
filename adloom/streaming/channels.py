"""Data quality checks and alerts, updated incrementally from delivery rows and check results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, least, to_date, when

from adloom.operators.constraints import FAILURE, SUCCESS
from adloom.plans.channels.results import failed_constraints, select_result_rows
from adloom.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP_NTZ, build_schema
from adloom.sinks.tables import Table
from adloom.sources.tables import stream_input
from adloom.storage.workspace import Workspace
from adloom.streaming.batches import maintain_daily_report

STANDARD_CHECKS_SCHEMA = build_schema(
    channel=STRING,
    report_date=DATE,
    row_count=BIGINT,
    campaign_present=DOUBLE,
    spend_not_negative=DOUBLE,
    id_unique=DOUBLE,
    constraint_status=STRING,
)
ALERTS_SCHEMA = build_schema(
    channel=STRING,
    constraint_name=STRING,
    alert_date=DATE,
    failures=BIGINT,
    datasets=BIGINT,
    first_failed_at=TIMESTAMP_NTZ,
)


def maintain_standard_checks(
    facts_df: DataFrame, root: str, results_table: Table
) -> None:
    """Maintain the standard check results per channel and report date in ``results_table``."""
    group_cols = ["channel", "report_date"]

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_cols, "row_id").agg(
            F.count("*").alias("rows"),
            F.count("campaign").alias("with_campaign"),
            count_if(col("spend_cents") >= 0).alias("with_spend"),
        )

    def merge_summaries(summaries_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("rows", "with_campaign", "with_spend")
        ]
        row_count = F.sum("rows")
        pass_counts = {
            "campaign_present": F.sum("with_campaign"),
            "spend_not_negative": F.sum("with_spend"),
            "id_unique": count_if(col("rows") == 1),
        }
        status = when(least(*pass_counts.values()) == row_count, SUCCESS).otherwise(
            FAILURE
        )
        return (
            summaries_df.groupBy(*group_cols, "row_id")
            .agg(*sum_exprs)
            .groupBy(*group_cols)
            .agg(
                row_count.alias("row_count"),
                *[
                    (count / row_count).alias(name)
                    for name, count in pass_counts.items()
                ],
                status.alias("constraint_status"),
            )
        )

    maintain_daily_report(
        facts_df, root, results_table, "report_date", summarize_batch, merge_summaries
    )


def maintain_alerts(result_files_df: DataFrame, root: str, alerts_table: Table) -> None:
    """Maintain one alert per channel, constraint and failure date in ``alerts_table``."""
    group_cols = ["channel", "constraint_name", "alert_date"]

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        failures_df = failed_constraints(select_result_rows(batch_df)).withColumn(
            "alert_date", to_date("checked_at")
        )
        return failures_df.groupBy(*group_cols, "dataset").agg(
            F.count("*").alias("failures"), F.min("checked_at").alias("first_failed_at")
        )

    def merge_summaries(summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*group_cols).agg(
            F.sum("failures").alias("failures"),
            count_distinct("dataset").alias("datasets"),
            F.min("first_failed_at").alias("first_failed_at"),
        )

    maintain_daily_report(
        result_files_df,
        root,
        alerts_table,
        "alert_date",
        summarize_batch,
        merge_summaries,
    )


def stream_channel_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivery rows through the standard checks, and return the results."""
    workspace = Workspace(spark)
    results_table = Table.scratch(workspace, "standard_checks", STANDARD_CHECKS_SCHEMA)
    maintain_standard_checks(
        stream_input(spark, data_dir, "channel_facts"), workspace.root, results_table
    )
    return results_table.read(spark)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the check results and return the alerts for failed constraints."""
    workspace = Workspace(spark)
    alerts_table = Table.scratch(workspace, "alerts", ALERTS_SCHEMA)
    maintain_alerts(
        stream_input(spark, data_dir, "check_results"), workspace.root, alerts_table
    )
    return alerts_table.read(spark)
