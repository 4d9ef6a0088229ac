"""Data quality reports on vendor deliveries: archive integrity, header drift and daily completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from adloom.functions.delimited import parse_header
from adloom.functions.numbers import sum_or_zero
from adloom.operators.archives import read_headers
from adloom.plans.history.audits import find_lake_gaps
from adloom.plans.inbox.layout import ACTION_FILE_SUFFIX, load_inbox_archives
from adloom.plans.inbox.parse import parse_archives, valid_lines
from adloom.schemas import ACTION_SCHEMA
from adloom.sources.tables import read_input
from adloom.storage.workspace import materialize


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report each archive's status, member counts, unzipped size, and valid and rejected line counts."""
    is_line = col("line_no").isNotNull()
    is_member = col("member").isNotNull() & ~is_line
    status = (
        when(count("error") > 0, "unreadable")
        .when(count_if(is_member) == 0, "empty")
        .otherwise("ok")
    )
    parsed = parse_archives(archives)
    return parsed.groupBy("path").agg(
        status.alias("status"),
        count_if(is_member).alias("members"),
        count_if(is_member & col("member").endswith(ACTION_FILE_SUFFIX)).alias(
            "action_files"
        ),
        sum_or_zero(when(is_member, col("size_bytes"))).alias("unzipped_bytes"),
        count_if(is_line & col("reason").isNull()).alias("valid_lines"),
        count_if(is_line & col("reason").isNotNull()).alias("rejected_lines"),
    )


def detect_header_drift(
    archives: DataFrame, expected_columns: Sequence[str] = tuple(ACTION_SCHEMA.names)
) -> DataFrame:
    """Report when each distinct header was seen and how it differs from ``expected_columns``."""
    members = read_headers(archives, ACTION_FILE_SUFFIX, ["modified_at"])
    headers = (
        members.filter(col("header").isNotNull())
        .groupBy("header")
        .agg(
            count("*").alias("members"),
            F.min("modified_at").alias("first_seen_at"),
            F.max("modified_at").alias("last_seen_at"),
        )
    )
    actual = parse_header(col("header"))
    expected = lit(list(expected_columns))
    return headers.select(
        "*",
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(array_except(actual, expected), ",").alias("unknown_columns"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
    )


def build_delivery_calendar(
    archives: DataFrame, late_after_hours: int = 48
) -> DataFrame:
    """Count delivered and late-arriving actions per calendar day, including days with no data."""
    late_threshold = make_dt_interval(lit(0), lit(late_after_hours))
    daily_stats = materialize(
        valid_lines(parse_archives(archives, "modified_at"))
        .groupBy("action_date")
        .agg(
            count("*").alias("lines"),
            count_distinct("action_id").alias("action_ids"),
            count_distinct("path").alias("archives"),
            count_if(col("modified_at") - col("action_ts") > late_threshold).alias(
                "late_lines"
            ),
            F.max("modified_at").alias("last_arrival_at"),
        )
    )
    date_range = daily_stats.agg(
        sequence(F.min("action_date"), F.max("action_date")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("action_date"))
    calendar_stats = calendar.join(daily_stats, "action_date", "left").fillna(0)
    return calendar_stats.withColumn("missing", col("lines") == 0)


def reconcile_deliveries(archives: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile delivered action ids against the history for each day in the files' date range.

    ``missing_ids`` are in the vendor's history but not in any valid line. ``surplus_ids`` are in a
    valid line but not in the history.
    """
    delivered = valid_lines(parse_archives(archives))
    daily_gaps = materialize(
        find_lake_gaps(history, delivered).withColumnRenamed("lake_ids", "file_ids")
    )
    delivered_days = daily_gaps.filter(col("file_ids") > 0)
    start_date, end_date = (
        delivered_days.agg(agg_fn("action_date")).scalar() for agg_fn in (F.min, F.max)
    )
    return daily_gaps.filter(col("action_date").between(start_date, end_date))


def zip_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the integrity of every archive in the inbox."""
    return audit_archives(load_inbox_archives(spark, data_dir))


def action_file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift across the vendor's action files."""
    return detect_header_drift(load_inbox_archives(spark, data_dir))


def action_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days the vendor's files cover and which need redelivery."""
    return build_delivery_calendar(load_inbox_archives(spark, data_dir))


def action_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, actions in the vendor's history that are missing from its delivered files."""
    history = read_input(spark, data_dir, "action_history")
    return reconcile_deliveries(load_inbox_archives(spark, data_dir), history)
