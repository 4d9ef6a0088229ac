"""Derive failure streaks, missed runs and alert digests from the history of check results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    format_string,
    isnull,
    lead,
    sort_array,
    struct,
    to_date,
    when,
)

from adloom.functions.dates import format_date, shift_days
from adloom.functions.predicates import all_not_null
from adloom.operators.constraints import FAILURE
from adloom.plans.channels.results import select_channels, load_stored_results
from adloom.storage.workspace import materialize

_SERIES_KEYS = ("channel", "dataset", "constraint_name")


def _runs(results: DataFrame) -> DataFrame:
    """Aggregate to one row per run of a constraint on a dataset, marked ``failed`` if any result failed."""
    failed = bool_or(col("constraint_status").eqNullSafe(FAILURE)).alias("failed")
    return (
        results.filter(all_not_null(*_SERIES_KEYS, "checked_at"))
        .groupBy(*_SERIES_KEYS, "checked_at")
        .agg(failed)
    )


def find_failure_streaks(results: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed runs of a constraint on a dataset.

    Failed runs belong to the same streak if they share the same next successful run. Results are
    pre-aggregated before the shuffle, so a series has one row per run regardless of how many results
    that run stored.
    """
    checked_at = col("checked_at")
    later_runs_window = (
        Window.partitionBy(*_SERIES_KEYS)
        .orderBy(checked_at.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_with_recovery = _runs(results).withColumn(
        "recovered_at", F.min(when(~col("failed"), checked_at)).over(later_runs_window)
    )
    streaks = runs_with_recovery.filter("failed").groupBy(*_SERIES_KEYS, "recovered_at")
    return streaks.agg(
        F.min(checked_at).alias("first_failed_at"),
        F.max(checked_at).alias("last_failed_at"),
        count("*").alias("runs"),
    ).select(*_SERIES_KEYS, "first_failed_at", "last_failed_at", "runs", "recovered_at")


def find_missed_runs(results: DataFrame) -> DataFrame:
    """Find gaps in the daily checks of each channel and dataset, after its first check.

    A check that does not run reports no failures, so missed runs must be detected separately. A gap
    that extends to the latest date across all results is marked ``ongoing``.
    """
    valid_results = results.filter(all_not_null("dataset", "checked_at"))
    check_days = materialize(
        valid_results.select(
            "channel", "dataset", to_date("checked_at").alias("day")
        ).distinct()
    )
    next_day = lead("day").over(Window.partitionBy("channel", "dataset").orderBy("day"))
    check_intervals = check_days.withColumn("next_day", next_day).withColumn(
        "latest", check_days.agg(F.max("day")).scalar()
    )
    last_missed = coalesce(shift_days(col("next_day"), -1), "latest")
    return check_intervals.filter(last_missed > col("day")).select(
        "channel",
        "dataset",
        shift_days(col("day"), 1).alias("first_missed"),
        last_missed.alias("last_missed"),
        datediff(last_missed, "day").alias("days"),
        isnull("next_day").alias("ongoing"),
    )


def build_alert_digest(results: DataFrame) -> DataFrame:
    """Build one ``message`` per channel listing constraints that failed their latest run on a dataset.

    Resolved failures are excluded, and channels without open failures get no message.
    """
    latest_runs = (
        _runs(results)
        .groupBy(*_SERIES_KEYS)
        .agg(F.max(struct("checked_at", "failed")).alias("run"))
    )
    is_failing = col("run.failed")
    constraint_stats = latest_runs.groupBy("channel", "constraint_name").agg(
        count_if(is_failing).alias("failing"),
        count("*").alias("datasets"),
        F.max(when(is_failing, col("run.checked_at"))).alias("last_failed_at"),
    )
    line = format_string(
        "%s fails on %d of %d datasets, last on %s",
        "constraint_name",
        "failing",
        "datasets",
        format_date(to_date("last_failed_at")),
    )
    lines = sort_array(collect_list(struct("constraint_name", line.alias("line"))))[
        "line"
    ]
    return (
        constraint_stats.filter(col("failing") > 0)
        .groupBy("channel")
        .agg(
            count("*").alias("constraints"),
            F.sum("failing").alias("open_failures"),
            F.max("last_failed_at").alias("last_failed_at"),
            array_join(lines, "\n").alias("message"),
        )
    )


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored results into incidents showing when each constraint started failing and recovered."""
    return find_failure_streaks(load_stored_results(spark, data_dir))


def check_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which none of a dataset's checks ran."""
    return find_missed_runs(load_stored_results(spark, data_dir))


def channel_alert_digest(
    spark: SparkSession, data_dir: str, channels: Sequence[str] | None = None
) -> DataFrame:
    """Build each channel's chat alert, listing failing constraints and how many datasets they affect."""
    return build_alert_digest(
        select_channels(load_stored_results(spark, data_dir), channels)
    )
