"""Read check results from 'outputs/<channel>/...checks....parquet' and report failures."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    length,
    sort_array,
    substr,
    when,
)
from pyspark.sql.types import StructType

from adloom.functions.numbers import sum_or_zero
from adloom.functions.paths import path_matches, path_segment, build_target_key
from adloom.functions.predicates import in_allow_list
from adloom.operators.constraints import FAILURE
from adloom.schemas import CHECK_RESULT_FILE_SCHEMA, STRING, build_schema
from adloom.sinks.datasets import write_snapshots
from adloom.sources.suites import load_suites, parse_suites
from adloom.sources.tables import create_local_df, read_input, scan_parquet_tree
from adloom.storage.workspace import Workspace

OUTPUTS_PREFIX = "outputs/"
RESULT_FILE_MARKER = "checks"


def select_result_rows(files: DataFrame) -> DataFrame:
    """Select rows from check result files and derive ``channel`` from their ``path``."""
    path = col("path")
    channel = path_segment(col("path"), 1)
    relative_path = substr(path, len(OUTPUTS_PREFIX) + length(channel) + 2)
    is_result = path_matches(path, OUTPUTS_PREFIX, ".parquet") & relative_path.contains(
        RESULT_FILE_MARKER
    )
    return files.filter(is_result).select(channel.alias("channel"), "*")


def read_results(
    spark: SparkSession, root: str, schema: StructType = CHECK_RESULT_FILE_SCHEMA
) -> DataFrame:
    """Read files under ``root`` and apply ``select_result_rows``. Missing columns are read as null."""
    files = scan_parquet_tree(
        spark, f"{root}/{OUTPUTS_PREFIX}", schema, RESULT_FILE_MARKER
    )
    return select_result_rows(
        files.withColumn("path", build_target_key(OUTPUTS_PREFIX, col("path")))
    )


def select_channels(df: DataFrame, channels: Iterable[str] | None) -> DataFrame:
    """Filter to the given channels, or return all rows if ``channels`` is None."""
    return (
        df if channels is None else df.filter(in_allow_list(col("channel"), channels))
    )


def failed_constraints(results: DataFrame) -> DataFrame:
    """Return the results whose status is exactly 'Failure'."""
    return results.filter(col("constraint_status") == FAILURE)


def summarize_failures_by_channel(
    results: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Return one summary row per given channel. Those without results get 'no_results', not 'passing'."""
    is_failure = col("constraint_status") == FAILURE
    constraint_counts = (
        select_channels(results, channels)
        .groupBy(
            "channel", when(is_failure, col("constraint_name")).alias("failed_name")
        )
        .agg(count("*").alias("results"), count_if(is_failure).alias("failures"))
    )
    channel_rows = [{"channel": channel} for channel in channels]
    expected_channels = create_local_df(
        results.sparkSession, channel_rows, build_schema(channel=STRING)
    )
    report = (
        constraint_counts.unionByName(expected_channels, allowMissingColumns=True)
        .groupBy("channel")
        .agg(
            sum_or_zero("results").alias("results"),
            sum_or_zero("failures").alias("failures"),
            array_join(sort_array(collect_list("failed_name")), ",").alias(
                "failed_constraints"
            ),
        )
    )
    verdict = (
        when(col("results") == 0, "no_results")
        .when(col("failures") > 0, "failing")
        .otherwise("passing")
    )
    return report.withColumn("verdict", verdict)


def write_per_channel(
    df: DataFrame, channels: Sequence[str], root: str, subpath: str
) -> None:
    """Overwrite '<root>/<channel>/<subpath>' for each of ``channels``, even those with no rows."""
    write_snapshots(
        df, "channel", root, {channel: f"{channel}/{subpath}" for channel in channels}
    )


def write_alerts(results: DataFrame, channels: Sequence[str], root: str) -> None:
    """Write each channel's full failure records under '<root>/alerts' for alerts to reference."""
    write_per_channel(
        failed_constraints(results), channels, f"{root}/alerts", "failures"
    )


def get_suite_channels(
    suites: DataFrame, channels: Iterable[str] | None = None
) -> list[str]:
    """Return the channels that have a suite, optionally restricted to ``channels``."""
    return sorted(
        {
            row.channel
            for row in select_channels(suites.select("channel"), channels).collect()
        }
    )


def report_failures(
    suites: DataFrame,
    results: DataFrame,
    root: str,
    channels: Iterable[str] | None = None,
) -> DataFrame:
    """Write alerts and return a failure summary for the selected channels that have a suite."""
    suite_channels = get_suite_channels(suites, channels)
    write_alerts(results, suite_channels, root)
    return summarize_failures_by_channel(results, suite_channels)


def report_stored_results(
    spark: SparkSession,
    root: str,
    suite_dir: str,
    channels: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the failed checks and a failure summary from the result files under ``root``.

    Both cover all stored runs of ``channels`` (all channels by default). The summary only includes
    channels with a suite in ``suite_dir``. Alerts for those channels are also written under ``root``.
    """
    results = select_channels(read_results(spark, root), channels)
    report = report_failures(load_suites(spark, suite_dir), results, root, channels)
    return failed_constraints(results), report


def load_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check results from a directory of input tables."""
    return select_result_rows(read_input(spark, data_dir, "check_results"))


def channel_failed_checks(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = ("audio",)
) -> DataFrame:
    """Return the details of failed constraints across all runs of the selected channels."""
    results = select_channels(load_stored_results(spark, data_dir), channels)
    return failed_constraints(results).drop("constraint_status")


def channel_failure_report(
    spark: SparkSession, data_dir: str, channels: Sequence[str] | None = None
) -> DataFrame:
    """Report each channel's check status and failed constraints."""
    suites = parse_suites(read_input(spark, data_dir, "check_suites"))
    return report_failures(
        suites, load_stored_results(spark, data_dir), Workspace(spark).root, channels
    )
