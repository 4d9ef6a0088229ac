"""Run and lint the channels' check suites."""

import logging
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from adloom.functions.predicates import in_date_range
from adloom.operators.constraints import FAILURE, CONSTRAINT_KINDS, verify_suite
from adloom.plans.channels.results import (
    OUTPUTS_PREFIX,
    RESULT_FILE_MARKER,
    select_channels,
    get_suite_channels,
    write_alerts,
    write_per_channel,
)
from adloom.schemas import (
    CHECK_RESULT_FILE_SCHEMA,
    INT,
    STRING,
    conform_to_schema,
    build_schema,
)
from adloom.sinks.datasets import FILE_NUMBER_COLUMN, write_partitions, write_snapshot
from adloom.sources.suites import explode_constraints, load_suites, parse_suites
from adloom.sources.tables import read_input, union_frames
from adloom.storage.workspace import Workspace, materialize

log = logging.getLogger(__name__)

STORED_RESULTS_SCHEMA = build_schema(
    CHECK_RESULT_FILE_SCHEMA, suite=STRING, position=INT, kind=STRING
)


def check_channel_quality(
    facts: DataFrame,
    suite_folder: str,
    output_root: str,
    channels: Iterable[str] | None = None,
    dataset: str = "channel_facts",
) -> DataFrame:
    """Run the daily check by passing the suites in ``suite_folder`` to ``run_suites``."""
    suites = load_suites(facts.sparkSession, suite_folder)
    return run_suites(facts, suites, output_root, channels, dataset)


def run_suites(
    facts: DataFrame,
    suites: DataFrame,
    output_root: str,
    channels: Iterable[str] | None = None,
    dataset: str = "channel_facts",
) -> DataFrame:
    """Run the check suites, write results and alerts per channel, and return the results.

    Only the results of the checked channels are overwritten. Unparsable suites are logged and listed
    in 'unparsable_suites'. Neither an unparsable suite nor an invalid constraint aborts the run.
    """
    selected_suites = materialize(select_channels(suites, channels))
    unparsable_suites = selected_suites.filter(isnull("constraints")).select(
        "path", "channel"
    )
    write_snapshot(unparsable_suites, f"{output_root}/unparsable_suites")
    for suite in unparsable_suites.collect():
        log.warning("skipping the suite %s, which cannot be parsed", suite.path)

    checked_channels = get_suite_channels(
        selected_suites.filter(isnotnull("constraints"))
    )
    results = _to_results_schema(
        verify_suite(facts, explode_constraints(selected_suites)), dataset
    )
    write_per_channel(
        results, checked_channels, f"{output_root}/{OUTPUTS_PREFIX}", RESULT_FILE_MARKER
    )
    write_alerts(results, checked_channels, output_root)
    return results


def _to_results_schema(results: DataFrame, dataset: str) -> DataFrame:
    bounds = [coalesce(col(name).cast("string"), lit("any")) for name in ("min", "max")]
    message = when(isnull("metric"), "the metric cannot be evaluated").otherwise(
        format_string("%s is not within %s and %s", "metric", *bounds)
    )
    enriched_df = results.withColumns(
        {
            "checked_at": lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}"),
            "dataset": lit(dataset),
            "message": when(col("constraint_status") == FAILURE, message),
            "suite": col("path"),
        }
    )
    return conform_to_schema(
        enriched_df, build_schema(STORED_RESULTS_SCHEMA, channel=STRING)
    )


def run_daily_checks(
    facts: DataFrame,
    suites: DataFrame,
    output_path: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Evaluate the suites for each report date in ``[start, end)``, in a single batch.

    Return the results and overwrite the matching date and channel partitions at ``output_path``.
    """
    filtered_facts = facts.filter(in_date_range(col("report_date"), start, end))
    results = verify_suite(
        filtered_facts, explode_constraints(suites), per="report_date"
    )
    write_partitions(
        results.withColumn(FILE_NUMBER_COLUMN, lit(0)),
        output_path,
        ["report_date", "channel"],
    )
    return results


def lint_suites(suites: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each constraint with its first ``problem``, if any, and a ``has_data`` flag for its channel."""
    kind = col("kind")
    columns = col("columns")
    name = col("name")
    name_window = Window.partitionBy("path", "name").orderBy("position")
    unknown_columns = array_except(columns, lit(facts.columns))
    has_no_columns = coalesce(array_size(columns), lit(0)) == 0
    problem = (
        when(kind.isNull() | ~kind.isin(*CONSTRAINT_KINDS), "unknown_kind")
        .when((kind == "compliance") & isnull("predicate"), "no_predicate")
        .when(~kind.isin("size", "compliance") & has_no_columns, "no_columns")
        .when(array_size(unknown_columns) > 0, "unknown_column")
        .when(isnull("min") & isnull("max"), "no_bounds")
        .when(col("min") > col("max"), "empty_range")
        .when(name.isNotNull() & (row_number().over(name_window) > 1), "repeated_name")
    )
    constraints = explode_constraints(suites).select(
        "path",
        "position",
        "channel",
        name.alias("constraint_name"),
        kind,
        problem.alias("problem"),
    )
    unparsable_suites = suites.filter(isnull("constraints")).select(
        "path", lit(0).alias("position"), "channel", lit("unparsable").alias("problem")
    )
    channels_with_data = (
        facts.select("channel").distinct().withColumn("has_data", lit(True))
    )
    lint_results = union_frames([constraints, unparsable_suites]).join(
        channels_with_data, "channel", "left"
    )
    return lint_results.select(
        *constraints.columns, isnotnull("has_data").alias("has_data")
    )


def load_suites_and_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the parsed suites and the channel facts they validate from ``data_dir``."""
    suites = parse_suites(read_input(spark, data_dir, "check_suites"))
    return suites, read_input(spark, data_dir, "channel_facts")


def channel_quality_run(
    spark: SparkSession, data_dir: str, channels: Sequence[str] | None = None
) -> DataFrame:
    """Run each channel's suite and return the result of every constraint."""
    suites, facts = load_suites_and_facts(spark, data_dir)
    return run_suites(facts, suites, Workspace(spark).root, channels).select(
        col("suite").alias("path"),
        "position",
        "channel",
        "constraint_name",
        "kind",
        "metric",
        "constraint_status",
    )


def channel_daily_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily checks by evaluating every constraint for every report date."""
    suites, facts = load_suites_and_facts(spark, data_dir)
    return run_daily_checks(facts, suites, Workspace(spark).path("results")).drop(
        "kind", "min", "max"
    )


def check_suite_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constraints that can never be evaluated or satisfied."""
    return lint_suites(*load_suites_and_facts(spark, data_dir))
