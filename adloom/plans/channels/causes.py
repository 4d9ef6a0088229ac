"""Root cause analysis for failed data quality checks."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from adloom.functions.numbers import sum_or_zero
from adloom.functions.predicates import all_not_null
from adloom.operators.joins import join_summary
from adloom.sources.tables import read_input


def find_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Classify each duplicate id as exact copies or conflicting rows, and compute its overcounted spend.

    The most recently loaded row is treated as authoritative, with ties broken by highest spend.
    """
    content_columns = [name for name in facts.columns if name != "loaded_at"]
    variants = (
        facts.filter(isnotnull("row_id"))
        .groupBy(*content_columns)
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    latest_spend = F.max(struct("last_loaded_at", "spend_cents"))["spend_cents"]
    total_spend = sum_or_zero(col("spend_cents") * col("copies"))
    id_stats = variants.groupBy("channel", "row_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variants"),
        when(count("*") == 1, "copy").otherwise("conflict").alias("kind"),
        (total_spend - coalesce(latest_spend, lit(0))).alias("surplus_spend_cents"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return id_stats.filter(col("row_count") > 1)


def find_failure_causes(
    facts: DataFrame,
    is_bad: Column,
    dimensions: Sequence[str],
    min_coverage_percent: int = 2,
    min_ratio: int = 2,
) -> DataFrame:
    """Find the slices of each channel in which bad rows are concentrated.

    A slice is a combination of values for a subset of ``dimensions``. It is reported if it has at
    least two bad rows, at least ``min_coverage_percent`` of the channel's bad rows, and at least
    ``min_ratio`` times the channel's failure rate. Few slices can reach that coverage, so candidates
    are generated from the bad rows alone, and total row counts are computed only for those.
    """
    slice_key = ["channel", *dimensions]
    channel_totals = facts.groupBy("channel").agg(
        count("*").alias("channel_rows"), count_if(is_bad).alias("channel_bad")
    )
    bad_rows = col("bad_rows")
    bad_slices = (
        _explode_slices(facts.filter(is_bad), dimensions)
        .groupBy(*slice_key)
        .agg(count("*").alias("bad_rows"))
    )
    candidate_slices = join_summary(
        bad_slices.filter(bad_rows >= 2), channel_totals, ["channel"], "inner"
    ).filter(bad_rows * 100 >= col("channel_bad") * min_coverage_percent)
    slice_counts = (
        join_summary(
            _explode_slices(facts, dimensions),
            candidate_slices,
            slice_key,
            "inner",
            null_safe=True,
        )
        .groupBy(*candidate_slices.columns)
        .agg(count("*").alias("row_count"))
    )
    observed = bad_rows.cast("decimal(19,0)") * col("channel_rows")
    expected = col("channel_bad").cast("decimal(19,0)") * col("row_count")
    return slice_counts.filter(observed >= expected * min_ratio).select(
        *slice_key,
        "row_count",
        "bad_rows",
        (bad_rows / col("channel_bad")).alias("coverage"),
        (observed.cast("double") / expected.cast("double")).alias("ratio"),
    )


def _explode_slices(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per slice it belongs to. Unconstrained dimensions are null."""
    slices = []
    for size in range(1, len(dimensions) + 1):
        for grouping_set in combinations(dimensions, size):
            values = [
                when(lit(name in grouping_set), col(name)).alias(name)
                for name in dimensions
            ]
            slices.append(struct(all_not_null(*grouping_set).alias("holds"), *values))
    return df.select("channel", inline(array(*slices))).filter("holds").drop("holds")


def channel_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids that cause a uniqueness check to fail."""
    return find_duplicate_keys(read_input(spark, data_dir, "channel_facts"))


def channel_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates, devices and placements in which null campaigns are concentrated."""
    facts = read_input(spark, data_dir, "channel_facts")
    return find_failure_causes(
        facts, isnull("campaign"), ["report_date", "device", "placement"]
    )
