"""Exact and sketch-based column profiling of channel data, as a basis for writing checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    grouping,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from adloom.functions.numbers import weighted_moments, sum_or_zero
from adloom.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    quantile_sketch,
)
from adloom.operators.tasks import group_by_task_bucket
from adloom.schemas import BIGINT, DATE, STRING
from adloom.sources.tables import read_input

MEASURES = ("impressions", "clicks", "spend_cents")
PERCENTILES = (1, 25, 50, 75, 95, 99)


def profile_columns(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min, max and mode per channel and column, plus mean and stddev for measures.

    Supports string, date and integer columns. They are unpivoted and counted by value in one scan
    and one large shuffle, and all statistics are derived from those counts.
    """
    types = {name: facts.schema[name].dataType for name in columns}
    date_columns = [name for name in columns if types[name] == DATE]

    def encode_column(name: str) -> Column:
        null = lit(None)
        number = (
            unix_date(name)
            if name in date_columns
            else null if types[name] == STRING else col(name)
        )
        text = col(name) if types[name] == STRING else null
        return struct(
            lit(name).alias("column_name"),
            number.cast(BIGINT).alias("number"),
            text.cast(STRING).alias("text"),
        )

    def format_value(number: Column, text: Column) -> Column:
        as_date = date_from_unix_date(number.try_cast("int")).cast(STRING)
        return when(col("column_name").isin(date_columns), as_date).otherwise(
            coalesce(text, number.cast(STRING))
        )

    unpivoted = facts.select(
        "channel", inline(array(*[encode_column(name) for name in columns]))
    )
    counts = unpivoted.groupBy("channel", "column_name", "number", "text").count()
    frequency = col("count")
    is_not_null = isnotnull("number") | isnotnull("text")
    mode = F.min(
        when(is_not_null, struct((-frequency).alias("rank"), "number", "text"))
    )
    measure_value = when(col("column_name").isin(*MEASURES), col("number"))
    return counts.groupBy("channel", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        sum_or_zero(when(~is_not_null, frequency)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        format_value(F.min("number"), F.min("text")).alias("min_value"),
        format_value(F.max("number"), F.max("text")).alias("max_value"),
        format_value(mode["number"], mode["text"]).alias("top_value"),
        coalesce(-mode["rank"], lit(0)).alias("top_count"),
        *weighted_moments(measure_value, frequency),
    )


def estimate_distinct_counts(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per channel and month, and roll up the same sketches per channel."""
    monthly_sketches = group_by_task_bucket(
        facts, "channel", trunc("report_date", "month").alias("month")
    ).agg(
        count("*").alias("row_count"),
        *[distinct_sketch(name).alias(name) for name in columns],
    )
    level = when(grouping("month") == 1, "channel").otherwise("month")
    estimates = monthly_sketches.groupingSets(
        [["channel", "month"], ["channel"]], "channel", "month"
    ).agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        *[estimate_distinct_count(name).alias(f"{name}s") for name in columns],
    )
    return estimates.select(
        "level", *[name for name in estimates.columns if name != "level"]
    )


def estimate_quantiles(
    facts: DataFrame,
    columns: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate quantiles per channel and integer column. Each estimate is an observed value."""
    partial_sketches = group_by_task_bucket(facts, "channel").agg(
        *[quantile_sketch(c).alias(c) for c in columns]
    )
    sketches = (
        partial_sketches.unpivot("channel", list(columns), "column_name", "sketch")
        .groupBy("channel", "column_name")
        .agg(kll_merge_agg_bigint("sketch").alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_bigint("sketch"))
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    values = kll_sketch_get_quantile_bigint("sketch", probabilities).alias("value")
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("percent"), values))
    estimates = sketches.filter(col("value_count") > 0).select("*", quantiles)
    return estimates.select("channel", "column_name", "percent", "value_count", "value")


def channel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every reported column for each channel."""
    facts = read_input(spark, data_dir, "channel_facts")
    return profile_columns(
        facts, [c for c in facts.columns if c not in ("channel", "loaded_at")]
    )


def channel_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of row IDs, campaigns and placements using low-cost sketches."""
    facts = read_input(spark, data_dir, "channel_facts")
    return estimate_distinct_counts(facts, ["row_id", "campaign", "placement"])


def channel_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of impressions, clicks and spend for use in range checks."""
    return estimate_quantiles(read_input(spark, data_dir, "channel_facts"))
