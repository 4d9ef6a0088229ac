"""Per-channel spend bounds and outlier detection."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from adloom.functions.numbers import (
    SQUARES_SPLIT_BASE,
    mean_from_sums,
    power_sums,
    stddev_from_sums,
)
from adloom.operators.joins import join_summary
from adloom.schemas import BIGINT, INT, STRING, build_schema
from adloom.sources.tables import create_local_df, read_input
from adloom.storage.workspace import materialize

_LIMITS_SCHEMA = build_schema(channel=STRING, rounds=INT, lowest=BIGINT, highest=BIGINT)
_MIN_SPREAD = 1e-6


def compute_spend_bounds(facts: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Compute each channel's spend range by sigma clipping until no outliers remain.

    The facts are scanned once to count rows per amount. Retained values always form a range, so
    each iteration is one small aggregation over those counts for channels that have not converged.
    """
    with_spend = facts.filter(isnotnull("spend_cents"))
    counts = materialize(with_spend.groupBy("channel", "spend_cents").count())

    def aggregate_inliers(limits: Iterable[dict], how: str) -> DataFrame:
        return _sum_within_limits(
            counts.join(
                create_local_df(facts.sparkSession, limits, _LIMITS_SCHEMA),
                "channel",
                how,
            )
        )

    limits = {}
    active_stats = aggregate_inliers([], "left")
    while updated_limits := _tighten_limits(active_stats.collect(), num_stddevs):
        limits |= updated_limits
        active_stats = aggregate_inliers(updated_limits.values(), "inner")

    n, total = col("n"), col("total")
    return aggregate_inliers(limits.values(), "left").select(
        "channel",
        coalesce("rounds", lit(0)).alias("rounds"),
        n.alias("kept"),
        (col("values") - n).alias("dropped"),
        "low_cents",
        "high_cents",
        mean_from_sums(n, total).alias("mean"),
        stddev_from_sums(n, total, col("squares"), col("squares_high")).alias("stddev"),
    )


def _sum_within_limits(counts: DataFrame) -> DataFrame:
    """Compute exact sums of the amounts within each channel's limits (all amounts if it has none)."""
    amount = col("spend_cents")
    inlier_amount = when(
        isnull("lowest") | amount.between(col("lowest"), col("highest")), amount
    )
    return counts.groupBy("channel", "rounds").agg(
        F.sum("count").alias("values"),
        F.min(inlier_amount).alias("low_cents"),
        F.max(inlier_amount).alias("high_cents"),
        *power_sums(inlier_amount, col("count")),
    )


def _tighten_limits(channel_stats: list[Row], num_stddevs: int) -> dict[str, dict]:
    """Return new limits for channels that still have amounts beyond ``num_stddevs`` standard deviations.

    Python integers cannot overflow, so the comparison is exact even for amounts on a boundary.
    """
    limits = {}
    for stats in channel_stats:
        n, total = stats.n, int(stats.total)
        sum_squares = int(stats.squares_high) * SQUARES_SPLIT_BASE + int(stats.squares)
        scaled_margin = math.isqrt(num_stddevs**2 * (n * sum_squares - total**2))
        lower_bound = max(stats.low_cents, -((scaled_margin - total) // n))
        upper_bound = min(stats.high_cents, (total + scaled_margin) // n)
        if (lower_bound, upper_bound) != (stats.low_cents, stats.high_cents):
            limit_row = stats.channel, (stats.rounds or 0) + 1, lower_bound, upper_bound
            limits[stats.channel] = dict(zip(_LIMITS_SCHEMA.names, limit_row))
    return limits


def find_spend_outliers(facts: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return rows with large residuals in a per-channel regression of log spend on log impressions.

    These are often amounts reported in the wrong unit. One aggregation fits all channels' models.
    """
    positive_rows = facts.filter((col("impressions") > 0) & (col("spend_cents") > 0))
    x, y = log("impressions"), log("spend_cents")
    slope = try_divide(covar_pop(y, x), var_pop(x))
    residual_variance = greatest(var_pop(y) - slope * covar_pop(y, x), lit(0.0))
    models = positive_rows.groupBy("channel").agg(
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(
            F.min("impressions") < F.max("impressions"), sqrt(residual_variance)
        ).alias("spread"),
    )
    fitted = join_summary(
        positive_rows, models.filter(col("spread") >= _MIN_SPREAD), ["channel"], "inner"
    )
    expected = col("intercept") + col("slope") * x
    return fitted.filter(F.abs(y - expected) > num_stddevs * col("spread")).select(
        "channel",
        "row_id",
        "report_date",
        "impressions",
        "spend_cents",
        exp(expected).alias("expected_cents"),
        ((y - expected) / col("spread")).alias("score"),
    )


def channel_spend_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust spend bounds for each channel's checks."""
    return compute_spend_bounds(read_input(spark, data_dir, "channel_facts"))


def channel_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose spend is an outlier relative to their impressions."""
    return find_spend_outliers(read_input(spark, data_dir, "channel_facts"))
