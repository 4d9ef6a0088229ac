"""Channel monitoring: data freshness, daily metric anomalies and distribution drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    sequence,
    signum,
    sort_array,
    to_date,
    trunc,
    try_divide,
    when,
)

from adloom.functions.numbers import sum_or_zero
from adloom.operators.joins import join_summary
from adloom.operators.ordered import add_running_aggregate
from adloom.sources.tables import read_input
from adloom.storage.workspace import materialize

_BASELINE_LAG_DAYS = (7, 14, 21, 28)
_BLOCKS_PER_DOUBLING = 64


def compute_freshness(facts: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Compute staleness, missing days and arrival lag for each channel's reports."""
    day = col("report_date")
    lag = col("lag")
    row_count = col("count")
    arrival_lag = datediff(to_date("loaded_at"), day).alias("lag")
    lag_counts = materialize(facts.groupBy("channel", day, arrival_lag).count())
    dated_count = when(day.isNotNull(), row_count)
    window = Window.partitionBy("channel")
    reaches_p99 = (
        F.sum(dated_count).over(window.orderBy(lag)) * 100
        >= F.sum(dated_count).over(window) * 99
    )
    span_days = datediff(F.max(day), F.min(day)) + 1
    channel_stats = (
        lag_counts.withColumn("covers", reaches_p99)
        .groupBy("channel")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            (span_days - count_distinct(day)).cast("int").alias("missing_days"),
            (
                sum_or_zero(when(lag > allowed_lag_days, row_count))
                / F.sum(dated_count)
            ).alias("late_share"),
            F.min(when(col("covers"), lag)).alias("lag_p99"),
        )
    )
    days_behind = datediff(lag_counts.agg(F.max(day)).scalar(), "last_date").alias(
        "days_behind"
    )
    return channel_stats.select(
        "channel",
        "first_date",
        "last_date",
        days_behind,
        "missing_days",
        "late_share",
        "lag_p99",
    )


def detect_metric_anomalies(facts: DataFrame) -> DataFrame:
    """Compare daily row counts and spend with the same-weekday median of the previous four weeks.

    A deviation of more than 50% is flagged as 'high' or 'low'. Days without rows count as 0.
    """
    day = col("report_date")
    daily_totals = materialize(
        facts.filter(day.isNotNull())
        .groupBy("channel", day)
        .agg(
            F.count("*").alias("rows"), sum_or_zero("spend_cents").alias("spend_cents")
        )
    )
    all_days = daily_totals.agg(sequence(F.min(day), F.max(day))).scalar()
    channels = daily_totals.select("channel").distinct().withColumn("days", all_days)
    date_spine = channels.select("channel", explode("days").alias("report_date"))
    zero_filled = date_spine.join(
        daily_totals, ["channel", "report_date"], "left"
    ).fillna(0)
    series = zero_filled.unpivot(
        ["channel", "report_date"], ["rows", "spend_cents"], "measure", "value"
    )

    window = Window.partitionBy("channel", "measure").orderBy(day)
    lagged_values = sort_array(
        array(*[F.lag("value", lag).over(window) for lag in _BASELINE_LAG_DAYS])
    )
    with_history = series.withColumn("earlier", lagged_values).filter(
        col("earlier")[0].isNotNull()
    )
    twice_baseline = col("earlier")[1] + col("earlier")[2]
    scaled_deviation = col("value") * 4 - twice_baseline * 2
    verdict = (
        when(scaled_deviation > F.abs(twice_baseline), "high")
        .when(scaled_deviation < -F.abs(twice_baseline), "low")
        .otherwise("normal")
    )
    baseline = (twice_baseline / 2).alias("baseline")
    return with_history.select(
        "channel", "measure", day, "value", baseline, verdict.alias("verdict")
    )


def compute_value_drift(facts: DataFrame) -> DataFrame:
    """Compute month-over-month drift (0 to 1) in each channel's device and spend distributions.

    Devices are compared by total variation distance and spend by the Kolmogorov-Smirnov statistic.
    Both are exact and are computed from value counts rather than individual rows.
    """
    group_keys = ["channel", "month"]
    dated = facts.filter(isnotnull("report_date")).withColumn(
        "month", trunc("report_date", "month")
    )
    current_count = col("now")
    previous_count = col("before")

    has_spend = col("has_spend")
    monthly_totals = materialize(
        _compare_with_previous_month(
            dated.withColumn("has_spend", isnotnull("spend_cents")), "has_spend"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(current_count).alias("row_count"),
            F.sum(previous_count).alias("previous_rows"),
            F.sum(when(has_spend, current_count)).alias("spends"),
            F.sum(when(has_spend, previous_count)).alias("previous_spends"),
        )
        .filter((col("row_count") > 0) & (col("previous_rows") > 0))
    )

    def scaled_share_diff(total: str, previous_total: str) -> Column:
        """Return the change in a value's share, multiplied by both totals to keep it an integer."""
        return _to_decimal(current_count) * col(previous_total) - _to_decimal(
            previous_count
        ) * col(total)

    def normalize(scaled_diff: str, total: str, previous_total: str) -> Column:
        scale = _to_decimal(col(total)) * col(previous_total)
        return try_divide(col(scaled_diff).cast("double"), scale.cast("double"))

    device_drift = (
        join_summary(
            _compare_with_previous_month(dated, "device"),
            monthly_totals,
            group_keys,
            "inner",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(F.abs(scaled_share_diff("row_count", "previous_rows"))).alias(
                "device_gap"
            )
        )
    )
    spend_counts = _compare_with_previous_month(
        dated.filter(isnotnull("spend_cents")), "spend_cents"
    )
    share_diffs = join_summary(
        spend_counts, monthly_totals, group_keys, "inner"
    ).select(
        *group_keys,
        "spend_cents",
        scaled_share_diff("spends", "previous_spends").alias("step"),
    )
    amount = col("spend_cents").cast("double")
    block = signum(amount) * floor(log2(F.abs(amount) + 1) * _BLOCKS_PER_DOUBLING)
    cdf_diffs = add_running_aggregate(
        share_diffs,
        "gap",
        "sum",
        col("step"),
        keys=group_keys,
        order="spend_cents",
        block=block,
    )
    spend_drift = cdf_diffs.groupBy(*group_keys).agg(
        F.max(F.abs("gap")).alias("spend_gap")
    )

    return (
        monthly_totals.join(device_drift, group_keys)
        .join(spend_drift, group_keys, "left")
        .select(
            *group_keys,
            "row_count",
            "previous_rows",
            (normalize("device_gap", "row_count", "previous_rows") / 2).alias(
                "device_distance"
            ),
            normalize("spend_gap", "spends", "previous_spends").alias("spend_distance"),
        )
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(17,0)")


def _compare_with_previous_month(df: DataFrame, column: str) -> DataFrame:
    """Count ``column`` values per channel in each month (``now``) and the prior month (``before``)."""
    counts = df.groupBy("channel", "month", column).count()
    month_offset = col("shift")
    exploded = counts.withColumn("shift", explode(lit([0, 1])))
    return exploded.groupBy(
        "channel", add_months("month", month_offset).alias("month"), column
    ).agg(
        sum_or_zero(when(month_offset == 0, col("count"))).alias("now"),
        sum_or_zero(when(month_offset == 1, col("count"))).alias("before"),
    )


def channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale, missing and late-arriving data for each channel."""
    return compute_freshness(read_input(spark, data_dir, "channel_facts"))


def channel_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a channel's volume or spend deviates sharply from recent weeks."""
    return detect_metric_anomalies(read_input(spark, data_dir, "channel_facts"))


def channel_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month drift in each channel's device mix and spend distribution."""
    return compute_value_drift(read_input(spark, data_dir, "channel_facts"))
