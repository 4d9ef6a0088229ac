"""Estimate each airing's incremental actions (lift), independently of the vendor's attribution.

A market's actions in one minute are modelled as a baseline for that market and hour of the day, plus
a response to every recent airing that is proportional to its audience and decays exponentially.
The response's magnitude and decay are fitted by least squares. Each minute's observed actions are then
allocated to the baseline and the overlapping airings in proportion to their expected contributions,
so no action is double-counted.

Actions and airings are both pre-aggregated by market and time. The fit and the joins therefore scale
with markets and minutes, and individual airings are never joined to individual actions.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from adloom.functions.dates import epoch_seconds
from adloom.functions.numbers import sum_or_zero
from adloom.functions.predicates import all_not_null
from adloom.operators.joins import join_skewed, join_summary
from adloom.operators.tasks import spread
from adloom.operators.versions import get_latest_versions
from adloom.sources.tables import read_input, union_frames
from adloom.storage.workspace import materialize

log = logging.getLogger(__name__)

DECAY_MINUTES = (1, 2, 3, 4, 6, 8)

_MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class ResponseModel:
    """Fitted response to an airing: actions per viewer, and minutes for the action rate to decay to 1/e."""

    per_viewer: float
    decay_minutes: int


def estimate_lift(
    spot_history: DataFrame,
    action_history: DataFrame,
    decays: Sequence[int] = DECAY_MINUTES,
    horizon_multiplier: int = 5,
) -> DataFrame:
    """Estimate each airing's ``lift`` (attributed actions) and the ``expected_lift`` for its audience.

    ``overlap_share`` is the fraction of the expected response in its window that comes from other
    airings, and ``decay_minutes`` is the fitted time constant. Unknown audiences are imputed with the mean.

    The grid search starts with ``decays``. While the slowest decay fits best, slower ones are tried. It
    stops with a warning once the horizon reaches a day, where the response blends into the baseline. The
    horizon is ``horizon_multiplier`` times the slowest decay, which by default covers over 99% of the response.
    """
    airings = materialize(_prepare_airings(spot_history))
    airing_days = airings.select(
        floor(col("second") / 60 / _MINUTES_PER_DAY).alias("day")
    ).distinct()
    minutes_per_bucket = 60 * max(airing_days.count(), 1)
    action_counts, decays = materialize(
        _count_actions_per_minute(action_history)
    ), sorted(decays)
    while True:
        airing_minutes = _explode_horizon_minutes(
            airings, horizon_multiplier * decays[-1]
        )
        minute_stats = materialize(
            _aggregate_market_minutes(
                airing_minutes, action_counts, airing_days, decays
            )
        )
        hourly_stats = materialize(_aggregate_market_hours(minute_stats, decays))
        model = _fit_response_model(hourly_stats, minutes_per_bucket, decays)
        if model.decay_minutes < decays[-1] or not model.per_viewer:
            break
        if horizon_multiplier * decays[-1] >= _MINUTES_PER_DAY:
            log.warning(
                "the response may be slower than the fitted decay of %d minutes",
                decays[-1],
            )
            break
        decays = sorted(
            {
                *decays[-2:],
                *[math.ceil(decays[-1] * 1.25**step) for step in range(1, 8)],
            }
        )

    exposure = col(f"exposure_{model.decay_minutes}")
    baseline = (col("actions") - model.per_viewer * exposure) / minutes_per_bucket
    baselines = hourly_stats.select(
        "market", "hour", greatest(baseline, lit(0.0)).alias("baseline")
    )

    exposed_minutes = minute_stats.filter(exposure > 0).select(
        "market", "minute", "hour", "actions", exposure.alias("exposure")
    )
    rates = join_summary(exposed_minutes, baselines, ["market", "hour"], "inner")
    share = _response_share(model.decay_minutes)
    expected_actions = col("baseline") + model.per_viewer * col("exposure")
    credit = try_divide(col("actions") * model.per_viewer * share, expected_actions)
    per_viewer_stats = (
        airing_minutes.join(rates, ["market", "minute"])
        .groupBy("market", "second")
        .agg(
            sum_or_zero(credit).alias("credit"),
            F.sum(share).alias("share"),
            (F.sum(share * share / col("exposure")) / F.sum(share)).alias("own"),
        )
    )
    viewers = col("viewers")
    return join_skewed(airings, per_viewer_stats, ["market", "second"], "left").select(
        "spot_id",
        "aired_at",
        "network",
        "market",
        "audience",
        coalesce(viewers * col("share") * model.per_viewer, lit(0.0)).alias(
            "expected_lift"
        ),
        coalesce(viewers * col("credit"), lit(0.0)).alias("lift"),
        greatest(1 - viewers * col("own"), lit(0.0)).alias("overlap_share"),
        lit(model.decay_minutes).alias("decay_minutes"),
    )


def _normalize_market() -> Column:
    return upper(trim("market")).alias("market")


def _prepare_airings(spot_history: DataFrame) -> DataFrame:
    spots = get_latest_versions(spot_history, "spot_id").filter(
        all_not_null("aired_at", "market")
    )
    valid_audience = when(col("audience") >= 0, col("audience"))
    mean_audience = spots.agg(avg(valid_audience)).scalar()
    return spots.select(
        "spot_id",
        "aired_at",
        "network",
        _normalize_market(),
        "audience",
        coalesce(valid_audience, mean_audience, lit(1.0)).alias("viewers"),
        epoch_seconds(col("aired_at")).alias("second"),
    )


def _explode_horizon_minutes(airings: DataFrame, horizon_minutes: int) -> DataFrame:
    """Explode airings into one row per market, airing time and minute of the response horizon.

    Spark sizes tasks and broadcasts from the pre-explode rows, so partitioning and join strategy are explicit.
    """
    viewer_totals = airings.groupBy("market", "second").agg(
        F.sum("viewers").alias("viewers")
    )
    start_minute = floor(col("second") / 60)
    minute = explode(sequence(start_minute, start_minute + horizon_minutes))
    repartitioned = spread(viewer_totals, "market", floor(start_minute / 60))
    return repartitioned.withColumn("minute", minute).hint("merge")


def _response_share(decay_minutes: int) -> Column:
    """Return the fraction of the response to an airing at ``second`` that falls within ``minute``."""
    elapsed = col("minute") - col("second") / 60
    remaining_share = exp(-greatest(elapsed, lit(0.0)) / decay_minutes)
    return remaining_share - exp(-(elapsed + 1) / decay_minutes)


def _count_actions_per_minute(action_history: DataFrame) -> DataFrame:
    versions = action_history.select("action_id", "action_ts", "market", "exported_at")
    actions = get_latest_versions(versions, "action_id").filter(
        all_not_null("action_ts", "market")
    )
    minute = floor(epoch_seconds(col("action_ts")) / 60).alias("minute")
    return actions.groupBy(_normalize_market(), minute).agg(count("*").alias("actions"))


def _aggregate_market_minutes(
    airing_minutes: DataFrame,
    action_counts: DataFrame,
    airing_days: DataFrame,
    decays: Sequence[int],
) -> DataFrame:
    """Sum actions and viewer exposure per market and minute, for days with at least one airing."""
    exposures = {f"exposure_{d}": col("viewers") * _response_share(d) for d in decays}
    events = union_frames([action_counts, airing_minutes.withColumns(exposures)])
    aggregations = [sum_or_zero(name).alias(name) for name in ("actions", *exposures)]
    time_columns = {
        "day": floor(col("minute") / _MINUTES_PER_DAY),
        "hour": floor(pmod("minute", lit(_MINUTES_PER_DAY)) / 60),
    }
    minute_stats = (
        events.groupBy("market", "minute").agg(*aggregations).withColumns(time_columns)
    )
    return join_summary(minute_stats, airing_days, ["day"], "left_semi")


def _aggregate_market_hours(
    minute_stats: DataFrame, decays: Sequence[int]
) -> DataFrame:
    """Compute the sufficient statistics for least squares, per market and hour of the day."""
    aggregations = [F.sum("actions").alias("actions")]
    for decay in decays:
        exposure = col(f"exposure_{decay}")
        aggregations += [
            F.sum(exposure).alias(f"exposure_{decay}"),
            F.sum(exposure * exposure).alias(f"squares_{decay}"),
            F.sum(exposure * col("actions")).alias(f"products_{decay}"),
        ]
    return minute_stats.groupBy("market", "hour").agg(*aggregations)


def _fit_response_model(
    hourly_stats: DataFrame, minutes_per_bucket: int, decays: Sequence[int]
) -> ResponseModel:
    """Select the decay that explains the most variance within market-hour buckets, and fit its slope."""
    moments = []
    for decay in decays:
        mean_exposure = col(f"exposure_{decay}") / minutes_per_bucket
        sum_squares = F.sum(
            col(f"squares_{decay}") - mean_exposure * col(f"exposure_{decay}")
        )
        sum_products = F.sum(col(f"products_{decay}") - mean_exposure * col("actions"))
        moments.append(
            struct(sum_squares.alias("scatter"), sum_products.alias("joint"))
        )
    best_model = ResponseModel(0.0, decays[0])
    best_score = 0.0
    for decay, (sum_squares, sum_products) in zip(
        decays, hourly_stats.agg(*moments).first()
    ):
        if (
            sum_squares
            and sum_products > 0
            and sum_products * sum_products / sum_squares > best_score
        ):
            best_model = ResponseModel(sum_products / sum_squares, decay)
            best_score = sum_products * sum_products / sum_squares
    return best_model


def spot_lift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each TV airing's incremental actions over a fitted baseline."""
    spots = read_input(spark, data_dir, "spot_history")
    return estimate_lift(spots, read_input(spark, data_dir, "action_history"))
