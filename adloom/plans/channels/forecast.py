"""Forecast daily row counts so that size checks can account for weekly seasonality and trend."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adloom.functions.predicates import in_date_range
from adloom.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from adloom.sources.tables import read_input

_FORECAST_SCHEMA = build_schema(
    channel=STRING,
    report_date=DATE,
    actual_rows=BIGINT,
    expected_rows=DOUBLE,
    low_rows=DOUBLE,
    high_rows=DOUBLE,
)

# Z-score for an 80% prediction interval.
_INTERVAL_Z_SCORE = 1.28
_TREND_Z_THRESHOLD = 3.0


def forecast_volumes(
    facts: DataFrame, train_from: date, forecast_from: date, forecast_until: date
) -> DataFrame:
    """Return expected and actual row counts per channel and day in ``[forecast_from, forecast_until)``.

    Rows are aggregated in Spark, so each channel's model only receives daily counts. The model is
    trained on the days before ``forecast_from``, which must span at least two weeks.
    """
    days = [
        train_from + timedelta(n) for n in range((forecast_until - train_from).days)
    ]
    num_train_days = (forecast_from - train_from).days
    if num_train_days < 14:
        raise ValueError("a forecast by weekday needs at least 14 days to learn from")

    def forecast_channel(counts: pd.DataFrame) -> pd.DataFrame:
        volumes = (
            counts.set_index("report_date")["count"]
            .reindex(days, fill_value=0)
            .to_numpy()
        )
        if not volumes[:num_train_days].any():
            return pd.DataFrame(columns=_FORECAST_SCHEMA.names)
        expected, low, high = extrapolate(
            volumes[:num_train_days], len(days) - num_train_days
        )
        values = (
            counts["channel"].iloc[0],
            days[num_train_days:],
            volumes[num_train_days:],
            expected,
            low,
            high,
        )
        return pd.DataFrame(dict(zip(_FORECAST_SCHEMA.names, values)))

    filtered_facts = facts.where(
        in_date_range(col("report_date"), train_from, forecast_until)
    )
    daily_counts = filtered_facts.groupBy("channel", "report_date").count()
    forecasts = daily_counts.groupBy("channel").applyInPandas(
        forecast_channel, _FORECAST_SCHEMA
    )
    within_bounds = col("actual_rows").between(col("low_rows"), col("high_rows"))
    return forecasts.withColumn("anomalous", ~within_bounds)


def extrapolate(
    volumes: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forecast the expected volume and its lower and upper bounds for the next ``horizon`` days.

    The model multiplies a per-weekday level by a shared trend. Each bound averages two estimates:
    one from the fitted noise and one from the range observed on that weekday.
    """
    inliers = _drop_outlier_days(volumes)
    growth, dispersion = _fit_growth(inliers)
    future_days = np.arange(len(volumes), len(volumes) + horizon)
    weekday_stats = inliers.groupby("weekday").agg(
        level=("volume", "mean"),
        day=("day", "mean"),
        low=("volume", "min"),
        high=("volume", "max"),
    )
    level, mean_train_day, min_volume, max_volume = (
        weekday_stats.loc[future_days % 7].to_numpy().T
    )
    trend = np.clip(1 + growth * (future_days - mean_train_day), 0, None)
    expected = level * trend
    margin = _INTERVAL_Z_SCORE * np.sqrt(dispersion * expected * (1 + 7 / len(inliers)))
    low = (np.clip(expected - margin, 0, None) + min_volume * trend) / 2
    high = (expected + margin + max_volume * trend) / 2
    return expected, np.minimum(low, expected), np.maximum(high, expected)


def _drop_outlier_days(volumes: np.ndarray) -> pd.DataFrame:
    """Drop days with outages or spikes. The median day of each weekday is always retained."""
    days = pd.DataFrame(
        {"volume": volumes.astype(float), "day": np.arange(len(volumes))}
    )
    days["weekday"] = days["day"] % 7
    weekday_median = days.groupby("weekday")["volume"].transform(
        "quantile", 0.5, interpolation="lower"
    )
    return days[
        (days["volume"] - weekday_median).abs()
        <= 0.3 * weekday_median + 4 * np.sqrt(weekday_median + 1)
    ]


def _fit_growth(days: pd.DataFrame) -> tuple[float, float]:
    """Estimate the relative daily growth rate and the dispersion (variance-to-mean ratio).

    Growth that is not statistically significant is set to zero to avoid extrapolating noise.
    """
    by_weekday = days.groupby("weekday")
    level = by_weekday["volume"].transform("mean")
    centered_day = days["day"] - by_weekday["day"].transform("mean")
    fisher_information = max((level * centered_day**2).sum(), 1.0)
    growth = ((days["volume"] - level) * centered_day).sum() / fisher_information
    residual = days["volume"] - level * (1 + growth * centered_day)
    dispersion = (residual**2 / level.clip(lower=0.1)).sum() / max(len(days) - 8, 1)
    is_significant = abs(growth) > _TREND_Z_THRESHOLD * np.sqrt(
        dispersion / fisher_information
    )
    return (growth if is_significant else 0.0), dispersion


def channel_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast March 2021 from January and February, and flag the days outside the bounds."""
    facts = read_input(spark, data_dir, "channel_facts")
    return forecast_volumes(facts, date(2021, 1, 1), date(2021, 3, 1), date(2021, 4, 1))
