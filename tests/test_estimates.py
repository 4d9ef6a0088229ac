"""Tests that validate sketches against exact counts and models against held-out data."""

import bisect
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, when

from adloom.plans.actions import audience
from adloom.plans.channels import forecast, profile, repair
from adloom.plans.spots import lift
from adloom.schemas import ACTION_HISTORY_SCHEMA, SPOT_HISTORY_SCHEMA
from adloom.sources.tables import create_local_df, read_input
from tests.support.compare import (
    assert_same_rows,
    read_input_records,
    records,
    run_sql,
    collect_tuples,
)


def assert_estimate_close(estimate: int, values: set) -> None:
    assert abs(estimate - len(values)) <= max(0.05 * len(values), 2)
    assert (estimate == 0) == (not values)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_input_records(data_dir, "channel_facts"):
        groups[
            "month",
            row["channel"],
            row["report_date"] and row["report_date"].replace(day=1),
        ].append(row)
        groups["channel", row["channel"], None].append(row)
    estimates = collect_tuples(profile.channel_approx_distinct(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for row in estimates:
        for estimate, column in zip(row[4:], ("row_id", "campaign", "placement")):
            assert_estimate_close(
                estimate, {fact[column] for fact in groups[row[:3]]} - {None}
            )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in read_input_records(data_dir, "channel_facts"):
        for measure in profile.MEASURES:
            if row[measure] is not None:
                bisect.insort(values[row["channel"], measure], row[measure])
    estimates = collect_tuples(profile.channel_approx_quantiles(spark, data_dir))
    expected = [
        (*key, percentile, len(group))
        for key, group in values.items()
        for percentile in profile.PERCENTILES
    ]
    assert_same_rows([row[:4] for row in estimates], expected)
    for channel, measure, percentile, n, value in estimates:
        min_rank = bisect.bisect_left(values[channel, measure], value) + 1
        max_rank = bisect.bisect_right(values[channel, measure], value)
        tolerance = 0.001 * n + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
        )


def test_approx_reach_is_within_tolerance(spark, data_dir):
    users = defaultdict(list)
    for row in read_input_records(data_dir, "action_history"):
        if row["action_ts"] is not None and row["user_id"] is not None:
            users[row["market"], row["action_ts"].date()].append(row["user_id"])
    estimates = collect_tuples(audience.action_approx_reach(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(ids)) for key, ids in users.items()]
    )
    for market, day, _, reach_1d, reach_7d in estimates:
        assert_estimate_close(reach_1d, set(users[market, day]))
        assert_estimate_close(
            reach_7d,
            {
                user
                for n in range(7)
                for user in users.get((market, day - timedelta(n)), ())
            },
        )


def test_incremental_reach_matches_full_load(spark, awkward_dir, root):
    actions_df = read_input(spark, awkward_dir, "action_history")
    is_early = col("exported_at") < "2021-03-01"
    for predicate, load_id in ((is_early, "1"), (~is_early, "2"), (~is_early, "2")):
        sketches_df = audience.append_reach_sketches(
            actions_df.filter(predicate), root, load_id
        )
    full_load_reach = collect_tuples(audience.action_approx_reach(spark, awkward_dir))
    assert_same_rows(audience.estimate_trailing_reach(sketches_df), full_load_reach)


def assert_heavy_hitters(reported, counts: Counter) -> None:
    n = counts.total()
    assert {user for user, count in counts.items() if count >= 0.01 * n} <= {
        row[0] for row in reported
    }
    for user, estimate, total in reported:
        assert (
            total == n
            and counts[user] >= 0.005 * n
            and abs(estimate - counts[user]) <= 0.001 * n
        )


def test_heavy_user_counts_are_within_tolerance(spark, data_dir):
    users = [row["user_id"] for row in read_input_records(data_dir, "action_history")]
    counts = Counter(user for user in users if user is not None)
    assert_heavy_hitters(
        collect_tuples(audience.action_heavy_users(spark, data_dir)), counts
    )


def test_finds_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    user_id = when(row_id % 100 == 0, -1).when(row_id % 202 == 1, -2).otherwise(row_id)
    actions_df = spark.range(400_000).select(user_id.alias("user_id"))
    reported = collect_tuples(audience.find_heavy_users(actions_df))
    assert_heavy_hitters(
        reported, Counter(user for (user,) in collect_tuples(actions_df))
    )


def test_forecast_loss_is_within_tolerance_of_weekday_baseline(spark, data_dir):
    volumes = Counter(
        (r["channel"], r["report_date"])
        for r in read_input_records(data_dir, "channel_facts")
    )
    train_days = [date(2021, 1, 1) + timedelta(n) for n in range(59)]
    train_channels = {channel for channel, day in volumes if day in train_days}
    rows = collect_tuples(forecast.channel_volume_forecast(spark, data_dir))
    holdout_days = [date(2021, 3, day) for day in range(1, 32)]
    assert_same_rows(
        [row[:2] for row in rows],
        [(channel, day) for channel in train_channels for day in holdout_days],
    )

    def compute_losses(actual, predicted, lower, upper):
        return np.array(
            [
                abs(actual - predicted),
                upper - lower + 10 * max(lower - actual, actual - upper, 0),
            ]
        )

    model_loss = np.zeros(2)
    baseline_loss = np.zeros(2)
    for channel, day, actual, predicted, lower, upper, is_anomaly in rows:
        assert actual == volumes[channel, day] and 0 <= lower <= predicted <= upper
        assert is_anomaly == (not lower <= actual <= upper)
        same_weekday = [
            volumes[channel, train_day]
            for train_day in train_days
            if train_day.weekday() == day.weekday()
        ]
        model_loss += compute_losses(actual, predicted, lower, upper)
        baseline_loss += compute_losses(
            actual, statistics.fmean(same_weekday), min(same_weekday), max(same_weekday)
        )
    assert (model_loss <= 1.1 * baseline_loss).all()


def test_forecast_follows_trend_and_ignores_outage():
    ground_truth = np.array(
        [(1000 + 5 * day) * (2 if day % 7 == 3 else 1) for day in range(70)]
    )
    observed = ground_truth[:56].copy()
    observed[20] = 0
    predicted, lower, upper = forecast.extrapolate(observed, 14)
    assert (
        np.allclose(predicted, ground_truth[56:], rtol=0.02)
        and (lower <= ground_truth[56:]).all()
    )


def test_only_null_campaigns_are_filled(spark, awkward_dir, root):
    facts_df = read_input(spark, awkward_dir, "channel_facts")
    repaired_df = repair.fill_campaigns(facts_df, date(2021, 3, 1), root)
    original = when(~col("campaign_filled"), col("campaign"))
    assert_same_rows(
        repaired_df.withColumn("campaign", original).select(*facts_df.columns),
        collect_tuples(facts_df),
    )
    assert collect_tuples(
        repaired_df.filter(isnull("campaign")).select("channel").distinct()
    ) == [("undated",)]


def test_lift_recovers_simulated_response(spark):
    """Simulate airings, some simultaneous, on top of baseline traffic that peaks during airing hours."""
    rng = random.Random(3)
    start = datetime(2021, 1, 1)
    air_times = [
        start + timedelta(days=rng.randrange(10), minutes=rng.uniform(1080, 1320))
        for _ in range(60)
    ]
    spots = [
        {
            "spot_id": n,
            "aired_at": air_times[n % 60],
            "market": "M01",
            "audience": rng.choice([10_000, 40_000]),
        }
        for n in range(80)
    ]
    action_times = [
        start + timedelta(minutes=rng.uniform(0, 14_400)) for _ in range(5_000)
    ]
    action_times += [
        start + timedelta(days=rng.randrange(10), minutes=rng.uniform(1080, 1320))
        for _ in range(5_000)
    ]
    for spot in spots:
        delays = [rng.expovariate(1 / 3) for _ in range(spot["audience"] // 500)]
        action_times += [
            spot["aired_at"] + timedelta(minutes=delay) for delay in delays
        ]
    actions = [
        {"action_id": n, "action_ts": time, "market": "m01 "}
        for n, time in enumerate(action_times)
    ]

    estimates = records(
        lift.estimate_lift(
            create_local_df(spark, spots, SPOT_HISTORY_SCHEMA),
            create_local_df(spark, actions * 2, ACTION_HISTORY_SCHEMA),
        )
    )
    true_lift = [row["audience"] / 500 for row in estimates]
    assert {row["decay_minutes"] for row in estimates} == {3}
    assert sum(row["lift"] for row in estimates) == pytest.approx(
        sum(true_lift), rel=0.1
    )
    assert statistics.correlation([row["lift"] for row in estimates], true_lift) > 0.95
    assert all(row["overlap_share"] > 0.15 for row in estimates if row["spot_id"] >= 60)


def test_lift_recovers_slowly_decaying_response(spark):
    """Simulate airings that generate 6,000 actions with a decay time of 25 minutes."""
    rng = random.Random(4)
    start = datetime(2021, 1, 1)
    air_times = [start + timedelta(minutes=rng.uniform(0, 14_000)) for _ in range(60)]
    spots = [
        {"spot_id": n, "aired_at": time, "market": "M01"}
        for n, time in enumerate(air_times)
    ]
    action_times = [
        start + timedelta(minutes=rng.uniform(0, 14_400)) for _ in range(8_000)
    ]
    action_times += [
        time + timedelta(minutes=rng.expovariate(1 / 25))
        for time in air_times
        for _ in range(100)
    ]
    actions = [
        {"action_id": n, "action_ts": time, "market": "M01"}
        for n, time in enumerate(action_times)
    ]
    history = create_local_df(spark, spots, SPOT_HISTORY_SCHEMA), create_local_df(
        spark, actions, ACTION_HISTORY_SCHEMA
    )
    estimates = records(lift.estimate_lift(*history))
    assert estimates[0]["decay_minutes"] == pytest.approx(25, rel=0.1)
    assert sum(row["lift"] for row in estimates) == pytest.approx(6_000, rel=0.1)


def test_lift_agrees_with_held_out_attribution(spark, sample_dir):
    attribution_sql = (
        "SELECT spot_id, count(DISTINCT action_id) FROM action_history GROUP BY spot_id"
    )
    counts_by_spot = dict(run_sql(attribution_sql, sample_dir)[1])
    estimates = records(lift.spot_lift_model(spark, sample_dir))
    modeled = [r["lift"] for r in estimates]
    attributed = [counts_by_spot.get(r["spot_id"], 0) for r in estimates]
    assert statistics.correlation(modeled, attributed) > 0.9
    assert sum(modeled) == pytest.approx(sum(attributed), rel=0.1)


def test_lift_is_defined_for_every_dated_airing(spark, data_dir):
    estimates = records(lift.spot_lift_model(spark, data_dir))
    assert len({row["spot_id"] for row in estimates}) == len(estimates)
    assert all(row["lift"] >= 0 and 0 <= row["overlap_share"] <= 1 for row in estimates)
