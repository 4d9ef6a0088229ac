"""Tests of operators on skewed synthetic data, where a third of the rows share one key."""

from itertools import accumulate as running

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from adloom.operators import joins, versions
from adloom.operators.ledger import exclude_sent, flag_sent, match_ledger
from adloom.operators.ordered import add_running_aggregate
from adloom.sources.tables import read_input
from tests.support.compare import assert_same_rows, collect_tuples

NUM_ROWS = 60_000


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and a third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(NUM_ROWS, numPartitions=64).select(
        key.alias("key"), (key % 5).alias("value")
    )


def make_lookup_df(spark, *keys):
    """Build a lookup with int keys. ``skewed`` uses bigint, and the mismatch must not affect salting."""
    return spark.createDataFrame(
        [(key, f"found {key}") for key in keys], "key int, found string"
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, shuffled_joins, skewed, how, null_safe
):
    lookup_df = make_lookup_df(spark, 0, 1, 1, 2, None)
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    expected = collect_tuples(
        skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )
    assert_same_rows(
        joins.join_skewed(skewed, lookup_df, ["key"], how, null_safe), expected
    )


def test_hot_keys_are_distributed_across_partitions(spark, shuffled_joins, skewed):
    lookup_df = make_lookup_df(spark, 0)
    assert len(joins.hot_keys(skewed, ["key"])) == 2
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.33
    assert (
        largest_partition_share(joins.join_skewed(skewed, lookup_df, ["key"], "left"))
        < 0.3
    )


def test_join_handles_skew_on_ledger_side(spark, shuffled_joins, skewed):
    feed_df = make_lookup_df(spark, 0, 0, 1, 2, None)
    expected_df = feed_df.join(skewed, feed_df.key == skewed.key, "left").select(
        feed_df.key, "found", skewed.key.isNotNull(), "value"
    )
    assert_same_rows(
        match_ledger(feed_df, skewed, ["key"]), collect_tuples(expected_df)
    )
    assert (
        largest_partition_share(joins.join_many_to_many(feed_df, skewed, ["key"])) < 0.5
    )


def test_flag_sent_preserves_rows_and_matches_exclude_sent(
    spark, shuffled_joins, skewed
):
    ledger_df = make_lookup_df(spark, 0, 0, 4, None)
    flagged_df = flag_sent(skewed, ledger_df, ["key"])
    assert_same_rows(flagged_df.drop("was_sent"), collect_tuples(skewed))
    unsent_rows = collect_tuples(flagged_df.filter(~col("was_sent")).drop("was_sent"))
    assert_same_rows(exclude_sent(skewed, ledger_df, ["key"]), unsent_rows)


def test_summary_too_large_to_broadcast_is_shuffled(
    spark, shuffled_joins, skewed, monkeypatch
):
    def get_plan_and_rows():
        joined_df = joins.join_summary(
            skewed, make_lookup_df(spark, 0, 1), ["key"], "inner"
        )
        return (
            joined_df._jdf.queryExecution().executedPlan().toString(),
            collect_tuples(joined_df),
        )

    broadcast_plan, expected = get_plan_and_rows()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    shuffle_plan, actual = get_plan_and_rows()
    assert "BroadcastHashJoin" in broadcast_plan and "Broadcast" not in shuffle_plan
    assert_same_rows(actual, expected)
    assert (
        joins.prefilter_by_keys(skewed, make_lookup_df(spark, 0, 1).select("key"))
        is skewed
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_total_accumulates_across_blocks(spark, backwards):
    row_id = col("id")
    df = spark.range(-50, 50).select((row_id % 2 == 0).alias("key"), row_id)
    totals_df = add_running_aggregate(
        df,
        "total",
        "sum",
        row_id,
        keys=["key"],
        order="id",
        block=floor(row_id / 7),
        backwards=backwards,
    )
    expected = []
    for key in (False, True):
        ids = sorted(
            (n for n in range(-50, 50) if (n % 2 == 0) == key), reverse=backwards
        )
        expected += [(key, n, total) for n, total in zip(ids, running(ids, initial=0))]
    assert_same_rows(totals_df, expected)


def test_hot_key_handling_does_not_change_version_history(
    spark, awkward_dir, monkeypatch
):
    history_df = read_input(spark, awkward_dir, "action_history")
    expected = collect_tuples(versions.build_version_history(history_df, "action_id"))
    hot_hashes_df = history_df.filter(col("action_id") < 40).select(
        joins.key_hash(history_df, ["action_id"])
    )
    monkeypatch.setattr(
        versions,
        "hot_keys",
        lambda *_: sorted({h for (h,) in collect_tuples(hot_hashes_df)}),
    )
    assert_same_rows(versions.build_version_history(history_df, "action_id"), expected)
