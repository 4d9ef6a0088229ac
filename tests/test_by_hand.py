"""Test report queries on small edge-case datasets against manually calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from adloom.catalog import discover_queries
from tests.support import made_up
from tests.support.compare import assert_same_rows

QUERIES = discover_queries()
NOON = datetime(2021, 2, 10, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts on the selected columns."""

    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        result_df = QUERIES[query_name](spark, made_up.write_tables(tmp_path, tables))
        assert_same_rows(result_df.select(*columns.split()), expected)

    return assert_query_result


def bonus(order, day="2021-02-10", amount="1.0", publisher=101, **more) -> dict:
    row = {
        "order_id": order,
        "posting_date": day,
        "publisher_cid": publisher,
        "loaded_at": NOON,
    }
    return {**row, "commission_usd_amt": amount and Decimal(amount), **more}


def sent(order, day="2021-02-05") -> dict:
    return {"order_id": order, "posting_date": day}


def action(action_id, action_ts=NOON, exported=NOON, **more) -> dict:
    return {
        "action_id": action_id,
        "action_ts": action_ts,
        "exported_at": exported,
        **more,
    }


def make_spot(spot_id, exported=NOON, **more) -> dict:
    return {"spot_id": spot_id, "aired_at": NOON, "exported_at": exported, **more}


def make_fact(row_id=None, channel="audio", loaded=NOON, **more) -> dict:
    return {"row_id": row_id, "channel": channel, "loaded_at": loaded, **more}


def result(day, status, constraint_name="rule") -> dict:
    check_run = {
        "checked_at": datetime(2020, 12, day),
        "dataset": "a",
        "constraint_name": constraint_name,
    }
    return {
        "path": "outputs/audio/checks/x.parquet",
        **check_run,
        "constraint_status": status,
    }


def test_withheld_rows(check):
    check(
        "bonus_withheld_rows",
        "order_id posting_date last_sent_date kind",
        [
            ("a", "2021-02-07", date(2021, 2, 6), "addition"),
            ("a", "2021-02-08", date(2021, 2, 6), "reversal"),
            ("b", "2021-02-10", None, "undated_order"),
        ],
        bonus_feed=[
            bonus("a", "2021-02-06"),
            bonus("a", "2021-02-07"),
            bonus("a", "2021-02-08", "-1.0"),
            bonus("a", publisher=999),
            *map(bonus, ["b", "unsent", None]),
        ],
        bonus_transmitted=[
            sent("a"),
            sent("a", "2021-02-06"),
            sent("a", "soon"),
            sent("b", None),
            sent(None),
        ],
    )


def test_near_miss_orders_differ_by_case_or_whitespace(check):
    check(
        "bonus_near_miss_orders",
        "order_id sent_as difference",
        [(" a", "a", "blanks"), ("A", "a", "case")],
        bonus_feed=[*map(bonus, ["a", " a", "A", "a a", None])],
        bonus_transmitted=[sent("a"), sent(None)],
    )


def test_daily_spend(check):
    day, later = NOON.date(), NOON + ONE_MICROSECOND
    check(
        "ad_spend_mart",
        "source channel day items unpriced_items spend_cents",
        [
            ("tv", None, day, 2, 1, 125_050),
            ("digital", "audio", None, 2, 1, -7),
            ("digital", "video", None, 1, 0, 3),
            ("affiliate", None, day, 2, 0, 300),
            ("affiliate", None, None, 1, 1, 0),
        ],
        spot_history=[
            make_spot(1, cost_usd="9"),
            make_spot(1, later, cost_usd="$1,250.5"),
            make_spot(2, cost_usd="n/a"),
            make_spot(None),
        ],
        channel_facts=[
            make_fact(1, spend_cents=5, currency="USD"),
            make_fact(1, loaded=later, spend_cents=-7, currency="usd"),
            make_fact(2, spend_cents=5, currency="Usd"),
            make_fact(1, "video", spend_cents=3, currency="USD"),
            make_fact(None, spend_cents=99, currency="USD"),
        ],
        bonus_feed=[*[bonus("a", amount="1.5")] * 2, bonus("b", "2021-02-30", None)],
    )


def test_purchase_attribution(check):
    window_start = NOON - timedelta(days=30)
    purchase_fields = {"action_type": "purchase", "user_id": 1}
    check(
        "spot_purchase_credit",
        "spot_id first_touch_cents last_touch_cents shared_cents",
        [(11, 90, 0, 30.0), (12, 10, 0, 35.0), (13, 0, 100, 35.0)],
        action_history=[
            action(1, window_start - ONE_MICROSECOND, user_id=1, spot_id=10),
            action(2, window_start, user_id=1, spot_id=11),
            action(3, revenue_cents=90, spot_id=12, **purchase_fields),
            action(4, user_id=1, spot_id=13),
            action(4, exported=NOON - ONE_MICROSECOND, user_id=1, spot_id=14),
            action(5, NOON + ONE_MICROSECOND, revenue_cents=10, **purchase_fields),
            action(6, revenue_cents=0, **purchase_fields),
            action(7, revenue_cents=50, action_type="purchase", user_id=2),
            action(8, NOON + ONE_MICROSECOND, user_id=2, spot_id=15),
        ],
    )


def test_failure_streaks(check):
    first_run, second_run, third_run, fourth_run = (
        datetime(2020, 12, day) for day in (1, 2, 4, 5)
    )
    check(
        "check_failure_streaks",
        "first_failed_at last_failed_at runs recovered_at",
        [(first_run, second_run, 2, third_run), (fourth_run, fourth_run, 1, None)],
        check_results=[
            result(1, "Failure"),
            result(2, "Success"),
            *[result(2, "Failure")] * 2,
            result(3, "Success", "another"),
            result(4, "FAILURE"),
            result(5, "Failure"),
        ],
    )


def test_missed_runs(check):
    other_dataset_result = {**result(9, "Success"), "dataset": "b"}
    check(
        "check_missed_runs",
        "dataset first_missed days ongoing",
        [("a", date(2020, 12, 3), 2, False), ("a", date(2020, 12, 6), 4, True)],
        check_results=[
            result(1, "Success"),
            result(2, "Failure"),
            result(5, None),
            other_dataset_result,
        ],
    )


def test_spend_bounds_are_inclusive_and_handle_extreme_bigints(check):
    max_bigint = 2**63 - 1
    spend_by_channel = {
        "on": [0] * 16 + [17],
        "beyond": [0] * 17 + [18, None],
        "huge": [max_bigint, -max_bigint] * 2,
    }
    check(
        "channel_spend_bounds",
        "channel rounds kept dropped high_cents mean stddev",
        [
            ("on", 0, 17, 0, 17, 1.0, 4.0),
            ("beyond", 1, 17, 1, 0, 0.0, 0.0),
            ("huge", 0, 4, 0, max_bigint, 0.0, 2.0**63),
        ],
        channel_facts=[
            make_fact(None, channel, spend_cents=x)
            for channel, amounts in spend_by_channel.items()
            for x in amounts
        ],
    )


def test_incremental_metrics_when_duplicate_id_reduces_uniqueness(check):
    tomorrow = NOON + timedelta(days=1)
    max_bigint = 2**63 - 1
    check(
        "channel_incremental_metrics",
        "row_count campaign_completeness id_uniqueness spend_stddev",
        [(2, 0.5, 1.0, 2.0**63), (3, 1 / 3, 1 / 3, 2.0**63 * math.sqrt(2 / 3))],
        channel_facts=[
            make_fact(1, campaign="", spend_cents=max_bigint),
            make_fact(None, spend_cents=-max_bigint),
            make_fact(None, loaded=tomorrow, spend_cents=0),
        ],
    )


def test_quality_gate_at_threshold_boundaries(check):
    oldest = NOON - timedelta(days=60)
    later = NOON + ONE_MICROSECOND
    check(
        "action_quality_gate",
        "exported_at timely_rows passed published_rows",
        [(NOON, 99, True, 100), (later, 98, False, 0)],
        action_history=[
            *[action(n, oldest if n else later) for n in range(100)],
            *[action(n, NOON if n > 1 else oldest, later) for n in range(100)],
        ],
    )


def test_version_history(check):
    timestamps = [NOON + timedelta(days=n) for n in range(4)]
    check(
        "action_version_history",
        "revenue_cents version valid_from valid_to",
        [
            (5, 1, timestamps[0], timestamps[2]),
            (None, 2, timestamps[2], timestamps[3]),
            (5, 3, timestamps[3], None),
        ],
        action_history=[
            action(1, exported=timestamps[0], revenue_cents=4),
            *[
                action(1, exported=ts, revenue_cents=cents)
                for ts, cents in zip(timestamps, [5, 5, None, 5])
            ],
            action(None),
        ],
    )


def test_duplicate_claims(check):
    check(
        "bonus_double_claims",
        "order_id feed_rows publishers surplus_rows surplus_commission was_sent",
        [
            ("copy", 3, 1, 1, Decimal("1.0"), True),
            ("two", 2, 2, 0, Decimal("0.0"), False),
        ],
        bonus_feed=[
            *[
                bonus("copy"),
                bonus("copy", loaded_at=NOON + ONE_MICROSECOND),
                bonus("copy", amount="2.0"),
            ],
            *[bonus("two"), bonus("two", publisher=103)],
            *[
                bonus("one"),
                bonus("one", publisher=None),
                bonus("One"),
                bonus(None),
                bonus(None),
            ],
        ],
        bonus_transmitted=[sent("copy"), sent("copy"), sent("TWO")],
    )


def test_date_rejects(check):
    check(
        "bonus_date_rejects",
        "posting_date reason payable",
        [
            ("", "missing", True),
            ("2021-02-29", "no_such_date", False),
            ("2021-2-3", "bad_format", False),
        ],
        bonus_feed=[
            bonus(None, ""),
            bonus("a", "2021-02-29"),
            bonus("b", "2021-2-3", publisher=None),
            bonus("c"),
        ],
        bonus_transmitted=[sent("a"), sent(None)],
    )


def test_ledger_reconciliation(check):
    check(
        "bonus_ledger_reconcile",
        "order_id feed_rows ledger_rows commission status",
        [
            ("a", 2, 2, Decimal("2.0"), "matched"),
            ("b", 1, 1, Decimal("0.0"), "date_mismatch"),
            ("c", 1, 0, Decimal("1.0"), "feed_only"),
            ("C", 0, 1, Decimal("0.0"), "ledger_only"),
        ],
        bonus_feed=[
            bonus("a"),
            bonus("a", "soon"),
            bonus("b", None, None),
            bonus("c"),
            bonus(None),
        ],
        bonus_transmitted=[
            sent("a", "soon"),
            sent("a"),
            sent("b", None),
            sent("C"),
            sent(None),
        ],
    )


def test_late_rows_missed_by_lookback(check):
    check(
        "bonus_missed_by_lookback",
        "order_id paid_order_ts days_late",
        [("five", "02/05/2021", 5), (None, "01/27/2021", 14)],
        bonus_feed=[
            *[
                bonus("four", "2021-02-06"),
                bonus("five", "2021-02-05"),
                bonus("sent", "2021-02-01"),
            ],
            *[bonus(None, "2021-01-27"), bonus("old", "2021-01-26")],
        ],
        bonus_transmitted=[sent("sent")],
    )


def test_lookback_sizing(check):
    captured_counts = [1] * 3 + [2] * 28
    check(
        "bonus_lookback_sizing",
        "lookback_days caught_rows missed_commission",
        [
            (days, row_count, Decimal(3 - row_count))
            for days, row_count in enumerate(captured_counts)
        ],
        bonus_feed=[
            bonus("a", day)
            for day in ("2021-02-11", "2021-02-07", "2021-01-10", "soon")
        ],
    )


def test_backlog_distinguishes_null_groups_from_subtotals(check):
    month = date(2021, 2, 1)
    check(
        "bonus_unsent_backlog",
        "level publisher_cid month sent_rows unsent_rows",
        [
            *[("month", None, None, 0, 1), ("month", None, month, 1, 0)],
            *[("publisher", None, None, 1, 1), ("total", None, None, 1, 1)],
        ],
        bonus_feed=[bonus(None, "soon", publisher=None), bonus("a", publisher=None)],
        bonus_transmitted=[sent("a"), sent("a"), sent(None)],
    )


def listed(**etags: str) -> list[dict]:
    prefixes = {
        "inbox": "inbox/",
        "staged": "staging/zipped/",
        "kept": "staging/archive/staging/zipped/",
    }
    name_parts = {name: name.split("_") for name in etags}
    paths = {
        name: f"{prefixes[zone]}actions_{number}.zip"
        for name, (zone, number) in name_parts.items()
    }
    return [
        {"path": paths[name], "etag": etag, "size_bytes": 1, "modified_at": NOON}
        for name, etag in etags.items()
    ]


def test_archive_move_plan(check):
    check(
        "archive_move_plan",
        "inbox_path archive_state inbox_state needs_copy remove_from_inbox",
        [
            ("inbox/actions_1.zip", "same", "changed", False, False),
            ("inbox/actions_2.zip", "changed", "same", True, True),
            ("inbox/actions_3.zip", "absent", "absent", True, False),
        ],
        object_listing=[
            *listed(staged_1="a", kept_1="a", inbox_1="b"),
            *listed(staged_2="c", kept_2="d", inbox_2="c"),
            *listed(staged_3="e", inbox_4="e"),
        ],
    )


def test_store_reconciliation_file_states(check):
    check(
        "store_reconcile",
        "file_name versions state",
        [
            (f"actions_{n}.zip", *row)
            for n, row in enumerate(
                [(1, "done"), (2, "leftover"), (1, "landed"), (1, "waiting")]
            )
        ],
        object_listing=listed(
            kept_0="a", kept_1="b", inbox_1="c", staged_2="d", inbox_2="d", inbox_3="e"
        ),
    )


def test_lake_file_report(check):
    small_file_threshold = 16 << 20
    target_size = 128 << 20
    sizes = {
        "a/1": small_file_threshold - 1,
        "a/2": 0,
        "a/_3": 0,
        "b/1": small_file_threshold,
        "b/2": 1,
        "c/1": target_size,
        "c/2": 1,
        "c/3": 1,
    }
    check(
        "lake_file_report",
        "folder files small_files target_files needs_compaction",
        [
            ("lake/a", 2, 2, 1, True),
            ("lake/b", 2, 1, 1, False),
            ("lake/c", 3, 2, 2, True),
        ],
        object_listing=[
            {"path": f"lake/{name}.parquet", "size_bytes": size}
            for name, size in sizes.items()
        ],
    )


def test_response_window_is_half_open(check):
    window = timedelta(minutes=10)
    timestamps = [
        NOON - window - ONE_MICROSECOND,
        NOON - window,
        NOON - ONE_MICROSECOND,
        NOON,
        NOON + window - ONE_MICROSECOND,
        NOON + window,
        NOON,
    ]
    check(
        "spot_response_window",
        "spot_id actions_before actions_after difference",
        [(1, 2, 3, 1), (2, 0, 0, 0)],
        spot_history=[
            make_spot(1, market="M"),
            make_spot(1, NOON + ONE_MICROSECOND, market="M"),
            make_spot(2, market="m"),
            make_spot(3),
        ],
        action_history=[action(n, ts, market="M") for n, ts in enumerate(timestamps)]
        * 2,
    )


def test_spot_performance(check):
    monday = datetime(2021, 2, 8)
    check(
        "spot_performance_mart",
        "network week spots cost_cents actions revenue_cents cents_per_action",
        [
            ("N", monday.date(), 2, 300, 2, -5, 150.0),
            (None, date(2021, 2, 1), 1, 0, 0, 0, None),
        ],
        spot_history=[
            *[
                make_spot(1, network="N", cost_usd="1"),
                make_spot(1, network="N", cost_usd="3"),
            ],
            *[
                make_spot(2, network="N", cost_usd="1.234", aired_at=monday),
                make_spot(3, aired_at=monday - ONE_MICROSECOND),
            ],
        ],
        action_history=[
            *[
                action(1, spot_id=1, revenue_cents=-5),
                action(2, spot_id=1),
                action(None, spot_id=1),
            ],
            *[
                action(3, spot_id=3),
                action(3, exported=NOON + ONE_MICROSECOND, spot_id=99),
            ],
        ],
    )


def test_orphaned_actions(check):
    check(
        "action_spot_orphans",
        "spot_id action_rows action_ids first_action_ts",
        [(2, 3, 1, NOON), (3, 1, 1, None)],
        spot_history=[make_spot(1), make_spot(None)],
        action_history=[
            *[action(1, spot_id=1), action(2), action(4, None, spot_id=3)],
            *[
                action(3, spot_id=2),
                action(3, spot_id=2),
                action(None, None, spot_id=2),
            ],
        ],
    )


def test_gaps_between_lake_and_history(check):
    days = [date(2021, 2, day) for day in (9, 10, 11)]
    check(
        "backfill_gap_check",
        "action_date missing_ids surplus_ids status",
        [
            (days[0], 1, 0, "absent"),
            (days[1], 0, 0, "complete"),
            (days[2], 0, 1, "differs"),
        ],
        action_history=[
            action(1),
            action(1),
            action(1, datetime(2021, 2, 9)),
            action(None),
        ],
        action_main=[
            {"action_id": 1, "action_date": day}
            for day in (days[1], days[1], days[2], None)
        ],
    )


def test_staging_diff(check):
    check(
        "action_staging_diff",
        "action_id change main_rows changed_columns",
        [
            (1, "added", 0, ""),
            (3, "changed", 2, "user_id,market"),
            (4, "removed", 1, ""),
        ],
        action_history=[action(1), action(2), action(3, market="M"), action(None)],
        action_main=[
            action(2),
            action(2),
            action(3, market="M", user_id=7),
            action(3),
            action(4),
            action(None),
        ],
    )


def test_value_drift(check):
    rows_by_month = {
        1: [("tv", 1), ("tv", 2), (None, 3), (None, 4)],
        2: [("tv", 4), ("TV", None)],
        4: [("tv", 1)],
    }
    check(
        "channel_value_drift",
        "month row_count previous_rows device_distance spend_distance",
        [(date(2021, 2, 1), 2, 4, 0.5, 0.75)],
        channel_facts=[
            make_fact(
                report_date=date(2021, month, 9), device=device, spend_cents=cents
            )
            for month, rows in rows_by_month.items()
            for device, cents in rows
        ],
    )


def test_duplicate_keys(check):
    later = NOON + ONE_MICROSECOND
    check(
        "channel_duplicate_keys",
        "row_id row_count variants kind surplus_spend_cents",
        [(1, 2, 1, "copy", 5), (2, 3, 3, "conflict", 9)],
        channel_facts=[
            *[
                make_fact(1, spend_cents=5),
                make_fact(1, loaded=later, spend_cents=5),
                make_fact(1, "video"),
                make_fact(),
                make_fact(),
            ],
            *[
                make_fact(2, spend_cents=9),
                make_fact(2, loaded=later, spend_cents=-1),
                make_fact(2, loaded=later),
            ],
        ],
    )


def test_freshness(check):
    check(
        "channel_freshness",
        "channel days_behind missing_days late_share lag_p99",
        [
            ("audio", 2, 2, 0.25, 4),
            ("video", 0, 0, 0.0, -1),
            ("social", None, None, None, None),
        ],
        channel_facts=[
            *[make_fact(report_date=date(2021, 2, day)) for day in (6, 9, 9, 9)],
            *[
                make_fact(None, "video", report_date=date(2021, 2, 11)),
                make_fact(None, "social"),
            ],
        ],
    )


def test_anomalies_are_flagged_only_outside_tolerance(check):
    weekly_spend = {
        "on": [1, 2, 6, 9, 6],
        "above": [1, 2, 6, 9, 7],
        "gone": [4, 4, 4, 4],
    }
    check(
        "channel_metric_anomalies",
        "channel value baseline verdict",
        [
            *[
                ("on", 6, 4.0, "normal"),
                ("above", 7, 4.0, "high"),
                ("gone", 0, 4.0, "low"),
            ],
            *[
                ("on", 1, 1.0, "normal"),
                ("above", 1, 1.0, "normal"),
                ("gone", 0, 1.0, "low"),
            ],
        ],
        channel_facts=[
            make_fact(
                None,
                channel,
                report_date=date(2021, 1, 1 + 7 * week),
                spend_cents=cents,
            )
            for channel, amounts in weekly_spend.items()
            for week, cents in enumerate(amounts)
        ],
    )


def test_failure_causes_require_twice_the_channel_failure_rate(check):
    rows = [("tv", None)] * 2 + [("tv", "x")] * 2 + [("web", "")] * 3 + [(None, "x")]
    check(
        "channel_failure_causes",
        "device placement row_count bad_rows coverage ratio",
        [("tv", None, 4, 2, 1.0, 2.0)],
        channel_facts=[
            make_fact(device=device, campaign=campaign) for device, campaign in rows
        ],
    )


def test_ledger_match_fans_out_on_duplicate_join_keys(check):
    check(
        "bonus_ledger_match",
        "order_id was_sent ledger_posting_date",
        [
            *[("a", True, None), ("a", True, "2021-02-05")] * 2,
            ("A", False, None),
            (None, False, None),
        ],
        bonus_feed=[*map(bonus, ["a", "a", "A", None])],
        bonus_transmitted=[sent("a"), sent("a", None), sent("b"), sent(None)],
    )


def test_cost_restatements_compare_parsed_amounts(check):
    costs = {1: ("1", "$1.00"), 2: ("5", "n/a"), 3: ("2", "9", "2"), 4: (None, "0")}
    check(
        "spot_cost_restatements",
        "spot_id first_cost_cents cost_cents change_cents",
        [(2, 500, None, -500), (4, None, 0, 0)],
        spot_history=[
            make_spot(spot_id, NOON + export_index * ONE_MICROSECOND, cost_usd=cost)
            for spot_id, versions in costs.items()
            for export_index, cost in enumerate(versions)
        ],
    )


def test_manifest_and_pending_count_match_paths_literally(check):
    paths = "staging/a/actions_1.v2zip staging/actionsX.zip staging/actions_.ZIP inbox/actions_d/x.txt"
    listing = [
        {"path": path, "size_bytes": 0, "modified_at": NOON} for path in paths.split()
    ]
    check("file_manifest", "stem zone", [("actions_1", "a")], object_listing=listing)
    pending_columns = "pending_files pending_archives pending_bytes should_load"
    check(
        "inbox_pending_count",
        pending_columns,
        [(1, 0, 0, True)],
        object_listing=listing,
    )


def test_redeliveries(check):
    redelivered_at = NOON + timedelta(seconds=2) - ONE_MICROSECOND
    files = {
        "a": (redelivered_at, b"x"),
        "b": (NOON, b"x"),
        "c": (NOON, b"x"),
        "d": (NOON, b""),
        "e": (NOON, b""),
    }
    check(
        "action_file_redeliveries",
        "path original_path delay_seconds",
        [
            (f"inbox/actions_{name}.zip", "inbox/actions_b.zip", delay)
            for name, delay in (("a", 1), ("c", 0))
        ],
        inbox_files=[
            {
                "path": f"inbox/actions_{name}.zip",
                "modified_at": modified_at,
                "content": content,
            }
            for name, (modified_at, content) in files.items()
        ],
    )


def test_spend_outlier_deviates_from_regression_line(check):
    # One of 17 rows is off the line and sits at the mean of log impressions, so its residual is four standard deviations.
    inliers = [make_fact(impressions=x, spend_cents=x) for x in (10, 1000) * 8]
    check(
        "channel_spend_outliers",
        "row_id expected_cents score",
        [(1, 100 * 100 ** (1 / 17), 4.0)],
        channel_facts=[
            *inliers,
            make_fact(1, impressions=100, spend_cents=10_000),
            make_fact(2, impressions=0),
        ],
    )


def test_suggested_rules_use_only_training_rows(check):
    train_date = date(2021, 2, 28)
    test_date = date(2021, 3, 1)
    check(
        "channel_suite_suggestion",
        "column_name rule violations",
        [
            *[("row_id", "not_null", 0), ("row_id", "unique", 2)],
            *[("device", "known_values", 1), ("clicks", "not_negative", 1)],
        ],
        channel_facts=[
            *[
                make_fact(1, report_date=train_date, device="tv", clicks=0),
                make_fact(2, report_date=train_date),
            ],
            *[
                make_fact(1, report_date=test_date, device="TV", campaign="x"),
                make_fact(1, report_date=test_date, clicks=-1),
            ],
            make_fact(1, clicks=-1),
        ],
    )


def test_campaign_imputation_prefers_placement_and_ignores_campaigns_after_training(
    check,
):
    def make_campaign_fact(row_id, placement, campaign, day=date(2021, 2, 28), **more):
        return make_fact(
            row_id, placement=placement, campaign=campaign, report_date=day, **more
        )

    test_date = date(2021, 3, 1)
    training_rows = [
        make_campaign_fact(0, "tied", "b"),
        make_campaign_fact(0, "tied", "a"),
        make_campaign_fact(0, None, "c"),
        make_campaign_fact(0, None, "c"),
    ]
    check(
        "channel_campaign_fill",
        "row_id campaign predicted_campaign",
        [*[(1, "b", "a")] * 2, (2, None, "c"), (3, None, "c"), (4, "z", "a")],
        channel_facts=[
            *training_rows,
            *[make_campaign_fact(1, "tied", "b", test_date)] * 2,
            make_campaign_fact(2, "unseen", None),
            make_campaign_fact(3, None, None),
            make_campaign_fact(4, "tied", "z", None),
            make_campaign_fact(5, "tied", None, channel="video"),
        ],
    )


def test_alert_digest_lists_only_constraints_failing_in_latest_run(check):
    check(
        "channel_alert_digest",
        "channel constraints open_failures message",
        [("audio", 1, 1, "rule fails on 1 of 2 datasets, last on 2020-12-03")],
        check_results=[
            result(1, "Failure", "recovered"),
            result(2, "Success", "recovered"),
            result(3, "Success"),
            result(3, "Failure"),
            {**result(4, "failure"), "dataset": "b"},
        ],
    )


def test_column_profile_sorts_numerically_and_preserves_empty_strings(spark, tmp_path):
    rows = [(9, ""), (10, "B"), (10, "a"), (9, None), (None, "a")]
    facts = [make_fact(clicks=clicks, device=device) for clicks, device in rows]
    profile_df = QUERIES["channel_column_profile"](
        spark, made_up.write_tables(tmp_path, {"channel_facts": facts})
    )
    assert_same_rows(
        profile_df.filter("column_name IN ('clicks', 'device', 'report_date')").drop(
            "channel"
        ),
        [
            ("clicks", 5, 1, 2, "9", "10", "9", 2, 9.5, 0.5),
            ("device", 5, 1, 3, "", "a", "a", 2, None, None),
            ("report_date", 5, 5, 0, None, None, None, 0, None, None),
        ],
    )


def test_failure_report_distinguishes_no_results_from_passing(check):
    suites = [
        {"path": f"suites/{name}.json", "content": "{}"}
        for name in ("audio", "video", "social")
    ]
    other_channel_results = [
        {**result(1, status), "path": f"outputs/{channel}/checks/x.parquet"}
        for channel, status in [("video", "FAILURE"), ("display", "Failure")]
    ]
    check(
        "channel_failure_report",
        "channel results failures failed_constraints verdict",
        [
            ("audio", 4, 3, "a,b", "failing"),
            ("video", 1, 0, "", "passing"),
            ("social", 0, 0, "", "no_results"),
        ],
        check_suites=suites,
        check_results=[
            *[result(1, "Failure", name) for name in "bab"],
            result(2, "Success"),
            *other_channel_results,
        ],
    )
