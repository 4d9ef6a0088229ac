"""First-touch, last-touch and linear attribution of purchase revenue to airings.

A touch is an action that the vendor attributes to an airing. A purchase is attributed to its user's
touches within the lookback window. Purchases are never joined to touches because of skew: one user can
have a third of all actions. Instead, each user's touches are numbered sequentially, so a purchase
covers a range of touch numbers and its revenue is recorded at the boundaries of that range.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from adloom.functions.dates import epoch_microseconds
from adloom.functions.numbers import sum_or_zero
from adloom.functions.predicates import all_not_null
from adloom.operators.ordered import add_running_aggregate
from adloom.operators.versions import get_latest_versions
from adloom.sources.tables import read_input, union_frames
from adloom.storage.workspace import materialize

_MICROS_PER_HOUR = 3_600_000_000
_TOUCHES_PER_BLOCK = 100_000
# Timestamp ties sort as window start, touch, window end, so both window bounds are inclusive.
_OPENS, _TOUCH, _CLOSES = range(3)
# Shares are added and later subtracted in a running sum, so use decimals to make them cancel exactly.
_SHARE_TYPE = "decimal(38,12)"
_CREDIT_COLUMNS = ("first", "last", "step")


def attribute_purchase_revenue(history: DataFrame, window_days: int = 30) -> DataFrame:
    """Return first-touch, last-touch and linear revenue for each airing with a touch in a purchase's window.

    Each model sums to the total revenue of purchases with at least one touch. Only the latest version
    of each action is used, and timestamp ties between touches are broken by ``action_id``.
    """
    columns = [
        "action_id",
        "action_ts",
        "user_id",
        "action_type",
        "market",
        "spot_id",
        "revenue_cents",
    ]
    actions = get_latest_versions(history.select(*columns, "exported_at"), "action_id")
    events = materialize(
        _build_attribution_events(
            actions.filter(all_not_null("user_id", "action_ts")), window_days
        )
    )
    is_touch = col("order.phase") == _TOUCH
    hour = call_function("div", col("order.time"), lit(_MICROS_PER_HOUR))
    with_touch_counts = add_running_aggregate(
        events,
        "number",
        "sum",
        is_touch.cast("long"),
        keys=["user_id"],
        order="order",
        block=hour,
    )
    numbered_events = materialize(with_touch_counts)

    spots = numbered_events.filter(is_touch).select("user_id", "number", "spot_id")
    entries = union_frames(
        [spots, _compute_boundary_credits(numbered_events.filter(~is_touch))]
    )
    aggregations = [sum_or_zero(name).alias(name) for name in _CREDIT_COLUMNS]
    touches = materialize(
        entries.groupBy("user_id", "number").agg(
            F.max("spot_id").alias("spot_id"), *aggregations
        )
    )
    block = floor(col("number") / _TOUCHES_PER_BLOCK)
    with_running_share = add_running_aggregate(
        touches,
        "before",
        "sum",
        col("step"),
        keys=["user_id"],
        order="number",
        block=block,
    )
    share = col("before") + col("step")
    return (
        with_running_share.filter(share > 0)
        .groupBy("spot_id")
        .agg(
            F.sum("first").alias("first_touch_cents"),
            F.sum("last").alias("last_touch_cents"),
            F.sum(share).cast("double").alias("shared_cents"),
        )
    )


def _build_attribution_events(actions: DataFrame, window_days: int) -> DataFrame:
    """Emit an event for each touch and each purchase window's start and end, with an ``order`` sort key."""
    action_micros = epoch_microseconds(col("action_ts"))
    is_purchase = (col("action_type") == "purchase") & (col("revenue_cents") > 0)

    def build_event(condition: Column, event_micros: Column, phase: int) -> Column:
        return when(
            condition,
            struct(event_micros.alias("time"), lit(phase).alias("phase"), "action_id"),
        )

    events = array(
        build_event(
            is_purchase, action_micros - window_days * 24 * _MICROS_PER_HOUR, _OPENS
        ),
        build_event(isnotnull("spot_id"), action_micros, _TOUCH),
        build_event(is_purchase, action_micros, _CLOSES),
    )
    sort_key = explode(array_compact(events)).alias("order")
    return actions.select("user_id", "spot_id", "revenue_cents", sort_key)


def _compute_boundary_credits(window_bounds: DataFrame) -> DataFrame:
    """Emit each purchase's credit entries at its first touch, its last touch and one past the last."""
    low = col("low")
    high = col("high")
    revenue = col("revenue_cents")
    by_purchase = window_bounds.groupBy("user_id", "order.action_id", "revenue_cents")
    touch_ranges = by_purchase.agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    ).filter(high > low)
    share = (revenue.cast("decimal(19,0)") / (high - low)).cast(_SHARE_TYPE)

    def build_entry(touch_number: Column, **amounts: Column) -> Column:
        fields = [amounts.get(name, lit(0)).alias(name) for name in _CREDIT_COLUMNS]
        return struct(touch_number.alias("number"), *fields)

    entries = array(
        build_entry(low, first=revenue, step=share),
        build_entry(high - 1, last=revenue),
        build_entry(high, step=-share),
    )
    return touch_ranges.select("user_id", inline(entries))


def spot_purchase_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airing's purchase revenue under first-touch, last-touch and linear attribution."""
    return attribute_purchase_revenue(read_input(spark, data_dir, "action_history"))
