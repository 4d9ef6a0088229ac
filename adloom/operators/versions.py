"""Deduplication and version history for tables where each export carries a full copy of a row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from adloom.functions.dates import hour_start
from adloom.operators.joins import hot_keys, key_hash
from adloom.operators.ordered import add_running_aggregate
from adloom.storage.workspace import materialize


def get_max_row_per_key(
    rows: DataFrame, keys: list[str], ranking: list[str]
) -> DataFrame:
    """Return the top row per key by ``ranking``, breaking ties on the remaining columns in order.

    Nulls sort lowest and strings sort by code point. This uses an aggregation rather than a window, so
    map-side partial aggregation keeps hot keys from causing skew.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, *ranking)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*ranking, *tiebreak_cols)).alias("best")
    )
    return max_rows.select(*keys, "best.*").select(*rows.columns)


def get_latest_versions(
    history: DataFrame, key: str, time_col: str = "exported_at"
) -> DataFrame:
    """Return the latest row for each non-null key."""
    return get_max_row_per_key(history.filter(col(key).isNotNull()), [key], [time_col])


def build_version_history(
    history: DataFrame, key: str, time_col: str = "exported_at"
) -> DataFrame:
    """Build an SCD Type 2 history: one row per change, with ``version``, ``valid_from`` and ``valid_to``.

    Duplicate keys within an export resolve to the greatest row. Regular keys need a single shuffle. Hot
    keys are pre-aggregated before the shuffle and then processed in hourly blocks.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    states = history.filter(col(key).isNotNull()).select(
        key, time_col, struct(*value_cols).alias("state")
    )
    hot_key_hashes = hot_keys(states, [key])
    is_hot = key_hash(states, [key]).isin(hot_key_hashes)
    versions = _build_versions_by_window(states.filter(~is_hot), key, time_col)
    if hot_key_hashes:
        versions = versions.unionByName(
            _build_versions_by_block(states.filter(is_hot), key, time_col)
        )
    return versions.select(
        key, "state.*", "version", col(time_col).alias("valid_from"), "valid_to"
    )


def _build_versions_by_window(states: DataFrame, key: str, time_col: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy(time_col, "state")
    is_last_in_export = ~col(time_col).eqNullSafe(lead(time_col).over(window))
    deduped_df = states.withColumn("stands", is_last_in_export).filter("stands")
    is_changed = ~col("state").eqNullSafe(lag("state").over(window))
    changes = deduped_df.withColumn("changed", is_changed).filter("changed")
    return changes.select(
        *states.columns,
        row_number().over(window).alias("version"),
        lead(time_col).over(window).alias("valid_to"),
    )


def _build_versions_by_block(states: DataFrame, key: str, time_col: str) -> DataFrame:
    window_args = {"keys": [key], "order": time_col, "block": hour_start(col(time_col))}
    deduped_df = materialize(
        states.groupBy(key, time_col).agg(F.max("state").alias("state"))
    )
    with_previous = add_running_aggregate(
        deduped_df, "previous", "max", struct(time_col, "state"), **window_args
    )
    changes = materialize(
        with_previous.filter(~col("state").eqNullSafe(col("previous.state")))
    )
    numbered_df = add_running_aggregate(
        changes, "earlier", "sum", lit(1), **window_args
    )
    with_valid_to = add_running_aggregate(
        numbered_df, "valid_to", "min", col(time_col), backwards=True, **window_args
    )
    version = (col("earlier") + 1).cast("int").alias("version")
    return with_valid_to.select(*states.columns, version, "valid_to")
