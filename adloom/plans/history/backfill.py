"""Backfill the vendor's history into lake tables partitioned by day."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    to_date,
)
from pyspark.sql.types import StructType

from adloom.functions.numbers import dollars_to_cents
from adloom.functions.predicates import (
    all_not_null,
    in_allow_list,
    is_on_or_after,
    in_date_range,
)
from adloom.plans.actions.warehouse import daily_total_aggregates
from adloom.schemas import ACTION_TABLE_SCHEMA, SPOT_TABLE_SCHEMA, conform_to_schema
from adloom.sinks.datasets import write_partitions, write_snapshot
from adloom.sources.tables import read_dataset, read_input, union_frames
from adloom.storage.workspace import Workspace


@dataclass(frozen=True)
class HistorySpec:
    """Spec for a vendor export, stored at '<root>/<name>' with rejects at '<root>/<name>_rejects'."""

    name: str
    id_column: str
    time_column: str
    day_column: str
    schema: StructType

    def lake(self, spark: SparkSession, root: str) -> DataFrame:
        return read_dataset(spark, f"{root}/{self.name}", self.schema)

    def rejects(self, spark: SparkSession, root: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{self.name}_rejects")


SPOTS = HistorySpec("spots", "spot_id", "aired_at", "spot_date", SPOT_TABLE_SCHEMA)
ACTIONS = HistorySpec(
    "actions", "action_id", "action_ts", "action_date", ACTION_TABLE_SCHEMA
)


def _backfill(
    kind: HistorySpec,
    history: DataFrame,
    root: str,
    start: date | None,
    end: date | None,
) -> None:
    is_valid = all_not_null(kind.id_column, kind.time_column)
    write_snapshot(history.filter(~is_valid), f"{root}/{kind.name}_rejects")
    incoming = history.filter(
        is_valid & in_date_range(col(kind.time_column), start, end)
    )
    dated = incoming.withColumn(kind.day_column, to_date(kind.time_column))
    write_partitions(
        conform_to_schema(dated, kind.schema), f"{root}/{kind.name}", [kind.day_column]
    )


def backfill_spots(
    history: DataFrame, root: str, start: date | None = None, end: date | None = None
) -> None:
    """Backfill airings in ``[start, end)``, with the same semantics as ``backfill_actions``.

    Costs are converted to exact cents. Airings with an unparseable cost are kept with a null cost.
    """
    with_cost_cents = history.withColumn(
        "cost_cents", dollars_to_cents(col("cost_usd"))
    )
    _backfill(SPOTS, with_cost_cents, root, start, end)


def backfill_actions(
    history: DataFrame, root: str, start: date | None = None, end: date | None = None
) -> None:
    """Backfill actions in ``[start, end)``, or all actions if no bounds are given.

    Daily partitions with incoming rows are fully overwritten and others are untouched, so the load
    is idempotent. All history rows with a null ID or timestamp are quarantined.
    """
    _backfill(ACTIONS, history, root, start, end)


def refresh_actions(history: DataFrame, root: str, exported_since: date) -> list[date]:
    """Reload only the daily partitions with rows exported on or after ``exported_since``.

    Restatements can affect arbitrarily old dates, so a fixed lookback window would either miss them
    or rewrite far too much data. Returns the reloaded dates.
    """
    day = to_date("action_ts")
    is_valid = all_not_null("action_id", "action_ts")
    recent_exports = history.filter(
        is_valid & is_on_or_after(col("exported_at"), exported_since)
    )
    affected_days = sorted(
        action_date
        for (action_date,) in recent_exports.select(day).distinct().collect()
    )
    backfill_actions(
        history.filter(in_allow_list(day, affected_days) | ~is_valid), root
    )
    return affected_days


def load_history(
    spots: DataFrame,
    actions: DataFrame,
    root: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load spots and, if that succeeds, actions. Return loaded and rejected row counts by day.

    This order ensures that actions in the lake never reference a spot that is still to be loaded.
    """
    backfill_spots(spots, root, start, end)
    backfill_actions(actions, root, start, end)
    return union_frames(
        _reconcile_row_counts(spots.sparkSession, kind, root)
        for kind in (SPOTS, ACTIONS)
    )


def _reconcile_row_counts(
    spark: SparkSession, kind: HistorySpec, root: str
) -> DataFrame:
    loaded = kind.lake(spark, root).select(
        col(kind.day_column).alias("day"), kind.id_column
    )
    rejected = kind.rejects(spark, root).select(to_date(kind.time_column).alias("day"))
    grouped_by_day = union_frames([loaded, rejected]).groupBy("day")
    return grouped_by_day.agg(
        count(kind.id_column).alias("loaded_rows"),
        count_distinct(kind.id_column).alias("loaded_ids"),
        count_if(isnull(kind.id_column)).alias("rejected_rows"),
    ).select(lit(kind.name).alias("dataset"), "*")


def spot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all airings into a new lake table and return it."""
    root = Workspace(spark).root
    backfill_spots(read_input(spark, data_dir, "spot_history"), root)
    return SPOTS.lake(spark, root)


def action_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 1, 10),
    end: date = date(2021, 3, 1),
) -> DataFrame:
    """Seed a lake table with the published actions, backfill a date range and return the table."""
    root = Workspace(spark).root
    published = read_input(spark, data_dir, "action_main")
    write_partitions(published, f"{root}/{ACTIONS.name}", [ACTIONS.day_column])
    backfill_actions(read_input(spark, data_dir, "action_history"), root, start, end)
    return ACTIONS.lake(spark, root)


def action_lake_refresh(
    spark: SparkSession, data_dir: str, exported_since: date = date(2021, 3, 25)
) -> DataFrame:
    """Load the daily partitions affected by the last week's exports and return their control totals."""
    root = Workspace(spark).root
    refresh_actions(read_input(spark, data_dir, "action_history"), root, exported_since)
    return (
        ACTIONS.lake(spark, root)
        .groupBy(ACTIONS.day_column)
        .agg(*daily_total_aggregates())
    )


def weekly_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all spots, then all actions, and return a row count reconciliation."""
    spots = read_input(spark, data_dir, "spot_history")
    return load_history(
        spots, read_input(spark, data_dir, "action_history"), Workspace(spark).root
    )
