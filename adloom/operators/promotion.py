"""Promote staged rows to a main table or a lake."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from adloom.functions.predicates import all_not_null, in_allow_list
from adloom.operators.joins import join_skewed, join_summary
from adloom.schemas import conform_to_schema
from adloom.sinks.daily_tables import DailyTable
from adloom.sinks.datasets import finish_rewrite, retire_partition, rewrite_partitions
from adloom.sinks.lake_index import LakeIndex
from adloom.sinks.tables import StagingValidationError, Table
from adloom.sources.tables import read_dataset, union_frames

Mode = Literal["replace", "append", "upsert"]


def upsert(
    target_df: DataFrame, staging_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``staging_df`` plus the rows of ``target_df`` whose key is null or not staged."""
    unmatched_df = join_skewed(target_df, staging_df.select(*keys), keys, "left_anti")
    return unmatched_df.unionByName(conform_to_schema(staging_df, target_df.schema))


def promote(
    staging_df: DataFrame,
    target: Table,
    mode: Mode = "replace",
    keys: Sequence[str] = (),
    batch: str | None = None,
    stored_at: str | None = None,
) -> None:
    """Write ``staging_df`` to ``target``. Every mode is idempotent.

    - 'replace' overwrites the target. If ``stored_at`` gives the path of the staged files, they are copied.
    - 'append' adds the rows under the name ``batch``, skipping those already added under that name.
      ``staging_df`` must still contain all of the previously added rows.
    - 'upsert' replaces the target rows that match on ``keys``, which must be non-null and unique. For a
      ``DailyTable``, it reads only partitions that may contain a staged key and rewrites those that change.
    """
    if mode == "replace":
        target.replace(staging_df, stored_at=stored_at)
    elif mode == "append" and batch:
        target.append_batch(staging_df, batch)
    elif mode == "upsert" and keys:
        _require_unique_keys(staging_df, keys)
        if isinstance(target, DailyTable):
            _upsert_daily_partitions(staging_df, target, keys)
        else:
            target.replace(
                upsert(target.read(staging_df.sparkSession), staging_df, keys)
            )
    else:
        raise ValueError(
            "mode must be 'replace', 'append' with a batch, or 'upsert' with keys"
        )


def _upsert_daily_partitions(
    staging_df: DataFrame, target: DailyTable, keys: Sequence[str]
) -> None:
    affected_df = target.read(staging_df.sparkSession)
    changed_days = None
    if target.generation(staging_df.sparkSession):
        changed_days = _find_changed_days(
            target.rows_that_may_match(staging_df, keys),
            staging_df,
            keys,
            target.day_column,
        )
        affected_df = affected_df.filter(
            in_allow_list(col(target.day_column), changed_days)
        )
    target.replace_days(upsert(affected_df, staging_df, keys), changed_days)
    target.record_keys(staging_df, keys)


def upsert_lake(
    staging_df: DataFrame, root: str, keys: Sequence[str], day_column: str
) -> list[date | None]:
    """Upsert ``staging_df`` into the lake at ``root``, which has the same columns. Return the changed days.

    A restatement can move a row to another day, so its previous partition is looked up in the
    ``LakeIndex``, which the first upsert builds. Only partitions that lose or gain a row are rewritten.
    An interrupted run is completed by rerunning it.
    """
    spark = staging_df.sparkSession
    _require_unique_keys(staging_df, keys)
    finish_rewrite(spark, root)
    index = LakeIndex(root, staging_df.schema, keys, day_column)
    counts_by_day = _find_changed_days(
        index.rows_that_may_match(staging_df), staging_df, keys, day_column
    )
    if counts_by_day:
        affected_df = read_dataset(spark, root, staging_df.schema).filter(
            in_allow_list(col(day_column), counts_by_day)
        )
        rewrite_partitions(upsert(affected_df, staging_df, keys), root, [day_column])
    for day, row_count in counts_by_day.items():
        if row_count == 0:
            retire_partition(spark, root, day_column, day)
    index.refresh(spark)
    return list(counts_by_day)


def _find_changed_days(
    existing_df: DataFrame, staging_df: DataFrame, keys: Sequence[str], day_column: str
) -> dict:
    """Map each day that loses or gains a row in the upsert to its resulting row count."""
    deletes_df = staging_df.select(*keys, lit(-1).alias("change"))
    flagged_df = join_summary(
        existing_df.select(*keys, day_column), deletes_df, keys, "left"
    )
    changes_df = union_frames(
        [flagged_df, staging_df.select(day_column, lit(1).alias("change"))]
    )
    daily_counts_df = changes_df.groupBy(day_column).agg(
        count("change").alias("changes"),
        count_if(~col("change").eqNullSafe(-1)).alias("rows_after"),
    )
    return dict(
        daily_counts_df.filter(col("changes") > 0)
        .select(day_column, "rows_after")
        .collect()
    )


def _require_unique_keys(staging_df: DataFrame, keys: Sequence[str]) -> None:
    counts_df = staging_df.groupBy(*keys).count()
    invalid_row = counts_df.filter((col("count") > 1) | ~all_not_null(*keys)).first()
    if invalid_row is not None:
        raise StagingValidationError(
            f"staging has null or repeated keys, such as {invalid_row.asDict()}"
        )
