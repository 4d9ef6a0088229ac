"""Running aggregates over groups that may be too large for a single window partition."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)),
    "min": least,
    "max": greatest,
}


def add_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_type: Literal["sum", "min", "max"],
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
    backwards: bool = False,
) -> DataFrame:
    """Add column ``name`` with the aggregate of ``value`` over the preceding rows with the same key.

    ``block`` buckets ``order``, such as a timestamp truncated to the hour. Each block is its own window
    partition and is merged with the aggregate of the preceding blocks, so no task processes an entire
    key. ``keys`` and ``order`` must be non-null. With ``backwards``, the following rows are aggregated.
    """
    agg_func = _AGGREGATES[agg_type]
    sort_func = desc if backwards else asc

    def preceding_window(partition_by: Sequence[str], order_by: str):
        window = Window.partitionBy(*partition_by).orderBy(sort_func(order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_keys = [*keys, "_block"]
    bucketed_df = rows.withColumns({"_block": block, "_value": value})
    totals_df = bucketed_df.groupBy(*block_keys).agg(agg_func("_value").alias("_total"))
    offsets_df = totals_df.select(
        *block_keys,
        agg_func("_total").over(preceding_window(keys, "_block")).alias("_start"),
    )
    partial_df = bucketed_df.withColumn(
        "_inside", agg_func("_value").over(preceding_window(block_keys, order))
    )
    running_value = _MERGE_FUNCTIONS[agg_type](col("_start"), col("_inside"))
    return partial_df.join(offsets_df, block_keys).select(
        *rows.columns, running_value.alias(name)
    )
