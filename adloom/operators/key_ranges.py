"""Key range statistics for pruning a table's daily partitions without reading them.

IDs are bucketed into blocks, and each day stores a min/max range for every block it has keys in. When IDs
increase over time, the ranges are dense and prune almost exactly. Otherwise every day's range spans the
block, so a range that is less than half full also lists its members, as 12-bit offsets. Non-integer keys
are hashed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    exists,
    pmod,
    shiftright,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from adloom.functions.predicates import all_not_null

_BLOCK_BITS = 12


def compute_key_ranges(
    df: DataFrame, keys: Sequence[str], day_column: str
) -> DataFrame:
    """Return the ``low`` and ``high`` key offsets per day and ``block``, plus ``members`` for sparse ranges."""
    low = array_min("members")
    high = array_max("members")
    sparse_members = when(2 * size("members") <= high - low, col("members")).alias(
        "members"
    )
    blocks_df = _group_keys_by_block(df, keys, day_column)
    return blocks_df.select(
        day_column, "block", low.alias("low"), high.alias("high"), sparse_members
    )


def find_candidate_days(
    ranges_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> list[date | None]:
    """Return the days that may contain a key from ``keys_df``.

    ``ranges_df`` is the output of ``compute_key_ranges``. ``keys_df`` must use the table's key types.
    """
    probe_df = _group_keys_by_block(keys_df, keys).toDF("asked_block", "asked")
    in_range = exists("asked", lambda offset: offset.between(col("low"), col("high")))
    might_contain = coalesce(arrays_overlap("members", "asked"), in_range)
    matched_df = ranges_df.join(
        probe_df, (col("block") == col("asked_block")) & might_contain, "left_semi"
    )
    return [
        day for (day,) in matched_df.select(ranges_df.columns[0]).distinct().collect()
    ]


def _group_keys_by_block(
    df: DataFrame, keys: Sequence[str], *group_columns: str
) -> DataFrame:
    is_integer_key = len(keys) == 1 and isinstance(
        df.schema[keys[0]].dataType, IntegralType
    )
    numeric_key = col(keys[0]).cast("long") if is_integer_key else xxhash64(*keys)
    block = shiftright(numeric_key, _BLOCK_BITS)
    offset = pmod(numeric_key, 1 << _BLOCK_BITS).cast("short")
    grouped = df.filter(all_not_null(*keys)).groupBy(
        *group_columns, block.alias("block")
    )
    return grouped.agg(collect_set(offset).alias("members"))
