"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Typical hot keys are placeholder IDs, nulls and channels. A plain shuffle would send all of a key's rows
to one task, and adaptive query execution cannot split them when the other side ends in an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from adloom.operators.tasks import get_shuffle_partitions
from adloom.storage.workspace import materialize

BROADCAST_BYTES = 16 << 20
MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 10_000

_SAMPLE_FRACTION = 0.01
_SALT_COLUMN = "_salt"


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
    hot: list[int] | None = None,
) -> DataFrame:
    """Join on ``keys``, salting hot keys to distribute their rows across all tasks.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``lookup_df`` should have few rows per key,
    as its hot-key rows are replicated for every salt. The result has the columns of ``rows`` followed by
    the non-key columns of ``lookup_df``. If the ``hot_keys`` of ``rows`` or of its source table are
    already known, pass them as ``hot`` to avoid an extra scan.
    """
    hot = hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return _join_on_keys(rows, lookup_df, keys, how, null_safe)
    salted_df = _add_salt(rows, key_hash(rows, keys).isin(hot))
    replicated_df = _replicate_for_salts(lookup_df, key_hash(rows, keys).isin(hot))
    return _join_on_keys(
        salted_df, replicated_df, [*keys, _SALT_COLUMN], how, null_safe
    ).drop(_SALT_COLUMN)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_left: list[int] | None = None,
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys on either side."""
    hot_left = hot_keys(left, keys) if hot_left is None else hot_left
    hot_right = hot_keys(right, keys, typed_like=left)
    hash_col = key_hash(left, keys)
    join_keys = list(keys)
    if hot_left:
        left = _add_salt(left, hash_col.isin(hot_left), "_left_salt")
        right = _replicate_for_salts(right, hash_col.isin(hot_left), "_left_salt")
        join_keys.append("_left_salt")
    if hot_right:
        left = _replicate_for_salts(left, hash_col.isin(hot_right), "_right_salt")
        right = _add_salt(right, hash_col.isin(hot_right), "_right_salt")
        join_keys.append("_right_salt")
    return _join_on_keys(left, right, join_keys, "inner", False).drop(
        "_left_salt", "_right_salt"
    )


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Broadcast join to a summary that is usually small, such as one row per channel.

    The summary is materialized first to measure its size. If it is too large to broadcast, this falls
    back to a salted join.
    """
    summary_df = materialize(summary_df)
    if _fits_broadcast(summary_df):
        return _join_on_keys(rows, broadcast(summary_df), keys, how, null_safe)
    return join_skewed(rows, summary_df, keys, how, null_safe)


def prefilter_by_keys(
    history_df: DataFrame, keys_df: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return a subset of ``history_df`` that includes every row whose key is in ``keys_df``.

    If the keys are small enough to broadcast, unmatched rows are dropped during the scan, so a small
    batch does not shuffle a large history. Otherwise ``history_df`` is returned unfiltered.
    """
    distinct_keys_df = materialize(keys_df.distinct())
    if not _fits_broadcast(distinct_keys_df):
        return history_df
    return _join_on_keys(
        history_df,
        broadcast(distinct_keys_df),
        distinct_keys_df.columns,
        "left_semi",
        null_safe,
    )


def hot_keys(
    rows: DataFrame, keys: Sequence[str], typed_like: DataFrame | None = None
) -> list[int]:
    """Return the hashes of keys with at least 0.1% of the rows and at least ``MIN_HOT_ROWS`` rows.

    Counts are estimated from a sample. Sampling error affects only task balance, not the join result.
    """
    return sample_keys(rows, keys, typed_like)[0]


def sample_keys(
    rows: DataFrame, keys: Sequence[str], typed_like: DataFrame | None = None
) -> tuple[list[int], int]:
    """Estimate the ``hot_keys`` and the row count from one sample. The count is at least ``MIN_HOT_ROWS``."""
    hash_col = key_hash(rows if typed_like is None else typed_like, keys)
    sample_df = rows.select(hash_col.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup("key").agg(F.count("*").alias("rows"))
    frequent_df = counts_df.filter(col("rows") >= MIN_HOT_ROWS * _SAMPLE_FRACTION)
    top_key_counts = dict(frequent_df.orderBy(desc("rows")).take(MAX_HOT_KEYS + 1))
    sample_size = top_key_counts.pop(None, 0)
    hot = [
        key
        for key, count in top_key_counts.items()
        if count * MAX_HOT_KEYS >= sample_size
    ]
    return hot, max(int(sample_size / _SAMPLE_FRACTION), MIN_HOT_ROWS)


def key_hash(typed_like: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` after casting them to their types in ``typed_like``.

    Equal values of different types hash differently, so both sides of a join must use the same types.
    """
    return xxhash64(
        *[col(key).try_cast(typed_like.schema[key].dataType) for key in keys]
    )


def _add_salt(
    rows: DataFrame, is_hot: Column, salt_column: str = _SALT_COLUMN
) -> DataFrame:
    # The partition ID spreads duplicate rows across salts. Unlike a random number, it is stable on retry.
    row_hash = xxhash64(*rows.columns, spark_partition_id())
    num_salts = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(
        salt_column, when(is_hot, pmod(row_hash, num_salts).cast("int")).otherwise(0)
    )


def _replicate_for_salts(
    rows: DataFrame, is_hot: Column, salt_column: str = _SALT_COLUMN
) -> DataFrame:
    max_salt = when(is_hot, get_shuffle_partitions(rows.sparkSession) - 1).otherwise(0)
    return rows.withColumn(salt_column, explode(sequence(lit(0), max_salt)))


def _fits_broadcast(rows: DataFrame) -> bool:
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in right_aliases.items()]
    condition = [
        lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
