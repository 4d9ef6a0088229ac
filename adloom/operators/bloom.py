"""A Bloom filter built from native Spark functions, used to prefilter a large table before a shuffle.

The filter is stored as a table of blocks. Each key sets four bits in one word of one block, so building
it takes a single aggregation, and each probe is a single lookup in a broadcast table of bounded size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from adloom.operators.joins import key_hash
from adloom.schemas import STRING

MAX_FILTER_BYTES = 64 << 20

_WORDS_PER_BLOCK = 16
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# Gives a false positive rate of about 1 in 1,000. At eight times the load, it rises to about 1 in 6.
_KEYS_PER_BLOCK = 2 * _WORDS_PER_BLOCK
_MAX_KEYS_PER_BLOCK = 8 * _KEYS_PER_BLOCK


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], expected_keys: int
) -> DataFrame:
    """Return all ``rows`` whose ``keys`` occur in ``keys_df``, plus a few false positives.

    The caller must follow this with an exact join. ``expected_keys`` sizes the filter, so a poor estimate
    only raises the false positive rate. If it exceeds the capacity of the largest filter, ``rows`` is
    returned unfiltered. ``keys_df`` must be deterministic.
    """
    num_blocks = min(
        expected_keys // _KEYS_PER_BLOCK + 1, MAX_FILTER_BYTES // _BLOCK_BYTES
    )
    # A join compares keys in their common type, and under a collation different strings can be equal.
    common_type_df = rows.select(*keys).union(keys_df.select(*keys))
    has_collation = any(
        isinstance(f.dataType, StringType) and f.dataType != STRING
        for f in common_type_df.schema
    )
    if has_collation or expected_keys > num_blocks * _MAX_KEYS_PER_BLOCK:
        return rows

    hash_col = key_hash(common_type_df, keys)
    bits = col("_bits")
    bloom_cols = {"_block": pmod(hash_col, num_blocks), "_bits": xxhash64(hash_col)}
    masks_df = keys_df.withColumns(bloom_cols).select(
        "_block", _word_index(bits).alias("word"), _bit_mask(bits).alias("mask")
    )
    word_aggs = [
        bit_or(when(col("word") == i, col("mask")).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    bloom_df = masks_df.groupBy(col("_block").alias("_filled")).agg(
        array(*word_aggs).alias("_words")
    )
    all_bits_set = get("_words", _word_index(bits)).bitwiseAND(
        _bit_mask(bits)
    ) == _bit_mask(bits)
    might_contain = (col("_block") == col("_filled")) & all_bits_set
    return (
        rows.withColumns(bloom_cols)
        .join(broadcast(bloom_df), might_contain, "left_semi")
        .drop(*bloom_cols)
    )


def _word_index(bits: Column) -> Column:
    return pmod(bits, _WORDS_PER_BLOCK).cast("int")


def _bit_mask(bits: Column) -> Column:
    mask = lit(0).cast("long")
    for shift in (8, 16, 24, 32):
        bit_index = shiftrightunsigned(bits, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return mask
