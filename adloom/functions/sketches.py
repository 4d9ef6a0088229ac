"""Sketches for approximate distinct counts and quantiles that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    when,
    xxhash64,
)

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
_HLL_LG_CONFIG_K = 14
# This size gives a rank error below 0.02% with 99% confidence, in about 400 KiB.
_QUANTILE_SKETCH_SIZE = 16_384


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate the non-null integers into a KLL sketch."""
    return kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE)
