"""Numeric string parsing and exact, mergeable aggregates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    sqrt,
    translate,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    when,
    xxhash64,
)

from adloom.schemas import COMMISSION_TOTAL_TYPE

SQUARES_SPLIT_BASE = 10**19

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def parse_bigint(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, returning null on invalid input or overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def dollars_to_cents(text: Column) -> Column:
    """Convert a currency string such as '$1,250.00' to exact cents, returning null if it is invalid."""
    cleaned = translate(text, "$, ", "")
    is_valid = cleaned.rlike(r"\A-?[0-9]{1,15}(\.[0-9]{1,2})?\z")
    return (when(is_valid, cleaned).cast("decimal(17,2)") * 100).cast("bigint")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_commissions(amount: Column | str) -> Column:
    """Sum commission amounts exactly, returning 0 if there are none."""
    return sum_or_zero(amount).cast(COMMISSION_TOTAL_TYPE)


def power_sums(value: Column, frequency: Column) -> list[Column]:
    """Return the ``n``, ``total``, ``squares`` and ``squares_high`` aggregates, weighted by ``frequency``.

    The sums are exact, so they can be merged to get the mean and standard deviation of any union of
    groups. A squared bigint has up to 38 digits, so it is split at ``SQUARES_SPLIT_BASE`` and the high
    and low parts are summed separately.
    """
    number = value.cast("decimal(19,0)")
    split_base = lit(Decimal(SQUARES_SPLIT_BASE))
    high_part = call_function("div", number * number, split_base).cast("decimal(19,0)")
    return [
        sum_or_zero(when(value.isNotNull(), frequency)).alias("n"),
        sum_or_zero(number * frequency).cast(_INTEGER_DECIMAL_TYPE).alias("total"),
        sum_or_zero(number * number % split_base * frequency)
        .cast(_INTEGER_DECIMAL_TYPE)
        .alias("squares"),
        sum_or_zero(high_part * frequency)
        .cast(_INTEGER_DECIMAL_TYPE)
        .alias("squares_high"),
    ]


def checksum(*columns: str) -> Column:
    """Compute an order-independent checksum of a multiset of rows. Null positions affect the result."""
    hash_inputs = [expr for name in columns for expr in (col(name), isnull(name))]
    return sum_or_zero(xxhash64(*hash_inputs).cast("decimal(19,0)")).cast(
        _INTEGER_DECIMAL_TYPE
    )


def mean_from_sums(n: Column, total: Column) -> Column:
    """Compute the mean from ``power_sums``, or null if there are no values."""
    return try_divide(total.cast("double"), n)


def stddev_from_sums(
    n: Column, total: Column, squares: Column, squares_high: Column
) -> Column:
    """Compute the population standard deviation from ``power_sums``, or null if there are no values.

    Uses exact decimal arithmetic up to the final square root, falling back to doubles beyond 38 digits.
    """
    sum_of_squares = try_add(
        try_multiply(squares_high, lit(Decimal(SQUARES_SPLIT_BASE))), squares
    )
    exact = try_subtract(try_multiply(sum_of_squares, n), try_multiply(total, total))
    approximate = (
        squares_high.cast("double") * float(SQUARES_SPLIT_BASE) + squares
    ) * n - F.pow(total, 2)
    variance_numerator = greatest(coalesce(exact.cast("double"), approximate), lit(0.0))
    return try_divide(sqrt(variance_numerator), n)


def weighted_moments(value: Column, frequency: Column) -> list[Column]:
    """Return the ``mean`` and ``stddev`` aggregates of integer values, weighted by ``frequency``."""
    n, total, *squares = power_sums(value, frequency)
    return [
        mean_from_sums(n, total).alias("mean"),
        stddev_from_sums(n, total, *squares).alias("stddev"),
    ]
