"""Row filter predicates.

Dates are compared against yyyy-MM-dd literals. This works for both date columns and string columns
in that format, and in both cases the predicate is pushed down to the Parquet scan.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def is_on_or_after(date_col: Column, min_date: date) -> Column:
    """Check whether ``date_col`` is on or after ``min_date``."""
    return date_col >= min_date.isoformat()


def in_date_range(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check whether ``date_col`` is in ``[start, end)``. A bound of None leaves that side unbounded."""
    start_condition = lit(True) if start is None else is_on_or_after(date_col, start)
    return (
        start_condition
        if end is None
        else start_condition & (date_col < end.isoformat())
    )


def in_lookback_window(
    date_col: Column, start: date, end: date, lookback_days: int = 4
) -> Column:
    """Check whether ``date_col`` is in ``[start - lookback_days, end)``."""
    return in_date_range(date_col, start - timedelta(days=lookback_days), end)


def in_allow_list(value: Column, allowed: Iterable) -> Column:
    """Check whether ``value`` is in ``allowed``. Never returns null; a null matches only if None is listed."""
    allowed = [item.isoformat() if isinstance(item, date) else item for item in allowed]
    is_listed = value.isNotNull() & value.isin(
        [item for item in allowed if item is not None]
    )
    return is_listed | value.isNull() if None in allowed else is_listed


def is_unmatched(joined_column: Column) -> Column:
    """Check whether an outer join found no match, using a column that is non-null in every matched row."""
    return joined_column.isNull()


def all_not_null(*columns: str) -> Column:
    """Check whether all of ``columns`` are non-null."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return condition
