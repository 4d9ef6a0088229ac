"""Skew-resistant joins, group minimums and row numbering that spread a hot key across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from adloom.llm.corpus import stored
from adloom.operators.tasks import get_shuffle_partitions


def with_salt(df: DataFrame, *salt_cols: Column | str) -> DataFrame:
    """Add ``_salt``, a hash of ``salt_cols`` that spreads a key's rows over one bucket per shuffle partition."""
    return df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), get_shuffle_partitions(df.sparkSession))
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *salt_cols: Column | str
) -> DataFrame:
    """Left join ``df``, which may be skewed on ``key``, to ``lookup_df``, which has one row per ``key``.

    Each lookup row is replicated only for the salt values that occur with its key in ``df``.
    """
    salted_df = with_salt(df, *salt_cols)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` per ``key``, using a salted two-stage aggregation."""
    salted_df = with_salt(df, value_col)
    partial_min_df = salted_df.groupBy(key, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df, [key, "_salt"]).drop("_salt")


def with_group_position(df: DataFrame, group_col: str, *order_cols: str) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, the ``group_size`` and a ``group_id``.

    Ids increase in group order, nulls first. Rows are range-partitioned, so a large group or a run of
    identical rows can span many tasks. ``df`` is read twice, so pass a materialized DataFrame.
    """
    sort_keys = [group_col, *order_cols, "_copy"]
    partitioned_df = df.withColumn(
        "_copy", monotonically_increasing_id()
    ).repartitionByRange(*sort_keys)
    id_cols = {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
    indexed_df = stored(
        partitioned_df.sortWithinPartitions(*sort_keys)
        .withColumns(id_cols)
        .drop("_copy")
    )

    partition_group = struct("_part", group_col).alias("_stretch")
    counts_df = indexed_df.groupBy(partition_group).agg(
        count("*").alias("rows"), F.min("_row").alias("first")
    )
    group_window = Window.partitionBy(col("_stretch")[group_col])
    preceding_rows = F.sum("rows").over(group_window.orderBy("first")) - col("rows")
    offsets_df = counts_df.select(
        "_stretch",
        (preceding_rows - col("first")).alias("_shift"),
        F.sum("rows").over(group_window).alias("group_size"),
        F.min("first").over(group_window).alias("group_id"),
    )
    position = (col("_row") + col("_shift")).alias("position")
    joined_df = indexed_df.select("*", partition_group).join(offsets_df, "_stretch")
    return joined_df.select(*df.columns, position, "group_size", "group_id")
