"""Apply user erasure requests to the action stores and report the deleted row counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from adloom.functions.numbers import sum_or_zero
from adloom.operators.erasure import erase_keys
from adloom.schemas import ACTION_TABLE_SCHEMA
from adloom.sinks.tables import Table, get_table_location
from adloom.sources.tables import read_dataset, union_frames
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import materialize

Stores = Mapping[str, Table | str]


def erase_users(
    requests: DataFrame, stores: Stores, copy_dirs: Sequence[str] = ()
) -> DataFrame:
    """Delete all rows whose ``user_id`` is in ``requests``, and return a report per store and date.

    ``stores`` maps names to tables or Parquet directories, either unpartitioned or partitioned by
    ``action_date``. Users are also erased from any older copies a store retains and from all Parquet files
    under ``copy_dirs``; those deletions are not reported. For each date present before the erasure, the
    report has ``erased_rows`` and the remaining ``row_count``, ``users`` and ``revenue_cents``. Rerunning
    after an interruption completes the erasure and counts only the rows deleted by the rerun. No other job
    may write to the stores concurrently.
    """
    if not stores:
        raise ValueError("name at least one store to erase from")
    spark = requests.sparkSession
    group_cols = ["store", "action_date"]
    tables = [store for store in stores.values() if isinstance(store, Table)]
    counts_before = materialize(
        _read_stores(spark, stores)
        .groupBy(*group_cols)
        .agg(count("*").alias("rows_before"))
    )
    for table in tables:
        if not f"{get_table_location(spark, table.name)}/".startswith(
            f"{FileSystemClient(spark).qualify(table.root)}/"
        ):
            raise ValueError(
                f"{table.name} lies outside {table.root}; replace it once to move it"
            )
    roots = [
        store.root if isinstance(store, Table) else store for store in stores.values()
    ]
    try:
        erase_keys(requests, "user_id", [*roots, *copy_dirs])
    finally:
        for table in tables:
            spark.catalog.refreshTable(table.name)

    remaining_count = count_if(isnull("rows_before"))
    report = (
        union_frames([_read_stores(spark, stores), counts_before])
        .groupBy(*group_cols)
        .agg(
            (F.sum("rows_before") - remaining_count).alias("erased_rows"),
            remaining_count.alias("row_count"),
            count_distinct("user_id").alias("users"),
            sum_or_zero("revenue_cents").alias("revenue_cents"),
        )
    )
    return materialize(report)


def _read_stores(spark: SparkSession, stores: Stores) -> DataFrame:
    def read_store(store: Table | str) -> DataFrame:
        return (
            store.read(spark)
            if isinstance(store, Table)
            else read_dataset(spark, store, ACTION_TABLE_SCHEMA)
        )

    return union_frames(
        read_store(store).select(
            lit(name).alias("store"), "action_date", "user_id", "revenue_cents"
        )
        for name, store in stores.items()
    )
