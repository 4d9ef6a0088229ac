"""Tests for erasing synthetic users from data lakes, flat copies and tables."""

import logging
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_seconds, when

from adloom.operators import joins
from adloom.operators.erasure import erase_keys
from adloom.operators.promotion import promote
from adloom.plans.actions.erasure import erase_users
from adloom.schemas import ACTION_TABLE_SCHEMA
from adloom.sinks import datasets
from adloom.sinks.daily_tables import DailyTable
from adloom.sinks.tables import Table
from adloom.sources.tables import create_local_df, read_dataset
from adloom.storage.footers import CorruptParquetError
from adloom.storage.objects import Store
from tests.support.compare import assert_same_rows, files_below, collect_tuples
from tests.support.stops import stopping

QUIET, SHARED, EMPTIED = (date(2021, 1, day) for day in (1, 2, 3))
RETAINED_ROWS = [
    (1, QUIET),
    (None, QUIET),
    (1, SHARED),
    (2, SHARED),
    (None, SHARED),
    (2, None),
]
ERASED_ROWS = [(7, SHARED), (7, SHARED), (7, EMPTIED), (8, EMPTIED), (8, None)]


def actions(spark, visits):
    defaults = {
        "action_ts": datetime(1970, 1, 1, 2, 30),
        "revenue_cents": 5,
        "page_url": "/é",
    }
    rows = [
        {"action_id": n, "user_id": u, "action_date": day, **defaults}
        for n, (u, day) in enumerate(visits)
    ]
    return create_local_df(spark, rows, ACTION_TABLE_SCHEMA)


def read_user_ids_on_disk(folder: str) -> set:
    files = [
        Path(folder, name)
        for name, data in files_below(folder).items()
        if data.startswith(b"PAR1")
    ]
    return {
        user
        for file in files
        for user in pq.ParquetFile(file).read().to_pydict().get("user_id", ())
    }


@pytest.fixture
def requests(spark):
    return spark.createDataFrame([(7,), (7,), (8,), (9,), (None,)], "user_id int")


@pytest.fixture
def stores(spark, workspace, root):
    """Create one store of each type. All but the flat copy also retain earlier copies of their rows."""
    actions_df = actions(spark, RETAINED_ROWS + ERASED_ROWS)
    lake_path = f"{root}/lake"
    datasets.write_partitions(actions_df, lake_path, ["action_date"])
    datasets.retire_partition(spark, lake_path, "action_date", SHARED)
    datasets.rewrite_partitions(actions_df, lake_path, ["action_date"])
    datasets.write_snapshot(actions_df, f"{root}/flat")
    main = Table(workspace.table_name("main"), f"{root}/main", ACTION_TABLE_SCHEMA)
    daily = DailyTable(
        workspace.table_name("daily"), f"{root}/daily", ACTION_TABLE_SCHEMA
    )
    for table in (main, daily):
        table.insert(actions_df)
        promote(actions_df, table, "upsert", ["action_id"])
    return {"lake": lake_path, "flat": f"{root}/flat", "main": main, "daily": daily}


def read_stored_rows(spark, store):
    return (
        spark.table(store.name)
        if isinstance(store, Table)
        else read_dataset(spark, store, ACTION_TABLE_SCHEMA)
    )


def test_erasure_removes_only_requested_users_from_all_files(
    spark, root, stores, requests
):
    unaffected_files = files_below(f"{root}/lake/action_date={QUIET}")
    daily_stats = [
        (QUIET, 0, 2, 1, 10),
        (SHARED, 2, 3, 2, 15),
        (EMPTIED, 2, 0, 0, 0),
        (None, 1, 1, 1, 5),
    ]
    assert_same_rows(
        erase_users(requests, stores),
        [(name, *stats) for name in stores for stats in daily_stats],
    )
    assert read_user_ids_on_disk(root) == {1, 2, None}
    assert files_below(f"{root}/lake/action_date={QUIET}") == unaffected_files
    assert all(
        spark.read.parquet(stores[name]).schema == ACTION_TABLE_SCHEMA
        for name in ("lake", "flat")
    )
    for store in stores.values():
        assert_same_rows(
            read_stored_rows(spark, store),
            collect_tuples(actions(spark, RETAINED_ROWS)),
        )

    files_after_erasure = files_below(root)
    assert erase_users(requests, stores).agg(F.sum("erased_rows")).first()[0] == 0
    assert files_below(root) == files_after_erasure


def test_erasure_covers_copy_of_appended_batch(spark, workspace, root, requests):
    daily = DailyTable(workspace.table_name("daily"), root, ACTION_TABLE_SCHEMA)
    promote(actions(spark, RETAINED_ROWS), daily, "upsert", ["action_id"])
    promote(actions(spark, ERASED_ROWS), daily, "append", batch="late")
    erase_users(requests, {"daily": daily})
    assert read_user_ids_on_disk(root) == {1, 2, None}
    assert_same_rows(
        read_stored_rows(spark, daily), collect_tuples(actions(spark, RETAINED_ROWS))
    )


def test_interrupted_erasure_preserves_other_rows_and_completes_on_rerun(
    spark, root, stores, requests
):
    with stopping(Store, "move_in", f" action_date={SHARED}/part-"):
        erase_users(requests, stores)
    for store in stores.values():
        assert set(collect_tuples(read_stored_rows(spark, store))) >= set(
            collect_tuples(actions(spark, RETAINED_ROWS))
        )
    erase_users(requests.union(spark.range(2, 3)), stores)
    assert read_user_ids_on_disk(root) == {1, None}


def test_erasure_without_broadcast_handles_mixed_schemas(spark, root, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    user_id = (
        when(col("id") % 3 > 0, col("id")).otherwise(0).cast("int").alias("user_id")
    )
    other_columns = timestamp_seconds("id"), array("id"), lit(1.5).cast("decimal(4,1)")
    df = (
        spark.range(3000, numPartitions=3)
        .select(user_id, *other_columns)
        .toDF("user_id", "at", "ids", "amount")
    )
    df.write.parquet(f"{root}/visits")
    spark.range(5).write.parquet(f"{root}/without_users")
    schema = spark.read.parquet(f"{root}/visits").schema
    assert (
        erase_keys(
            spark.range(1500).toDF("user_id"), "user_id", [root, f"{root}/visits"]
        )
        == 2000
    )
    assert spark.read.parquet(f"{root}/visits").schema == schema
    assert sorted(
        collect_tuples(spark.read.parquet(f"{root}/visits"))
    ) == collect_tuples(df.filter("user_id >= 1500"))


def test_corrupt_file_raises_after_other_files_are_processed(
    spark, root, requests, caplog
):
    datasets.write_snapshot(actions(spark, RETAINED_ROWS + ERASED_ROWS), f"{root}/flat")
    # Deliberately truncated Parquet files.
    Path(root, "_incoming").mkdir()
    Path(root, "_incoming", "draft").write_bytes(b"PAR1")
    Path(root, "cut.parquet").write_bytes(b"PAR1 and no more")
    with pytest.raises(CorruptParquetError, match="cut.parquet"), caplog.at_level(
        logging.WARNING
    ):
        erase_keys(requests, "user_id", [root])
    assert "_incoming/draft" in caplog.text and read_user_ids_on_disk(
        f"{root}/flat"
    ) == {1, 2, None}


def test_rejects_table_with_files_outside_its_root(spark, awkward_dir, requests):
    with pytest.raises(ValueError, match="lies outside"):
        erase_users(
            requests, {"main": Table.over_input(spark, awkward_dir, "action_main")}
        )
