"""Test partition pruning and file retention for upserts into date-partitioned tables."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from adloom.operators.promotion import promote
from adloom.schemas import BIGINT, DATE, STRING, build_schema
from adloom.sinks.daily_tables import DailyTable
from adloom.sinks.tables import StagingValidationError
from adloom.sources.tables import create_local_df
from adloom.storage.folders import FileSystemClient
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import stopping

ROW_SCHEMA = build_schema(id=BIGINT, name=STRING, day=DATE)


def row(row_id: int, day_offset: int | None) -> tuple:
    return (
        row_id,
        f"action {row_id:06}",
        None if day_offset is None else date(2021, 1, 1) + timedelta(day_offset),
    )


def make_df(spark, rows):
    return create_local_df(
        spark, [dict(zip(ROW_SCHEMA.names, values)) for values in rows], ROW_SCHEMA
    )


@pytest.fixture
def table(workspace, root) -> DailyTable:
    return DailyTable(
        workspace.table_name("days"), root, ROW_SCHEMA, kept_generations=3
    )


@pytest.mark.parametrize("keys", [["id"], ["name"], ["id", "name"]])
def test_upsert_reads_only_partitions_that_may_contain_its_keys(spark, table, keys):
    existing_rows = [row(n, n // 500) for n in range(0, 5000, 10)]
    promote(make_df(spark, existing_rows), table, "upsert", keys)
    # Temporarily corrupt every partition except the one with the staged key, so reading them would fail.
    files = Path(table.root).glob("_days/*/*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name != "day=2021-01-04"
    }
    for file in backups:
        file.write_bytes(b"no longer Parquet")
    promote(make_df(spark, [row(1510, 20)]), table, "upsert", keys)
    for file, data in backups.items():
        file.write_bytes(data)
    assert len(backups) == 9
    assert_same_rows(
        table.read(spark),
        [*(record for record in existing_rows if record[0] != 1510), row(1510, 20)],
    )


def test_key_ranges_track_moved_row_without_covering_intermediate_ids(spark, table):
    promote(
        make_df(spark, [row(5000 * n, n) for n in range(5)]), table, "upsert", ["id"]
    )
    promote(make_df(spark, [row(0, 4), row(-7, None)]), table, "upsert", ["id"])
    for lookup_id, expected_days in [(0, [4]), (10_000, [2]), (-7, [None]), (7, [])]:
        candidates_df = table.rows_that_may_match(
            make_df(spark, [row(lookup_id, 9)]), ["id"]
        )
        assert {day for *_, day in collect_tuples(candidates_df)} == {
            row(0, day)[2] for day in expected_days
        }


def test_prunes_partitions_when_ids_are_not_clustered_by_date(spark, table):
    promote(
        make_df(spark, [row(n, n % 10) for n in range(10_000)]), table, "upsert", ["id"]
    )
    lookup_df = make_df(spark, [row(n, 20) for n in (*range(3, 20_000, 10), 9_998)])
    partitions_df = (
        table.rows_that_may_match(lookup_df, ["id"]).select("day").distinct()
    )
    assert_same_rows(partitions_df, [row(0, day)[2:] for day in (3, 8)])


def test_missing_or_stale_key_ranges_are_not_used_for_pruning(spark, table):
    promote(make_df(spark, [row(1, 0)]), table, "upsert", ["id"])
    with stopping(FileSystemClient, "touch", "_COVERS-"):
        promote(make_df(spark, [row(9000, 1)]), table, "upsert", ["id"])
    table.replace_days(make_df(spark, [row(70_000, 2)]), [row(0, 2)[2]])
    promote(make_df(spark, [row(9000, 3)]), table, "upsert", ["id"])
    promote(make_df(spark, [row(70_000, 3)]), table, "upsert", ["id"])
    promote(make_df(spark, []), table, "upsert", ["id"])
    assert_same_rows(table.read(spark), [row(1, 0), row(9000, 3), row(70_000, 3)])


def test_sliding_window_upserts_limit_retained_generations_without_breaking_slow_reader(
    spark, table
):
    snapshot_df = None
    for start_day in range(6):
        if start_day == 6 - (table.kept_generations - 1):
            snapshot_df = spark.read.parquet(*table.read(spark).inputFiles())
        promote(
            make_df(spark, [row(day, day) for day in range(start_day, start_day + 6)]),
            table,
            "upsert",
            ["id"],
        )
    generation_counts = Counter(
        partition_dir.name for partition_dir in Path(table.root).glob("_days/*/day=*")
    )
    assert (
        len(generation_counts) == 11
        and max(generation_counts.values()) == table.kept_generations
    )
    assert_same_rows(table.read(spark), [row(day, day) for day in range(11)])
    assert snapshot_df.count() == 9


def test_append_after_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table
):
    promote(make_df(spark, [row(1, 0), row(2, 1)]), table, "upsert", ["id"])
    unaffected_files = {
        file for file in table.read(spark).inputFiles() if "day=2021-01-01" in file
    }
    batch_rows = [row(3, 1), row(3, 1), row(9000, None)]
    assert [table.append_batch(make_df(spark, batch_rows), "a") for _ in range(2)] == [
        True,
        False,
    ]
    assert table.append_batch(make_df(spark, [*batch_rows, row(4, 2)]), "a")
    assert not table.append_batch(make_df(spark, []), "b")
    with pytest.raises(StagingValidationError):
        table.append_batch(make_df(spark, [*batch_rows, row(4, 3)]), "a")
    assert_same_rows(table.read(spark), [row(1, 0), row(2, 1), *batch_rows, row(4, 2)])
    assert unaffected_files and unaffected_files < set(table.read(spark).inputFiles())
    assert_same_rows(
        table.rows_that_may_match(make_df(spark, [row(9000, 5)]), ["id"]),
        [row(9000, None)],
    )


def test_replayed_batch_is_skipped_after_upsert_but_appended_after_replace(
    spark, table
):
    promote(make_df(spark, [row(1, 0)]), table, "upsert", ["id"])
    batch_df = make_df(spark, [row(2, 0)])
    promote(batch_df, table, "append", batch="a")
    promote(make_df(spark, [row(2, 5)]), table, "upsert", ["id"])
    promote(batch_df, table, "append", batch="a")
    assert_same_rows(table.read(spark), [row(1, 0), row(2, 5)])
    promote(make_df(spark, [row(7, 1)]), table, "replace")
    promote(batch_df, table, "append", batch="a")
    assert_same_rows(table.read(spark), [row(7, 1), row(2, 0)])


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_append_is_atomic_and_retry_is_idempotent(spark, table, committed):
    promote(make_df(spark, [row(1, 0)]), table, "upsert", ["id"])
    batch_rows = [row(2, 0), row(3, 1)]
    with stopping(FileSystemClient, "write_note", "_manifests", after=committed):
        table.append_batch(make_df(spark, batch_rows), "a")
    assert_same_rows(table.read(spark), [row(1, 0), *(batch_rows if committed else [])])
    table.append_batch(make_df(spark, batch_rows), "a")
    assert_same_rows(table.read(spark), [row(1, 0), *batch_rows])
