"""Tests for table and data lake state after reruns, interruptions and failed writes."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, lit, raise_error, when

from adloom.operators.promotion import promote, upsert_lake
from adloom.plans.actions import gate, warehouse
from adloom.plans.actions.lake import compact_lake
from adloom.plans.history import backfill
from adloom.schemas import (
    ACTION_HISTORY_SCHEMA,
    ACTION_TABLE_SCHEMA,
    BIGINT,
    DATE,
    STRING,
    build_schema,
)
from adloom.sinks import datasets
from adloom.sinks.daily_tables import DailyTable
from adloom.sinks.loads import append_load
from adloom.sinks.tables import StagingValidationError, Table, get_table_location
from adloom.sources.tables import (
    create_local_df,
    read_dataset,
    read_input,
    scan_parquet_glob,
    union_frames,
)
from adloom.storage.folders import FileSystemClient
from adloom.storage.objects import Store
from tests.support.compare import assert_same_rows, files_below, collect_tuples
from tests.support.stops import stopping

KEY_VALUE_SCHEMA = build_schema(key=BIGINT, value=STRING)
DAILY_SCHEMA = build_schema(id=BIGINT, day=DATE)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA)


@pytest.fixture
def main(spark, workspace):
    table = Table.scratch(workspace, "main", KEY_VALUE_SCHEMA)
    table.replace(pairs(spark, (1, "old"), (1, "old"), (2, "old"), (None, "old")))
    return table


def test_missing_table_is_created_empty(spark, workspace):
    table = Table.scratch(workspace, "new", KEY_VALUE_SCHEMA)
    assert table.read(spark).count() == 0
    assert spark.table(table.name).schema == KEY_VALUE_SCHEMA


def test_upsert_replaces_entire_rows_and_is_idempotent(spark, main):
    for _ in range(3):
        promote(pairs(spark, (1, None), (3, "new")), main, "upsert", ["key"])
        assert_same_rows(
            spark.table(main.name), [(1, None), (2, "old"), (3, "new"), (None, "old")]
        )


@pytest.mark.parametrize(
    "rows", [[(1, "a"), (1, "b")], [(None, "a")]], ids=["repeated", "null"]
)
def test_upsert_rejects_duplicate_or_null_staging_keys(spark, main, rows):
    with pytest.raises(StagingValidationError):
        promote(pairs(spark, *rows), main, "upsert", ["key"])
    assert main.generation(spark) == 1


def test_failed_replace_keeps_existing_rows_readable(spark, main):
    original_rows = collect_tuples(main.read(spark))
    with pytest.raises(Exception, match="made to fail"):
        promote(main.read(spark).withColumn("value", raise_error("made to fail")), main)
    assert_same_rows(spark.table(main.name), original_rows)


def test_table_is_recovered_from_storage_location(spark, main):
    with stopping(FileSystemClient, "touch", after=True):
        main.replace(pairs(spark, (5, "new")))
    assert collect_tuples(main.read(spark)) == [(5, "new")]
    assert collect_tuples(replace(main, name=f"{main.name}_elsewhere").read(spark)) == [
        (5, "new")
    ]


def test_failed_replace_after_interrupted_replace_keeps_rows_readable(spark, main):
    with stopping(FileSystemClient, "touch", after=True):
        main.replace(pairs(spark, (5, "new")))
    with pytest.raises(Exception, match="made to fail"):
        main.replace(
            pairs(spark, (6, "newer")).withColumn("value", raise_error("made to fail"))
        )
    assert collect_tuples(spark.table(main.name)) == [(5, "new")]


def test_retained_generations_stay_readable_and_expired_directories_are_reused(
    spark, main
):
    snapshot_df = spark.read.parquet(get_table_location(spark, main.name))
    for key in range(main.kept_generations - 1):
        main.replace(pairs(spark, (key, "new")))
    assert snapshot_df.count() == 4
    main.replace(pairs(spark, (9, "newest")))
    assert (
        len(list(Path(main.root.removeprefix("file:"), "_generations").iterdir()))
        == main.kept_generations
    )


def test_existing_files_in_table_root_are_registered_only_if_schema_matches(
    spark, workspace, root
):
    pairs(spark, (1, "a")).write.parquet(root)
    with pytest.raises(ValueError, match="hold struct<key:bigint,value:string>"):
        Table(workspace.table_name("days"), root, DAILY_SCHEMA).read(spark)
    table = Table(
        f"{workspace.table_name('new_database')}.pairs", root, KEY_VALUE_SCHEMA
    )
    table.replace(table.read(spark).union(pairs(spark, (2, "b"))))
    assert_same_rows(table.read(spark), [(1, "a"), (2, "b")])


def test_append_history_completes_partially_loaded_month(spark, workspace):
    target = warehouse.Warehouse.scratch(
        workspace, Table.scratch(workspace, "main", ACTION_TABLE_SCHEMA)
    )
    for action_ids in ([1, 2], [1, 2, 2, 3], [1, 2, 2, 3], [1, 2, 2, 3, 4]):
        warehouse.append_history(make_action_history_df(spark, *action_ids), target)
    assert_same_rows(
        target.main.read(spark).select("action_id"), [(1,), (2,), (2,), (3,), (4,)]
    )


@pytest.mark.parametrize(
    "again",
    [[(5, "corrected"), (6, "b")], [(5, "a")], [(7, "c")]],
    ids=["altered", "shrunken", "other"],
)
def test_append_rejects_replayed_batch_with_missing_rows(spark, main, again):
    promote(pairs(spark, (5, "a"), (6, "b")), main, "append", batch="2021-01")
    original_rows = collect_tuples(main.read(spark))
    with pytest.raises(StagingValidationError, match="without some of its rows"):
        promote(pairs(spark, *again), main, "append", batch="2021-01")
    assert_same_rows(main.read(spark), original_rows)


@pytest.mark.parametrize(
    "step",
    [
        None,
        (FileSystemClient, "write_note"),
        (FileSystemClient, "write_note", "", 0, True),
    ],
)
def test_daily_table_upsert_preserves_files_in_unaffected_partitions(
    spark, workspace, step
):
    unchanged_day, updated_day, emptied_day, new_day = (
        date(2021, 1, day) for day in (1, 2, 3, 4)
    )
    retained_rows = [
        (1, unchanged_day),
        (None, unchanged_day),
        (2, updated_day),
        (7, None),
    ]
    staged_rows = [(3, new_day), (4, updated_day), (5, new_day)]
    table = DailyTable.scratch(workspace, "days", DAILY_SCHEMA)
    table.insert(
        spark.createDataFrame(
            [*retained_rows, (3, updated_day), (4, emptied_day)], DAILY_SCHEMA
        )
    )
    promote(spark.createDataFrame([(5, None)], DAILY_SCHEMA), table, "upsert", ["id"])

    def list_unchanged_day_files() -> list[tuple]:
        return collect_tuples(
            table.read(spark)
            .filter(col("day") == unchanged_day)
            .select("_metadata.file_path")
            .distinct()
        )

    original_files = list_unchanged_day_files()
    staging_df = spark.createDataFrame(staged_rows, DAILY_SCHEMA)
    if step:
        with stopping(*step):
            promote(staging_df, table, "upsert", ["id"])
        assert spark.table(table.name).count() == 7
    promote(staging_df, table, "upsert", ["id"])
    assert_same_rows(spark.table(table.name), retained_rows + staged_rows)
    assert_same_rows(
        replace(table, name=f"{table.name}_elsewhere").read(spark),
        retained_rows + staged_rows,
    )
    assert list_unchanged_day_files() == original_files
    promote(
        spark.createDataFrame([(7, new_day)], DAILY_SCHEMA), table, "upsert", ["id"]
    )
    assert_same_rows(
        spark.table(table.name), [*retained_rows[:3], *staged_rows, (7, new_day)]
    )


def test_append_batch_rejects_table_located_outside_its_root(spark, awkward_dir):
    table = Table.over_input(spark, awkward_dir, "action_main")
    with pytest.raises(ValueError, match="lies outside"):
        table.append_batch(table.read(spark), "again")


def test_batch_append_is_idempotent_and_preserves_existing_files(spark, main):
    table_dir = main.root.removeprefix("file:")
    original_rows = collect_tuples(main.read(spark))
    original_files = files_below(table_dir)
    with stopping(FileSystemClient, "rename"):
        promote(pairs(spark, (1, "new")), main, "append", batch="2021-01")
    assert_same_rows(main.read(spark), original_rows)
    for _ in range(2):
        promote(pairs(spark, (1, "new")), main, "append", batch="2021-01")
    assert_same_rows(spark.table(main.name), [*original_rows, (1, "new")])
    assert original_files.items() <= files_below(table_dir).items()


@pytest.mark.parametrize(
    "step",
    [
        (FileSystemClient, "touch"),
        (Store, "move_in", "/value=b/"),
        (FileSystemClient, "rename", "/done/"),
    ],
)
def test_interrupted_load_is_appended_exactly_once(spark, root, step):
    outputs = {
        "rows": pairs(spark, (1, "a"), (2, "b"), (3, None)),
        "log": pairs(spark, (0, "done")),
    }
    with stopping(*step):
        append_load(spark, root, outputs, {"rows": ["value"]}, load_id=7)
    for _ in range(2):
        append_load(spark, root, outputs, {"rows": ["value"]}, load_id=7)
    for name, df in outputs.items():
        assert_same_rows(
            read_dataset(spark, f"{root}/{name}", KEY_VALUE_SCHEMA), collect_tuples(df)
        )


def test_flatten_partitions_preserves_declared_partition_types(spark, root):
    rows = [(1, "007"), (2, None)]
    datasets.write_partitions(pairs(spark, *rows), f"{root}/lake", ["value"])
    datasets.write_snapshot(pairs(spark, (9, "stale")), f"{root}/flat")
    datasets.flatten_partitions(spark, f"{root}/lake", KEY_VALUE_SCHEMA, f"{root}/flat")
    assert_same_rows(spark.read.parquet(f"{root}/flat"), rows)
    assert not [name for name in files_below(f"{root}/flat") if "/" in name]


def test_parquet_scan_and_union_resolve_columns_by_name(spark, root):
    dfs = [
        pairs(spark, (1, "a")).select("value", "key"),
        pairs(spark, (2, "b")).select("key"),
    ]
    for df in dfs:
        df.write.mode("append").parquet(root)
    Path(root, "notes.txt").write_text("not Parquet")
    scanned_df = scan_parquet_glob(spark, f"{root}/*.parquet")
    assert_same_rows(scanned_df.select(*KEY_VALUE_SCHEMA.names), [(1, "a"), (2, None)])
    assert_same_rows(union_frames(dfs, KEY_VALUE_SCHEMA), [(1, "a"), (2, None)])


@pytest.fixture
def crowded_lake(spark, root):
    """Write three four-file partitions (two dates and null) and one single-file partition; return the rows."""
    day_col = when(
        col("id") % 3 > 0, date_add(lit(date(2021, 1, 1)), (col("id") % 3).cast("int"))
    )
    fragmented_df = spark.range(3000, numPartitions=4).withColumn("day", day_col)
    single_file_df = spark.range(5, numPartitions=1).withColumn(
        "day", lit(date(2021, 1, 1))
    )
    fragmented_df.union(single_file_df).write.partitionBy("day").parquet(root)
    return collect_tuples(fragmented_df.union(single_file_df))


@pytest.mark.parametrize(
    "step",
    [
        (FileSystemClient, "touch"),
        (datasets, "_overwrite_partitions"),
        (FileSystemClient, "rename", "_applied"),
    ],
)
def test_interrupted_compaction_preserves_all_rows(spark, root, crowded_lake, step):
    original_files = files_below(f"{root}/day=2021-01-01")
    with stopping(*step):
        compact_lake(spark, root, DAILY_SCHEMA, "day")
    assert_same_rows(read_dataset(spark, root, DAILY_SCHEMA), crowded_lake)
    report_df = compact_lake(spark, root, DAILY_SCHEMA, "day")
    assert [row.files_after for row in report_df.collect()] == [1, 1, 1, 1]
    assert_same_rows(read_dataset(spark, root, DAILY_SCHEMA), crowded_lake)
    assert files_below(f"{root}/day=2021-01-01") == original_files


def test_partition_lost_in_interrupted_compaction_is_restored_before_next_load(
    spark, root, tmp_path, crowded_lake
):
    with stopping(datasets, "_overwrite_partitions"):
        compact_lake(spark, root, DAILY_SCHEMA, "day")
    Path(root, "day=2021-01-02").rename(tmp_path / "as if dropped by Spark")
    late_df = spark.createDataFrame([(-1, date(2021, 1, 2))], DAILY_SCHEMA)
    append_load(spark, str(tmp_path), {"out": late_df}, {"out": ["day"]})
    assert_same_rows(
        read_dataset(spark, root, DAILY_SCHEMA), crowded_lake + collect_tuples(late_df)
    )


def test_large_partition_is_compacted_to_multiple_files(spark, root, crowded_lake):
    partition_bytes = sum(
        path.stat().st_size for path in Path(root, "day=2021-01-02").glob("*.parquet")
    )
    report_df = compact_lake(
        spark, root, DAILY_SCHEMA, "day", target_bytes=partition_bytes * 2 // 3
    )
    assert report_df.filter(col("day") == "2021-01-02").first().files_after <= 2
    assert_same_rows(read_dataset(spark, root, DAILY_SCHEMA), crowded_lake)


@pytest.mark.parametrize(
    "step",
    [
        None,
        (datasets, "_overwrite_partitions"),
        (FileSystemClient, "rename", "/_retired/"),
    ],
)
def test_lake_upsert_rewrites_only_affected_partitions(spark, root, step):
    unchanged_day, updated_day, emptied_day, new_day = (
        date(2021, 1, day) for day in (1, 2, 3, 4)
    )
    retained_rows = [
        (1, unchanged_day),
        (None, unchanged_day),
        (2, updated_day),
        (None, updated_day),
    ]
    superseded_rows = [(3, updated_day), (3, emptied_day), (4, emptied_day), (5, None)]
    staged_rows = [(3, new_day), (4, updated_day), (5, new_day), (6, new_day)]
    datasets.write_partitions(
        spark.createDataFrame(retained_rows + superseded_rows, DAILY_SCHEMA),
        root,
        ["day"],
    )
    original_files = files_below(f"{root}/day={unchanged_day}")
    staging_df = spark.createDataFrame(staged_rows, DAILY_SCHEMA)
    if step:
        with stopping(*step):
            upsert_lake(staging_df, root, ["id"], "day")
    assert set(upsert_lake(staging_df, root, ["id"], "day")) == {
        updated_day,
        emptied_day,
        new_day,
        None,
    }
    assert_same_rows(
        read_dataset(spark, root, DAILY_SCHEMA), retained_rows + staged_rows
    )
    assert files_below(f"{root}/day={unchanged_day}") == original_files


def test_backfill_is_idempotent_and_preserves_out_of_range_partitions(
    spark, awkward_dir, root
):
    history_df = read_input(spark, awkward_dir, "action_history")
    backfill.backfill_actions(history_df, root)
    original_rows = collect_tuples(backfill.ACTIONS.lake(spark, root))
    out_of_range_files = files_below(f"{root}/actions/action_date=2021-03-01")
    backfill.backfill_actions(history_df, root, date(2021, 1, 10), date(2021, 3, 1))
    assert_same_rows(backfill.ACTIONS.lake(spark, root), original_rows)
    assert files_below(f"{root}/actions/action_date=2021-03-01") == out_of_range_files
    assert (
        len(original_rows) + backfill.ACTIONS.rejects(spark, root).count()
        == history_df.count()
    )


def test_incremental_refresh_matches_full_load_and_skips_unchanged_partitions(
    spark, sample_dir, root
):
    history_df = read_input(spark, sample_dir, "action_history")
    since = date(2021, 3, 25)
    backfill.backfill_actions(history_df.filter(col("exported_at") < str(since)), root)
    original_files = files_below(f"{root}/actions")
    reloaded_partitions = {
        f"action_date={day}"
        for day in backfill.refresh_actions(history_df, root, since)
    }
    unchanged_files = {
        name: data
        for name, data in original_files.items()
        if name.split("/")[0] not in reloaded_partitions
    }
    assert (
        len(unchanged_files) > 20
        and unchanged_files.items() <= files_below(f"{root}/actions").items()
    )
    valid_df = history_df.dropna(subset=["action_id", "action_ts"])
    assert_same_rows(
        backfill.ACTIONS.lake(spark, root),
        collect_tuples(warehouse.to_action_table_schema(valid_df)),
    )


@pytest.fixture
def placeholder_times(spark):
    timestamps = [
        datetime.min,
        datetime(2021, 1, 31, 23, 59),
        datetime(2021, 3, 1),
        datetime.max,
    ]
    rows = [
        {"action_id": action_id, "action_ts": ts, "exported_at": ts}
        for action_id, ts in enumerate(timestamps)
    ]
    return create_local_df(spark, rows, ACTION_HISTORY_SCHEMA)


def test_refresh_loads_placeholder_timestamps(spark, placeholder_times, root):
    backfill.refresh_actions(placeholder_times, root, date.min)
    assert_same_rows(
        backfill.ACTIONS.lake(spark, root),
        collect_tuples(warehouse.to_action_table_schema(placeholder_times)),
    )


def test_append_accepts_placeholder_timestamps(
    spark, placeholder_times, empty_dir, workspace
):
    target = warehouse.Warehouse.scratch(
        workspace, Table.over_input(spark, empty_dir, "action_main")
    )
    target.main.replace(target.main.read(spark))
    warehouse.append_history(placeholder_times, target)
    assert_same_rows(
        target.main.read(spark),
        collect_tuples(warehouse.to_action_table_schema(placeholder_times)),
    )


def test_actions_are_not_loaded_if_spot_load_is_interrupted(spark, awkward_dir, root):
    spots_df, actions_df = (
        read_input(spark, awkward_dir, name)
        for name in ("spot_history", "action_history")
    )
    with stopping(backfill, "write_partitions", "/spots"):
        backfill.load_history(spots_df, actions_df, root)
    assert not Path(root, "actions").exists()


def test_publish_writes_success_marker_last_and_skips_empty_export(
    spark, awkward_dir, workspace, root
):
    main_table = Table.over_input(spark, awkward_dir, "action_main")
    target = warehouse.Warehouse(root, workspace.table_name("staging"), main_table)
    original_rows = collect_tuples(main_table.read(spark))
    export_path = workspace.path("export")
    export_df = warehouse.to_action_table_schema(
        read_input(spark, awkward_dir, "action_history")
    )

    datasets.write_snapshot(export_df.limit(0), export_path)
    assert not warehouse.publish_export(spark, export_path, target)
    datasets.write_snapshot(export_df, export_path)
    with stopping(Table, "replace"):
        warehouse.publish_export(spark, export_path, target)
    assert_same_rows(main_table.read(spark), original_rows)
    assert not Path(root, "published").exists()

    assert warehouse.publish_export(spark, export_path, target)
    assert_same_rows(main_table.read(spark), collect_tuples(export_df))
    assert spark.table(target.staging_table).schema == ACTION_TABLE_SCHEMA
    assert list(Path(root, "published").rglob("_SUCCESS"))
    for source_path, destination_path in (
        (export_path, target.transfer),
        (target.staging_folder, get_table_location(spark, main_table.name)),
    ):
        source_files, copied_files = (
            files_below(path.removeprefix("file:"))
            for path in (source_path, destination_path)
        )
        assert all(
            copied_files[name] == data
            for name, data in source_files.items()
            if name.endswith(".parquet")
        )


def test_quality_gate_writes_each_batch_exactly_once_without_splitting_it(
    spark, sample_dir, root
):
    history_df = read_input(spark, sample_dir, "action_history")
    gate.gate_batches(history_df.filter(col("exported_at") < "2021-02-01"), root)
    for _ in range(2):
        gate.gate_batches(history_df, root)
    published_df, quarantined_df = (
        gate.read_gated_rows(spark, root, name)
        for name in (gate.PUBLISHED, gate.QUARANTINE)
    )
    assert_same_rows(published_df.union(quarantined_df), collect_tuples(history_df))
    assert published_df.join(quarantined_df, "exported_at", "left_semi").isEmpty()
    check_results_df = spark.read.parquet(f"{root}/verdicts").drop("checksum")
    assert_same_rows(check_results_df, collect_tuples(gate.check_batches(history_df)))


def make_action_history_df(spark, *action_ids, timestamp=datetime(2021, 1, 5)):
    rows = [
        {"action_id": action_id, "action_ts": timestamp, "exported_at": timestamp}
        for action_id in action_ids
    ]
    return create_local_df(spark, rows, ACTION_HISTORY_SCHEMA)


def test_quality_gate_revalidates_batch_with_added_rows_and_rejects_batch_with_missing_rows(
    spark, root
):
    gate.gate_batches(make_action_history_df(spark, 1, 2), root)
    assert gate.read_gated_rows(spark, root).count() == 2
    extended_batch_df = make_action_history_df(spark, 1, 2, 2, None)
    with stopping(FileSystemClient, "rename", "/_retired/"):
        gate.gate_batches(extended_batch_df, root)
    gate.gate_batches(extended_batch_df, root)
    assert_same_rows(
        gate.read_gated_rows(spark, root, gate.QUARANTINE),
        collect_tuples(extended_batch_df),
    )
    assert [row[1:] for row in collect_tuples(gate.build_gate_report(spark, root))] == [
        (4, 3, 1, 4, False, 0)
    ]
    with pytest.raises(ValueError, match="without some of its rows"):
        gate.gate_batches(make_action_history_df(spark, 7, 8, 9, 10), root)
