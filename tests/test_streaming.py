"""Tests that streaming jobs match batch results despite out-of-order input and mid-run failures."""

import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit

from adloom import streaming
from adloom.plans.channels import incremental
from adloom.plans.inbox.parse import ActionLake
from adloom.schemas import ACTION_TABLE_SCHEMA, INPUT_TABLE_SCHEMAS
from adloom.sinks.tables import Table
from adloom.sources.tables import read_input, stream_dataset
from adloom.storage.folders import FileSystemClient
from adloom.storage.objects import Store
from adloom.streaming import actions, bonus, channels, inbox
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    files_below,
    read_input_records,
    collect_tuples,
)
from tests.support.stops import stopping

NUM_WAVES = 3


@pytest.fixture
def in_waves(spark, awkward_dir, tmp_path):
    """Run a job after each input batch, injecting one failure in the second, then rerun with no new input."""

    def run_in_batches(job, table_names, failure_point):
        input_dirs = {name: tmp_path / name for name in table_names}
        rows_by_table = {
            name: read_input_records(awkward_dir, name) for name in table_names
        }
        for name in table_names:
            random.Random(name).shuffle(rows_by_table[name])

        def run_job():
            job(
                *[
                    stream_dataset(
                        spark, str(input_dirs[name]), INPUT_TABLE_SCHEMAS[name]
                    )
                    for name in table_names
                ]
            )

        for batch_index in range(NUM_WAVES):
            for name in table_names:
                batch_path = input_dirs[name] / f"{batch_index}.parquet"
                made_up.write_rows(
                    batch_path,
                    rows_by_table[name][batch_index::NUM_WAVES],
                    INPUT_TABLE_SCHEMAS[name],
                )
                backdated_mtime = datetime(2021 - batch_index, 1, 1).timestamp()
                os.utime(batch_path, (backdated_mtime, backdated_mtime))
            if batch_index == 1:
                with stopping(**failure_point):
                    run_job()
            run_job()
        run_job()

    return run_in_batches


def assert_matches_batch_sql(df, query_name, awkward_dir):
    assert_matches_sql(
        df, Path(streaming.__file__).with_name(f"{query_name}.sql"), awkward_dir
    )


FAIL_AFTER_TABLE_REPLACE = {"owner": Table, "step": "replace", "after": True}
FAIL_BEFORE_TABLE_REPLACE = {"owner": Table, "step": "replace"}
FAIL_DURING_LOAD = {"owner": Store, "step": "move_in", "mentioning": "part-00000"}
FAIL_BEFORE_DELTA_COMMIT = {
    "owner": FileSystemClient,
    "step": "touch",
    "mentioning": "_BATCH-",
}


def test_hourly_counts(spark, awkward_dir, root, workspace, in_waves):
    counts = Table.scratch(workspace, "counts", actions.HOURLY_COUNTS_SCHEMA)
    in_waves(
        lambda df: actions.maintain_hourly_counts(df, root, counts),
        ["action_history"],
        FAIL_AFTER_TABLE_REPLACE,
    )
    assert_matches_batch_sql(
        counts.read(spark).drop("action_date"), "stream_action_hourly", awkward_dir
    )


@pytest.mark.parametrize(
    "stop",
    [FAIL_BEFORE_TABLE_REPLACE, FAIL_AFTER_TABLE_REPLACE],
    ids=["before", "after"],
)
def test_outstanding_orders(spark, awkward_dir, root, workspace, in_waves, stop):
    orders = Table.scratch(workspace, "orders", bonus.OUTSTANDING_SCHEMA)
    table_names = ["bonus_feed", "bonus_transmitted"]
    in_waves(
        lambda feed_df, ledger_df: bonus.track_outstanding(
            feed_df, ledger_df, root, orders
        ),
        table_names,
        stop,
    )
    assert_matches_batch_sql(orders.read(spark), "stream_bonus_ledger", awkward_dir)


def test_small_batches_do_not_rewrite_outstanding_orders(
    spark, awkward_dir, root, workspace, in_waves
):
    orders = Table.scratch(workspace, "orders", bonus.OUTSTANDING_SCHEMA)

    def track_orders(feed_df, ledger_df):
        bonus.track_outstanding(feed_df, ledger_df, root, orders, max_delta_share=999)

    in_waves(
        track_orders,
        ["bonus_feed", "bonus_transmitted"],
        {**FAIL_BEFORE_DELTA_COMMIT, "after": True},
    )
    assert orders.generation(spark) == 1
    assert_matches_batch_sql(
        bonus.read_outstanding_orders(spark, root, orders),
        "stream_bonus_ledger",
        awkward_dir,
    )


def test_standard_checks(spark, awkward_dir, root, workspace, in_waves):
    results = Table.scratch(workspace, "results", channels.STANDARD_CHECKS_SCHEMA)
    table_names = ["channel_facts"]
    in_waves(
        lambda df: channels.maintain_standard_checks(df, root, results),
        table_names,
        FAIL_DURING_LOAD,
    )
    assert_matches_batch_sql(results.read(spark), "stream_channel_checks", awkward_dir)


def test_alerts(spark, awkward_dir, root, workspace, in_waves):
    alerts = Table.scratch(workspace, "alerts", channels.ALERTS_SCHEMA)
    in_waves(
        lambda df: channels.maintain_alerts(df, root, alerts),
        ["check_results"],
        FAIL_BEFORE_TABLE_REPLACE,
    )
    assert_matches_batch_sql(alerts.read(spark), "stream_failure_alerts", awkward_dir)


def test_archives_are_ingested_exactly_once(spark, root, in_waves):
    lake = ActionLake(root)
    in_waves(
        lambda files_df: inbox.stream_archives_to_lake(files_df, lake),
        ["inbox_files"],
        FAIL_DURING_LOAD,
    )
    expected = [
        (line["path"], *line["values"])
        for line in brute_force.valid_lines(made_up.inbox_files())
    ]
    assert_same_rows(
        lake.actions(spark).select("path", *ACTION_TABLE_SCHEMA.names), expected
    )


@pytest.mark.parametrize(
    "stop",
    [
        {"owner": inbox, "step": "write_snapshot"},
        {"owner": inbox, "step": "move_files", "after": True},
    ],
    ids=["before storing", "after moving"],
)
def test_archives_are_moved_only_after_members_are_written(spark, tmp_path, root, stop):
    store_dir = tmp_path / "store"
    files = made_up.inbox_files()

    def run_job():
        inbox.unzip_and_archive(
            spark, str(store_dir / "inbox"), root, str(store_dir / "archive")
        )

    for batch_index in range(NUM_WAVES):
        for file in files[batch_index::NUM_WAVES]:
            (store_dir / file["path"]).parent.mkdir(parents=True, exist_ok=True)
            (store_dir / file["path"]).write_bytes(file["content"])
        if batch_index == 1:
            files_before = files_below(store_dir)
            with stopping(**stop):
                run_job()
            assert (
                stop["step"] == "move_files" or files_below(store_dir) == files_before
            )
        run_job()

    members_by_path = {
        file["path"]: brute_force.unzip(file["content"])
        for file in brute_force.archives(files)
    }
    moved_paths = {
        path for path, members in members_by_path.items() if members is not None
    }
    assert files_below(store_dir) == {
        ("archive/" if file["path"] in moved_paths else "")
        + file["path"]: file["content"]
        for file in files
    }
    members_df = spark.read.parquet(f"{root}/members").filter(isnotnull("member"))
    assert_same_rows(
        members_df.select(concat(lit("inbox/"), "path"), "member", "content"),
        [
            (path, name, data)
            for path in moved_paths
            for name, data in members_by_path[path].items()
        ],
    )


def test_archives_skipped_by_file_source_are_processed_once(spark, tmp_path, root):
    inbox_dir = tmp_path / "inbox"
    archive_dir = tmp_path / "archive"
    names = [
        "actions_feb/_late.zip",
        "actions_feb/.b.zip",
        "actions_feb/_retry/c.zip",
        "actions_mended.zip",
    ]
    valid_zip = made_up.make_zip(("part.csv", made_up.make_action_csv(1)))
    (inbox_dir / "actions_feb/_retry").mkdir(parents=True)
    for name, content in {
        **dict.fromkeys(names[:3], valid_zip),
        names[3]: b"cut",
        "actions_0.zip": b"",
    }.items():
        (inbox_dir / name).write_bytes(content)
    with stopping(inbox, "move_files", skip=1):
        inbox.unzip_and_archive(spark, str(inbox_dir), root, str(archive_dir))
    (inbox_dir / names[3]).write_bytes(valid_zip)
    for _ in range(2):
        inbox.unzip_and_archive(spark, str(inbox_dir), root, str(archive_dir))
    assert files_below(inbox_dir) == {"actions_0.zip": b""}
    assert files_below(archive_dir / "inbox") == dict.fromkeys(names, valid_zip)
    members_df = spark.read.parquet(f"{root}/members").select("path", isnull("error"))
    assert_same_rows(
        members_df,
        [
            *[(name, True) for name in names],
            (names[3], False),
            ("actions_0.zip", False),
        ],
    )


def test_file_backlog_is_ingested_in_bounded_batches(spark, tmp_path, root):
    for action_id in range(4):
        zip_bytes = made_up.make_zip(("part.csv", made_up.make_action_csv(action_id)))
        (tmp_path / f"actions_{action_id}.zip").write_bytes(zip_bytes)
    files_df = inbox.stream_files(spark, str(tmp_path), "*zip", maxFilesPerTrigger="2")
    lake = ActionLake(root)
    inbox.stream_archives_to_lake(files_df, lake, prefix="actions_")
    assert_same_rows(
        lake.actions(spark).select("action_id"),
        [(action_id,) for action_id in range(4)],
    )
    assert len(list(Path(root, "_loads/done").glob("[!.]*"))) == 2


def test_rejects_archive_directory_inside_inbox(spark, root):
    with pytest.raises(ValueError, match="outside the inbox"):
        inbox.unzip_and_archive(spark, f"{root}/inbox", root, f"{root}/inbox/done")


def test_incremental_metrics_resume_from_saved_state(spark, awkward_dir, root):
    facts_df = read_input(spark, awkward_dir, "channel_facts")
    loaded_at = col("loaded_at")
    incremental.apply_loads(facts_df.filter(loaded_at < "2021-02-01 02:25:00"), root)
    with stopping(**FAIL_DURING_LOAD):
        incremental.apply_loads(facts_df.filter(loaded_at < "2021-03-02"), root)
    for _ in range(2):
        incremental.apply_loads(facts_df.filter(loaded_at >= "2021-02-15"), root)
    sql_path = Path(incremental.__file__).with_name("channel_incremental_metrics.sql")
    assert_matches_sql(
        incremental.compute_running_metrics(spark, root), sql_path, awkward_dir
    )


def test_incremental_metrics_accept_out_of_order_loads_and_reject_modified_loads(
    spark, awkward_dir, root
):
    facts_df = read_input(spark, awkward_dir, "channel_facts")
    is_recent = col("loaded_at") >= "2021-02-15"
    for load_filter in (is_recent & (col("channel") == "audio"), is_recent, ~is_recent):
        incremental.apply_loads(facts_df.filter(load_filter), root)
    with pytest.raises(ValueError, match="applied before with other rows"):
        incremental.apply_loads(facts_df.union(facts_df), root)
    sql_path = Path(incremental.__file__).with_name("channel_incremental_metrics.sql")
    assert_matches_sql(
        incremental.compute_running_metrics(spark, root), sql_path, awkward_dir
    )
