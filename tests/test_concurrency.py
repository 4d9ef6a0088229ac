"""Test that concurrent tasks avoid directory contention and preserve Spark session state."""

import os
from contextlib import ExitStack
from pathlib import Path
from threading import Barrier

import pytest
from pyarrow import fs

from adloom.operators.tasks import session_setting, run_concurrently
from adloom.sources.files import list_files
from adloom.storage.objects import Store
from tests.support.costs import count_spark_jobs


def test_mounted_store_creates_each_directory_once(root):
    created_dirs = []

    class RecordingFileSystem(fs.LocalFileSystem):
        def create_dir(self, path):
            created_dirs.append(path)
            super().create_dir(path)

    store = Store(RecordingFileSystem(), root)
    names = [f"{number}.zip" for number in range(50)]
    for name in names:
        with store.create(f"landed/{name}") as stream:
            stream.write(name.encode())
        store.move_in(store.locate(f"landed/{name}"), f"archive/day/{name}")
    assert len(created_dirs) == len(set(created_dirs)) == 3
    files = {file: file.read_text() for file in Path(root).rglob("*") if file.is_file()}
    assert files == {Path(root, "archive/day", name): name for name in names}
    with pytest.raises(FileNotFoundError):
        store.move_in(store.locate("landed/0.zip"), "archive/again.zip")


def test_temp_files_are_isolated_per_process_and_hidden_from_listings(
    spark, root, monkeypatch
):
    store = Store.at(spark, root)
    with ExitStack() as open_streams:
        for pid in (1, 2):
            with monkeypatch.context() as patch:
                patch.setattr(os, "getpid", lambda pid=pid: pid)
                open_streams.enter_context(store.create(f"{pid}.zip")).write(b"half")
        assert (
            len({file.parent for file in Path(root).rglob("*") if file.is_file()}) == 2
        )
        assert list_files(spark, root).isEmpty()
    assert sorted(
        row.path for row in list_files(spark, root, drafts=True).collect()
    ) == ["1.zip", "2.zip"]


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_value = spark.conf.get(config_key, None)
    with ExitStack() as second_context:
        with session_setting(spark, config_key, "1k"):
            second_context.enter_context(session_setting(spark, config_key, "2k"))
        assert spark.conf.get(config_key) == "2k"
    assert spark.conf.get(config_key, None) == original_value


def test_tasks_run_concurrently_in_caller_job_group(spark):
    start_barrier = Barrier(3, timeout=30)
    results = []

    def count_rows(num_rows: int) -> int:
        start_barrier.wait()
        return len(spark.range(num_rows).collect())

    tasks = [lambda num_rows=num_rows: count_rows(num_rows) for num_rows in (3, 1, 2)]
    assert (
        count_spark_jobs(spark, lambda: results.extend(run_concurrently(spark, tasks)))
        == 3
    )
    assert results == [3, 1, 2]


def test_task_exception_is_raised_after_other_tasks_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
