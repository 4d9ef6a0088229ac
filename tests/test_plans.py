"""Tests of physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    isnotnull,
    octet_length,
    spark_partition_id,
    struct,
)

from adloom.catalog import discover_queries
from adloom.operators import archives
from adloom.plans.inbox.layout import load_inbox_archives
from adloom.plans.inbox.parse import parse_archives
from adloom.sources.files import list_files
from adloom.sources.tables import read_input

QUERIES = discover_queries()

# The JVM does not JIT-compile larger methods. They run interpreted, at least three times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("file_manifest", 0),
        ("channel_failed_checks", 0),
        ("inbox_pending_count", 1),
        ("lake_file_report", 1),
        ("bonus_ledger_reconcile", 2),
        ("backfill_gap_check", 2),
        ("action_staging_diff", 2),
        ("channel_column_profile", 2),
        ("channel_approx_quantiles", 2),
    ],
)
def test_reports_run_in_jvm_and_aggregate_before_shuffle(
    spark, sample_dir, explain, name, shuffles
):
    plan = explain(QUERIES[name](spark, sample_dir))
    exchange_children = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(exchange_children) == shuffles
    assert all("partial_" in node for node in exchange_children)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_listing_filters_are_pushed_down(spark, sample_dir, explain):
    plan = explain(QUERIES["inbox_pending_count"](spark, sample_dir), "formatted")
    assert "StringStartsWith(path,inbox/actions_)" in plan and "etag" not in plan


def test_line_parser_codegen_is_within_jit_limit(spark, sample_dir, explain):
    parsed_df = parse_archives(load_inbox_archives(spark, sample_dir))
    parsed_df.collect()
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(\d+)", explain(parsed_df, "codegen")
        )
    ]
    assert method_sizes and max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_only_large_archives_are_split_across_tasks(spark, sample_dir, monkeypatch):
    files_df = read_input(spark, sample_dir, "inbox_files")
    largest_size, largest_path = files_df.agg(
        F.max(struct(octet_length("content"), "path"))
    ).first()[0]
    monkeypatch.setattr(archives, "LARGE_ARCHIVE_BYTES", largest_size - 1)
    monkeypatch.setattr(archives, "PIECE_SIZE", 200)
    blocks_df = archives.read_text_blocks(files_df, ".csv").withColumn(
        "task", spark_partition_id()
    )
    multi_task_df = (
        blocks_df.groupBy("path")
        .agg(count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
    )
    assert [row.path for row in multi_task_df.collect()] == [largest_path]


def test_archive_table_is_scanned_once_and_parsed_in_parallel(
    spark, sample_dir, explain
):
    parsed_df = parse_archives(load_inbox_archives(spark, sample_dir))
    assert explain(parsed_df).count("FileScan") == 1
    assert parsed_df.select(spark_partition_id()).distinct().count() > 1
    assert parsed_df.filter(isnotnull("sha256")).isEmpty()


def test_failure_streaks_use_single_scan(spark, sample_dir, explain):
    plan = explain(QUERIES["check_failure_streaks"](spark, sample_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2


def test_file_listing_is_not_auto_broadcast(spark, tmp_path, explain):
    listing_df = list_files(spark, str(tmp_path))
    assert "Broadcast" not in explain(
        listing_df.join(listing_df.select("path"), "path")
    )
