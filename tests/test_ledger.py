"""Tests for a ledger shared with an external writer, and for prefiltering large ledgers during export."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from adloom.operators import bloom
from adloom.operators.ledger import exclude_sent
from adloom.operators.tasks import session_setting
from adloom.plans.adoption import TableLocations, adopt_tables
from adloom.plans.bonus.ledger import compact_ledger, record_delivered
from adloom.plans.bonus.selection import unsent_rows
from adloom.schemas import BONUS_FEED_SCHEMA, LEDGER_SCHEMA, STRING, build_schema
from adloom.sinks import shared_tables
from adloom.sinks.tables import Table, get_table_location
from adloom.sources.tables import create_local_df, read_input, scan_table
from adloom.storage.objects import Store
from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import stopping


@pytest.fixture
def ledger(workspace, root) -> Table:
    return Table(workspace.table_name("ledger"), root, LEDGER_SCHEMA)


def write_external_ledger_file(
    ledger: Table, name: str, *order_ids: str | None
) -> None:
    made_up.write_rows(
        f"{ledger.root}/{name}",
        [{"order_id": order_id} for order_id in order_ids],
        LEDGER_SCHEMA,
    )


def read_order_ids(spark, ledger: Table) -> list[str]:
    return sorted(
        order_id
        for order_id, _ in collect_tuples(scan_table(spark, ledger.name))
        if order_id
    )


def test_order_added_after_compaction_is_not_resent(spark, workspace, root):
    folders = [f"{root}/{name}" for name in ("ledger", "actions", "snapshot")]
    locations = TableLocations(workspace.table_name("ads"), *folders)
    ledger = locations.ledger_table()
    write_external_ledger_file(ledger, "sent.parquet", "A", "A", None)
    adopt_tables(spark, locations, f"{root}/catalog")
    compact_ledger(spark, ledger)
    assert collect_tuples(spark.table(ledger.name)) == [("A", None)]
    assert get_table_location(spark, ledger.name) == f"file:{ledger.root}"

    write_external_ledger_file(ledger, "sent.parquet", "B")
    adopt_tables(spark, locations, f"{root}/catalog")
    rows = [
        {"order_id": order_id, "publisher_cid": 101, "posting_date": "2021-02-01"}
        for order_id in "ABC"
    ]
    date_range = date(2021, 2, 1), date(2021, 3, 1)
    unsent_df = unsent_rows(
        create_local_df(spark, rows, BONUS_FEED_SCHEMA), ledger.read(spark), *date_range
    )
    assert collect_tuples(unsent_df.select("order_id")) == [("C",)]


def test_compaction_preserves_concurrently_added_or_modified_files(
    spark, ledger, monkeypatch
):
    original_rename_files = shared_tables.rename_files

    def rename_with_concurrent_writes(*args):
        write_external_ledger_file(ledger, "late 1+%.parquet", "C")
        write_external_ledger_file(ledger, "b.parquet", "D", "E")
        original_rename_files(*args)

    write_external_ledger_file(ledger, "000000_0", "A", "A")
    write_external_ledger_file(ledger, "b.parquet", "B")
    with monkeypatch.context() as patch:
        patch.setattr(shared_tables, "rename_files", rename_with_concurrent_writes)
        compact_ledger(spark, ledger)
    assert read_order_ids(spark, ledger) == list("ABCDE")

    compact_ledger(spark, ledger)
    assert read_order_ids(spark, ledger) == list("ABCDE")
    retired_names = [file.name for file in Path(ledger.root).glob("_retired/*/*")]
    assert sorted(retired_names) == ["000000_0", "b.parquet", "late 1+%.parquet"]


@pytest.mark.parametrize(
    "step",
    [
        (shared_tables, "rename_files"),
        (Store, "move_in", "compacted-1-"),
        (Store, "move_in", "c.parquet"),
    ],
    ids=["before the swap", "within the swap", "while retiring"],
)
@pytest.mark.parametrize("added", [2, 30], ids=["same buckets", "more buckets"])
def test_interrupted_compaction_preserves_all_orders(
    spark, ledger, monkeypatch, step, added
):
    monkeypatch.setattr(shared_tables, "BUCKET_ROWS", 20)
    order_ids = [f"order {n:02}" for n in range(25 + added)]
    write_external_ledger_file(ledger, "a.parquet", *order_ids[:25])
    compact_ledger(spark, ledger)
    write_external_ledger_file(ledger, "b.parquet", *order_ids[20:-1])
    write_external_ledger_file(ledger, "c.parquet", order_ids[-1])
    with stopping(*step):
        compact_ledger(spark, ledger)
    assert set(read_order_ids(spark, ledger)) == set(order_ids)
    compact_ledger(spark, ledger)
    assert read_order_ids(spark, ledger) == order_ids


def test_compaction_moves_ledger_from_generation_folder_back_to_root(spark, ledger):
    ledger.replace(create_local_df(spark, [{"order_id": "A"}], LEDGER_SCHEMA))
    write_external_ledger_file(ledger, "b.parquet", "B")
    compact_ledger(spark, ledger)
    write_external_ledger_file(ledger, "c.parquet", "C")
    assert_same_rows(ledger.read(spark).select("order_id"), [("A",), ("B",), ("C",)])


def test_compaction_rejects_schema_mismatch_and_preserves_file(spark, ledger):
    ledger.read(spark)
    made_up.write_rows(
        f"{ledger.root}/odd.parquet", [{"order": "A"}], build_schema(order=STRING)
    )
    with pytest.raises(ValueError, match="hold struct<order:string>"):
        compact_ledger(spark, ledger)
    assert Path(ledger.root, "odd.parquet").exists()


def ids(spark, *range_args):
    return spark.range(*range_args).select(
        concat(lit("order "), "id").alias("order_id")
    )


@pytest.mark.parametrize(
    "filter_bytes, share", [(1 << 20, 0.003), (6000, 0.2), (1000, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, filter_bytes, share
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    orders_df = ids(spark, 500_000)
    keys_df = ids(spark, 0, 500_000, 50)
    filtered_df = bloom.bloom_prefilter(orders_df, keys_df, ["order_id"], 10_000)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert share / 10 < (filtered_df.count() - 10_000) / 490_000 <= share


@pytest.mark.parametrize(
    "ours, theirs",
    [("7", "'007'"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_prefilter_respects_join_key_coercion_and_collation(spark, ours, theirs):
    feed_df, sent_df = (
        spark.range(1).selectExpr(f"{key} AS order_id") for key in (ours, theirs)
    )
    assert exclude_sent(feed_df, sent_df).isEmpty()


def test_export_and_recording_prefilter_ledger_before_shuffle(
    spark, awkward_dir, capsys, monkeypatch
):
    ledger = Table.over_input(spark, awkward_dir, "bonus_transmitted")
    monkeypatch.setattr(Table, "insert", lambda _, df: df.explain())
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        feed_df = read_input(spark, awkward_dir, "bonus_feed")
        unsent_df = unsent_rows(
            feed_df, ledger.read(spark), date(2021, 2, 1), date(2021, 4, 1)
        )
        unsent_df.explain()
        record_delivered(spark.createDataFrame(unsent_df.toArrow()), ledger)
    plans = capsys.readouterr().out
    prefilter_pattern = rf"BroadcastHashJoin .*LeftSemi.*\n(?:.*(?:Project|Filter) .*\n)*.*FileScan .*{ledger.name}"
    assert (
        len(re.findall(prefilter_pattern, plans))
        == plans.count(f".{ledger.name}[")
        == 2
    )
