"""Test the bonus export, partner file and ledger with synthetic data."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import lit

from adloom.plans.bonus import catchup, export
from adloom.plans.bonus.ledger import compact_ledger, rebuild_ledger
from adloom.plans.bonus.selection import PartnerConfig, project_feed, unsent_rows
from adloom.schemas import BONUS_EXPORT_SCHEMA, BONUS_FEED_SCHEMA, LEDGER_SCHEMA
from adloom.sinks.partner_files import write_dated_csv, write_feed
from adloom.sinks.tables import Table
from adloom.sources.partner_files import read_partner_records
from adloom.sources.tables import create_local_df, read_input
from adloom.storage.folders import FileSystemClient
from tests.support.compare import (
    assert_same_rows,
    files_below,
    read_input_records,
    records,
    collect_tuples,
)
from tests.support.stops import stopping

START, END = date(2024, 1, 10), date(2024, 1, 20)
PREAMBLE = b"&CID=1000\n&SUBID=20\n&DATEFMT=MM/DD/YYYY\n"
EXPORT_PATH = "2024-01-20/2024-01-20_bonus.csv"
EDGE_CASE_FIELD_STRATEGY = st.none() | st.text('a,"\\\n\r &#é\t', max_size=6)


def make_bonus(order_id, posting_date="2024-01-06", **overrides):
    row = {
        "ad_id": "AD1",
        "website_id": "W1",
        "cid": 7,
        "commission_usd_amt": Decimal("5.0"),
    }
    row |= {
        "action_id": "click",
        "publisher_cid": 101,
        "loaded_at": datetime(2024, 1, 1),
    }
    return {**row, "order_id": order_id, "posting_date": posting_date, **overrides}


@pytest.fixture
def spec_for(spark, workspace, root):
    def make_spec(*feed_rows):
        feed_table = workspace.table_name("feed")
        create_local_df(spark, feed_rows, BONUS_FEED_SCHEMA).createOrReplaceTempView(
            feed_table
        )
        ledger = Table.scratch(workspace, "ledger", LEDGER_SCHEMA)
        return export.ExportSpec(
            feed_table, ledger, workspace.table_name("snapshot"), root
        )

    return make_spec


def test_file_matches_partner_format_byte_for_byte(spark, root):
    sids = ["S1", None, "", "a,b", 'a"b', " p ", "a\\b", "x\n\\é"]
    feed_rows = [
        make_bonus(str(order_id), sid=sid) for order_id, sid in enumerate(sids, 1)
    ]
    export_df = project_feed(
        create_local_df(spark, reversed(feed_rows), BONUS_FEED_SCHEMA)
    )
    write_feed(
        export_df,
        root,
        END,
        "_bonus.csv",
        PartnerConfig().preamble,
        order_by=["order_id"],
    )
    expected_sids = ["S1", "", '""', '"a,b"', '"a\\"b"', "p", "a\\b", '"x\n\\\\é"']
    lines = [
        f"AD1,W1,7,5.0,click,{sid},01/06/2024,{order_id}\n"
        for order_id, sid in enumerate(expected_sids, 1)
    ]
    assert files_below(root) == {EXPORT_PATH: PREAMBLE + "".join(lines).encode()}


def test_dated_csv_has_no_preamble(spark, root):
    write_dated_csv(spark.range(1), root, END, ".csv")
    assert files_below(root) == {"2024-01-20/2024-01-20.csv": b"0\n"}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            EDGE_CASE_FIELD_STRATEGY, EDGE_CASE_FIELD_STRATEGY, EDGE_CASE_FIELD_STRATEGY
        ),
        min_size=60,
        max_size=60,
    )
)
def test_partner_file_round_trip_returns_trimmed_rows(spark, tmp_path_factory, rows):
    root = str(tmp_path_factory.mktemp("files"))
    feed_rows = [
        make_bonus(order_id, ad_id=ad_id, sid=sid) for ad_id, sid, order_id in rows
    ]
    write_feed(
        project_feed(create_local_df(spark, feed_rows, BONUS_FEED_SCHEMA)),
        root,
        END,
        "_bonus.csv",
        PartnerConfig().preamble,
    )
    actual_df = read_partner_records(spark, root, "_bonus.csv").select(
        "ad_id", "sid", "order_id"
    )
    expected = [tuple((value or "").strip(" \n\r\t") for value in row) for row in rows]
    assert_same_rows(actual_df.fillna(""), expected)


def test_export_reads_the_feed_once(spark, spec_for):
    spec = spec_for(
        make_bonus("due"),
        make_bonus("undated", "soon"),
        make_bonus("old", "2022-01-01"),
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    counting_view = f"{spec.feed_table}_counted"
    spark.table(spec.feed_table).mapInArrow(
        count_rows, BONUS_FEED_SCHEMA
    ).createTempView(counting_view)
    snapshot_df = export.export_feed(
        spark, START, END, END, replace(spec, feed_table=counting_view)
    )
    assert collect_tuples(snapshot_df.select("order_id")) == [("due",)]
    assert collect_tuples(
        spark.read.parquet(f"{spec.output_root}/rejects").select("order_id")
    ) == [("undated",)]
    assert rows_read.value == 3


def test_export_filters_by_window_publisher_and_ledger(spark, spec_for):
    included_rows = [
        make_bonus("first"),
        make_bonus("last", "2024-01-19"),
        make_bonus(None),
    ]
    included_rows += [make_bonus("twice"), make_bonus("twice"), make_bonus("SENT")]
    excluded_rows = [
        make_bonus("early", "2024-01-05"),
        make_bonus("late", "2024-01-20"),
        make_bonus("sent"),
    ]
    excluded_rows += [
        make_bonus("other", publisher_cid=102),
        make_bonus("nobody", publisher_cid=None),
    ]
    invalid_date_rows = [
        make_bonus("undated", raw_date)
        for raw_date in (None, "junk", "2024-1-9", "2024-01-1x")
    ]
    spec = spec_for(*included_rows, *excluded_rows, *invalid_date_rows)
    ledger_rows = [
        {"order_id": order_id, "posting_date": "1999-01-01"}
        for order_id in ("sent", "sent", None)
    ]
    spec.ledger.insert(create_local_df(spark, ledger_rows, LEDGER_SCHEMA))

    export.export_feed(spark, START, END, END, spec)
    assert spark.table(spec.snapshot_table).schema == BONUS_EXPORT_SCHEMA
    assert_same_rows(
        spark.table(spec.snapshot_table).select("order_id"),
        [(r["order_id"],) for r in included_rows],
    )
    assert spark.read.parquet(f"{spec.output_root}/rejects").count() == len(
        invalid_date_rows
    )
    assert spec.ledger.read(spark).count() == len(ledger_rows)


def test_lookback_is_clamped_to_partner_start_date(spark, spec_for):
    spec = spec_for(make_bonus("before", "2024-01-07"), make_bonus("on", "2024-01-08"))
    spec = replace(spec, partner=PartnerConfig(first_day=date(2024, 1, 8)))
    assert collect_tuples(
        export.export_feed(spark, START, END, END, spec).select("order_id")
    ) == [("on",)]


def test_rerun_overwrites_snapshot_and_file_but_preserves_other_dates(spark, spec_for):
    export.export_feed(spark, START, END, END - timedelta(1), spec_for(make_bonus("1")))
    export.export_feed(spark, START, END, END, spec_for(make_bonus("1")))
    spec = spec_for()
    assert export.export_feed(spark, START, END, END, spec).count() == 0
    files = files_below(spec.files_root)
    assert files.pop(EXPORT_PATH) == PREAMBLE
    assert list(files) == ["2024-01-19/2024-01-19_bonus.csv"]


def test_snapshot_table_uses_new_output_root(spark, spec_for, tmp_path):
    export.export_feed(spark, START, END, END, spec_for(make_bonus("old")))
    spec = replace(spec_for(make_bonus("new")), output_root=str(tmp_path / "new root"))
    export.export_feed(spark, START, END, END, spec)
    assert collect_tuples(spark.table(spec.snapshot_table).select("order_id")) == [
        ("new",)
    ]
    assert files_below(spec.files_root)[EXPORT_PATH].endswith(b",new\n")


def test_commission_decimal_overflow_raises(spark):
    feed_df = create_local_df(spark, [make_bonus("1")], BONUS_FEED_SCHEMA)
    feed_df = feed_df.withColumn("commission_usd_amt", lit(Decimal("1000.0")))
    with pytest.raises(ArithmeticException):
        project_feed(feed_df).collect()


def test_selection_uses_anti_join_and_predicate_pushdown(spark, sample_dir, capsys):
    feed_df, ledger_df = (
        read_input(spark, sample_dir, name)
        for name in ("bonus_feed", "bonus_transmitted")
    )
    unsent_rows(feed_df, ledger_df, date(2021, 2, 1), date(2021, 4, 1)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Python" not in plan
    assert (
        "In(publisher_cid, [101,103])" in plan
        and "LessThan(posting_date,2021-04-01)" in plan
    )
    assert "ReadSchema: struct<order_id:string>" in plan


@pytest.mark.parametrize(
    "step",
    [
        pytest.param((export, "write_feed"), id="before the file"),
        pytest.param((FileSystemClient, "touch", "_delivered"), id="after the file"),
        pytest.param((Table, "insert"), id="before the ledger"),
        pytest.param((FileSystemClient, "rename", "_recorded"), id="after the ledger"),
        pytest.param(
            (FileSystemClient, "rename", "_recorded", 0, True), id="at the very end"
        ),
    ],
)
def test_retried_delivery_records_each_order_exactly_once(spark, spec_for, step):
    spec = spec_for(make_bonus("1", "2024-01-09"), make_bonus("1"), make_bonus(None))
    with stopping(*step):
        export.deliver_feed(spark, START, END, END, spec)
    assert (
        Path(spec.files_root, EXPORT_PATH).exists() or spec.ledger.read(spark).isEmpty()
    )

    export.deliver_feed(spark, START, END, END, spec)
    assert files_below(spec.files_root)[EXPORT_PATH].count(b"AD1") == 3
    export.deliver_feed(spark, START, END, END + timedelta(1), spec)
    assert collect_tuples(spec.ledger.read(spark)) == [("1", "2024-01-06")]
    assert (
        files_below(spec.files_root)["2024-01-21/2024-01-21_bonus.csv"].count(b"AD1")
        == 1
    )


def test_ledger_is_rebuilt_from_partner_files(spark, spec_for, workspace):
    spec = spec_for(
        make_bonus("1"),
        make_bonus("2", "2024-01-12", ad_id="&x", sid="a\nb"),
        make_bonus(None),
    )
    export.deliver_feed(spark, START, END, END, spec)
    rebuilt_ledger = Table.scratch(workspace, "rebuilt", LEDGER_SCHEMA)
    rebuild_ledger(spark, spec.files_root, rebuilt_ledger)
    assert_same_rows(
        rebuilt_ledger.read(spark), collect_tuples(spec.ledger.read(spark))
    )


def test_ledger_compaction_preserves_selection_and_allows_inserts(spark, awkward_dir):
    feed_df = read_input(spark, awkward_dir, "bonus_feed")
    ledger = Table.over_input(spark, awkward_dir, "bonus_transmitted")
    date_range = date(2021, 1, 1), date(2021, 5, 1)
    expected = collect_tuples(unsent_rows(feed_df, ledger.read(spark), *date_range))
    compact_ledger(spark, ledger)
    compacted_rows = collect_tuples(ledger.read(spark))
    compact_ledger(spark, ledger)
    assert_same_rows(unsent_rows(feed_df, ledger.read(spark), *date_range), expected)
    ledger.insert(create_local_df(spark, [{"order_id": "new"}], LEDGER_SCHEMA))
    assert_same_rows(ledger.read(spark), [*compacted_rows, ("new", None)])


def simulate_daily_runs(feed_rows, ledger_rows, start_date, end_date):
    """Return the (run date, order ID) pairs sent by daily runs and the final set of ledger order IDs."""
    ledger_ids, sent_rows = {row["order_id"] for row in ledger_rows} - {None}, []
    for run_date in (
        start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
    ):
        lookback_dates = {
            str(day)
            for n in range(1, 6)
            if (day := run_date - timedelta(n)) >= date(2021, 1, 27)
        }
        order_ids = [
            row["order_id"]
            for row in feed_rows
            if row["publisher_cid"] in (101, 103)
            and row["posting_date"] in lookback_dates
            if row["loaded_at"].date() < run_date and row["order_id"] not in ledger_ids
        ]
        sent_rows += [(run_date, order_id) for order_id in order_ids]
        ledger_ids |= set(order_ids) - {None}
    return sent_rows, ledger_ids


@pytest.mark.parametrize(
    "step",
    [
        (catchup, "write_feeds", "", 1),
        (catchup, "record_delivered", "", 1),
        (FileSystemClient, "rename", "_progress"),
    ],
    ids=["in a step", "before the ledger", "after the ledger"],
)
def test_resumed_catch_up_matches_daily_runs(spark, awkward_dir, workspace, root, step):
    start_date = date(2021, 1, 28)
    end_date = date(2021, 2, 6)
    feed_df = read_input(spark, awkward_dir, "bonus_feed")
    ledger = Table.scratch(workspace, "ledger", LEDGER_SCHEMA)
    ledger.insert(read_input(spark, awkward_dir, "bonus_transmitted"))
    with stopping(*step):
        catchup.catch_up_exports(
            feed_df, ledger, start_date, end_date, root, days_per_step=4
        )
    committed_files = files_below(f"{root}/sent/run_date=2021-01-28")
    sent_df = catchup.catch_up_exports(
        feed_df, ledger, start_date, end_date, root, days_per_step=4
    )

    initial_entries = read_input_records(awkward_dir, "bonus_transmitted")
    expected, ledger_ids = simulate_daily_runs(
        records(feed_df), initial_entries, start_date, end_date
    )
    assert_same_rows(sent_df.select("run_date", "order_id"), expected)
    new_entries = [
        (order_id,)
        for order_id in ledger_ids - {row["order_id"] for row in initial_entries}
    ]
    assert_same_rows(
        ledger.read(spark).select("order_id"),
        [(r["order_id"],) for r in initial_entries] + new_entries,
    )
    assert files_below(f"{root}/sent/run_date=2021-01-28") == committed_files
    assert len(files_below(f"{root}/files")) == 10
