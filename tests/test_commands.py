"""Test CLI commands on synthetic rows and files, invoking them as a scheduler would."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from adloom import cli
from adloom.operators.versions import get_latest_versions
from adloom.plans.actions.warehouse import to_action_table_schema
from adloom.schemas import ACTION_TABLE_SCHEMA
from adloom.sources.tables import (
    input_path,
    create_local_df,
    read_dataset,
    read_input,
    scan_table,
)
from tests.support import made_up
from tests.support.compare import (
    assert_same_rows,
    files_below,
    read_input_records,
    collect_tuples,
)


def run(command: str, *args: str, **options) -> int:
    flags = [
        part
        for name, value in options.items()
        for part in (_to_cli_flag(name), str(value))
    ]
    return cli.main([command, *args, *flags])


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


@pytest.fixture
def ledger(workspace, root) -> dict:
    return {"ledger": workspace.table_name("ledger"), "ledger_root": f"{root}/ledger"}


def test_export_updates_ledger_only_with_record_flag(
    spark, awkward_dir, workspace, root, ledger
):
    export_options = {
        "feed": input_path(awkward_dir, "bonus_feed"),
        "snapshot": workspace.table_name("snapshot"),
        "output_root": root,
        "start": "2021-02-01",
        "end": "2021-03-01",
        "run_date": "2021-03-02",
        "publishers": 102,
        "account_id": 77,
    }
    assert run("export-feed", **ledger, **export_options) == 0
    assert spark.table(ledger["ledger"]).isEmpty()
    assert files_below(f"{root}/files")["2021-03-02/2021-03-02_bonus.csv"].startswith(
        b"&CID=77\n"
    )

    run("export-feed", "--record", **ledger, **export_options)
    sent_order_ids = {
        order_id
        for (order_id,) in collect_tuples(
            spark.table(export_options["snapshot"]).select("order_id")
        )
    } - {None}
    run("compact-ledger", **ledger)
    assert (
        sent_order_ids
        and {order_id for order_id, _ in collect_tuples(spark.table(ledger["ledger"]))}
        == sent_order_ids
    )


def test_ledger_can_be_rebuilt_after_catch_up(spark, awkward_dir, root, ledger):
    feed_path = input_path(awkward_dir, "bonus_feed")
    date_options = {"first_run": "2021-01-28", "last_run": "2021-01-30"}
    run("catch-up", feed=feed_path, output_root=root, **date_options, **ledger)
    recorded_ids = {
        order_id.strip()
        for order_id, _ in collect_tuples(spark.table(ledger["ledger"]))
    } - {""}
    run("rebuild-ledger", files=f"{root}/files", **ledger)
    assert (
        recorded_ids
        and {
            order_id
            for order_id, _ in collect_tuples(scan_table(spark, ledger["ledger"]))
        }
        == recorded_ids
    )


def test_incremental_ingest_and_lake_compaction(
    spark, tmp_path, workspace, root, capsys
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    tables = {name: workspace.table_name(name) for name in ("staging", "main")}
    for action_id in (1, 2):
        (inbox / f"tv_{action_id}.zip").write_bytes(
            made_up.make_zip(("a.csv", made_up.make_action_csv(action_id)))
        )
        run("ingest-actions", inbox=inbox, root=root, name_prefix="tv_", **tables)
    run("ingest-actions", inbox=inbox, root=root, name_prefix="tv_", **tables)
    assert "No archive is waiting." in capsys.readouterr().out
    assert sorted(collect_tuples(spark.table(tables["main"]).select("action_id"))) == [
        (1,),
        (2,),
    ]

    run("compact-lake", lake=f"{root}/lake/actions")
    assert (
        len(list(Path(root, "lake/actions/action_date=2021-02-01").glob("*.parquet")))
        == 1
    )
    assert spark.read.parquet(f"{root}/lake/actions").count() == 2


def test_main_table_supports_append_and_replace_after_upsert(
    spark, tmp_path, workspace, root
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    tables = {name: workspace.table_name(name) for name in ("staging", "main")}
    for mode, action_ids in {"upsert": (1, 1, 2), "append": (2, 3)}.items():
        (inbox / f"tv_{mode}.zip").write_bytes(
            made_up.make_zip(("a.csv", made_up.make_action_csv(*action_ids)))
        )
        run(
            "ingest-actions",
            inbox=inbox,
            root=root,
            name_prefix="tv_",
            mode=mode,
            **tables,
        )
    assert sorted(collect_tuples(spark.table(tables["main"]).select("action_id"))) == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]

    spark.table(tables["main"]).filter("action_id = 3").write.parquet(f"{root}/export")
    run("publish-export", export=f"{root}/export", root=root, **tables)
    assert collect_tuples(spark.table(tables["main"]).select("action_id")) == [(3,)]


def test_history_load_respects_date_range(spark, awkward_dir, root):
    spots_path, actions_path = (
        input_path(awkward_dir, name) for name in ("spot_history", "action_history")
    )
    run(
        "load-history",
        spots=spots_path,
        actions=actions_path,
        lake=root,
        start="2021-02-28",
        end="2021-03-01",
    )
    assert sorted(
        partition_dir.name for partition_dir in Path(root).glob("*/*_date=*")
    ) == [
        "action_date=2021-02-28",
        "spot_date=2021-02-28",
    ]
    run("refresh-actions", actions=actions_path, lake=root, exported_since="2021-05-31")
    assert Path(root, "actions/action_date=2021-04-01").exists()
    assert not Path(root, "actions/action_date=2021-03-31").exists()


def test_incremental_merge_keeps_latest_versions(spark, awkward_dir, root):
    history_df = read_input(spark, awkward_dir, "action_history")
    history_df.filter("exported_at < '2021-03-01'").write.parquet(f"{root}/early")
    path_options = {"lake": f"{root}/lake", "quarantine": f"{root}/quarantine"}
    run("merge-actions", actions=f"{root}/early", **path_options)
    full_history_path = input_path(awkward_dir, "action_history")
    run(
        "merge-actions",
        actions=full_history_path,
        exported_since="2021-03-01",
        **path_options,
    )
    latest_df = to_action_table_schema(get_latest_versions(history_df, "action_id"))
    assert_same_rows(
        read_dataset(spark, f"{root}/lake", ACTION_TABLE_SCHEMA),
        collect_tuples(latest_df),
    )


def test_check_channels_exits_nonzero_unless_all_channels_pass(
    spark, awkward_dir, tmp_path, root, capsys
):
    suites_dir = tmp_path / "suites"
    suites_dir.mkdir()
    (suites_dir / "audio.json").write_text(
        made_up.suite({"name": "rows", "kind": "size", "min": 1})
    )
    (suites_dir / "video.json").write_text(
        made_up.suite({"name": "few", "kind": "size", "max": 1})
    )
    (suites_dir / "print.json").write_text("{")
    check_options = {
        "facts": input_path(awkward_dir, "channel_facts"),
        "suites": suites_dir,
        "output_root": root,
    }
    assert run("check-channels", **check_options) == 1
    assert (
        capsys.readouterr().out
        == "audio: passing\nprint: no_results\nvideo: failing few\n"
    )
    assert run("check-channels", channel="audio", **check_options) == 0


def test_query_writes_result(spark, awkward_dir, root):
    run("query", "channel_freshness", data_dir=awkward_dir, output=root)
    channels = {
        row["channel"] for row in read_input_records(awkward_dir, "channel_facts")
    }
    assert spark.read.parquet(root).count() == len(channels)


def test_registered_ledger_persists_across_sessions_and_prevents_duplicate_payment(
    spark, awkward_dir, workspace, root
):
    database = workspace.table_name("ads")
    catalog_flag = f"--catalog={root}/catalog"
    path_options = {
        f"{name}_root": f"{root}/{name}" for name in ("ledger", "actions", "snapshot")
    }
    feed_df = read_input(spark, awkward_dir, "bonus_feed")
    feed_df.select("order_id", "posting_date").write.parquet(
        path_options["ledger_root"]
    )
    run(catalog_flag, "adopt-tables", database=database, **path_options)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    read_input(spark, awkward_dir, "action_main").write.partitionBy(
        "action_date"
    ).parquet(path_options["actions_root"])

    date_options = {
        "start": "2021-02-01",
        "end": "2021-04-01",
        "run_date": "2021-04-01",
    }
    tables = {"ledger": f"{database}.ledger", "snapshot": f"{database}.snapshot"}
    feed_path = input_path(awkward_dir, "bonus_feed")
    run(
        catalog_flag,
        "export-feed",
        feed=feed_path,
        ledger_root=path_options["ledger_root"],
        output_root=root,
        **tables,
        **date_options,
    )
    assert collect_tuples(
        spark.table(tables["snapshot"]).select("order_id").distinct()
    ) == [(None,)]
    assert_same_rows(
        spark.table(f"{database}.actions"),
        collect_tuples(read_input(spark, awkward_dir, "action_main")),
    )

    feed_df.select("sid").write.mode("append").parquet(path_options["ledger_root"])
    with pytest.raises(ValueError, match="sid:string"):
        run(catalog_flag, "adopt-tables", database=database, **path_options)


def test_report_failures_reads_stored_results(
    spark, awkward_dir, tmp_path, root, capsys
):
    suites_dir = tmp_path / "suites"
    suites_dir.mkdir()
    (suites_dir / "audio.json").write_text(
        made_up.suite({"name": "few", "kind": "size", "max": 1})
    )
    run(
        "check-channels",
        facts=input_path(awkward_dir, "channel_facts"),
        suites=suites_dir,
        output_root=root,
    )
    (suites_dir / "video.json").write_text(made_up.suite())
    capsys.readouterr()
    assert (
        run(
            "report-failures",
            suites=suites_dir,
            output_root=root,
            failed_checks=f"{root}/failed",
        )
        == 1
    )
    assert capsys.readouterr().out == "audio: failing few\nvideo: no_results\n"
    assert collect_tuples(
        spark.read.parquet(f"{root}/failed").select("channel", "constraint_name")
    ) == [("audio", "few")]


def test_publish_spend_and_load_csv_files(
    spark, awkward_dir, tmp_path, workspace, root
):
    input_names = {
        "spots": "spot_history",
        "facts": "channel_facts",
        "feed": "bonus_feed",
    }
    source_paths = {
        option: input_path(awkward_dir, name) for option, name in input_names.items()
    }
    run("publish-spend", mart=workspace.table_name("mart"), root=root, **source_paths)
    assert (
        spark.table(workspace.table_name("mart")).select("source").distinct().count()
        == 3
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(made_up.make_action_csv(1, 2))
    run("load-files", files=tmp_path / "files", lake=f"{root}/lake")
    assert spark.read.parquet(f"{root}/lake/actions").count() == 2


def test_second_publish_transfers_only_changed_partitions(spark, workspace, root):
    def make_actions_df(*days: int):
        rows = [{"action_id": day, "action_date": date(2021, 2, day)} for day in days]
        return create_local_df(spark, rows, ACTION_TABLE_SCHEMA)

    tables = {name: workspace.table_name(name) for name in ("staging", "main")}
    make_actions_df(1, 2).write.partitionBy("action_date").parquet(f"{root}/first")
    make_actions_df(3).write.partitionBy("action_date").parquet(f"{root}/second")
    shutil.copytree(
        f"{root}/first/action_date=2021-02-02", f"{root}/second/action_date=2021-02-02"
    )
    for export_name in ("first", "second"):
        run(
            "publish-export",
            "--keep-equal",
            export=f"{root}/{export_name}",
            root=root,
            **tables,
        )
    assert_same_rows(spark.table(tables["main"]), collect_tuples(make_actions_df(2, 3)))
    retired_files = Path(root, "warehouse", "_retired").rglob("*.parquet")
    assert [file.parent.name for file in retired_files] == ["action_date=2021-02-01"]


def test_transfer_publish_and_erase(spark, awkward_dir, workspace, root, capsys):
    actions_df = read_input(spark, awkward_dir, "action_main")
    actions_df.coalesce(1).write.parquet(f"{root}/vendor/flat")
    run(
        "transfer-files",
        source=f"{root}/vendor",
        prefix="flat/",
        destination=f"{root}/copy",
    )
    tables = {name: workspace.table_name(name) for name in ("staging", "main")}
    run("publish-export", export=f"{root}/copy", root=root, **tables)
    assert_same_rows(spark.table(tables["main"]), collect_tuples(actions_df))

    users_path = input_path(awkward_dir, "action_main")
    path_options = {"folder": f"{root}/copy/flat", "copies": f"{root}/warehouse"}
    run(
        "erase-users",
        "--table",
        tables["main"],
        f"{root}/main",
        users=users_path,
        **path_options,
    )
    anonymous_rows = collect_tuples(actions_df.filter("user_id IS NULL"))
    for table in tables.values():
        assert_same_rows(scan_table(spark, table), anonymous_rows)
    erased_message = f"erased {actions_df.count() - len(anonymous_rows)} rows"
    expected_lines = [
        "Verified 2 files.",
        f"{root}/copy/flat: {erased_message}",
        f"{tables['main']}: {erased_message}",
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
