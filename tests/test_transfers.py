"""Tests for file transfers between stores and the publish step that depends on them. All files are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from adloom.plans.actions.warehouse import Warehouse, publish_export, transfer_export
from adloom.schemas import ACTION_TABLE_SCHEMA
from adloom.sinks.datasets import MirrorSummary, mirror_dataset
from adloom.sinks.tables import StagingValidationError, Table
from adloom.sinks.transfers import TransferVerificationError, transfer_files
from adloom.sources.tables import create_local_df
from adloom.storage.objects import Store
from tests.support import made_up
from tests.support.brute_force import sha256
from tests.support.compare import assert_same_rows, files_below, collect_tuples
from tests.support.stops import stopping

DAY = date(2021, 2, 1)


def write_export(export_dir: Path, files: dict[str, list[int] | bytes]) -> str:
    """Write bytes verbatim and lists of action IDs as Parquet, omitting partition columns encoded in the path."""
    for name, content in files.items():
        if isinstance(content, bytes):
            (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (export_dir / name).write_bytes(content)
        else:
            rows = [
                dict(action_id=n, market="007", revenue_cents=n, action_date=DAY)
                for n in content
            ]
            file_schema = StructType(
                [field for field in ACTION_TABLE_SCHEMA if f"{field.name}=" not in name]
            )
            made_up.write_rows(export_dir / name, rows, file_schema)
    return str(export_dir)


@pytest.fixture
def source(tmp_path) -> str:
    data_files = {
        "flat/a.parquet": [1, 2],
        "flat/000001_0": [3],
        "flat/d=1/x y+%/part": [4],
        "flat/none": [],
    }
    other_files = {
        "flat/_SUCCESS": b"",
        "flat/.keep": b"",
        "flat/notes.txt": b"hello",
        "flat_old/a.parquet": [9],
    }
    return write_export(tmp_path / "source", data_files | other_files)


@pytest.fixture
def destination(tmp_path) -> str:
    return write_export(
        tmp_path / "second" / "transfer", {"old.parquet": [8], "flat/a.parquet": [7]}
    )


@pytest.fixture
def warehouse(spark, workspace, root) -> Warehouse:
    main_table = Table.scratch(workspace, "main", ACTION_TABLE_SCHEMA)
    main_table.replace(create_local_df(spark, [{"action_id": -1}], ACTION_TABLE_SCHEMA))
    return Warehouse(root, workspace.table_name("staging"), main_table)


def assert_unpublished(spark, warehouse: Warehouse) -> None:
    assert collect_tuples(warehouse.main.read(spark).select("action_id")) == [(-1,)]
    assert not Path(warehouse.root, "published").exists()


def test_restarted_transfer_leaves_exactly_the_files_matching_prefix(
    spark, tmp_path, source, destination
):
    source_files = files_below(source)
    stale_files = files_below(destination)
    with stopping(Store, "move_in", "000001_0"):
        transfer_files(spark, source, "flat/", destination)
    report_df = transfer_export(spark, source, "flat/", destination)

    expected_files = {
        name: data for name, data in source_files.items() if name.startswith("flat/")
    }
    assert (
        files_below(destination) == expected_files
        and files_below(source) == source_files
    )
    assert stale_files in map(files_below, (tmp_path / "second" / "_retired").iterdir())
    totals = {
        "flat/a.parquet": (2, 3),
        "flat/000001_0": (1, 3),
        "flat/d=1/x y+%/part": (1, 4),
    }
    assert_same_rows(
        report_df,
        [
            (name, *totals.get(name, (0, 0)), sha256(data), sha256(data))
            for name, data in expected_files.items()
        ],
    )


def test_resumed_transfer_copies_and_archives_only_changed_files(
    spark, tmp_path, source
):
    expected_files = {
        name: data
        for name, data in files_below(source).items()
        if name.startswith("flat/")
    }
    unchanged_files = {
        name: expected_files[name]
        for name in ("flat/a.parquet", "flat/d=1/x y+%/part", "flat/_SUCCESS")
    }
    modified_files = {
        "flat/notes.txt": b"HELLO",
        "flat/000001_0": b"PAR1 and cut off on purpose",
    }
    orphan_files = {
        "old.txt": b"old",
        "flat/.a.parquet.crc": b"stale",
        "_incoming/draft": b"half",
    }
    destination = write_export(
        tmp_path / "second" / "transfer",
        unchanged_files | modified_files | orphan_files,
    )
    inodes = {name: Path(destination, name).stat().st_ino for name in unchanged_files}

    manifest_df = transfer_files(spark, source, "flat/", destination, keep_equal=True)
    assert files_below(destination) == expected_files
    assert {
        name: Path(destination, name).stat().st_ino for name in unchanged_files
    } == inodes
    assert list(map(files_below, (tmp_path / "second" / "_retired").iterdir())) == [
        modified_files | orphan_files
    ]
    assert_same_rows(
        manifest_df,
        collect_tuples(
            transfer_files(spark, source, "flat/", str(tmp_path / "afresh"))
        ),
    )


def test_verification_fails_if_skipped_file_changes_during_transfer(
    spark, tmp_path, monkeypatch
):
    source = write_export(tmp_path / "source", {"kept": b"same", "new": b"other"})
    destination = write_export(tmp_path / "copy", {"kept": b"same"})
    original_move_in = Store.move_in

    def corrupt_skipped_file(store, temp_file, key):
        Path(store.locate("kept")).write_bytes(b"SAME")
        original_move_in(store, temp_file, key)

    monkeypatch.setattr(Store, "move_in", corrupt_skipped_file)
    with pytest.raises(
        TransferVerificationError, match="kept differs from its original"
    ):
        transfer_files(spark, source, "", destination, keep_equal=True)


def test_mirror_counts_rows_from_parquet_footers_excluding_hidden_files(
    spark, tmp_path, source, destination
):
    write_export(
        tmp_path / "source", {"_temporary/0/part.parquet": [5], ".part.parquet": [6]}
    )
    summary = mirror_dataset(spark, source, destination)
    assert summary._replace(layouts=sorted(summary.layouts)) == MirrorSummary(
        5, [[], ["d"]], 1, None
    )
    assert files_below(destination) == files_below(source)


def test_transfer_rejects_missing_or_overlapping_source_without_modifying_files(
    spark, tmp_path, source, destination
):
    original_files = files_below(tmp_path)
    with pytest.raises(FileNotFoundError):
        transfer_files(spark, f"{source}_misspelt", "", destination)
    for prefix, target in [("flat/", ""), ("flat/", "flat/copy"), ("flat", "flat_old")]:
        with pytest.raises(ValueError, match="overlaps"):
            transfer_files(spark, source, prefix, f"{source}/{target}")
    assert files_below(tmp_path) == original_files


@pytest.mark.parametrize(
    "fault", ["is missing", "differs from its original", "has no original"]
)
def test_failed_transfer_verification_prevents_load(
    spark, tmp_path, warehouse, monkeypatch, fault
):
    export_path = write_export(
        tmp_path / "export", {"a.parquet": [1], "b.parquet": [2]}
    )
    original_move_in = Store.move_in

    def move_in_with_fault(store, temp_file, key):
        # Inject a fault: drop one copy, corrupt it, or write an extra file alongside it.
        if key == "b.parquet" and fault == "is missing":
            return
        original_move_in(store, temp_file, key)
        if key == "b.parquet":
            corrupted_bytes = (
                Path(store.locate(key)).read_bytes().replace(b"007", b"008")
            )
            Path(
                store.locate("twin" if fault == "has no original" else key)
            ).write_bytes(corrupted_bytes)

    monkeypatch.setattr(Store, "move_in", move_in_with_fault)
    with pytest.raises(TransferVerificationError, match=fault):
        publish_export(spark, export_path, warehouse)
    assert not spark.catalog.tableExists(warehouse.staging_table)
    assert_unpublished(spark, warehouse)


@pytest.mark.parametrize(
    "files",
    [
        {"a.parquet": [1, 2], "000001_0": [3]},
        {
            "a.parquet": [1],
            "deep/er/000001_0": [2],
            "run=5/b": [3],
            "manifest.json": b"{}",
            "_x/c": [9],
        },
        {
            f"action_date={DAY}/a.parquet": [1, 2],
            f"action_date={DAY}/000001_0": [3],
            "_SUCCESS": b"",
        },
        {f"market=007/action_date={DAY}/a.parquet": [1, 2, 3]},
    ],
    ids=[
        "names without ending",
        "nested with notes",
        "partitioned",
        "partitioned by text",
    ],
)
def test_publish_loads_all_export_rows(spark, tmp_path, warehouse, files):
    assert publish_export(spark, write_export(tmp_path / "export", files), warehouse)
    published_df = warehouse.main.read(spark).select(
        "action_id", "market", "action_date"
    )
    assert_same_rows(published_df, [(n, "007", DAY) for n in (1, 2, 3)])


@pytest.mark.parametrize(
    "other, reason",
    [
        ({"000001_0": b"PAR1 and cut off on purpose"}, "000001_0 is damaged"),
        ({"b.parquet": b"text"}, "b.parquet is damaged"),
        ({f"action_date={DAY}/b.parquet": [2]}, "partitioned in different ways"),
    ],
)
def test_publish_rejects_corrupt_or_inconsistently_partitioned_export(
    spark, tmp_path, warehouse, other, reason
):
    with pytest.raises(StagingValidationError, match=reason):
        publish_export(
            spark,
            write_export(tmp_path / "export", {"a.parquet": [1], **other}),
            warehouse,
        )
    assert_unpublished(spark, warehouse)


def test_publish_rejects_staging_row_count_mismatch(
    spark, tmp_path, warehouse, monkeypatch
):
    original_stage = Warehouse.stage
    monkeypatch.setattr(
        Warehouse, "stage", lambda self, df: original_stage(self, df.limit(1))
    )
    with pytest.raises(
        StagingValidationError,
        match="staging holds 1 rows, but the export's files hold 2",
    ):
        publish_export(
            spark, write_export(tmp_path / "export", {"a.parquet": [1, 2]}), warehouse
        )
    assert_unpublished(spark, warehouse)


@pytest.mark.parametrize(
    "folder", ["", f"action_date={DAY}/"], ids=["flat", "partitioned"]
)
def test_table_replace_loads_stored_files_regardless_of_extension(
    spark, tmp_path, warehouse, folder
):
    stored_path = write_export(
        tmp_path / "stored", {f"{folder}a.parquet": [1], f"{folder}000001_0": [2]}
    )
    warehouse.main.replace(
        spark.read.schema(ACTION_TABLE_SCHEMA).parquet(stored_path),
        stored_at=stored_path,
    )
    assert_same_rows(
        warehouse.main.read(spark).select("action_id", "action_date"),
        [(1, DAY), (2, DAY)],
    )
