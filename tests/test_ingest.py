"""Tests for ingesting synthetic files from an on-disk inbox folder."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from adloom.operators import archives
from adloom.plans.actions.lake import compact_lake
from adloom.plans.actions.warehouse import Warehouse
from adloom.plans.inbox import ingest
from adloom.plans.inbox.parse import ActionLake
from adloom.schemas import ACTION_TABLE_SCHEMA, FILES_SCHEMA
from adloom.sinks.files import write_files
from adloom.sinks.tables import Table
from adloom.sources.files import build_file_manifest
from adloom.sources.tables import create_local_df
from adloom.storage.folders import FileSystemClient
from adloom.storage.objects import Store
from tests.support import brute_force, made_up
from tests.support.compare import assert_same_rows, files_below, collect_tuples
from tests.support.stops import stopping

INBOX_FILES = {file["path"]: file["content"] for file in made_up.inbox_files()}


def deliver(folder: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def make_action_archive(*action_ids: int) -> bytes:
    return made_up.make_zip(("part.csv", made_up.make_action_csv(*action_ids)))


@pytest.fixture
def spec(spark, tmp_path, workspace):
    main_table = Table.scratch(workspace, "main", ACTION_TABLE_SCHEMA)
    main_table.replace(create_local_df(spark, [{"action_id": -1}], ACTION_TABLE_SCHEMA))
    return ingest.IngestSpec(
        inbox=str(tmp_path / "inbox"),
        staging=str(tmp_path / "staging"),
        archive=str(tmp_path / "archive"),
        lake=ActionLake(str(tmp_path / "lake")),
        flat_copy=str(tmp_path / "flat"),
        warehouse=Warehouse.scratch(workspace, main_table),
    )


def read_main_table_ids(spark, spec) -> list[int]:
    return sorted(
        action_id
        for (action_id,) in collect_tuples(
            spec.warehouse.main.read(spark).select("action_id")
        )
    )


def test_manifest_lists_empty_and_nested_files(spark, tmp_path):
    deliver(
        tmp_path,
        {
            "a_1.v2.zip": b"",
            "x/y/a_2zip": b"12",
            "a_3.ZIP": b"",
            "a_dir.zip/b.zip": b"",
        },
    )
    manifest_df = build_file_manifest(spark, str(tmp_path), "a_", "zip").select(
        "path", "stem", "size_bytes"
    )
    assert_same_rows(
        manifest_df, [("a_1.v2.zip", "a_1", 0), ("x/y/a_2zip", "a_2zip", 2)]
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of"):
        write_files(
            create_local_df(spark, [{"path": "../x", "content": b""}], FILES_SCHEMA),
            str(tmp_path / "a"),
        )
    assert not (tmp_path / "x").exists()


def test_landing_copies_by_base_name_without_modifying_inbox(spark, tmp_path):
    inbox = tmp_path / "inbox"
    staging = tmp_path / "staging"
    ingest.land_files(spark, str(inbox), "actions_", str(staging))
    assert not staging.exists()

    deliver(tmp_path, INBOX_FILES)
    original_files = files_below(inbox)
    pending_names = sorted(
        name for name in original_files if name.startswith("actions_")
    )
    for _ in range(2):
        ingest.land_files(spark, str(inbox), "actions_", str(staging))
        assert files_below(staging) == {
            Path(name).name: original_files[name] for name in pending_names
        }
    assert files_below(inbox) == original_files


def test_ingest_publishes_nothing_without_archives(spark, tmp_path, spec):
    assert not ingest.ingest_actions(spark, spec)
    deliver(tmp_path, {"inbox/actions_notes.txt": b"notes"})
    assert not ingest.ingest_actions(spark, spec)
    assert read_main_table_ids(spark, spec) == [-1]


@pytest.mark.parametrize(
    "step",
    [
        (FileSystemClient, "touch", "/pending/"),
        (Store, "move_in", "/quarantine/part-"),
        (Table, "replace"),
        (ingest, "move_files", "", 1),
    ],
    ids=["before the lake", "within the lake", "before main", "between the moves"],
)
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, spec, step
):
    deliver(tmp_path, INBOX_FILES)
    with stopping(*step):
        ingest.ingest_actions(spark, spec)
    if read_main_table_ids(spark, spec) == [-1]:
        assert len(files_below(spec.inbox)) == len(INBOX_FILES)

    assert ingest.ingest_actions(spark, spec)
    assert not ingest.ingest_actions(spark, spec)
    files = made_up.inbox_files()
    assert_same_rows(
        spec.warehouse.main.read(spark),
        [line["values"] for line in brute_force.valid_lines(files)],
    )

    zip_files = {file["path"]: file["content"] for file in brute_force.archives(files)}
    unreadable_paths = {
        path
        for path, content in zip_files.items()
        if brute_force.unzip(content) is None
    }
    invalid_lines = [
        line for line in brute_force.parse_data_lines(files) if line["reason"]
    ]
    assert spec.lake.quarantine(spark).count() == len(invalid_lines) + len(
        unreadable_paths
    )
    assert {
        f"inbox/{name}" for name in files_below(spec.inbox)
    } == INBOX_FILES.keys() - zip_files.keys()
    assert not [name for name in files_below(spec.staging) if name.endswith("zip")]
    assert files_below(spec.archive) == {
        ("unreadable/" if path in unreadable_paths else "")
        + path.replace("inbox/", zone): content
        for path, content in zip_files.items()
        for zone in ("inbox/", "staging/zipped/")
    }


def test_task_retries_after_partial_failure_are_idempotent(
    spark, tmp_path, spec, monkeypatch
):
    original_move_in = Store.move_in

    def move_then_fail_first_attempt(store, source, key):
        original_move_in(store, source, key)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    files = {
        f"actions_{action_id}.zip": make_action_archive(action_id)
        for action_id in range(40)
    }
    deliver(tmp_path / "inbox", files)
    monkeypatch.setattr(Store, "move_in", move_then_fail_first_attempt)
    ingest.ingest_actions(spark, spec)
    assert read_main_table_ids(spark, spec) == list(range(40))
    assert files_below(spec.inbox) == files_below(spec.staging) == {}
    assert (
        files_below(f"{spec.archive}/inbox")
        == files_below(f"{spec.archive}/staging/zipped")
        == files
    )


def test_delivery_with_reused_file_name_appends_to_partition(spark, tmp_path, spec):
    for action_ids in ([1], [2]):
        deliver(tmp_path, {"inbox/actions_1.zip": make_action_archive(*action_ids)})
        ingest.ingest_actions(spark, spec)
    assert read_main_table_ids(spark, spec) == [1, 2]
    assert {make_action_archive(1), make_action_archive(2)} == set(
        files_below(spec.archive).values()
    )


def test_file_replaced_during_load_stays_in_inbox(spark, tmp_path, spec, monkeypatch):
    original_flatten = ingest.flatten_partitions

    def flatten_with_concurrent_write(*args):
        deliver(tmp_path, {"inbox/actions_1.zip": make_action_archive(2)})
        original_flatten(*args)

    deliver(tmp_path, {"inbox/actions_1.zip": make_action_archive(1)})
    monkeypatch.setattr(ingest, "flatten_partitions", flatten_with_concurrent_write)
    ingest.ingest_actions(spark, spec)
    assert files_below(spec.inbox) == {"actions_1.zip": make_action_archive(2)}


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("replace", [1, 2, 2, 3]),
        ("append", [-1, 1, 2, 2, 3]),
        ("upsert", [-1, 1, 2, 3]),
    ],
)
def test_load_interrupted_after_promotion_is_not_duplicated(
    spark, tmp_path, spec, mode, expected
):
    spec = replace(spec, mode=mode)
    deliver(tmp_path, {"inbox/actions_1.zip": make_action_archive(1, 2)})
    with stopping(FileSystemClient, "touch", "/_promoted/"):
        ingest.ingest_actions(spark, spec)
    deliver(tmp_path, {"inbox/actions_2.zip": make_action_archive(2, 3)})
    assert ingest.ingest_actions(spark, spec)
    assert read_main_table_ids(spark, spec) == expected
    assert files_below(spec.inbox) == {}


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_promotion_does_not_read_files_from_other_loads(spark, tmp_path, spec, mode):
    spec = replace(spec, mode=mode)
    deliver(tmp_path, {"inbox/actions_1.zip": make_action_archive(1)})
    ingest.ingest_actions(spark, spec)
    # Corrupt the first load's file and add a conflicting folder that would break partition discovery.
    (first_file,) = Path(spec.lake.actions_folder).rglob("*.parquet")
    first_file.write_bytes(b"no longer Parquet")
    deliver(
        Path(spec.lake.actions_folder), {"other_column=1/part-0.parquet": b"no day"}
    )

    deliver(tmp_path, {"inbox/actions_2.zip": make_action_archive(2, 3)})
    ingest.ingest_actions(spark, spec)
    assert read_main_table_ids(spark, spec) == [-1, 1, 2, 3]
    (second_file,) = spec.lake.actions_of_load(spark, 2).inputFiles()
    assert (
        Path(second_file).parent.name == first_file.parent.name
        and Path(second_file).name != first_file.name
    )


def test_load_remains_queryable_after_compaction(spark, root):
    lake = ActionLake(root)
    for index, content in enumerate(
        [make_action_archive(1), make_action_archive(2, 3), b"no archive"]
    ):
        lake.load(
            create_local_df(
                spark, [{"path": f"{index}.zip", "content": content}], FILES_SCHEMA
            )
        )
    compact_lake(
        spark,
        lake.actions_folder,
        spark.read.parquet(lake.actions_folder).schema,
        "action_date",
    )
    assert_same_rows(lake.actions_of_load(spark, 2).select("action_id"), [(2,), (3,)])
    assert lake.actions_of_load(spark, 3).isEmpty()


def test_plain_gzipped_and_extracted_files_are_loaded_once(
    spark, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(archives, "PIECE_SIZE", 50)
    lake = ActionLake(root)
    payloads = [made_up.make_action_csv(n, n + 10).encode() for n in range(4)]
    files = {
        "_a/.b": payloads[0],
        "c.csv.gzip": gzip.compress(payloads[1]),
        "cut.gzip": gzip.compress(payloads[2])[:-4],
    }
    deliver(
        tmp_path / "plain", {**files, "empty.csv": b"", "x.zip/part.csv": payloads[2]}
    )
    for _ in range(2):
        is_readable = dict(
            collect_tuples(
                lake.load_folder(spark, str(tmp_path / "plain")).select(
                    "path", "readable"
                )
            )
        )
        assert len(is_readable) == 5 and [
            path for path in is_readable if not is_readable[path]
        ] == ["cut.gzip"]
    zip_files = [
        {
            "path": "x.zip",
            "content": made_up.make_zip(
                ("part.csv", payloads[2]), ("new.csv", payloads[3])
            ),
        }
    ]
    members_df = archives.expand_zip(create_local_df(spark, zip_files, FILES_SCHEMA))
    for _ in range(2):
        lake.load_members(members_df.union(members_df))
    paths = ["_a/.b", "c.csv.gzip", "x.zip/part.csv", "x.zip/new.csv"]
    expected = [
        (path, 2 + line, n + 10 * line)
        for n, path in enumerate(paths)
        for line in range(2)
    ]
    assert_same_rows(
        lake.actions(spark).select("path", "line_no", "action_id"), expected
    )
    assert collect_tuples(lake.quarantine(spark).select("path")) == [("cut.gzip",)]
