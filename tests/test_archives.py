"""Test queries over zipped action files against a pure-Python reference implementation."""

import io
import zipfile
from collections import defaultdict
from datetime import timedelta
from functools import partial, reduce

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from adloom.operators import archives as archive_operator
from adloom.operators.archives import expand_zip, read_text_blocks
from adloom.plans.inbox import deliveries, ingest, parse, unzip
from adloom.schemas import ACTION_SCHEMA, FILES_SCHEMA
from adloom.sources.files import compute_checksums, list_files, to_stored_files
from adloom.sources.tables import create_local_df
from adloom.storage import objects
from adloom.streaming.inbox import stream_inbox_ingest
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_same_rows,
    files_below,
    read_input_records,
    records,
    collect_tuples,
)


@pytest.fixture
def files(data_dir):
    return read_input_records(data_dir, "inbox_files")


def test_parse_loads_valid_lines_with_lineage(spark, data_dir, files):
    expected = [
        (*line["origin"], *line["values"]) for line in brute_force.valid_lines(files)
    ]
    assert_same_rows(parse.action_file_parse(spark, data_dir), expected)


def test_rejects_contain_all_invalid_lines(spark, data_dir, files):
    rejected_lines = [
        line for line in brute_force.parse_data_lines(files) if line["reason"]
    ]
    expected = [
        (*line["origin"], line["line"], line["reason"]) for line in rejected_lines
    ]
    assert_same_rows(parse.action_file_rejects(spark, data_dir), expected)


def test_streaming_ingest_matches_batch(spark, data_dir, files):
    expected = [
        (line["path"], *line["values"]) for line in brute_force.valid_lines(files)
    ]
    assert_same_rows(stream_inbox_ingest(spark, data_dir), expected)


def test_upsert_keeps_the_latest_delivery(spark, data_dir, files):
    lines = sorted(
        brute_force.valid_lines(files), key=lambda x: (x["modified_at"], x["origin"])
    )
    latest_by_id = {line["values"][0]: line["values"] for line in lines}
    main_rows = read_input_records(data_dir, "action_main")
    unchanged_rows = [
        tuple(row.values()) for row in main_rows if row["action_id"] not in latest_by_id
    ]
    assert_same_rows(
        ingest.action_ingest_upsert(spark, data_dir),
        [*unchanged_rows, *latest_by_id.values()],
    )


def test_integrity_audit_covers_every_archive(spark, data_dir, files):
    expected = []
    for file in brute_force.archives(files):
        members = brute_force.unzip(file["content"])
        status = "unreadable" if members is None else "ok" if members else "empty"
        members = members or {}
        valid_flags = [
            line["reason"] is None for line in brute_force.parse_data_lines([file])
        ]
        csv_count = sum(name.endswith(".csv") for name in members)
        member_stats = len(members), csv_count, sum(map(len, members.values()))
        expected.append(
            (
                file["path"],
                status,
                *member_stats,
                valid_flags.count(True),
                valid_flags.count(False),
            )
        )
    assert_same_rows(deliveries.zip_integrity_audit(spark, data_dir), expected)


def test_header_drift(spark, data_dir, files):
    times_by_header = defaultdict(list)
    for file, _, lines in brute_force.action_files(files):
        if lines:
            times_by_header[lines[0][1]].append(file["modified_at"])
    expected = []
    for header, times in times_by_header.items():
        columns = list(dict.fromkeys(brute_force.split_line(header)))
        known = [name for name in columns if name in ACTION_SCHEMA.names]
        missing = ",".join(name for name in ACTION_SCHEMA.names if name not in columns)
        unknown = ",".join(name for name in columns if name not in known)
        is_reordered = known != sorted(known, key=ACTION_SCHEMA.names.index)
        expected.append(
            (header, len(times), min(times), max(times), missing, unknown, is_reordered)
        )
    assert_same_rows(deliveries.action_file_header_drift(spark, data_dir), expected)


def test_calendar_includes_missing_days(spark, data_dir, files):
    lines_by_day = defaultdict(list)
    for line in brute_force.valid_lines(files):
        lines_by_day[line["values"][-1]].append(line)
    expected = []
    for offset in range(
        (max(lines_by_day) - min(lines_by_day)).days + 1 if lines_by_day else 0
    ):
        day = min(lines_by_day) + timedelta(offset)
        lines = lines_by_day.get(day, [])
        action_ids = {x["values"][0] for x in lines}
        paths = {x["path"] for x in lines}
        late_count = sum(
            x["modified_at"] - x["values"][1] > timedelta(hours=48) for x in lines
        )
        last_modified_at = max((x["modified_at"] for x in lines), default=None)
        expected.append(
            (
                day,
                len(lines),
                len(action_ids),
                len(paths),
                late_count,
                last_modified_at,
                not lines,
            )
        )
    assert_same_rows(deliveries.action_delivery_calendar(spark, data_dir), expected)


def test_reconciliation_covers_delivered_date_range(spark, data_dir, files):
    delivered_by_day = defaultdict(set)
    exported_by_day = defaultdict(set)
    for line in brute_force.valid_lines(files):
        delivered_by_day[line["values"][-1]].add(line["values"][0])
    for row in read_input_records(data_dir, "action_history"):
        if row["action_id"] is not None and row["action_ts"] is not None:
            exported_by_day[row["action_ts"].date()].add(row["action_id"])
    expected = []
    for day in {*delivered_by_day, *exported_by_day}:
        if min(delivered_by_day) <= day <= max(delivered_by_day):
            delivered = delivered_by_day.get(day, set())
            exported = exported_by_day.get(day, set())
            status = (
                "absent"
                if not delivered
                else "complete" if delivered == exported else "differs"
            )
            expected.append(
                (
                    day,
                    len(exported),
                    len(delivered),
                    len(exported - delivered),
                    len(delivered - exported),
                    status,
                )
            )
    assert_same_rows(deliveries.action_delivery_reconcile(spark, data_dir), expected)


def test_reports_member_name_collisions(spark, data_dir, files):
    copies_by_name = defaultdict(dict)
    for file in brute_force.archives(files):
        for name, data in (brute_force.unzip(file["content"]) or {}).items():
            copies_by_name[name][file["path"]] = data
    expected = []
    for name, copies in copies_by_name.items():
        lost_sizes = [
            len(data) for data in copies.values() if data != copies[max(copies)]
        ]
        if len(copies) > 1:
            expected.append(
                (
                    name,
                    len(copies),
                    len(set(copies.values())),
                    max(copies),
                    len(lost_sizes),
                    sum(lost_sizes),
                )
            )
    assert_same_rows(unzip.zip_member_collisions(spark, data_dir), expected)


def test_nested_archives_expand_up_to_max_depth(spark, data_dir, files):
    pending = [
        (f["path"], [], brute_force.unzip(f["content"]))
        for f in brute_force.archives(files)
    ]
    expected = []
    while pending:
        path, parent_names, members = pending.pop()
        for name, data in (members or {}).items():
            names = [*parent_names, name]
            nested_members = (
                brute_force.unzip(data)
                if name.endswith("zip") and len(names) < 10
                else None
            )
            if nested_members is None:
                expected.append(
                    (
                        path,
                        "!".join(names),
                        len(names),
                        len(data),
                        brute_force.sha256(data),
                    )
                )
            else:
                pending.append((path, names, nested_members))
    assert_same_rows(unzip.zip_nested_expand(spark, data_dir), expected)


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["large", "small"])
def test_chunking_preserves_content_and_line_numbers(spark, monkeypatch, limit):
    monkeypatch.setattr(archive_operator, "PIECE_SIZE", 100)
    monkeypatch.setattr(archive_operator, "KEPT_BYTES", limit)
    monkeypatch.setattr(archive_operator, "LARGE_ARCHIVE_BYTES", limit)
    text = made_up.make_action_csv(*range(200)).replace("\n", "\r\n")
    file = {
        "path": "inbox/actions_big.zip",
        "content": made_up.make_zip(("big.csv", text)),
    }
    archive_df = create_local_df(spark, [file], FILES_SCHEMA)

    chunks = sorted(records(expand_zip(archive_df)), key=lambda row: row["piece"])
    assert (
        len(chunks) > 50 and b"".join(row["content"] for row in chunks) == text.encode()
    )

    blocks_df = read_text_blocks(archive_df, ".csv")
    assert blocks_df.count() > 50
    lines_df = parse.valid_lines(parse.parse_archives(archive_df)).select(
        "line_no", "action_id"
    )
    assert_same_rows(lines_df, [(n + 2, n) for n in range(200)])


def test_nested_archives_over_buffer_limit_are_streamed(
    spark, awkward_dir, monkeypatch
):
    buffered_rows = collect_tuples(unzip.zip_nested_expand(spark, awkward_dir))
    monkeypatch.setattr(archive_operator, "KEPT_BYTES", 0)
    assert_same_rows(unzip.zip_nested_expand(spark, awkward_dir), buffered_rows)


def test_member_names_cannot_cause_path_traversal(spark, tmp_path):
    inbox = tmp_path / "a" / "inbox"
    target = tmp_path / "a" / "members"
    inbox.mkdir(parents=True)
    (inbox / "actions_1.zip").write_bytes(made_up.make_zip(("../../escape.csv", "x")))
    (inbox / "actions_2.zip").write_bytes(b"")
    members_df = unzip.unzip_folder(spark, str(inbox), str(target))
    assert_same_rows(
        members_df.select("path", "member", "readable"),
        [("actions_1.zip", "../../escape.csv", True), ("actions_2.zip", None, False)],
    )
    assert not [name for name in files_below(tmp_path) if "escape" in name]


def test_range_reads_match_in_memory_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "BUFFER_BYTES", 64)
    files = {f["path"].replace("/", "_"): f["content"] for f in made_up.inbox_files()}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    stored_df = to_stored_files(list_files(spark, str(tmp_path)), str(tmp_path))
    in_memory_df = create_local_df(
        spark, [{"path": n, "content": c} for n, c in files.items()], FILES_SCHEMA
    )
    assert_same_rows(
        deliveries.audit_archives(stored_df),
        collect_tuples(deliveries.audit_archives(in_memory_df)),
    )
    assert_same_rows(
        compute_checksums(stored_df).drop("modified_at"),
        collect_tuples(compute_checksums(in_memory_df).drop("modified_at")),
    )


def make_stored_files(spark, directory, files: dict[str, bytes]):
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return to_stored_files(list_files(spark, str(directory)), str(directory))


@pytest.mark.parametrize(
    "read",
    [
        partial(expand_zip, max_depth=3),
        archive_operator.list_members,
        partial(archive_operator.read_headers, suffix=".csv"),
        parse.parse_archives,
    ],
    ids=["bytes", "members", "headers", "lines"],
)
def test_split_reads_match_single_task_reads(spark, tmp_path, monkeypatch, read):
    monkeypatch.setattr(archive_operator, "PIECE_SIZE", 20)
    files = {f["path"].replace("/", "_"): f["content"] for f in made_up.inbox_files()}
    colliding_members = [
        (f"{n % 3}.csv", made_up.make_action_csv(*range(n, 30))) for n in range(5)
    ]
    files["long.zip"] = made_up.make_zip(*colliding_members)
    expected = collect_tuples(
        read(
            create_local_df(
                spark,
                [{"path": n, "content": c} for n, c in files.items()],
                FILES_SCHEMA,
            )
        )
    )
    monkeypatch.setattr(archive_operator, "KEPT_BYTES", 0)
    assert_same_rows(read(make_stored_files(spark, tmp_path, files)), expected)


def test_large_members_are_decompressed_once_in_separate_tasks(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "inflations"
    original_stream = archive_operator._ReadSpec.stream
    (tmp_path / "inbox").mkdir()

    def stream_and_log(read_spec, name, open_member):
        def open_and_log():
            with log_path.open("a") as log:
                print(name, TaskContext.get().taskAttemptId(), file=log)
            return open_member()

        return original_stream(read_spec, name, open_and_log)

    monkeypatch.setattr(archive_operator._ReadSpec, "stream", stream_and_log)
    members = {f"{n}.csv": bytes([n]) * (20 << 20) for n in range(4)}
    chunks_df = expand_zip(
        make_stored_files(
            spark, tmp_path / "inbox", {"big.zip": made_up.make_zip(*members.items())}
        )
    )
    actual_df = chunks_df.groupBy("member", "size_bytes", "sha256").agg(
        F.sum(length("content"))
    )
    expected = [
        (name, len(data), brute_force.sha256(data), len(data))
        for name, data in members.items()
    ]
    assert_same_rows(actual_df, expected)
    names, task_ids = zip(*map(str.split, log_path.read_text().splitlines()))
    assert sorted(names) == list(members) and len(set(task_ids)) == 4


@pytest.mark.parametrize(
    "spoiled", [[b"member 5"], [b"member 0", b"member 7"]], ids=["one", "two"]
)
def test_corrupt_member_rejects_entire_split_archive(
    spark, tmp_path, monkeypatch, spoiled
):
    monkeypatch.setattr(archive_operator, "KEPT_BYTES", 100)
    monkeypatch.setattr(archive_operator, "PIECE_SIZE", 10)
    valid_zip = made_up.make_zip(
        *[(f"{n}.csv", f"member {n}\n" * 50) for n in range(8)],
        method=zipfile.ZIP_STORED,
    )
    # Corrupt the selected members so that their CRC checks fail.
    corrupt_zip = reduce(
        lambda data, text: data.replace(text, text.upper(), 1), spoiled, valid_zip
    )
    rows = records(
        expand_zip(
            make_stored_files(
                spark, tmp_path, {"sound.zip": valid_zip, "bad.zip": corrupt_zip}
            )
        )
    )
    assert (
        sum(len(row["content"]) for row in rows if row["path"] == "sound.zip")
        == 8 * 450
    )
    assert [
        (row["member"], row["error"][:22]) for row in rows if row["path"] == "bad.zip"
    ] == [(None, "BadZipFile: Bad CRC-32")]


def test_storage_error_is_not_reported_as_archive_corruption():
    class UnreachableFile:
        def size(self):
            return 1000

        def read_at(self, size, offset):
            raise OSError("connection lost")

        def close(self):
            pass

    with pytest.raises(objects.StoreError):
        archive_operator._verify_zip(
            io.BufferedReader(objects._RangeReader(UnreachableFile()))
        )
