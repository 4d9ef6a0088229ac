"""Tests for paginated listing, using a fake object store backed by a list of synthetic keys."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from adloom.plans.inbox.ingest import land_files
from adloom.sources.files import list_files
from adloom.storage import pages
from tests.support.compare import assert_same_rows, files_below, collect_tuples

NOON = datetime(2021, 2, 1, 12)


def make_fake_client_factory(keys, log_path: Path | None = None):
    """Return a factory for fake clients that list ``keys``, optionally logging each page's task, prefix and size."""
    keys, last_modified = sorted(keys), NOON.replace(tzinfo=UTC)

    def list_objects_v2(**request):
        prefix = request["Prefix"]
        start_after = request.get("ContinuationToken") or request["StartAfter"]
        start = max(bisect_left(keys, prefix), bisect_right(keys, start_after))
        candidates = [
            key
            for key in keys[start : start + request["MaxKeys"] + 1]
            if key.startswith(prefix)
        ]
        page = candidates[: request["MaxKeys"]]
        if log_path:
            with log_path.open("a") as log_file:
                log_file.write(
                    f"{TaskContext.get().taskAttemptId()} {prefix} {len(page)}\n"
                )
        contents = [
            {"Key": key, "Size": len(key), "LastModified": last_modified}
            for key in page
        ]
        page_fields = (
            {"Contents": contents, "NextContinuationToken": page[-1]} if page else {}
        )
        return {"IsTruncated": candidates != page, **page_fields}

    return lambda: SimpleNamespace(list_objects_v2=list_objects_v2)


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("ab09_/é😀", min_size=1, max_size=4), max_size=60),
    st.sampled_from(["", "a", "a/"]),
)
def test_ranges_cover_every_key_once(paths, prefix):
    folder = pages.PagedFolder(
        make_fake_client_factory(["in/", "other", *[f"in/{path}" for path in paths]]),
        "bucket",
        "in/",
    )
    ranges = [{"after": None, "until": None}]
    listed_paths = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pages, "PAGE_SIZE", 1)
        patch.setattr(pages, "PAGES_PER_RANGE", 2)
        while ranges:
            rows = list(folder.list_ranges(prefix, iter(ranges)))
            listed_paths += [row["path"] for row in rows if "path" in row]
            ranges = [row for row in rows if "path" not in row]
    assert sorted(listed_paths) == sorted(
        path for path in paths if path.startswith(prefix) and path[-1] != "/"
    )


@pytest.mark.parametrize(
    "name",
    [
        lambda n: f"2021{n // 300:04}_{n:06}.zip",
        lambda n: hashlib.md5(b"%d" % n).hexdigest(),
    ],
    ids=["dated", "random"],
)
def test_flat_folder_is_listed_in_parallel_with_prefix_pushdown(
    spark, tmp_path, monkeypatch, name
):
    expected_paths = [f"actions_{name(n)}" for n in range(9000)]
    log_path = tmp_path / "pages"
    keys = [
        f"/vendor/inbox/{path}"
        for path in (*expected_paths, *[f"spots_{n}" for n in range(9000)])
    ]
    monkeypatch.setattr(pages, "PAGE_SIZE", 20)
    monkeypatch.setitem(
        pages.CLIENT_FACTORIES,
        "file",
        make_fake_client_factory([key[1:] for key in keys], log_path),
    )
    listed_files = collect_tuples(list_files(spark, "/vendor/inbox", "actions_"))
    assert_same_rows(
        listed_files,
        [(path, len(f"vendor/inbox/{path}"), NOON) for path in expected_paths],
    )

    keys_per_task = Counter()
    for task_id, prefix, page_size in map(str.split, log_path.read_text().splitlines()):
        assert prefix == "vendor/inbox/actions_"
        keys_per_task[task_id] += int(page_size)
    assert max(keys_per_task.values()) < len(
        expected_paths
    ) / 3 and keys_per_task.total() < 1.5 * len(expected_paths)


def test_landing_uses_paginated_listing(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    names = [f"actions_{n:03}.zip" for n in range(50)]
    inbox.mkdir()
    for name in (*names, "actions_unknown_to_the_stand_in"):
        (inbox / name).write_text(name)
    monkeypatch.setattr(pages, "PAGE_SIZE", 1)
    monkeypatch.setitem(
        pages.CLIENT_FACTORIES,
        "file",
        make_fake_client_factory([str(inbox / name)[1:] for name in names]),
    )
    land_files(spark, str(inbox), "actions_", str(tmp_path / "staging"))
    assert files_below(tmp_path / "staging") == {name: name.encode() for name in names}


def test_mounted_folder_listing_is_scoped_to_prefix(spark, tmp_path):
    for name in ("a/b/c_1", "a/b/c_2/d/e", "a/b/d", "a/bc_3", "b/c_4"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    files_df = list_files(spark, str(tmp_path), "a/b/c_")
    assert_same_rows(files_df.select("path"), [("a/b/c_1",), ("a/b/c_2/d/e",)])
    assert list_files(spark, str(tmp_path), "a/b/d/").isEmpty()
