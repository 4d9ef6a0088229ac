"""Synthetic input tables for tests, including many intentionally malformed values."""

import io
import json
import os
import random
import warnings
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.schemas import ACTION_SCHEMA, INPUT_TABLE_SCHEMAS
from adloom.sources.tables import input_path

HEADER = ",".join(ACTION_SCHEMA.names)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "a,b",
    'a"b',
    "a\\b",
    'a\\",',
    "\\",
    "two\nlines",
    "cr\r\nlf",
    "&x",
    "#x",
    "it's",
    "é",
    "～",
    "\U0001f600",
]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "2021-2-3",
    " 2021-02-03",
    "2021-02-03\n",
    "2021-02-30",
    "02/03/2021",
]


def write_rows(path: str | Path, rows: Iterable[Mapping], schema: StructType) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        write_rows(input_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


def make_zip(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_action_csv(*action_ids: int, day: int = 1) -> str:
    lines = [
        f"{action_id},2021-02-{day:02} 10:00:00,7,visit,M01,,,/home"
        for action_id in action_ids
    ]
    return "\n".join([HEADER, *lines]) + "\n"


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(20)
    history_rows = _with_duplicates(rng, [_random_action(rng) for _ in range(900)])
    main_rows = [
        {**row, "action_date": rng.choice([None, *_random_dates(rng, 3)])}
        for row in history_rows[:150]
    ]
    return {
        "bonus_feed": _with_duplicates(rng, [_bonus(rng) for _ in range(900)]),
        "bonus_transmitted": _with_duplicates(rng, [_bonus(rng) for _ in range(70)]),
        "action_history": history_rows[100:],
        "action_main": _with_duplicates(rng, main_rows + [{"action_id": -5}, {}]),
        "spot_history": _with_duplicates(rng, [_random_spot(rng) for _ in range(150)]),
        "channel_facts": _with_duplicates(rng, [_random_fact(rng) for _ in range(1200)])
        + _make_sparse_channel_facts(),
        "check_results": _with_duplicates(
            rng, [_random_check_result(rng) for _ in range(900)]
        ),
        "check_suites": [
            {"path": path, "content": text} for path, text in SUITES.items()
        ],
        "object_listing": _random_listing(rng),
        "inbox_files": inbox_files(),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 6)


def _random_dates(rng: random.Random, count: int) -> list[date]:
    boundary_days = [
        (1, 9),
        (1, 10),
        (1, 26),
        (1, 27),
        (1, 28),
        (2, 1),
        (2, 28),
        (3, 1),
        (3, 14),
        (3, 31),
        (4, 1),
    ]
    return [date(2021, *rng.choice(boundary_days)) for _ in range(count)]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, often on a boundary and sometimes in the daylight saving gap."""
    seconds = rng.choice([0, 8400, 9000, 9000.5, 9599, 9600, 86399])
    return datetime.combine(_random_dates(rng, 1)[0], datetime.min.time()) + timedelta(
        seconds=seconds
    )


def _bonus(rng: random.Random) -> dict:
    posted_at = _random_timestamp(rng)
    return {
        "ad_id": rng.choice(EDGE_CASE_STRINGS),
        "website_id": rng.choice([None, "W1"]),
        "cid": rng.choice([None, -7, 7]),
        "commission_usd_amt": rng.choice(
            [None, *map(Decimal, ["0.0", "-0.5", "999.9", "12.0"])]
        ),
        "action_id": "click",
        "sid": rng.choice(EDGE_CASE_STRINGS),
        "posting_date": rng.choice(EDGE_CASE_DATES + [str(posted_at.date())] * 30),
        "order_id": rng.choice(
            [rng.choice(EDGE_CASE_STRINGS), *[f"R{rng.randrange(200)}"] * 4]
        ),
        "publisher_cid": rng.choice([None, 101, 101, 102, 103, 103]),
        "loaded_at": posted_at
        + timedelta(days=rng.choice([-2, 0, 0, 1, 4, 5, 30, 31])),
    }


def _random_action(rng: random.Random) -> dict:
    action_ts = _random_timestamp(rng)
    return {
        "action_id": rng.choice([None, 0, 0, *[rng.randrange(150)] * 12]),
        "action_ts": rng.choice([None, datetime(1970, 1, 1), *[action_ts] * 15]),
        "user_id": rng.choice([None, 1, 1, rng.randrange(500)]),
        "action_type": rng.choice([None, "visit", "Visit"]),
        "market": rng.choice([None, "", "M01", "M01", "m01", "～", "\U0001f600"]),
        "spot_id": rng.choice([None, rng.randrange(60)]),
        "revenue_cents": rng.choice([None, -100, 0, 2500]),
        "page_url": rng.choice(EDGE_CASE_STRINGS),
        "exported_at": rng.choice(
            [_random_timestamp(rng), action_ts + timedelta(days=rng.choice([0, 1, 60]))]
        ),
    }


def _random_spot(rng: random.Random) -> dict:
    costs = [
        None,
        "",
        "n/a",
        "$1,250.00",
        "-3.5",
        "1.234",
        "1.",
        "12 0",
        "9" * 15,
        "9" * 16,
        "5\n",
    ]
    return {
        "spot_id": rng.choice([None, *[rng.randrange(50)] * 9]),
        "aired_at": rng.choice([None, *[_random_timestamp(rng)] * 9]),
        "network": rng.choice([None, "NET", "net "]),
        "market": rng.choice([None, "", "M01", "M01", "M02"]),
        "creative": rng.choice(EDGE_CASE_STRINGS),
        "length_s": rng.choice([None, 30]),
        "audience": rng.choice([None, 0, 1000]),
        "cost_usd": rng.choice(costs),
        "exported_at": datetime(2021, 4, rng.choice([2, 3]), 5),
    }


def _random_fact(rng: random.Random) -> dict:
    report_ts = _random_timestamp(rng)
    impressions = rng.randrange(1, 500)
    device = rng.choice([None, "", "tv", "tv", "it's", "a\\b"])
    campaign_is_null = rng.random() < (0.5 if device == "it's" else 0.03)
    spend = impressions * rng.choice([3, 4, 5] * 30 + [900, 40_000])
    return {
        "row_id": rng.choice([None, *[rng.randrange(900)] * 30]),
        "channel": rng.choice(["audio", "audio", "video", "Audio"]),
        "report_date": rng.choice([None, *[report_ts.date()] * 20]),
        "campaign": (
            None
            if campaign_is_null
            else rng.choice(["", "c1", "c1", "～", "\U0001f600"])
        ),
        "placement": rng.choice(EDGE_CASE_STRINGS),
        "device": device,
        "impressions": rng.choice([None, 0, *[impressions] * 20]),
        "clicks": rng.choice([None, 0, 9, 10]),
        "spend_cents": rng.choice([None, -5, 0, *[spend] * 20]),
        "currency": "USD",
        "loaded_at": report_ts + timedelta(days=rng.choice([-1, 0, 1, 1, 2, 9])),
    }


def _make_sparse_channel_facts() -> list[dict]:
    load_metadata = {"loaded_at": datetime(2021, 3, 2)}
    base_row = {"channel": "flat", "impressions": 5, "spend_cents": 7, **load_metadata}
    return [
        {"channel": "undated", **load_metadata},
        {**base_row, "row_id": 1, "report_date": date(2021, 2, 1), "campaign": "c"},
        {**base_row, "row_id": 2, "report_date": date(2021, 3, 1), "spend_cents": None},
        {**base_row, "row_id": 2, "report_date": date(2021, 3, 1), "spend_cents": None},
    ]


def _random_check_result(rng: random.Random) -> dict:
    paths = [
        f"outputs/{channel}/d/checks/p.parquet"
        for channel in ("audio", "video", "display")
    ]
    edge_case_paths = [
        "outputs/checks/p.parquet",
        "outputs/checks.parquet",
        "outputs/audio/Checks/p.parquet",
        "outputs/audio/checks.parquet",
        "outputs/audio/checks/p.parquet.tmp",
        "x/audio/checks.parquet",
    ]
    return {
        "path": rng.choice(paths * 6 + edge_case_paths),
        "checked_at": rng.choice([None, *[_random_timestamp(rng)] * 20]),
        "dataset": rng.choice([None, "d1", "d1", "D1"]),
        "constraint_name": rng.choice([None, "", "～", "\U0001f600"]),
        "metric": rng.choice([None, 0.5]),
        "constraint_status": rng.choice(
            [None, "Success", "failure", "Failure ", *["Failure"] * 4]
        ),
        "message": rng.choice(EDGE_CASE_STRINGS),
    }


def _random_listing(rng: random.Random) -> list[dict]:
    prefixes = [
        "inbox/",
        "inbox/actions_more/",
        "staging/",
        "staging/zipped/",
        "staging/zipped/actions_1.zip/",
        "staging/archive/staging/zipped/",
        "lake/",
        "lake/actions/action_date=2021-02-01/",
        "lake/é/",
    ]
    names = [
        "",
        "actions_1.zip",
        "actions_2.v2.zip",
        "actions_3_zip",
        "actions_4.ZIP",
        "actionsX5.zip",
        "actions_",
        "a.parquet",
        "b.parquet",
        "c.parquet",
        "_d.parquet",
        ".e.parquet",
    ]
    sizes = [0, 1, (16 << 20) - 1, 16 << 20, 128 << 20]
    return [
        {
            "path": prefix + name,
            "size_bytes": rng.choice(sizes),
            "modified_at": _random_timestamp(rng),
            "etag": rng.choice("ab"),
        }
        for prefix in prefixes
        for name in names
        if rng.random() < 0.8
    ]


EDGE_CASE_LINES = [
    '1,2021-02-01 10:00:00,7,"a,b","say ""hi""",,,""',
    '"2","2021-02-01 10:00:00",-0,  x ,M01,007,-9223372036854775808,a\\',
    "3,2021-03-14 02:30:00,,,,,,",
    "3,2021-03-14 02:30:00,,,,,,",
    f'4,2021-02-05 00:00:00,,,,,,"{"long,"" " * 20_000}"',
    "",
    " ",
    HEADER,
    "5,2021-02-01 10:00:00,7,visit,M01,,",
    "5,2021-02-01 10:00:00,7,visit,M01,,,,",
    '6,2021-02-01 10:00:00,7,vi"sit,M01,,,',
    '6,2021-02-01 10:00:00,7,"visit"x,M01,,,',
    '6,2021-02-01 10:00:00,7,"visit,M01,,,',
    "9223372036854775808,2021-02-01 10:00:00,,,,,,",
    "+7,2021-02-01 10:00:00,,,,,,",
    "7,2021-02-01 10:00:00, 7,,,,,",
    "7,2021-02-01 10:00:00,٧,,,,,",
    "7,2021-02-01 10:00:00,,,,,1.0,",
    "8,2021-02-30 10:00:00,,,,,,",
    "8,2021-02-01 24:00:00,,,,,,",
    "8,2021-02-01 10:00:60,,,,,,",
    "8,2021-02-01T10:00:00,,,,,,",
    "8,0000-02-01 10:00:00,,,,,,",
    ",2021-02-01 10:00:00,,,,,,",
    '9,"",,,,,,',
    ",bad,,,,,,",
]


def inbox_files() -> list[dict]:
    valid_zip = make_zip(("part.csv", make_action_csv(10, 11)))
    stored_zip = make_zip(
        ("a.csv", make_action_csv(12)),
        ("b.csv", make_action_csv(13)),
        method=zipfile.ZIP_STORED,
    )
    nested_zip = valid_zip
    for _ in range(12):
        nested_zip = make_zip(("in.zip", nested_zip), ("note.txt", "x"))
    contents = {
        "actions_lines.zip": make_zip(
            ("part.csv", "\n".join([HEADER, *EDGE_CASE_LINES]))
        ),
        "actions_crlf.zip": make_zip(
            ("part.csv", "﻿\r\n\n" + "\r\n".join([HEADER, *EDGE_CASE_LINES, ""]))
        ),
        "actions_layouts.zip": make_zip(
            (
                "reordered.csv",
                'x,action_ts,"action_id",action_id,x\nq,2021-02-02 01:00:00,20,no,\n',
            ),
            ("keyless.csv", "user_id\n5\n"),
            ("header_only.csv", HEADER),
            ("blank.csv", "\n\n"),
            ("empty.csv", ""),
            (
                "bytes.csv",
                b"action_id,action_ts,market\n21,2021-02-02 01:00:00,\xff\xe2\x82\n",
            ),
            ("upper.CSV", make_action_csv(22)),
        ),
        "actions_names.zip": make_zip(
            ("folder/", ""),
            ("../../escape.csv", make_action_csv(30)),
            ("part.csv", make_action_csv(31)),
            ("part.csv", make_action_csv(10, 32, day=9)),
            ("broken.zip", "not an archive"),
            ("hollow.zip", make_zip()),
        ),
        "actions_a b+%20é:[1].zip": valid_zip,
        "actions_nodot_zip": valid_zip,
        "actions_x/same.zip": make_zip(("part.csv", make_action_csv(40))),
        "actions_y/same.zip": make_zip(("part.csv", make_action_csv(40, 41, day=3))),
        "actions_y/_hidden.txt": b"x",
        "actions_deep.zip": nested_zip,
        "actions_no_members.zip": make_zip(),
        "actions_no_bytes.zip": b"",
        "actions_no_bytes_either.zip": b"",
        "actions_text.zip": b"not an archive",
        "actions_cut.zip": valid_zip[:-30],
        "actions_damaged.zip": stored_zip.replace(b"13,2021", b"14,2021"),
        "actions_upper.ZIP": valid_zip,
        "actions_notes.txt": b"notes",
        "held/actions_1.zip": valid_zip,
        "other.zip": valid_zip,
    }
    modified_times = [datetime(2021, 2, 3, 10), datetime(2021, 2, 3, 10, 0, 1, 500_000)]
    return [
        {
            "path": f"inbox/{name}",
            "modified_at": modified_times[index % 2],
            "content": content,
        }
        for index, (name, content) in enumerate(contents.items())
    ]


def suite(*constraints: dict) -> str:
    return json.dumps({"constraints": constraints})


_VALID_CONSTRAINTS = [
    {"name": "rows", "kind": "size", "min": 1, "note": {"further": "field"}},
    {
        "name": "campaign",
        "kind": "completeness",
        "columns": ["campaign", "device"],
        "min": 1,
    },
    {
        "name": "spend",
        "kind": "compliance",
        "predicate": "spend_cents >= 0",
        "min": 1.0,
    },
    {
        "name": "spend",
        "kind": "compliance",
        "predicate": "clicks <= impressions",
        "min": 1,
    },
    {"name": "id", "kind": "uniqueness", "columns": ["row_id"], "min": 1},
    {
        "name": "slot",
        "kind": "uniqueness",
        "columns": ["channel", "report_date", "row_id"],
        "min": 1,
    },
    {
        "name": "devices",
        "kind": "distinct_count",
        "columns": ["device"],
        "min": 5,
        "max": 5,
    },
    {"kind": "completeness", "columns": ["placement"], "min": 1},
    *[
        {"name": kind, "kind": kind, "columns": ["spend_cents"], "max": 1e3}
        for kind in ("min", "max", "mean", "stddev")
    ],
]
_INVALID_CONSTRAINTS = [
    {},
    {"name": "median", "kind": "median", "columns": ["clicks"], "min": 0},
    {"name": "no_predicate", "kind": "compliance", "min": 1},
    {"name": "bad_syntax", "kind": "compliance", "predicate": "clicks >", "min": 1},
    {"name": "bad_column", "kind": "compliance", "predicate": "listens > 0", "min": 1},
    {
        "name": "aggregate",
        "kind": "compliance",
        "predicate": "max(clicks) > 0",
        "min": 1,
    },
    {"name": "no_columns", "kind": "uniqueness", "columns": [], "min": 1},
    {"name": "wrong_case", "kind": "completeness", "columns": ["Campaign"], "min": 1},
    {"name": "not_counted", "kind": "distinct_count", "columns": ["listens"], "max": 9},
    {"name": "text_mean", "kind": "mean", "columns": ["device"], "min": 0},
    {"name": "unbounded", "kind": "size", "min": None},
    {"name": "impossible", "kind": "size", "min": 2, "max": 1},
]
SUITES = {
    "suites/": "",
    "suites/notes.txt": suite(*_VALID_CONSTRAINTS),
    "suites/audio.json": suite(*_VALID_CONSTRAINTS, *_INVALID_CONSTRAINTS),
    "suites/audio.extra.json": suite(_VALID_CONSTRAINTS[0]),
    "suites/old/video.json": suite(*_INVALID_CONSTRAINTS, *_VALID_CONSTRAINTS[:5]),
    "suites/print.v2.json": suite(*_VALID_CONSTRAINTS),
    "suites/flat.json": suite(),
    "suites/cut.json": suite(*_VALID_CONSTRAINTS)[:-9],
    "suites/blank.json": "",
    "suites/trailing.json": suite(*_VALID_CONSTRAINTS) + " x",
    "suites/list.json": f"[{suite(*_VALID_CONSTRAINTS)}]",
    "suites/keyless.json": "{}",
    "suites/number_name.json": suite({"name": 5}),
    "suites/text_bound.json": suite({"min": "1"}),
    "suites/bare_column.json": suite({"columns": "row_id"}),
    "suites/null_entry.json": '{"constraints": [null]}',
}


@contextmanager
def unreadable(files: list[Path]) -> Iterator[None]:
    """Temporarily zero-fill files, preserving size and timestamps so that listings are unchanged."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def rewrite_files(transform: Callable[[bytes], bytes]) -> None:
        for file, (data, file_stat) in originals.items():
            file.write_bytes(transform(data))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(lambda data: bytes(len(data)))
    try:
        yield
    finally:
        rewrite_files(bytes)
