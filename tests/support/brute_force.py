"""Unoptimized pure-Python reference implementations of the jobs that cannot be expressed in SQL."""

import hashlib
import io
import json
import re
import statistics
import zipfile
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from adloom.schemas import ACTION_SCHEMA, CHANNEL_FACTS_SCHEMA

NUMERIC_COLUMNS = ("action_id", "user_id", "spot_id", "revenue_cents")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def archives(files: list[dict]) -> list[dict]:
    return [
        f
        for f in files
        if f["path"].startswith("inbox/actions_") and f["path"].endswith("zip")
    ]


def unzip(content: bytes) -> dict[str, bytes] | None:
    """Return member contents keyed by name, or None if any part of the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            (entry.filename, archive.read(entry)) for entry in archive.infolist()
        ]
    except Exception:
        return None
    return {name: data for name, data in entries if not name.endswith("/")}


def split_line(line: str) -> list[str] | None:
    """Split a CSV line into fields with a state machine, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def _parse_field(column: str, text: str):
    if not text:
        return None
    if column in NUMERIC_COLUMNS:
        if not re.fullmatch("-?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)
    if column == "action_ts":
        timestamp = datetime.fromisoformat(text)
        if str(timestamp) != text or len(text) != 19:
            raise ValueError(text)
        return timestamp
    return text


def validate_line(header: str, line: str) -> tuple[str | None, tuple | None]:
    """Return ``(reason, None)`` for a rejected line, or ``(None, values)`` with the action date appended."""
    columns = split_line(header)
    fields = split_line(line)
    if fields is None or len(fields) != len(columns):
        return "bad_shape", None
    try:
        values = [
            _parse_field(c, fields[columns.index(c)]) if c in columns else None
            for c in ACTION_SCHEMA.names
        ]
    except ValueError:
        return "bad_value", None
    if values[0] is None or values[1] is None:
        return "missing_key", None
    return None, (*values, values[1].date())


def action_files(
    files: list[dict],
) -> Iterator[tuple[dict, str, list[tuple[int, str]]]]:
    """Yield the archive, member name and numbered non-empty lines of each action CSV file."""
    for file in archives(files):
        for member, data in (unzip(file["content"]) or {}).items():
            if member.endswith(".csv"):
                lines = re.split("\r?\n", data.decode("utf-8-sig", "replace"))
                yield file, member, [
                    (n, line) for n, line in enumerate(lines, 1) if line
                ]


def parse_data_lines(files: list[dict]) -> list[dict]:
    parsed_lines = []
    for file, member, lines in action_files(files):
        for line_no, line in lines[1:]:
            reason, values = validate_line(lines[0][1], line)
            origin = (file["path"], member, line_no)
            parsed_lines.append(
                {
                    **file,
                    "origin": origin,
                    "line": line,
                    "reason": reason,
                    "values": values,
                }
            )
    return parsed_lines


def valid_lines(files: list[dict]) -> list[dict]:
    return [line for line in parse_data_lines(files) if line["reason"] is None]


def parse_suite(text: str) -> list[dict] | None:
    """Return a suite's constraints without null or unknown fields, or None if it cannot be parsed."""
    field_types = {"name": [str], "kind": [str], "predicate": [str], "columns": [list]}
    field_types |= {"min": [int, float], "max": [int, float]}
    try:
        raw_constraints = json.loads(text)["constraints"]
        constraints = [
            {k: v for k, v in c.items() if k in field_types and v is not None}
            for c in raw_constraints
        ]
    except (ValueError, KeyError, TypeError, AttributeError):
        return None
    has_valid_types = all(
        type(value) in field_types[key] for c in constraints for key, value in c.items()
    )
    return constraints if has_valid_types else None


def suites(files: list[dict]) -> Iterator[tuple[str, str, list[dict] | None]]:
    for file in files:
        if file["path"].endswith(".json"):
            channel = file["path"].split("/")[-1].split(".")[0]
            yield file["path"], channel, parse_suite(file["content"])


def evaluate_row_constraint(constraint: dict, rows: list[dict]) -> list[bool] | None:
    """Return whether each row passes a row-level constraint, or None if it cannot be evaluated."""
    kind = constraint.get("kind")
    columns = constraint.get("columns", [])
    if kind == "completeness" and columns and columns[0] in CHANNEL_FACTS_SCHEMA.names:
        return [row[columns[0]] is not None for row in rows]
    if (
        kind == "uniqueness"
        and columns
        and set(columns) <= set(CHANNEL_FACTS_SCHEMA.names)
    ):
        keys = [tuple(row[name] for name in columns) for row in rows]
        counts = Counter(keys)
        return [counts[key] == 1 for key in keys]
    if kind == "compliance" and "predicate" in constraint:
        table = duckdb.from_arrow(
            pa.Table.from_pylist(rows, to_arrow_schema(CHANNEL_FACTS_SCHEMA))
        )
        try:
            table.filter(constraint["predicate"]).fetchall()
            return [
                value is True
                for (value,) in table.project(constraint["predicate"]).fetchall()
            ]
        except duckdb.Error:
            return None
    return None


def verdict(constraint: dict, rows: list[dict]) -> tuple[float | None, str]:
    """Evaluate a constraint on the given rows and return its metric and status."""
    kind = constraint.get("kind")
    column = (constraint.get("columns") or [None])[0]
    agg_funcs = {
        "min": min,
        "max": max,
        "mean": statistics.fmean,
        "stddev": statistics.pstdev,
    }
    values = [row[column] for row in rows if row.get(column) is not None]
    metric = None
    if kind == "size":
        metric = float(len(rows))
    elif kind == "distinct_count" and column in CHANNEL_FACTS_SCHEMA.names:
        metric = float(len(set(values)))
    elif kind in agg_funcs and values and isinstance(values[0], int):
        metric = float(agg_funcs[kind](values))
    elif pass_flags := evaluate_row_constraint(constraint, rows):
        metric = sum(pass_flags) / len(pass_flags)
    in_bounds = metric is not None and constraint.get(
        "min", metric
    ) <= metric <= constraint.get("max", metric)
    return metric, "Success" if in_bounds else "Failure"
