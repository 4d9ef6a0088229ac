"""Dated CSV files for a partner: ``<root>/<run date>/<run date><suffix>``.

The partner expects one file per date. Tasks write the lines to part files in parallel, and the parts
are then streamed into a single file, which is published atomically with no sidecar files.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from adloom.functions.delimited import format_partner_line
from adloom.schemas import STRING, build_schema
from adloom.sinks.datasets import write_partitioned_dataset
from adloom.sinks.files import concatenate_files
from adloom.sources.tables import create_local_df
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import scratch_folder

_CONCAT_PLAN_SCHEMA = build_schema(target=STRING, parts=ArrayType(STRING))


def dated_key(run_date: date, suffix: str) -> str:
    """Return the key of a run date's file, relative to the output root."""
    return f"{run_date}/{run_date}{suffix}"


def write_feed(
    df: DataFrame,
    root: str,
    run_date: date,
    suffix: str,
    preamble: Sequence[str],
    order_by: Sequence[str] = (),
) -> str:
    """Overwrite the file for ``run_date`` with the preamble and data rows, and return its path."""
    spark = df.sparkSession
    key = dated_key(run_date, suffix)
    ordered_df = df.orderBy(*order_by) if order_by else df
    with scratch_folder(spark) as staging_path:
        ordered_df.select(
            format_partner_line(df[name] for name in df.columns)
        ).write.text(staging_path)
        _concatenate_parts(
            spark,
            staging_path,
            {key: _list_part_files(spark, staging_path, "part-*")},
            root,
            preamble,
        )
    return f"{root}/{key}"


def write_dated_csv(df: DataFrame, root: str, run_date: date, suffix: str) -> str:
    """Overwrite the file for ``run_date`` with data rows only, without a header or preamble."""
    return write_feed(df, root, run_date, suffix, preamble=())


def write_feeds(
    df: DataFrame,
    root: str,
    suffix: str,
    preamble: Sequence[str],
    required_dates: Iterable[date] = (),
) -> None:
    """Overwrite the files for every ``run_date`` in ``df`` and all ``required_dates`` in one pass."""
    spark = df.sparkSession
    line = format_partner_line(df[name] for name in df.columns if name != "run_date")
    parts_by_key = {dated_key(run_date, suffix): [] for run_date in required_dates}
    with scratch_folder(spark) as staging_path:
        write_partitioned_dataset(
            df.select("run_date", line), staging_path, ["run_date"], "text"
        )
        for part in _list_part_files(spark, staging_path, "run_date=*/part-*"):
            run_date = date.fromisoformat(
                part.removeprefix("run_date=").partition("/")[0]
            )
            parts_by_key.setdefault(dated_key(run_date, suffix), []).append(part)
        _concatenate_parts(spark, staging_path, parts_by_key, root, preamble)


def _list_part_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List part files in task order, sorting by length first because task numbers vary in width."""
    keys = [
        part.removeprefix(f"{folder}/")
        for part in FileSystemClient(spark).glob(f"{folder}/{pattern}")
    ]
    return sorted(keys, key=lambda key: (len(key), key))


def _concatenate_parts(
    spark: SparkSession,
    staging_path: str,
    parts_by_key: Mapping[str, list[str]],
    root: str,
    preamble: Sequence[str],
) -> None:
    plan = create_local_df(
        spark,
        ({"target": key, "parts": parts} for key, parts in parts_by_key.items()),
        _CONCAT_PLAN_SCHEMA,
    )
    concatenate_files(
        plan, staging_path, root, "".join(f"{line}\n" for line in preamble).encode()
    )
