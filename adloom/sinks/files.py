"""Write, copy and move individual files in parallel on executors.

Every operation is idempotent, because Spark retries the tasks of a lost executor.
"""

import shutil
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adloom.operators.tasks import spread, spread_thinly
from adloom.schemas import STRING, build_schema
from adloom.storage.objects import BUFFER_BYTES, Store, map_files


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``root``, skipping folder markers."""
    store = Store.at(files.sparkSession, root)

    def write_file(file: dict) -> None:
        with store.create(file["path"]) as stream:
            stream.write(file["content"])

    regular_files = files.filter(~col("path").endswith("/"))
    _for_each_file(spread(regular_files.select("path", "content"), "path"), write_file)


def copy_files(plan: DataFrame, source_root: str, target_root: str) -> None:
    """Copy each ``path`` under ``source_root`` to its ``target`` under ``target_root``, in any store."""
    source, target = (
        Store.at(plan.sparkSession, root) for root in (source_root, target_root)
    )

    def copy_file(file: dict) -> None:
        with source.open(file["path"]) as src, target.create(file["target"]) as dst:
            shutil.copyfileobj(src, dst, BUFFER_BYTES)

    _for_each_file(spread(plan.select("path", "target"), "path"), copy_file)


def concatenate_files(
    plan: DataFrame, source_root: str, target_root: str, header: bytes
) -> None:
    """Write each ``target`` as ``header`` followed by the bytes of the files in its ``parts``."""
    source, target = (
        Store.at(plan.sparkSession, root) for root in (source_root, target_root)
    )

    def concatenate_parts(file: dict) -> None:
        with target.create(file["target"]) as dst:
            dst.write(header)
            for part in file["parts"]:
                with source.open(part) as src:
                    shutil.copyfileobj(src, dst, BUFFER_BYTES)

    _for_each_file(plan.select("target", "parts"), concatenate_parts)


def move_files(plan: DataFrame, source_root: str, target_root: str) -> None:
    """Move each ``path`` under ``source_root`` to its ``target`` under ``target_root`` in the same store.

    A file is skipped if its ``size_bytes`` or ``modified_at`` has changed since the plan was built.
    Files are never overwritten: if the target exists, the incoming file is moved under 'repeats/'.
    """
    source, target = (
        Store.at(plan.sparkSession, root) for root in (source_root, target_root)
    )
    if not source.system.equals(target.system):
        raise ValueError(f"{source_root} and {target_root} are in different stores")

    def move_file(file: dict) -> None:
        key = file.pop("target")
        source_info, target_info = source.system.get_file_info(
            [source.locate(file["path"]), target.locate(key)]
        )
        if source_info.is_file and _is_same_file(source.describe(source_info), file):
            unique_key = (
                f"repeats/{uuid.uuid4().hex}/{key}" if target_info.is_file else key
            )
            target.move_in(source_info.path, unique_key)

    moves = plan.select("path", "size_bytes", "modified_at", "target")
    # Cross-directory renames within a mount are serialized on each host, so limit parallelism there.
    _for_each_file(
        (spread_thinly if source.is_mounted else spread)(moves, "path"), move_file
    )


def rename_files(plan: DataFrame, source_root: str, target_root: str) -> None:
    """Rename each ``path`` under ``source_root`` to its ``target`` under ``target_root``.

    Files already renamed by a previous attempt are skipped.
    """
    source, target = (
        Store.at(plan.sparkSession, root) for root in (source_root, target_root)
    )

    def rename_file(file: dict) -> None:
        source_info = source.system.get_file_info(source.locate(file["path"]))
        if source_info.is_file:
            target.move_in(source_info.path, file["target"])

    _for_each_file(plan.select("path", "target"), rename_file)


def _is_same_file(actual: dict, expected: dict) -> bool:
    # Hadoop reports modification times with only millisecond precision.
    mtime_diff = abs((actual["modified_at"] - expected["modified_at"]).total_seconds())
    return actual["size_bytes"] == expected["size_bytes"] and mtime_diff <= 0.001


def _for_each_file(files: DataFrame, func: Callable[[dict], None]) -> None:
    def process_file(file: dict) -> list[dict]:
        func(file)
        return []

    map_files(files, process_file, build_schema(path=STRING)).write.format("noop").mode(
        "append"
    ).save()
