"""Tests for partition pruning in lake upserts, including after other jobs modify the lake."""

from pathlib import Path

import pytest

from adloom.operators.promotion import upsert_lake
from adloom.schemas import BIGINT, STRING, build_schema
from adloom.sinks import lake_index
from adloom.sinks.datasets import retire_partition, write_partitions
from adloom.sinks.lake_index import LakeIndex
from adloom.sources.tables import read_dataset
from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.stops import stopping
from tests.test_daily_tables import ROW_SCHEMA, make_df, row


def days(*offsets: int | None) -> set:
    return {row(0, offset)[2] for offset in offsets}


def build_indexed_lake(spark, root: str, rows: list[tuple], keys=("id",)) -> LakeIndex:
    write_partitions(make_df(spark, rows), root, ["day"])
    index = LakeIndex(root, ROW_SCHEMA, keys, "day")
    assert set(index.refresh(spark)) == {day for *_, day in rows}
    return index


def get_candidate_days(spark, index: LakeIndex, row_id: int) -> set:
    return {
        day
        for *_, day in collect_tuples(
            index.rows_that_may_match(make_df(spark, [row(row_id, 9)]))
        )
    }


@pytest.mark.parametrize("keys", [["id"], ["id", "name"]])
def test_upsert_reads_only_candidate_partitions(spark, root, keys):
    existing_rows = [
        *(row(n, n % 4) for n in range(400)),
        row(-1, None),
        (None, None, row(0, 7)[2]),
    ]
    index = build_indexed_lake(spark, root, existing_rows, keys)
    # Temporarily corrupt the files in every partition except the one containing the staged key.
    files = [
        file
        for file in Path(root).glob("day=*/*.parquet")
        if file.parent.name != "day=2021-01-03"
    ]
    with made_up.unreadable(files):
        assert set(
            upsert_lake(make_df(spark, [row(202, 20)]), root, keys, "day")
        ) == days(2, 20)
    assert len(files) == 5 and index.refresh(spark) == []
    assert_same_rows(
        read_dataset(spark, root, ROW_SCHEMA),
        [*(r for r in existing_rows if r[0] != 202), row(202, 20)],
    )


def test_externally_modified_partitions_are_scanned_then_reindexed(spark, root):
    index = build_indexed_lake(spark, root, [row(n, n) for n in range(4)])
    # Add a file to one partition, overwrite a file in place in another, create a third and retire a fourth.
    (replaced_file,) = Path(root).glob("day=2021-01-02/*.parquet")
    replaced_file.with_name(f".{replaced_file.name}.crc").unlink()
    for file in (f"{root}/day=2021-01-01/late.parquet", replaced_file):
        made_up.write_rows(file, [{"id": 77}], build_schema(id=BIGINT, name=STRING))
    write_partitions(make_df(spark, [row(78, None)]), root, ["day"])
    retire_partition(spark, root, "day", row(0, 2)[2])

    assert (
        get_candidate_days(spark, index, 77)
        == set(index.refresh(spark))
        == days(0, 1, None)
    )
    assert get_candidate_days(spark, index, 77) == days(0, 1)
    assert get_candidate_days(spark, index, 78) == days(None)


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the ranges", "before the stamps"]
)
def test_interrupted_refresh_causes_no_false_negatives(spark, root, after):
    index = build_indexed_lake(spark, root, [row(1, 0), row(2, 1)])
    write_partitions(make_df(spark, [row(9000, 1)]), root, ["day"])
    with stopping(lake_index, "write_partitions", after=after):
        index.refresh(spark)
    assert get_candidate_days(spark, index, 9000) == days(1)


def test_empty_upsert_into_missing_lake_creates_no_index(spark, root):
    assert upsert_lake(make_df(spark, []), root, ["id"], "day") == []
    assert not Path(root).exists()
