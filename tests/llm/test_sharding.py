"""Test virtual-slot sharding: shard balance, record positions and data movement during rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from adloom.llm import sharding
from adloom.llm.sharding import (
    SlotMap,
    measure,
    find_moved_records,
    assign_shards,
    rebalance,
)
from tests.llm.made_up import make_edge_case_rows
from tests.support.compare import (
    assert_same_rows,
    read_input_records,
    records,
    collect_tuples,
)


def measured(doc_id: int | None, text: str | None) -> tuple:
    text_bytes = (text or "").encode()
    return doc_id, len(text_bytes) + 16, zlib.crc32(text_bytes)


def shard_bytes(assignments: list[dict], position_col: str = "position") -> Counter:
    """Return total bytes per shard, asserting that each shard's positions are contiguous from zero."""
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in assignments:
        sizes[row["shard"]] += row["size"]
        positions_by_shard[row["shard"]].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return sizes


def assert_shards_balanced(sizes: Counter, num_shards: int) -> None:
    assert set(sizes) == set(range(num_shards))
    assert (
        max(sizes.values()) - min(sizes.values()) <= 0.01 * sizes.total() / num_shards
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return record sizes and checksums for a corpus in which a third of the rows have the same text."""
    text = when(col("id") % 3 == 0, "copy " * 40).otherwise(
        repeat(lit("x"), col("id") % 997)
    )
    return measure(
        spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    )


def test_shards_are_balanced_on_sample_data(spark, sample_dir):
    assignments = records(sharding.document_shards(spark, sample_dir))
    expected = [
        measured(row["doc_id"], row["text"])
        for row in read_input_records(sample_dir, "documents")
    ]
    assert_same_rows([tuple(row.values())[:3] for row in assignments], expected)
    assert {(row["law"], row["grown_shard"]) for row in assignments} == {
        ("bytes", None)
    }
    assert_shards_balanced(shard_bytes(assignments, "slot"), 40)


@pytest.mark.parametrize("shards", [41, 39])
def test_resharding_moves_about_one_shard_of_data(spark, corpus, root, shards):
    old_map = rebalance(corpus, root, 40)
    new_map = rebalance(corpus, root, shards)
    assert (
        SlotMap.load(spark, root, 1),
        SlotMap.load(spark, root),
        new_map.version,
    ) == (old_map, new_map, 2)
    old_rows, new_rows = (
        records(assign_shards(corpus, slot_map)) for slot_map in (old_map, new_map)
    )
    assert_shards_balanced(shard_bytes(old_rows), 40)
    assert_shards_balanced(shard_bytes(new_rows), shards)

    old_rows_by_id = {row["doc_id"]: row for row in old_rows}
    assert all(
        row["virtual_slot"] == old_rows_by_id[row["doc_id"]]["virtual_slot"]
        for row in new_rows
    )
    moved_rows = [
        row
        for row in new_rows
        if row["shard"] != old_rows_by_id[row["doc_id"]]["shard"]
    ]
    assert (
        sum(row["size"] for row in moved_rows)
        < 1.3 * shard_bytes(new_rows).total() / 40
    )
    expected = [
        (row["doc_id"], old_rows_by_id[row["doc_id"]]["shard"], row["shard"])
        for row in moved_rows
    ]
    assert_same_rows(
        find_moved_records(corpus, old_map, new_map).select(
            "doc_id", "old_shard", "shard"
        ),
        expected,
    )


def test_slot_map_version_increments_only_on_corpus_drift(spark, corpus, root):
    half_corpus_df = corpus.filter(col("doc_id") % 2 == 0)
    initial_map = rebalance(half_corpus_df, root, 10, slots=2048)
    assert rebalance(half_corpus_df, root, 10) == initial_map
    updated_map = rebalance(corpus, root, 10)
    num_reassigned_slots = sum(
        old != new
        for old, new in zip(initial_map.owners, updated_map.owners, strict=True)
    )
    assert updated_map.version == 2 and 0 < num_reassigned_slots < 40
    assert_shards_balanced(shard_bytes(records(assign_shards(corpus, updated_map))), 10)
    with pytest.raises(FileExistsError):
        initial_map.save(spark, root)
    with pytest.raises(ValueError, match="from 1 to 2048 shards"):
        rebalance(corpus, root, 2049)


def test_edge_case_rows_are_written_to_their_assigned_shards(spark, odd_docs, root):
    sizes_df = measure(odd_docs)
    slot_map = rebalance(sizes_df, f"{root}/maps", 4)
    assignments = records(assign_shards(sizes_df, slot_map))
    assert_same_rows(
        [tuple(row.values())[:3] for row in assignments],
        [measured(*row[:2]) for row in make_edge_case_rows()],
    )
    assert max(shard_bytes(assignments).values()) == max(
        row["size"] for row in assignments
    )

    sharding.write_shards(
        odd_docs.withColumn("shard", lit("extra")), slot_map, f"{root}/shards"
    )
    written_rows = collect_tuples(spark.read.parquet(f"{root}/shards"))
    assert_same_rows([row[:-1] for row in written_rows], make_edge_case_rows())
    expected = [(*tuple(row.values())[:3], row["shard"]) for row in assignments]
    assert_same_rows([(*measured(*row[:2]), row[-1]) for row in written_rows], expected)


def test_empty_table_distributes_slots_evenly(no_docs, root):
    empty_df = measure(no_docs)
    slot_map = rebalance(empty_df, root, 4)
    assert assign_shards(empty_df, slot_map).count() == 0
    assert set(Counter(slot_map.owners).values()) == {sharding.VIRTUAL_SLOTS // 4}
