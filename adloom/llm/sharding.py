"""Size-balanced sharding using a fixed set of virtual slots.

Each record hashes to one of thousands of slots, independently of the rest of the corpus. A persisted,
versioned map assigns each slot to a shard. Rebalancing updates that map, so only records in reassigned
slots have to move. Planning needs only one total per slot, regardless of corpus size.

A record's size is the byte length of its text (zero if null) plus a fixed overhead. Its slot is a hash of
both id and text, so duplicate texts spread across all shards, as do rows with null or duplicate ids. Rows
with the same id and text share a slot, and each gets its own position. Empty input produces no rows.
"""

import heapq
import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from adloom.llm.corpus import read_table, stored
from adloom.llm.skew import with_group_position
from adloom.sinks.datasets import write_partitioned_dataset
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace

VIRTUAL_SLOTS = 16_384
RECORD_OVERHEAD = 16

_NO_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``owners`` holds the shard of each virtual slot."""

    version: int
    shards: int
    owners: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a version from ``root``, the latest by default. Return None if it does not exist."""
        fs = FileSystemClient(spark)
        paths = fs.glob(f"{root}/{'*' if version is None else f'{version:08d}'}.json")
        return cls(**json.loads(fs.read_note(paths[-1]))) if paths else None

    def save(self, spark: SparkSession, root: str) -> None:
        """Write this version atomically. Existing versions are never overwritten."""
        if SlotMap.load(spark, root, self.version):
            raise FileExistsError(f"{root} already holds version {self.version}")
        FileSystemClient(spark).write_note(
            f"{root}/{self.version:08d}.json", json.dumps(asdict(self))
        )


def measure(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` and ``text_crc32``, materialized so texts are read once."""
    size = octet_length(_text_bytes()).cast("long") + RECORD_OVERHEAD
    return stored(
        docs_df.select(
            "doc_id", size.alias("size"), crc32(_text_bytes()).alias("text_crc32")
        )
    )


def rebalance(
    records_df: DataFrame,
    root: str,
    shards: int,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the slot map at ``root`` across ``shards`` shards and return it.

    ``records_df`` is the output of ``measure``. Slots are reassigned until shard sizes differ by at most
    ``tolerance`` times their mean, or no single move improves the balance. A changed map is saved as the
    next version. ``slots`` applies only to the first version. For a tolerance t, allow about 1 / t slots
    per shard.
    """
    spark = records_df.sparkSession
    current_map = SlotMap.load(spark, root) or SlotMap(0, 0, [_NO_SHARD] * slots)
    owners = np.array(current_map.owners)
    if not 0 < shards <= len(owners):
        raise ValueError(f"{len(owners)} slots can fill from 1 to {len(owners)} shards")
    slot_col = _virtual_slot(col("text_crc32"), len(owners))
    slot_sizes = np.zeros(len(owners), np.int64)
    for slot, size in records_df.groupBy(slot_col).sum("size").collect():
        slot_sizes[slot] = size

    if shards != current_map.shards:
        _assign_unowned_slots(owners, slot_sizes, shards)
    _rebalance_slots(owners, slot_sizes, shards, tolerance * slot_sizes.sum() / shards)
    if (shards, owners.tolist()) == (current_map.shards, current_map.owners):
        return current_map
    updated_map = SlotMap(current_map.version + 1, shards, owners.tolist())
    updated_map.save(spark, root)
    return updated_map


def assign_shards(records_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based in-shard ``position`` to measured records."""
    routed_df = _route_to_shards(records_df, col("text_crc32"), slot_map).select(
        "row.*", "virtual_slot", "shard"
    )
    return with_group_position(
        routed_df, "shard", "virtual_slot", *records_df.columns
    ).drop("group_size", "group_id")


def find_moved_records(
    records_df: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the measured records whose shard differs between two maps, with ``old_shard`` and ``shard``."""
    before_df = _route_to_shards(records_df, col("text_crc32"), old_map).select(
        "row.*", col("shard").alias("old_shard")
    )
    after_df = _route_to_shards(before_df, col("text_crc32"), new_map).select(
        "row.*", "shard"
    )
    return after_df.filter(col("old_shard") != col("shard"))


def write_shards(docs_df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents with all columns, partitioned by ``shard``. An existing ``shard`` column is replaced."""
    routed_df = _route_to_shards(docs_df.drop("shard"), crc32(_text_bytes()), slot_map)
    write_partitioned_dataset(routed_df.select("row.*", "shard"), path, ["shard"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards of near-equal byte size. ``slot`` is the position within the shard."""
    records_df = measure(read_table(spark, data_dir, "documents"))
    slot_map = rebalance(records_df, Workspace(spark).path("slot_maps"), shards=40)
    return assign_shards(records_df, slot_map).select(
        *records_df.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _virtual_slot(text_crc32: Column, slots: int) -> Column:
    # Cast the id to string so its hash does not depend on the column's integer type.
    return pmod(xxhash64(col("doc_id").cast("string"), text_crc32), slots).alias(
        "virtual_slot"
    )


def _route_to_shards(df: DataFrame, text_crc32: Column, slot_map: SlotMap) -> DataFrame:
    """Return each ``row`` as a struct with its ``virtual_slot`` and ``shard``. Slot count bounds the broadcast."""
    slots = len(slot_map.owners)
    shard_lookup = pa.table(
        {
            "virtual_slot": np.arange(slots),
            "shard": pa.array(slot_map.owners, pa.int32()),
        }
    )
    slotted_df = df.select(struct("*").alias("row"), _virtual_slot(text_crc32, slots))
    return slotted_df.join(
        broadcast(df.sparkSession.createDataFrame(shard_lookup)), "virtual_slot"
    )


def _compute_shard_loads(
    owners: np.ndarray, slot_sizes: np.ndarray, shards: int
) -> np.ndarray:
    loads = np.zeros(shards, np.int64)
    np.add.at(loads, owners, slot_sizes)
    return loads


def _assign_unowned_slots(
    owners: np.ndarray, slot_sizes: np.ndarray, shards: int
) -> None:
    """Assign unowned slots, largest first, to the least loaded shard. Empty slots are assigned round-robin."""
    owners[slot_sizes == 0] = np.arange(np.count_nonzero(slot_sizes == 0)) % shards
    is_assigned = (owners != _NO_SHARD) & (owners < shards)
    load_heap = sorted(
        zip(
            _compute_shard_loads(
                owners[is_assigned], slot_sizes[is_assigned], shards
            ).tolist(),
            range(shards),
        )
    )
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_sizes[slot]
    ):
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], owners[slot]))


def _rebalance_slots(
    owners: np.ndarray, slot_sizes: np.ndarray, shards: int, max_gap: float
) -> None:
    """Move slots from the most loaded eligible shard to the least loaded. Each move reduces their load gap."""
    loads = _compute_shard_loads(owners, slot_sizes, shards)
    while True:
        gaps = loads[owners] - loads.min()
        movable = np.flatnonzero(
            (gaps > max_gap) & (slot_sizes > 0) & (slot_sizes < gaps)
        )
        if not len(movable):
            return
        candidates = movable[gaps[movable] == gaps[movable].max()]
        slot = candidates[
            np.abs(2 * slot_sizes[candidates] - gaps[candidates]).argmin()
        ]
        target_shard = loads.argmin()
        loads[owners[slot]] -= slot_sizes[slot]
        loads[target_shard] += slot_sizes[slot]
        owners[slot] = target_shard
