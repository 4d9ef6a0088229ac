"""Near-duplicate detection using 64-bit SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` bytes. The index maps each
(position, byte) to a posting list of fingerprints. Pairs are counted across those lists, kept as
candidates if they have that many matches, and then verified by exact Hamming distance.

A single global index would have only 2,048 posting lists and take quadratic work, so it is sharded. The
bytes are split into ``d + 2`` bands, and each pair of bands forms a shard key. Every near-duplicate pair
has two identical bands and so shares a shard. No pair is missed, and no stage collects all duplicates
of a text in one task.

Texts with no words have a fingerprint of zero and are matched like any other.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from adloom.llm.batches import (
    Ragged,
    slice_by_size,
    lower_ascii,
    ranges,
    split_words,
    make_text_udf,
)
from adloom.llm.components import connected_components
from adloom.llm.corpus import document_key, read_table, to_valid_utf8
from adloom.llm.skew import salted_left_join, with_salt
from adloom.schemas import BIGINT, build_schema
from adloom.storage.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK_SIZE = 256

_SEED = 42
_PAIRS_PER_BATCH = 1 << 19


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's fingerprint as a bigint. A text shorter than a shingle is treated as one shingle."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return make_text_udf(lambda: fingerprint_fn, build_schema(bits=BIGINT))(
        to_valid_utf8(text)
    )["bits"]


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the distinct pairs ``a`` < ``b`` of ``bits`` values at Hamming distance 1 to ``max_distance``.

    A shard with more than ``block_size`` fingerprints is split into blocks, and each pair of blocks
    is searched as a separate tile.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("eight bytes can be filtered for a distance of 0 to 6 bits")
    masks = _build_shard_masks(max_distance)
    exploded_masks = posexplode(lit(masks)).alias("route", "mask")
    shard_key = col("bits").bitwiseAND(col("mask")).alias("shard")
    sharded_df = (
        fingerprints_df.select("bits")
        .distinct()
        .select("bits", exploded_masks)
        .select("bits", "route", shard_key)
    )
    salted_df = with_salt(sharded_df, "bits")
    join_keys = ["route", "shard", "_salt"]
    shard_size = F.sum("count").over(Window.partitionBy("route", "shard")).alias("size")
    shard_sizes_df = (
        salted_df.groupBy(*join_keys).count().select(*join_keys, shard_size)
    )
    candidates_df = salted_df.join(shard_sizes_df.filter(col("size") > 1), join_keys)

    num_blocks = ceil(col("size") / block_size)
    own_block = col("own")
    other_block = col("other")
    blocked_df = candidates_df.withColumn(
        "own", pmod(xxhash64("bits", "route"), num_blocks)
    )
    replicated_df = blocked_df.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    tiles_df = replicated_df.groupBy(
        "route",
        "shard",
        least(own_block, other_block),
        greatest(own_block, other_block),
    ).agg(
        collect_list(when(own_block <= other_block, col("bits"))).alias("left"),
        collect_list(when(own_block >= other_block, col("bits"))).alias("right"),
        F.max(own_block == other_block).alias("diagonal"),
    )
    search_fn = partial(_search_tiles, masks=np.array(masks), max_distance=max_distance)
    return tiles_df.select("route", "diagonal", "left", "right").mapInArrow(
        search_fn, "a long, b long"
    )


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id``, the connected component's minimum id.

    A row with a null id is grouped like any other, but never supplies the ``component_id``.
    """
    hashed_df = materialize(
        docs_df.select("doc_id", simhash("text", shingle_words).alias("bits"))
    )
    min_ids_df = hashed_df.groupBy("bits").agg(F.min("doc_id").alias("first"))
    components_df = materialize(_with_component_roots(min_ids_df, max_distance))
    component_ids_df = components_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    labeled_df = salted_left_join(
        components_df, component_ids_df, "root", "bits"
    ).select("bits", "component_id")
    fingerprint = lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return salted_left_join(hashed_df, labeled_df, "bits", "doc_id").select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate group, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    rank = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("key")
    )
    hashed_df = docs_df.select(
        rank.alias("rank"), simhash("text", shingle_words).alias("bits")
    )
    min_ranks_df = materialize(
        hashed_df.groupBy("bits").agg(F.min("rank").alias("first"))
    )
    survivors_df = (
        _with_component_roots(min_ranks_df, max_distance)
        .groupBy("root")
        .agg(F.min("first")["key"].alias("key"))
    )
    keyed_df = docs_df.select(document_key().alias("key"), struct("*").alias("row"))
    # Duplicates are dropped before the shuffle. A semi join would be pushed below that step and send them to one task.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduplicated_df.join(survivors_df.select("key"), "key").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def _with_component_roots(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the connected component's minimum fingerprint, to rows with distinct ``bits``."""
    roots_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "bits")
    return distinct_df.join(roots_df, "bits", "left").withColumn(
        "root", coalesce("root", "bits")
    )


def _compute_fingerprints(texts: Ragged, shingle_words: int) -> dict[str, np.ndarray]:
    words, words_by_text = split_words(lower_ascii(texts))
    joined_words = np.insert(words.values, words.offsets[1:], ord(" ")).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)
    shingle_widths = np.minimum(words_by_text.lengths, shingle_words)
    shingle_counts = np.where(
        shingle_widths > 0, words_by_text.lengths - shingle_widths + 1, 0
    )
    first_words = ranges(words_by_text.offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(shingle_widths, shingle_counts)] - 1
    shingle_slices = map(slice, memoryview(starts), memoryview(ends))
    digests = map(
        xxhash.xxh64_intdigest,
        map(joined_words.__getitem__, shingle_slices),
        repeat(_SEED),
    )
    hashes = Ragged.of_lengths(
        np.fromiter(digests, np.uint64, len(first_words)), shingle_counts
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = hashes.sums((hashes.values >> bit & np.uint64(1)).view(np.int64))
        fingerprints |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return {"bits": fingerprints.view(np.int64)}


def _build_shard_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of bands, covering the bytes of both."""
    bands = np.array_split(np.arange(8), max_distance + 2)
    byte_masks = [
        np.isin(np.arange(8), np.concatenate(pair)) for pair in combinations(bands, 2)
    ]
    return [
        int((255 * byte_mask).astype(np.uint8).view(np.int64)[0])
        for byte_mask in byte_masks
    ]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], masks: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [
            batch[side].value_lengths().to_numpy().astype(np.int64)
            for side in ("left", "right")
        ]
        for batch_slice in slice_by_size(sizes[0] * sizes[1], _PAIRS_PER_BATCH):
            tiles = batch[batch_slice]
            left, right = (
                Ragged.of_lengths(tiles[side].flatten().to_numpy(), size[batch_slice])
                for side, size in zip(("left", "right"), sizes)
            )
            mask_ids = tiles["route"].to_numpy()
            is_diagonal = tiles["diagonal"].to_numpy(zero_copy_only=False)
            tile_ids, a, b = _filter_by_match_count(
                left, right, masks[mask_ids], 8 - max_distance
            )
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                (a < b) | ~is_diagonal[tile_ids]
            )
            # A pair can appear in several shards. Emit it only from the first to avoid duplicates.
            shares_shard = (a ^ b)[:, None] & masks == 0
            is_match &= shares_shard.any(axis=1) & (
                shares_shard.argmax(axis=1) == mask_ids[tile_ids]
            )
            yield pa.record_batch(
                {"a": np.minimum(a, b)[is_match], "b": np.maximum(a, b)[is_match]}
            )


def _filter_by_match_count(
    left: Ragged, right: Ragged, masks: np.ndarray, min_matches: int
) -> tuple[np.ndarray, ...]:
    """Return the tile index and both fingerprints of pairs that match in at least ``min_matches`` byte positions.

    All members of a tile share its masked bytes, so those count as matches without being indexed. If they
    alone reach ``min_matches``, one is indexed anyway so that every qualifying pair shares a posting list.
    """
    is_masked = masks.view(np.uint8).reshape(-1, 8) > 0
    is_indexed = ~is_masked
    is_indexed[np.arange(len(masks)), is_masked.argmax(axis=1)] = (
        is_masked.sum(axis=1) >= min_matches
    )

    def build_postings(side: Ragged) -> tuple[np.ndarray, np.ndarray]:
        tile_ids = side.owners()
        members, positions = np.nonzero(is_indexed[tile_ids])
        terms = (tile_ids[members] * 8 + positions) * 256 + side.values.view(np.uint8)[
            members * 8 + positions
        ]
        order = terms.argsort()
        return terms[order], members[order]

    (left_terms, left_members), (right_terms, right_members) = build_postings(
        left
    ), build_postings(right)
    starts = np.searchsorted(right_terms, left_terms)
    lengths = np.searchsorted(right_terms, left_terms, "right") - starts
    pair_keys = (
        np.repeat(left_members, lengths) * len(right.values)
        + right_members[ranges(starts, lengths)]
    )
    unique_pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left_indices, right_indices = np.divmod(unique_pairs, max(len(right.values), 1))
    tile_ids = left.owners()[left_indices]
    is_candidate = match_counts + (~is_indexed).sum(axis=1)[tile_ids] >= min_matches
    return (
        tile_ids[is_candidate],
        left.values[left_indices[is_candidate]],
        right.values[right_indices[is_candidate]],
    )
