"""Byte-level BPE encoding and decoding using a table of merge ranks.

Each match of the pre-tokenization pattern (a piece) starts as one token per byte. A segment tree over
its byte positions tracks the minimum (rank, position) of all adjacent pairs, so the root is always the
leftmost lowest-ranked pair. A merge updates three leaves: the preceding pair, the merged position and
the removed position. Encoding a piece of n bytes therefore takes O(n log n), even for very long pieces.

Token IDs are stored as little-endian unsigned 32-bit integers in a binary column, the format that
training jobs memory-map. Null text yields no IDs, and special tokens are encoded as ordinary text.
"""

import base64
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, sha2, substring

from adloom.llm.batches import Ragged, make_text_udf
from adloom.llm.corpus import read_table, tokenizer_path, to_valid_utf8
from adloom.llm.segments import TOKEN_ID_DTYPE, SegmentCache
from adloom.schemas import BIGINT, BINARY, build_schema

# Pre-tokenization pattern that the public byte-level vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 1 << 24
_MAX_TREE_CELLS = 1 << 17
_SMALL_BATCH_PIECES = 24


@dataclass(frozen=True)
class Ranks:
    """BPE vocabulary and merge table.

    ``tokens`` holds the bytes of each token ID, which is also its rank. ``pairs`` holds every mergeable
    pair, encoded as left ID * vocabulary size + right ID, and ``joined`` holds the matching merged IDs.
    """

    tokens: Ragged
    pairs: np.ndarray
    joined: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "Ranks":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.of(
            {base64.b64decode(b"".join(token)): int(rank) for *token, rank in lines}
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Ranks":
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= _NO_RANK
        ):
            raise ValueError(
                f"every byte needs a rank, and all ranks must be below {_NO_RANK}"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [
            token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)
        ]
        merges = {
            ranks[token[:split]] * len(tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs, merged_ids = (
            np.fromiter(values, np.int64) for values in (merges, merges.values())
        )
        return cls(Ragged.of_arrow(pa.array(tokens, pa.binary())), pairs, merged_ids)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token IDs to bytes. Unknown IDs decode to empty bytes."""
        tokens = pa.concat_arrays(
            [self.tokens.as_binary(), pa.array([b""], pa.large_binary())]
        )
        token_bytes = Ragged.of_arrow(
            tokens.take(np.minimum(ids.values, len(self.tokens)))
        )
        return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])


def encode_text(ranks: Ranks, text: Column | str = "text") -> Column:
    """Encode a text column as packed token IDs."""

    def init_task():
        cache = SegmentCache(BpeEncoder(ranks).encode)
        return lambda texts: {"ids": cache.encode(texts).as_binary()}

    return make_text_udf(init_task, build_schema(ids=BINARY), 4 << 20)(
        to_valid_utf8(text)
    )["ids"]


def decoded(ranks: Ranks, ids: Column | str = "ids") -> Column:
    """Decode packed token IDs to bytes. Null is treated as empty, and a trailing partial ID is ignored."""

    def decode(packed: Ragged) -> dict:
        rows = Ragged(
            np.frombuffer(packed.values, TOKEN_ID_DTYPE),
            packed.offsets // TOKEN_ID_DTYPE.itemsize,
        )
        return {"bytes": ranks.decode(rows).as_binary()}

    raw_ids = coalesce(ids, lit(b""))
    aligned_ids = substring(
        raw_ids, 1, length(raw_ids) - length(raw_ids) % TOKEN_ID_DTYPE.itemsize
    )
    return make_text_udf(lambda: decode, build_schema(bytes=BINARY))(aligned_ids)[
        "bytes"
    ]


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id`` and the encoded ``ids`` for each document."""
    return docs.select("doc_id", encode_text(ranks).alias("ids"))


def round_trip_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode documents in a single Python UDF, returning ``doc_id``, ``ids`` and ``decoded``."""

    def init_task():
        cache = SegmentCache(BpeEncoder(ranks).encode)

        def round_trip(texts: Ragged) -> dict:
            ids = cache.encode(texts)
            return {"ids": ids.as_binary(), "decoded": ranks.decode(ids).as_binary()}

        return round_trip

    result = make_text_udf(
        init_task, build_schema(ids=BINARY, decoded=BINARY), 4 << 20
    )(to_valid_utf8())
    return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning token counts and SHA-256 digests for auditing."""
    ranks = Ranks.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return round_trip_documents(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast(BIGINT).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


class BpeEncoder:
    """Rank-based BPE encoder. Pieces of similar length are batched, with one segment tree per piece."""

    def __init__(self, ranks: Ranks):
        self._tokens = ranks.tokens.as_binary()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pairs = pd.Index(ranks.pairs)
        self._joined = np.append(ranks.joined, _NO_RANK)
        self._joins = dict(zip(ranks.pairs.tolist(), ranks.joined.tolist()))
        self._byte_ids = self._whole_tokens(
            pa.array([bytes([byte]) for byte in range(256)])
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs for each string."""
        matches = pa.array(
            chain.from_iterable(map(self._split, texts.to_pylist())), pa.large_string()
        )
        dict_encoded = matches.cast(pa.large_binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        match_offsets = np.searchsorted(
            Ragged.of_arrow(matches).offsets, Ragged.of_arrow(texts).offsets
        )
        return Ragged(ids.values, ids.offsets[match_offsets])

    def _encode_pieces(self, array: pa.Array) -> Ragged:
        """Encode pieces, skipping merges for those in the vocabulary. Unused positions hold -1 until dropped."""
        pieces = Ragged.of_arrow(array)
        vocab_ids = self._whole_tokens(array)
        ids = np.where(
            np.repeat(vocab_ids >= 0, pieces.lengths), -1, self._byte_ids[pieces.values]
        )
        ids[pieces.offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        starts = pieces.offsets[:-1][vocab_ids < 0]
        lengths = pieces.lengths[vocab_ids < 0]
        heights = np.ceil(np.log2(lengths)).astype(int)
        for height in np.unique(heights).tolist():
            bucket = np.flatnonzero(heights == height)
            for batch in np.array_split(
                bucket, -(-len(bucket) // max(_MAX_TREE_CELLS >> height, 1))
            ):
                if len(batch) > _SMALL_BATCH_PIECES:
                    self._merge_many(ids, starts[batch], lengths[batch], height)
                else:
                    for start, end in zip(
                        starts[batch], starts[batch] + lengths[batch]
                    ):
                        ids[start:end] = self._merge_one(
                            ids[start:end].tolist(), height
                        )
        return Ragged.of_lengths(
            ids[ids >= 0].astype(TOKEN_ID_DTYPE), pieces.sums(ids >= 0)
        )

    def _merge_many(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, height: int
    ) -> None:
        """Apply BPE merges to a batch of pieces, updating ``ids`` in place.

        Piece i starts at offset i * 2 * size in the flattened tree and linked-list arrays. The leaf for
        position p is cell size + p. Cell 0 is a sentinel for the neighbour beyond either end: it is not
        part of the tree and holds no token.
        """
        size = 1 << height
        mask = np.arange(size) < lengths[:, None]
        positions = (starts[:, None] + np.arange(size))[mask]
        tokens = np.full((len(starts), 2 * size), -1)
        tokens[:, size:][mask] = ids[positions]
        cells = np.broadcast_to(np.arange(2 * size), tokens.shape)
        next_pos, prev_pos = (cells + 1) % (2 * size), np.where(
            cells > size, cells - 1, 0
        )
        tree = np.full(tokens.shape, _NO_RANK << 32)
        tree[:, size:-1] = (
            self._rank(tokens[:, size:-1], tokens[:, size + 1 :]) << 32
            | cells[:, size:-1]
        )
        for level in reversed(range(height)):
            children = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        flat_tokens, next_pos, prev_pos, tree = (
            x.ravel() for x in (tokens, next_pos, prev_pos, tree)
        )

        def update_tree(base: np.ndarray, node: np.ndarray, rank) -> None:
            tree[base + node] = min_key = rank << 32 | node
            for _ in range(height):
                min_key = np.minimum(min_key, tree[base + (node ^ 1)])
                node = node >> 1
                tree[base + node] = min_key

        base = np.arange(len(starts)) * 2 * size
        while len(base := base[tree[base + 1] >> 32 < _NO_RANK]):
            rank, pos = np.divmod(tree[base + 1], 1 << 32)
            removed = next_pos[base + pos]
            left = prev_pos[base + pos]
            right = next_pos[base + pos] = next_pos[base + removed]
            (
                flat_tokens[base + pos],
                flat_tokens[base + removed],
                prev_pos[base + right],
            ) = (rank, -1, pos)
            update_tree(base, removed, _NO_RANK)
            update_tree(base, pos, self._rank(rank, flat_tokens[base + right]))
            has_left = left > 0
            update_tree(
                base[has_left],
                left[has_left],
                self._rank(flat_tokens[(base + left)[has_left]], rank[has_left]),
            )
        ids[positions] = tokens[:, size:][mask]

    def _merge_one(self, tokens: list[int], height: int) -> list[int]:
        """Apply BPE merges to a single piece in pure Python, avoiding NumPy's per-call overhead."""
        size = 1 << height
        num_tokens = len(tokens)
        vocab_size = len(self._tokens)
        tree = [_NO_RANK << 32] * (2 * size)
        next_pos = list(range(1, num_tokens + 1))
        prev_pos = list(range(-1, num_tokens))

        def update_tree(pos: int) -> None:
            has_pair = tokens[pos] >= 0 and next_pos[pos] < num_tokens
            pair = tokens[pos] * vocab_size + tokens[next_pos[pos]] if has_pair else -1
            node = size + pos
            min_key = self._joins.get(pair, _NO_RANK) << 32 | pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(num_tokens):
            update_tree(pos)
        while tree[1] >> 32 < _NO_RANK:
            rank, pos = divmod(tree[1], 1 << 32)
            removed = next_pos[pos]
            tokens[pos], tokens[removed] = rank, -1
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for changed in (
                (removed, pos, prev_pos[pos]) if prev_pos[pos] >= 0 else (removed, pos)
            ):
                update_tree(changed)
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = np.where(right >= 0, left * len(self._tokens) + right, -1)
        return self._joined[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _whole_tokens(self, pieces: pa.Array) -> np.ndarray:
        return (
            pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy().astype(np.int64)
        )
