"""Exact token counts for documents of any size, using overlap resynchronisation.

A document is split into overlapping chunks, and each chunk is encoded independently, with offsets.
Tokens near a chunk's edges can be wrong because words are split there. Adjacent chunks are therefore
spliced at a token boundary in their overlap that both encodings share and that is provably stable:
text on one side of it cannot change the tokens on the other (see ``segments``). If an overlap has no
such boundary, it is widened until it does, or until it covers the rest of the document.

A short document is a single chunk. No text is shuffled, and the tokenizer processes more than a chunk
at once only where a text has no whitespace for that long.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from adloom.llm.batches import Ragged, slice_by_size, ranges, make_text_udf
from adloom.llm.corpus import read_table, tokenizer_path, to_valid_utf8
from adloom.llm.segments import ByteTokenizer, TaskTokenizer, find_segment_boundaries
from adloom.schemas import BIGINT, build_schema

TOKEN_COUNT_SCHEMA = build_schema(n_tokens=BIGINT, n_chunks=BIGINT, n_widenings=BIGINT)

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every ``size`` bytes and initially overlap the next chunk by ``overlap`` bytes."""

    size: int = 16 << 10
    overlap: int = 64
    widening: int = 4

    def __post_init__(self):
        if self.size < 4 or self.overlap < 1 or self.widening < 2:
            raise ValueError(
                "chunks must be able to hold a character, to overlap and to widen"
            )


@dataclass(frozen=True)
class _Chunk:
    """An encoded span of a text. ``boundaries`` holds its start offset, then each token's end offset."""

    boundaries: np.ndarray

    @property
    def start(self) -> int:
        return self.boundaries[0]

    @property
    def end(self) -> int:
        return self.boundaries[-1]

    def tokens_between(self, start: int, end: int) -> int:
        return int(np.diff(np.searchsorted(self.boundaries, [start, end]))[0])


def token_count(
    tokenizer: ByteTokenizer,
    text: Column | str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> Column:
    """Return a struct of ``n_tokens`` and the ``n_chunks`` and ``n_widenings`` needed to compute it."""

    def create_count_fn():
        return ChunkedTokenCounter(tokenizer.start(), chunking).count

    return make_text_udf(create_count_fn, TOKEN_COUNT_SCHEMA, _BATCH_BYTES)(
        to_valid_utf8(text)
    )


def count_tokens(
    docs_df: DataFrame,
    tokenizer: ByteTokenizer,
    limit: int = 512,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row. Null text counts as zero."""
    n_bytes = octet_length(to_valid_utf8()).cast(BIGINT).alias("n_bytes")
    counts_df = docs_df.select(
        "doc_id", n_bytes, token_count(tokenizer, "text", chunking).alias("counts")
    )
    over_limit = (col("counts.n_tokens") > limit).alias("over_limit")
    chunk_metric_cols = ["counts.n_chunks", "counts.n_widenings"]
    return counts_df.select(
        "doc_id", "n_bytes", "counts.n_tokens", over_limit, *chunk_metric_cols
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds 512."""
    tokenizer = ByteTokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer)


@dataclass(frozen=True)
class ChunkedTokenCounter:
    """Counts the tokens of each text in a batch. All positions are byte offsets into that batch."""

    tokenizer: TaskTokenizer
    chunking: ChunkingConfig

    def count(self, texts: Ragged) -> dict[str, np.ndarray]:
        n_chunks = -(-texts.lengths // self.chunking.size)
        starts = (
            np.repeat(texts.offsets[:-1], n_chunks)
            + ranges(0, n_chunks) * self.chunking.size
        )
        ends = starts + self.chunking.size + self.chunking.overlap
        chunks = self._encode(
            texts.values,
            starts,
            np.minimum(ends, np.repeat(texts.offsets[1:], n_chunks)),
        )
        counts = [
            (
                self._splice(
                    texts.values, (next(chunks) for _ in range(chunk_count)), text_end
                )
                if chunk_count
                else (0, 0)
            )
            for chunk_count, text_end in zip(n_chunks, texts.offsets[1:])
        ]
        n_tokens, n_widenings = np.array(counts, np.int64).reshape(-1, 2).T
        return {"n_tokens": n_tokens, "n_chunks": n_chunks, "n_widenings": n_widenings}

    def _splice(
        self, data: np.ndarray, chunks: Iterator[_Chunk], text_end: int
    ) -> tuple[int, int]:
        """Return one text's token and widening counts. Invariant: ``left`` is correct from ``splice_offset`` on."""
        left = next(chunks)
        splice_offset = left.start
        n_tokens = 0
        n_widenings = 0
        for right in chunks:
            while (
                boundary := _find_common_boundary(data, left, right, splice_offset)
            ) is None and left.end < right.end:
                widened_end = left.end + max(left.end - right.start, 4) * (
                    self.chunking.widening - 1
                )
                if right.end < text_end and not len(
                    find_segment_boundaries(data[right.start : right.end])
                ):
                    # This chunk has no stable boundary. Doubling keeps the work linear over such a run.
                    widened_end = max(widened_end, 2 * left.end - splice_offset)
                left = next(
                    self._encode(
                        data,
                        np.array([splice_offset]),
                        np.array([min(widened_end, text_end)]),
                    )
                )
                n_widenings += 1
            if boundary is not None and right.end >= min(left.end, text_end):
                n_tokens += left.tokens_between(splice_offset, boundary)
                left, splice_offset = right, boundary
        return n_tokens + left.tokens_between(splice_offset, text_end), n_widenings

    def _encode(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[_Chunk]:
        """Encode the byte ranges in batches, aligning each offset back to a UTF-8 character boundary."""
        starts, ends = _align_to_char_starts(data, starts), _align_to_char_starts(
            data, ends
        )
        for batch_slice in slice_by_size(ends - starts, 2 * _BATCH_BYTES):
            batch_data = np.concatenate(
                [
                    data[start:end]
                    for start, end in zip(starts[batch_slice], ends[batch_slice])
                ]
            )
            ids = self.tokenizer.encode(
                Ragged.of_lengths(batch_data, (ends - starts)[batch_slice])
            )
            boundaries = np.concatenate(
                [[0], self.tokenizer.token_bytes[ids.values].cumsum()]
            )
            for start, token_start, token_end in zip(
                starts[batch_slice], ids.offsets, ids.offsets[1:]
            ):
                yield _Chunk(
                    boundaries[token_start : token_end + 1]
                    + (start - boundaries[token_start])
                )


def _find_common_boundary(
    data: np.ndarray, left: _Chunk, right: _Chunk, splice_offset: int
) -> int | None:
    """Return the first stable boundary after ``splice_offset`` that is inside both chunks and ends a token in both."""
    start = max(right.start, splice_offset)
    candidates = start + find_segment_boundaries(data[start : min(left.end, right.end)])
    for chunk in (left, right):
        candidates = candidates[
            chunk.boundaries[np.searchsorted(chunk.boundaries, candidates)]
            == candidates
        ]
    return int(candidates[0]) if len(candidates) else None


def _align_to_char_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    for _ in range(3):
        positions = positions - (
            (positions < len(data)) & (data.take(positions, mode="clip") & 0xC0 == 0x80)
        )
    return positions
