"""Test token counting, BPE encoding and sequence packing against reference tokenizer libraries."""

import base64
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size
from tokenizers import Tokenizer

from adloom.llm import bpe, packing
from adloom.llm.corpus import tokenizer_path
from adloom.llm.segments import ByteTokenizer, SegmentCache
from adloom.llm.token_counts import ChunkedTokenCounter, ChunkingConfig, count_tokens
from tests.llm.made_up import (
    make_text_batch,
    make_edge_case_rows,
    generate_text,
    edge_case_text_strategy,
)
from tests.support.compare import assert_same_rows, collect_tuples

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library_ids():
    hf_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def loaded(tokenizer):
    return tokenizer.start()


@pytest.fixture(scope="module")
def ranks():
    return bpe.Ranks.from_file(tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def merger(ranks):
    return bpe.BpeEncoder(ranks)


@pytest.fixture(scope="module")
def rank_ids():
    lines = map(bytes.split, Path(tokenizer_path(RANK_FILE)).read_bytes().splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def ragged_to_lists(ids) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids.values, ids.offsets[1:-1])]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(edge_case_text_strategy, min_size=1, max_size=4),
    st.integers(4, 24),
    st.integers(1, 30),
)
def test_chunked_token_counts_match_full_text_counts(
    loaded, library_ids, texts, chunk_size, overlap
):
    counts = ChunkedTokenCounter(loaded, ChunkingConfig(chunk_size, overlap, 2)).count(
        make_text_batch(texts)
    )
    assert counts["n_tokens"].tolist() == [len(library_ids(text)) for text in texts]


def test_overlap_widens_only_when_no_safe_boundary_is_found(loaded, library_ids):
    texts = [
        generate_text(0, 2000),
        f"{generate_text(1)} {'ab' * 3000} {generate_text(2)}",
    ]
    counts = ChunkedTokenCounter(loaded, ChunkingConfig(256, 32)).count(
        make_text_batch(texts)
    )
    assert counts["n_tokens"].tolist() == [len(library_ids(text)) for text in texts]
    assert (
        counts["n_chunks"].min() > 20
        and counts["n_widenings"][0] == 0 < counts["n_widenings"][1] < 12
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteTokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def test_count_tokens_handles_edge_case_rows(odd_docs, no_docs, tokenizer, library_ids):
    expected_counts = [
        (row[0], len((row[1] or "").encode()), len(library_ids(row[1])))
        for row in make_edge_case_rows()
    ]
    counts_df = count_tokens(odd_docs, tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert_same_rows(counts_df, [(*row, row[2] > 512) for row in expected_counts])
    assert count_tokens(no_docs, tokenizer).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(ranks, merger, rank_ids, texts):
    ids = SegmentCache(merger.encode).encode(make_text_batch(texts))
    assert ragged_to_lists(ids) == [rank_ids(text) for text in texts]
    assert ranks.decode(ids).as_binary().to_pylist() == [
        text.encode() for text in texts
    ]


def test_tied_ranks_merge_leftmost_first_in_large_batch(merger, rank_ids):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 70)))
        for letters in ("a", "ab", "ehté") * 900
    ]
    assert ragged_to_lists(merger.encode(pa.array(words))) == [
        rank_ids(word) for word in words
    ]


def test_cache_eviction_does_not_change_token_ids(merger, rank_ids):
    cache = SegmentCache(merger.encode, max_bytes=2000)
    for text in [generate_text(seed % 3) for seed in range(9)]:
        assert ragged_to_lists(cache.encode(make_text_batch([text]))) == [
            rank_ids(text)
        ]


def test_encode_and_decode_handle_edge_case_rows(
    spark, odd_docs, no_docs, ranks, rank_ids
):
    expected = [
        (row[0], pack_token_ids(rank_ids(row[1])), (row[1] or "").encode())
        for row in make_edge_case_rows()
    ]
    assert_same_rows(bpe.round_trip_documents(odd_docs, ranks), expected)
    assert_same_rows(
        bpe.encode_documents(odd_docs, ranks).withColumn("bytes", bpe.decoded(ranks)),
        expected,
    )
    assert bpe.round_trip_documents(no_docs, ranks).count() == 0
    malformed_df = spark.createDataFrame(
        [(None,), (pack_token_ids([1 << 30, *rank_ids("a")]) + b"x",)], "ids binary"
    )
    assert collect_tuples(malformed_df.select(bpe.decoded(ranks))) == [(b"",), (b"a",)]


@given(st.lists(st.integers(1, 20), max_size=80))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    expected_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = (
            [load for load in expected_loads if load + length <= 20]
            or expected_loads.append(0)
            or [0]
        )
        expected_loads[expected_loads.index(max(candidate_loads))] += length
    slots = packing.plan_slots(Counter(lengths), 20)
    planned_loads = Counter()
    for length, count in sorted(Counter(lengths).items(), reverse=True):
        for rank in range(count):
            slot = [
                slot
                for slot in slots
                if slot["length"] == length and slot["first_rank"] <= rank
            ][-1]
            sequence_index, position = divmod(
                rank - slot["first_rank"], slot["per_sequence"]
            )
            assert (
                planned_loads[slot["first_sequence"] + sequence_index]
                == slot["first_offset"] + position * length
            )
            planned_loads[slot["first_sequence"] + sequence_index] += length
    assert sorted(planned_loads.values()) == sorted(expected_loads) and sorted(
        planned_loads
    ) == list(range(len(expected_loads)))


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            packing.plan_slots(
                {n: rng.randrange(10**12 // n) for n in range(1, 2049)}, 2048
            )
        )
        < 30_000
    )


def test_packs_edge_case_rows_without_token_loss_or_gaps(
    odd_docs, no_docs, tokenizer, library_ids
):
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        ids = [*library_ids(text), 0]
        ends = list(range(len(ids), 0, -64))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(pack_token_ids(ids[start:end])),
                )
            )
    manifest = collect_tuples(packing.build_packing_manifest(odd_docs, tokenizer, 64))
    assert_same_rows([row[:5] for row in manifest], expected)
    sequence_lengths = defaultdict(int)
    for _, _, _, length, _, sequence_id, offset in sorted(
        manifest, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id] <= 64 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 64 + 2
    assert packing.build_packing_manifest(no_docs, tokenizer).count() == 0


def test_assemble_sequences_concatenates_piece_token_ids(spark, tokenizer, library_ids):
    docs_df = spark.createDataFrame(
        [(1, "one two three"), (2, None), (3, "a b c d")], "doc_id long, text string"
    )
    pieces_df = packing.split_documents(docs_df, tokenizer, 5).withColumn(
        "offset", lit("replaced")
    )
    assert_same_rows(
        packing.assemble_sequences(packing.pack_pieces(pieces_df, 5)).select(
            "ids", size("offsets")
        ),
        [
            (pack_token_ids([*library_ids("a b c d"), 0]), 1),
            (pack_token_ids([*library_ids("one two three"), 0, 0]), 2),
        ],
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(spark.createDataFrame([(length,)], "length int"), 8)
