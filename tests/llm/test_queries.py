"""Test the built-in queries on sample documents against Python references and the tokenizer libraries."""

import base64
import hashlib
import math
import shutil
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from adloom.llm.bpe import SPLIT_PATTERN, document_encodings
from adloom.llm.corpus import tokenizer_path
from adloom.llm.language_id import document_languages
from adloom.llm.language_model import document_likelihoods
from adloom.llm.packing import document_packing
from adloom.llm.pii import document_personal_data
from adloom.llm.quality import document_quality
from adloom.llm.simhash import document_near_duplicates
from adloom.llm.token_counts import document_token_counts
from tests.llm.made_up import split_words
from tests.llm.test_quality import reference_statistics
from tests.llm.test_simhash import (
    find_near_pairs,
    reference_simhash,
    reference_connected_components,
)
from tests.llm.test_tokens import pack_token_ids
from tests.support.compare import assert_same_rows, read_input_records, collect_tuples


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample corpus in which some rows have null or empty text, or a null language."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = read_input_records(sample_dir, "documents")
    for offset, overrides in enumerate([{"text": None}, {"text": ""}, {"lang": None}]):
        for row in rows[offset::97]:
            row.update(overrides)
    pq.write_table(pa.Table.from_pylist(rows), output_dir / "documents.parquet")
    shutil.copy(Path(sample_dir, "labels.parquet"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_input_records(corpus_dir, "documents")
    }


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.fixture
def run(spark, corpus_dir):
    return lambda query, columns: collect_tuples(
        query(spark, corpus_dir).select(*columns.split())
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality(run, texts, corpus_dir):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    rows = run(document_quality, columns)
    labels = read_input_records(corpus_dir, "labels")
    assert_same_rows(
        [row[:6] for row in rows],
        [(i, *reference_statistics(text)) for i, text in texts.items()],
    )
    assert all(
        row[6] == (row[1] < 50 or 2 * row[5] > row[1]) and not (row[6] and row[7])
        for row in rows
    )
    predictions = {row[0]: row[7] for row in rows if not row[6]}
    matched_labels = [
        label
        for label in labels
        if label["doc_id"] in predictions and label["quality"] is not None
    ]
    assert all(
        predictions[label["doc_id"]] == label["quality"] for label in matched_labels
    )


def test_token_counts(run, texts, token_ids):
    expected = [
        (i, len(texts[i].encode()), len(ids), len(ids) > 512)
        for i, ids in token_ids.items()
    ]
    assert_same_rows(
        run(document_token_counts, "doc_id n_bytes n_tokens over_limit"), expected
    )


def test_encodings(run, texts):
    lines = map(
        bytes.split,
        Path(tokenizer_path("byte_bpe_multi_50k.tiktoken")).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = {doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()}
    expected = [
        (i, len(ids), sha256(pack_token_ids(ids)), sha256(texts[i].encode()))
        for i, ids in encoded.items()
    ]
    assert_same_rows(
        run(document_encodings, "doc_id n_tokens ids_sha256 decoded_sha256"), expected
    )


def test_likelihoods(run, texts):
    tokens_by_doc = {
        doc_id: [*split_words(text, lower=True), "\n"] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for i, tokens in tokens_by_doc.items()
        if assign_fold(i, 7) != 2
        for token in tokens
    )
    total_tokens = counts.total()
    expected = [
        (
            i,
            assign_fold(i, 7) == 2,
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
                for token in tokens
            ),
        )
        for i, tokens in tokens_by_doc.items()
    ]
    rows = run(
        document_likelihoods,
        "doc_id held_out n_tokens n_known train_tokens base_score score",
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert sum(row[-1] - row[-2] for row in rows if row[1]) > 0.2 * sum(
        row[2] for row in rows if row[1]
    )


def test_near_duplicates(run, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        fingerprints.values(), find_near_pairs(set(fingerprints.values()), 2)
    )
    component_ids = {}
    expected = [
        (
            i,
            f"{fingerprints[i]:016x}",
            component_ids.setdefault(roots[fingerprints[i]], i),
        )
        for i in sorted(fingerprints)
    ]
    assert_same_rows(
        run(document_near_duplicates, "doc_id fingerprint component_id"), expected
    )


def test_packing(run, token_ids):
    rows = run(document_packing, "sequence_id offset doc_id start length ids_crc32")
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, doc_id, start, length, crc in sorted(rows):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length and (
            start == 0 or length == 2048
        )
        assert crc == zlib.crc32(
            pack_token_ids([*token_ids[doc_id], 0][start : start + length])
        )
        sequence_lengths[sequence_id] += length
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and len(sequence_lengths) <= math.ceil(total_tokens / 2048) + 1
    )


def test_languages(run, texts, corpus_dir):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in read_input_records(corpus_dir, "documents")
    }
    rows = run(document_languages, "doc_id held_out lang_pred score")
    for doc_id, held_out, lang_pred, score in rows:
        assert held_out == (assign_fold(doc_id, 3) == 1) and 0 <= score <= 1
        assert (lang_pred == "und") != any(map(str.isalpha, texts[doc_id]))
    is_correct = [
        lang_pred == true_langs[i]
        for i, held_out, lang_pred, _ in rows
        if held_out and true_langs[i] and lang_pred != "und"
    ]
    assert len(rows) == len(texts) and sum(is_correct) > 0.98 * len(is_correct)
