"""Test the five pipeline stages on documents with injected defects. All PII is synthetic."""

import zlib
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adloom.llm.corpus import tokenizer_path
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_tuples

CLEAN_DOCS = [
    make_document(1000 + i, generate_text(50 + i, 300, lang), lang)
    for i, lang in enumerate(["en", "de"] * 40)
]
LOW_QUALITY_DOCS = [
    make_document(2000 + i, generate_text(200 + i).replace(" ", "### "))
    for i in range(20)
]
DUPLICATE_DOCS = [
    make_document(3000, CLEAN_DOCS[0][1]),
    make_document(3001, CLEAN_DOCS[2][1].replace(" ", "  ").replace("th", "Th", 1)),
]
PII_DOC = make_document(
    4000, f"{generate_text(300)} jo@example.org {generate_text(301)}"
)


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_DOCS[:50]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:12]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_dir):
    docs_df = spark.createDataFrame(
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            PII_DOC,
            *make_edge_case_rows(),
        ],
        DOCUMENTS_SCHEMA,
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        rows_by_stage[name] = collect_tuples(docs_df)
    ids_by_stage = {
        name: [row[0] for row in rows] for name, rows in rows_by_stage.items()
    }
    assert (
        not {0, 1, 2, 5} & set(ids_by_stage["language_id"])
        and 2019 in ids_by_stage["language_id"]
    )
    assert (
        not {row[0] for row in LOW_QUALITY_DOCS} & set(ids_by_stage["quality_rules"])
        and 3001 in ids_by_stage["quality_rules"]
    )
    assert (
        not {3000, 3001} & set(ids_by_stage["near_dedup"])
        and ids_by_stage["near_dedup"].count(102) == 2
    )
    assert {
        *CLEAN_DOCS,
        make_document(4000, PII_DOC[1].replace("jo@example.org", "[EMAIL]")),
    } <= set(rows_by_stage["pii"])
    assert {doc_id for row in rows_by_stage["packing"] for doc_id in row[2]} == set(
        ids_by_stage["pii"]
    )


def test_stored_sequences_match_redacted_texts(spark, sample_dir, root):
    sequences = collect_tuples(corpus_pipeline.run(spark, sample_dir, root))
    texts = collect_tuples(spark.read.parquet(f"{root}/pii").select("doc_id", "text"))
    assert (
        spark.read.parquet(f"{root}/packing").count() == len(sequences)
        and len(texts) > 600
    )
    assert_sequences_match_texts(sequences, texts)


def test_packing_stage_handles_edge_case_rows(spark, data_dir, odd_docs):
    sequences = collect_tuples(
        corpus_pipeline.pack_sequences(spark, odd_docs, data_dir)
    )
    assert_sequences_match_texts(sequences, [row[:2] for row in make_edge_case_rows()])


def assert_sequences_match_texts(sequences: list[tuple], texts: list[tuple]) -> None:
    actual, expected = [], []
    for _, token_ids, doc_ids, chunks in sequences:
        chunk_bytes = [
            token_ids[4 * chunk["offset"] :][: 4 * chunk["length"]] for chunk in chunks
        ]
        assert b"".join(chunk_bytes) == token_ids and len(token_ids) <= 4 * 2048
        assert [chunk["ids_crc32"] for chunk in chunks] == list(
            map(zlib.crc32, chunk_bytes)
        )
        actual += zip(doc_ids, [chunk["start"] for chunk in chunks], chunk_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(token_ids), 0, -2048))]
        expected += [
            (doc_id, start, token_ids[start:end].tobytes())
            for start, end in pairwise(boundaries)
        ]
    assert_same_rows(actual, expected)


def test_empty_corpus(spark, data_dir, no_docs):
    no_docs.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
