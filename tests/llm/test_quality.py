"""Test text statistics against a Python reference and the boosted trees against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from adloom.llm import quality
from adloom.llm.boosting import fit_forest
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_text_batch,
    make_document,
    make_edge_case_rows,
    generate_text,
    edge_case_text_strategy,
    split_words,
)
from tests.support.compare import assert_same_rows

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(edge_case_text_strategy, min_size=1, max_size=6))
def test_statistics_match_reference(texts):
    stats = quality.text_statistics(make_text_batch(texts))
    assert list(zip(*[stats[name] for name in BASE_STAT_COLUMNS])) == [
        reference_statistics(text) for text in texts
    ]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    margin = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        - 2 * features[:, 1] * features[:, 2]
        - 0.5
    )
    forest = fit_forest(features, (margin > 0).astype(int), [1, -1, 0])
    assert np.mean((forest.probability(features) > 0.5) == (margin > 0)) > 0.75
    for column, direction in ((0, 1), (1, -1)):
        for point in features[:20]:
            sweep = np.tile(point, (200, 1))
            sweep[:, column] = np.linspace(0, 1, 200)
            assert (direction * np.diff(forest.probability(sweep)) >= -1e-12).all()


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    transforms = [
        str,
        str,
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    docs_df = spark.createDataFrame(
        [make_document(i, transforms[i % 4](generate_text(i))) for i in range(400)],
        DOCUMENTS_SCHEMA,
    )
    labels = [(i, int(i % 4 < 2)) for i in range(200)] + [
        (None, 1),
        (300, None),
        (999, 0),
    ]
    rules = quality.train_quality_rules(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=150
    )
    filtered_df = quality.filter_by_quality(docs_df, rules)
    assert filtered_df.schema == docs_df.schema
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(400) if i % 4 < 2
    ]


@pytest.mark.parametrize(
    "labels", [[], [(102, 1), (102, 1)]], ids=["no labels", "one class"]
)
def test_edge_case_rows_are_evaluated_by_thresholds_only(spark, odd_docs, labels):
    rules = quality.train_quality_rules(
        odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        stats = reference_statistics(text)
        base_failed = stats[0] < 50 or 2 * stats[4] > stats[0]
        expected.append((doc_id, *stats, base_failed, not base_failed))
    evaluated_df = quality.evaluate_document_quality(odd_docs, rules)
    assert_same_rows(
        evaluated_df.select("doc_id", *BASE_STAT_COLUMNS, "base_failed", "kept"),
        expected,
    )
    plan = (
        evaluated_df.filter(col("kept"))._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_table(spark, no_docs):
    rules = quality.train_quality_rules(
        no_docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert quality.evaluate_document_quality(no_docs, rules).count() == 0
