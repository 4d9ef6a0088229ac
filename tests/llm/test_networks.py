"""Test the recurrent models with finite-difference gradient checks and held-out evaluation."""

import math
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from adloom.llm import language_id, language_model, next_symbol
from adloom.llm.batches import Ragged
from adloom.llm.next_symbol import SymbolNetwork
from adloom.llm.recurrent import init_layer
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_text_batch,
    make_document,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_tuples

LANGUAGES = sorted(SYLLABLES)
TEXTS_SCHEMA = "doc_id long, text string"
SMALL_TRAINING_CONFIG = language_model.Training(
    symbols=60, listed=150, classes=8, rounds=(0.3, 1.0)
)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        make_document(i, generate_text(i, 150, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(400)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


@pytest.fixture
def network():
    untrained = SymbolNetwork.start(np.array([50.0, 20, 9, 5, 3, 1]), 3, 4, 0)
    rng = np.random.default_rng(1)
    return replace(
        untrained,
        parameters=[rng.normal(0, 0.7, x.shape) for x in untrained.parameters],
    )


def tokenize(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), "\n"]


def make_sequences(*rows) -> Ragged:
    return Ragged.of_lengths(np.concatenate(rows), [len(row) for row in rows])


def assert_gradients(loss_fn, parameters, gradients):
    for param, gradient in zip(parameters, gradients, strict=True):
        perturbation = np.random.default_rng(0).normal(0, 1e-6, param.shape)
        initial_loss = loss_fn()
        param += perturbation
        assert loss_fn() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_language_model_gradients_match_finite_differences(network):
    sequences = ([1, 5, 0], [2, 2], [4, 0, 0, 3, 1])
    start_symbol = 6
    inputs = np.array(
        [[start_symbol, 1, 5, start_symbol, 2], [start_symbol, 4, 0, 0, 3]]
    ).T
    gradients, _ = network.gradients(
        inputs,
        np.array([sequences[0] + sequences[1], sequences[2]]).T,
        np.zeros((2, 4)),
    )
    assert_gradients(
        lambda: -network.log_likelihood(make_sequences(*sequences)).sum() / 10,
        network.parameters,
        gradients,
    )


def test_language_id_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    gru_params = [
        param.astype(float) for _ in range(2) for param in init_layer(257, 3, rng)
    ]
    classifier = language_id.LanguageNetwork(
        ("a", "b"), 4, [*gru_params, rng.normal(size=(2, 2, 3)), np.zeros((2, 1))]
    )
    windows = np.array([[97, 98, 97, 99], [100, 97, 256, 256]]).T
    labels = np.array([1, 0])

    def compute_loss():
        target_probs = classifier.label_positions(windows)[0][
            np.tile(labels, 4), np.arange(8)
        ]
        return -np.log(target_probs[windows.ravel() < 256]).mean()

    assert_gradients(
        compute_loss, classifier.parameters, classifier.gradients(windows, labels)
    )


def reference_gru_states(layer, symbols) -> list[np.ndarray]:
    """Compute hidden states with the standard GRU equations, one symbol at a time."""
    input_weights, recurrent_weights = layer
    states = [np.zeros(recurrent_weights.shape[1])]
    for symbol in symbols:
        input_proj = input_weights[:, symbol]
        hidden_proj = states[-1] @ recurrent_weights
        reset_gate, update_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        states.append(
            update_gate * states[-1]
            + (1 - update_gate) * np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
        )
    return states[1:]


def plain_softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum()


def test_scores_match_reference_forward_pass(spark, corpus):
    model = language_model.train_language_model(corpus, SMALL_TRAINING_CONFIG)
    counts = Counter(
        t.encode()
        for (text,) in collect_tuples(corpus.select("text"))
        for t in tokenize(text)
    )
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[
        : SMALL_TRAINING_CONFIG.symbols
    ]

    def get_vocab_index(token: bytes) -> int:
        return (
            top_tokens.index(token)
            if token in top_tokens
            else len(top_tokens) + (token[0] * 37 + token[:2][-1]) % 256
        )

    smoothed_counts = Counter()
    class_bounds = model.network.bounds
    parameters = model.network.parameters
    for token, count in counts.items():
        smoothed_counts[get_vocab_index(token)] += count + 1

    def reference_score(text: str | None) -> float:
        tokens = [token.encode() for token in tokenize(text)]
        score = 0.0
        symbols = [
            int(model.vocabulary.symbol_of[get_vocab_index(token)]) for token in tokens
        ]
        states = reference_gru_states(parameters[:2], [class_bounds[-1], *symbols])
        for token, symbol, state in zip(tokens, symbols, states):
            class_id = np.searchsorted(class_bounds, symbol, "right") - 1
            class_logits, symbol_logits = (
                parameters[n] @ state + parameters[n + 1][:, 0] for n in (2, 4)
            )
            prob_in_class = plain_softmax(
                symbol_logits[class_bounds[class_id] : class_bounds[class_id + 1]]
            )[symbol - class_bounds[class_id]]
            prob_in_bucket = (
                1
                if token in top_tokens
                else (counts[token] + 1) / (smoothed_counts[get_vocab_index(token)] + 1)
            )
            score += math.log10(
                plain_softmax(class_logits)[class_id] * prob_in_class * prob_in_bucket
            )
        return score

    texts = [
        None,
        "Never SEEN é",
        generate_text(1000, 40, "de"),
        generate_text(1001, 20_000),
    ]
    scored_df = language_model.score_documents(
        spark.createDataFrame(enumerate(texts), TEXTS_SCHEMA), model
    )
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores == pytest.approx(list(map(reference_score, texts)), 1e-5)


def test_model_is_independent_of_partition_count(corpus):
    config = replace(SMALL_TRAINING_CONFIG, tokens_per_copy=15_000)
    models = [
        language_model.train_language_model(corpus.repartition(n), config)
        for n in (1, 32)
    ]
    assert models[0].network.flattened() == pytest.approx(
        models[1].network.flattened(), abs=1e-4
    )


def test_training_scans_input_twice(spark, corpus):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    language_model.train_language_model(
        corpus.select("doc_id", "text").mapInArrow(count_rows, TEXTS_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )
    assert rows_read.value == 2 * 400


def test_pooling_matches_reference_and_ties_resolve_to_first_language():
    rng = np.random.default_rng(0)
    gru_params = [param * 5 for _ in range(2) for param in init_layer(257, 3, rng)]
    output_params = [
        rng.normal(size=shape).astype(np.float32) for shape in ((2, 3, 3), (3, 1))
    ]
    classifier = language_id.LanguageNetwork(
        ("a", "b", "c"), 8, [*gru_params, *output_params]
    )

    def reference_pooling(text: str) -> np.ndarray:
        text_bytes = text.encode().lower()
        position_probs = []
        for start in range(0, len(text_bytes), 8):
            window = [*text_bytes[start : start + 8], *[256] * 8][:8]
            bidirectional_states = (
                reference_gru_states(gru_params[:2], window),
                reference_gru_states(gru_params[2:], window[::-1])[::-1],
            )
            logits = [
                output_params[0][0] @ fwd
                + output_params[0][1] @ bwd
                + output_params[1][:, 0]
                for fwd, bwd in zip(*bidirectional_states)
            ]
            position_probs += map(plain_softmax, logits)
        return np.mean(position_probs[: len(text_bytes)], axis=0)

    texts = ["a", "Eight by", "naïve 中文 across Windows", generate_text(0, 2000)]
    predictions = classifier.predict(make_text_batch(texts))
    expected_probs = np.array(list(map(reference_pooling, texts)))
    assert list(predictions["lang_pred"]) == [
        "abc"[label] for label in expected_probs.argmax(axis=1)
    ]
    assert predictions["score"] == pytest.approx(expected_probs.max(axis=1), 1e-4)
    uniform_classifier = replace(
        classifier, parameters=[*gru_params, *map(np.zeros_like, output_params)]
    )
    assert set(uniform_classifier.predict(make_text_batch(texts))["lang_pred"]) == {"a"}


def test_language_id_learns_from_text_after_long_numeric_prefix(spark):
    numeric_prefix = " ".join(map(str, range(1500)))
    rows = [
        make_document(i, f"{numeric_prefix} {generate_text(i, 40, lang)}", lang)
        for i, lang in enumerate(["en", "fr"] * 10)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    classifier = language_id.train_language_id(
        docs_df, language_id.TrainingConfig(steps=80)
    )
    held_out_batch = make_text_batch(
        [generate_text(100, 40, "en"), generate_text(101, 40, "fr")]
    )
    assert list(classifier.predict(held_out_batch)["lang_pred"]) == ["en", "fr"]
    assert language_id.filter_by_language(docs_df, classifier).count() == 20


def test_probabilities_sum_to_one(network):
    assert np.exp(
        network.log_likelihood(make_sequences(*product(range(6), repeat=3)))
    ).sum() == pytest.approx(1)


def test_hidden_state_is_carried_across_windows(network, monkeypatch):
    sequences = [
        np.random.default_rng(size).integers(6, size=size) for size in (300, 1, 77)
    ]
    unbatched_scores = [
        network.log_likelihood(make_sequences(sequence))[0] for sequence in sequences
    ]
    monkeypatch.setattr(next_symbol, "_POSITIONS_AT_ONCE", 7)
    assert network.log_likelihood(make_sequences(*sequences)) == pytest.approx(
        unbatched_scores
    )


def test_base_scores_match_unigram_reference_on_edge_case_rows(odd_docs):
    model = language_model.train_language_model(
        odd_docs.filter(col("doc_id") != 102), SMALL_TRAINING_CONFIG
    )
    tokenized_docs = [(row[0], tokenize(row[1])) for row in make_edge_case_rows()]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in (None, 102)
        for token in tokens
    )
    total_tokens = counts.total()
    expected = [
        (doc_id, len(tokens), sum(token in counts for token in tokens), total_tokens)
        + (
            sum(
                math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scored_rows = collect_tuples(language_model.score_documents(odd_docs, model))
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)


def test_network_outperforms_unigram_model_on_held_out_documents(corpus):
    model = language_model.train_language_model(
        corpus.filter("doc_id >= 40"), SMALL_TRAINING_CONFIG
    )
    untrained_model = language_model.train_language_model(
        corpus.filter("doc_id >= 40"), replace(SMALL_TRAINING_CONFIG, rounds=())
    )
    held_out_df = corpus.filter("doc_id < 40")
    trained_rows, untrained_rows = (
        sorted(language_model.score_documents(held_out_df, m).collect())
        for m in (model, untrained_model)
    )
    for trained, untrained in zip(trained_rows, untrained_rows, strict=True):
        assert (
            trained.score
            > max(untrained.score, trained.base_score) + 0.15 * trained.n_tokens
        )


def test_language_model_handles_empty_corpus(odd_docs, no_docs):
    model = language_model.train_language_model(no_docs, SMALL_TRAINING_CONFIG)
    assert language_model.score_documents(no_docs, model).count() == 0
    scored_df = language_model.score_documents(odd_docs, model)
    assert collect_tuples(
        scored_df.select("n_known", "train_tokens", "base_score").distinct()
    ) == [(0, 0, 0.0)]


def test_language_id_on_held_out_and_edge_case_documents(spark, corpus, odd_docs):
    classifier = language_id.train_language_id(
        corpus.filter("doc_id >= 100"), language_id.TrainingConfig(steps=80)
    )
    predictions_df = corpus.filter("doc_id < 100").select(
        "lang", language_id.predict_language(classifier).alias("found")
    )
    assert all(
        row.found.lang_pred == row.lang and row.found.score > 0.8
        for row in predictions_df.collect()
    )

    mostly_french_df = spark.createDataFrame(
        [(f"{generate_text(0, 400)} {generate_text(1, 900, 'fr')}",)], "text string"
    )
    assert (
        mostly_french_df.select(language_id.predict_language(classifier))
        .first()[0]
        .lang_pred
        == "fr"
    )
    for text, (lang_pred, score) in odd_docs.select(
        "text", language_id.predict_language(classifier)
    ).collect():
        assert (lang_pred in LANGUAGES) == any(
            map(str.isalpha, text or "")
        ) and 0 <= score <= 1
    ambiguous_rows = [
        (f"{generate_text(2, 400)[:1000]} {generate_text(3, 400, 'fr')[:900]}",),
        ("12 34",),
    ]
    assert (
        collect_tuples(
            language_id.filter_by_language(
                spark.createDataFrame(ambiguous_rows, "text string"), classifier
            )
        )
        == ambiguous_rows[:1]
    )
    german_df = language_id.filter_by_language(corpus, classifier, languages=["de"])
    assert_same_rows(german_df, collect_tuples(corpus.filter("lang = 'de'")))


def test_language_is_undetermined_without_training_labels(odd_docs, no_docs):
    classifier = language_id.train_language_id(no_docs)
    predictions_df = odd_docs.select(
        language_id.predict_language(classifier).alias("found")
    )
    assert collect_tuples(predictions_df.select("found.*").distinct()) == [("und", 0.0)]
    assert language_id.filter_by_language(odd_docs, classifier).count() == 0
