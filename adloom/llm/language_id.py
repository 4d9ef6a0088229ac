"""Language identification with a byte-level bidirectional gated recurrent network.

Each text is split into consecutive windows that cover it fully. The network classifies every byte using
context from both directions within its window, and the probabilities are mean-pooled over the document.
Text that is null or contains no letters is labelled 'und' with score 0, as is all text when there was no
usable training data. Ties between languages are broken alphabetically.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    exists,
    lit,
    octet_length,
    struct,
    when,
)

from adloom.llm.batches import Ragged, lower_ascii, ranges, make_text_udf
from adloom.llm.corpus import (
    get_sample_fraction,
    hash_fraction,
    in_fold,
    read_table,
    to_valid_utf8,
)
from adloom.llm.recurrent import (
    Adam,
    advance,
    backpropagate,
    init_layer,
    project_hidden_states,
    softmax,
)
from adloom.schemas import BINARY, DOUBLE, STRING, build_schema

UNDETERMINED = "und"
PREDICTION_SCHEMA = build_schema(lang_pred=STRING, score=DOUBLE)

_PADDING_SYMBOL = 256
_INFERENCE_BATCH_SIZE = 1024
# This byte never occurs in valid UTF-8, so it can mark padding when windows are serialized as bytes.
_PADDING_BYTE = 255


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``sample_size`` labelled documents.

    Training runs for ``steps`` steps, each on a batch of ``lanes`` windows sampled throughout those texts.
    """

    sample_size: int = 8_000
    max_languages: int = 500
    width: int = 12
    window: int = 96
    steps: int = 240
    lanes: int = 96
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageNetwork:
    """Language classifier. ``parameters`` holds the forward layer, backward layer, output weights and bias."""

    languages: tuple[str, ...]
    window: int
    parameters: list[np.ndarray]

    def label_positions(
        self, windows: np.ndarray, tapes=(None, None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map windows (steps, batch) to probabilities (languages, positions) and both directions' states."""
        weights, bias = self.parameters[4:]
        initial_state = np.zeros((windows.shape[1], weights.shape[2]), weights.dtype)
        fwd_states = advance(self.parameters[:2], windows, initial_state, tape=tapes[0])
        bwd_states = advance(
            self.parameters[2:4], windows[::-1], initial_state, tape=tapes[1]
        )[::-1]
        states = [
            hidden.reshape(windows.size, -1) for hidden in (fwd_states, bwd_states)
        ]
        return (
            softmax(weights[0] @ states[0].T + weights[1] @ states[1].T + bias),
            states,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the ``label_positions`` probabilities as (languages, steps, batch), without storing states."""
        weights, bias = self.parameters[4:]
        logits = project_hidden_states(self.parameters[:2], windows, weights[0])
        logits += project_hidden_states(
            self.parameters[2:4], windows[::-1], weights[1]
        )[:, ::-1]
        logits += bias[:, None]
        return softmax(logits.reshape(len(bias), -1)).reshape(logits.shape)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy over non-padding bytes, given one label per window."""
        tapes = ([], [])
        logit_grads, states = self.label_positions(windows, tapes)
        mask = (windows != _PADDING_SYMBOL).ravel()
        logit_grads[np.tile(labels, len(windows)), np.arange(windows.size)] -= 1
        logit_grads *= mask / logit_grads.dtype.type(mask.sum())
        fwd_grads, bwd_grads = (
            (logit_grads.T @ w).reshape(*windows.shape, -1) for w in self.parameters[4]
        )
        return [
            *backpropagate(self.parameters[:2], windows, tapes[0], fwd_grads),
            *backpropagate(
                self.parameters[2:4], windows[::-1], tapes[1], bwd_grads[::-1]
            ),
            np.stack([logit_grads @ hidden for hidden in states]),
            logit_grads.sum(axis=1, keepdims=True),
        ]

    def predict(self, texts: Ragged) -> dict[str, np.ndarray]:
        window_counts = -(-texts.lengths // self.window)
        windows_by_text = Ragged.of_lengths(
            np.arange(window_counts.sum()), window_counts
        )
        padded = np.full((window_counts.sum(), self.window), _PADDING_SYMBOL, np.uint16)
        padded.ravel()[
            ranges(windows_by_text.offsets[:-1] * self.window, texts.lengths)
        ] = lower_ascii(texts).values
        prob_sums = np.empty((len(padded), len(self.languages)))
        for start in range(0, len(padded), _INFERENCE_BATCH_SIZE):
            windows = np.ascontiguousarray(
                padded[start : start + _INFERENCE_BATCH_SIZE].T
            )
            probs = self.probabilities(windows)
            probs *= windows != _PADDING_SYMBOL
            prob_sums[start : start + _INFERENCE_BATCH_SIZE] = probs.sum(axis=1).T
        mean_probs = (
            windows_by_text.sums(prob_sums, np.float64)
            / np.maximum(texts.lengths, 1)[:, None]
        )
        predictions = np.array(self.languages, object)[mean_probs.argmax(axis=1)]
        return {
            "lang_pred": predictions,
            "score": np.minimum(mean_probs.max(axis=1), 1.0),
        }


def train_language_id(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageNetwork:
    """Train a network to predict ``lang`` from ``text``, ignoring rows with a null label or no letters."""
    languages, labels, windows = _sample_training_data(docs, config)
    rng = np.random.default_rng(config.seed)
    layers = [
        param
        for _ in range(2)
        for param in init_layer(_PADDING_SYMBOL + 1, config.width, rng)
    ]
    weights = rng.normal(0, 0.1, (2, len(languages), config.width)).astype(np.float32)
    parameters = [*layers, weights, np.zeros((len(languages), 1), np.float32)]
    network = LanguageNetwork(languages, config.window, parameters)
    optimizer = Adam(parameters)
    for step in range(config.steps if len(languages) > 1 else 0):
        batch_indices = rng.integers(len(labels), size=config.lanes)
        gradients = network.gradients(
            np.ascontiguousarray(windows[batch_indices].T), labels[batch_indices]
        )
        optimizer.step(gradients, config.learning_rate * (1 - step / config.steps))
    return network


def predict_language(network: LanguageNetwork, text: Column | str = "text") -> Column:
    """Return a struct of the most likely language (``lang_pred``) and its probability (``score``)."""
    valid_text = to_valid_utf8(text)
    prediction = make_text_udf(lambda: network.predict, PREDICTION_SCHEMA)(valid_text)
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    can_predict = _has_letter(valid_text) & lit(network.languages != (UNDETERMINED,))
    return when(can_predict, prediction).otherwise(undetermined)


def filter_by_language(
    docs: DataFrame,
    network: LanguageNetwork,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with at least ``min_score``, preserving all columns.

    ``languages`` defaults to all trained languages. Undetermined texts are always dropped. The default
    threshold keeps valid text that is split evenly between two languages, which scores just under 0.5.
    """
    allowed_languages = [
        lang for lang in languages or network.languages if lang != UNDETERMINED
    ]
    return docs.filter(
        exists(
            array(predict_language(network)),
            lambda pred: pred["lang_pred"].isin(allowed_languages)
            & (pred["score"] >= min_score),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    prediction = predict_language(train_language_id(docs.filter(~is_held_out)))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def _sample_training_data(
    docs: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], np.ndarray, np.ndarray]:
    """Return the languages, labels and windows of a stratified sample with an equal quota per language.

    Executors sample about as many windows as training needs, so full texts are never sent to the driver.
    """
    texts_df = docs.select("doc_id", "lang", to_valid_utf8().alias("text"))
    labelled_df = texts_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    lang_counts = dict(
        labelled_df.groupBy("lang").count().take(config.max_languages + 1)
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(f"lang has more than {config.max_languages} values")
    if not lang_counts:
        return (
            (UNDETERMINED,),
            np.empty(0, int),
            np.empty((0, config.window), np.uint16),
        )
    docs_per_lang = config.sample_size / len(lang_counts)
    fractions = {
        lang: get_sample_fraction(docs_per_lang, n) for lang, n in lang_counts.items()
    }
    fraction = create_map(*[lit(item) for pair in fractions.items() for item in pair])[
        col("lang")
    ]
    rank = hash_fraction("doc_id", octet_length("text")) / fraction

    windows_per_doc = (
        int(
            config.steps
            * config.lanes
            // sum(min(n, docs_per_lang) for n in lang_counts.values())
        )
        + 1
    )
    sampler = partial(
        _sample_windows, count=windows_per_doc, size=config.window, seed=config.seed
    )
    windows_col = make_text_udf(lambda: sampler, build_schema(windows=BINARY))(
        col("text")
    )["windows"]
    sample_df = labelled_df.filter(rank < 1).select(
        rank.alias("rank"), "lang", windows_col.alias("windows")
    )
    sample_table = (
        sample_df.orderBy(*sample_df.columns).limit(config.sample_size).toArrow()
    )
    languages, labels = np.unique(
        np.array(sample_table["lang"].to_pylist(), object), return_inverse=True
    )
    windows = Ragged.of_arrow(sample_table["windows"].combine_chunks()).values.reshape(
        -1, config.window
    )
    padded = np.where(windows == _PADDING_BYTE, np.uint16(_PADDING_SYMBOL), windows)
    return (
        tuple(languages) or (UNDETERMINED,),
        np.repeat(labels, windows_per_doc),
        padded,
    )


def _sample_windows(
    texts: Ragged, count: int, size: int, seed: int
) -> dict[str, list[bytes]]:
    """Sample windows around random letters of each text, truncating some to mimic a text's final window."""
    samples, offsets = [], np.arange(size)
    for text in lower_ascii(texts).as_binary().to_pylist():
        data = np.frombuffer(text, np.uint8)
        rng = np.random.default_rng([seed, zlib.crc32(text)])
        characters = np.frombuffer(text.decode().encode("utf-32-le"), "<U1")
        letter_positions = np.flatnonzero(data & 0xC0 != 0x80)[
            np.strings.isalpha(characters)
        ]
        lengths = np.minimum(
            rng.integers(1, 6 * size, (count, 1)), min(size, len(data))
        )
        anchors = rng.choice(letter_positions, (count, 1))
        starts = np.clip(anchors - rng.integers(lengths), 0, len(data) - lengths)
        windows = np.where(
            offsets < lengths,
            data.take(starts + offsets, mode="clip"),
            np.uint8(_PADDING_BYTE),
        )
        samples.append(windows.tobytes())
    return {"windows": samples}


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
