"""Document quality filtering: two hard thresholds, then boosted trees over per-document statistics.

Words are delimited by ASCII whitespace. A null or empty text has no words, so it fails the thresholds.
Statistics are computed on the full text regardless of length, and scoring requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from adloom.llm.batches import Ragged, is_space, is_upper, split_words, make_text_udf
from adloom.llm.boosting import BoostingConfig, Forest, fit_forest
from adloom.llm.corpus import bounded_sample, read_table, to_valid_utf8
from adloom.schemas import BIGINT, DOUBLE, BOOLEAN, build_schema

STATISTICS_SCHEMA = build_schema(
    n_words=BIGINT,
    word_chars=BIGINT,
    n_symbols=BIGINT,
    n_dup_lines=BIGINT,
    n_repeat_words=BIGINT,
    n_lines=BIGINT,
    n_upper=BIGINT,
    n_exclamations=BIGINT,
    n_doubled_words=BIGINT,
)
QUALITY_RESULT_SCHEMA = build_schema(
    STATISTICS_SCHEMA, base_failed=BOOLEAN, kept=BOOLEAN, quality=DOUBLE
)

# (numerator, denominator, monotonic constraint). With -1, a higher ratio never increases the quality score.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_upper", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
)
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """A document is kept if it passes both hard thresholds and scores at least ``min_quality``."""

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5

    def judge(self, texts: Ragged) -> dict[str, np.ndarray]:
        stats = text_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < self.min_words) | is_repetitive
        quality = self.forest.probability(_build_features(stats))
        is_kept = ~base_failed & (quality >= self.min_quality)
        return {
            **stats,
            "base_failed": base_failed,
            "kept": is_kept,
            "quality": quality,
        }


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> QualityRules:
    """Train the boosted trees on at most ``sample_size`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Other label values and labels with no matching document are ignored. Duplicate labels for an id resolve
    to the minimum. With no labels, the model rejects nothing.
    """
    valid_labels_df = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sample_df = bounded_sample(
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"),
        sample_size,
        "doc_id",
    )
    labelled_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    stats_udf = make_text_udf(lambda: text_statistics, STATISTICS_SCHEMA)
    stats_df = labelled_df.select(
        "doc_id", "label", stats_udf(to_valid_utf8()).alias("counts")
    )
    train_df = stats_df.select("doc_id", "label", "counts.*")
    train_table = train_df.orderBy(*train_df.columns).limit(sample_size).toArrow()
    stats = {name: train_table[name].to_numpy() for name in STATISTICS_SCHEMA.names}
    constraints = [constraint for *_, constraint in FEATURES]
    return QualityRules(
        fit_forest(
            _build_features(stats), train_table["label"].to_numpy(), constraints, config
        )
    )


def evaluate_text_quality(rules: QualityRules, text: Column | str = "text") -> Column:
    """Return a struct of the text's statistics, ``base_failed``, ``kept`` and the model's ``quality`` score."""
    return make_text_udf(lambda: rules.judge, QUALITY_RESULT_SCHEMA)(
        to_valid_utf8(text)
    )


def evaluate_document_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``doc_id`` and the ``QUALITY_RESULT_SCHEMA`` columns for every row."""
    return docs.select("doc_id", evaluate_text_quality(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that pass the quality rules, with all their columns."""
    return docs.where(evaluate_text_quality(rules)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the labelled documents, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_document_quality(
        docs, train_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def text_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS_SCHEMA`` fields for each text."""
    data = texts.values
    words, by_text = split_words(texts)
    word_ids = _factorize_per_text(words.as_binary(), by_text.owners())
    n_lines, n_dup_lines = _count_lines(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    return {
        "n_words": by_text.lengths,
        "word_chars": np.diff(words.offsets[by_text.offsets])
        - count_per_text(data & 0xC0 == 0x80),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": by_text.sums(
            _in_repeated_trigram(word_ids, by_text.owners())
        ),
        "n_lines": n_lines,
        "n_upper": count_per_text(is_upper(data)),
        "n_exclamations": count_per_text(data == ord("!")),
        "n_doubled_words": by_text.sums(np.diff(word_ids, prepend=-1) == 0),
    }


def _factorize_per_text(items: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct (text, item) pair."""
    return pd.factorize(
        text_ids * len(items) + items.dictionary_encode().indices.to_numpy()
    )[0]


def _in_repeated_trigram(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in their text."""
    n_words = len(word_ids)
    is_repeated = np.bincount(word_ids)[word_ids] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    bigram_ids = pd.factorize(word_ids[starts] * n_words + word_ids[starts + 1])[0]
    trigram_ids = pd.factorize(bigram_ids * n_words + word_ids[starts + 2])[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(n_words, bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_lines(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    is_newline = texts.values == ord("\n")
    newlines = np.flatnonzero(is_newline)
    line_offsets = np.union1d(newlines + 1, texts.offsets)
    has_word = Ragged(texts.values, line_offsets).sums(~is_space(texts.values), bool)
    lines = Ragged(
        texts.values[~is_newline],
        line_offsets - np.searchsorted(newlines, line_offsets),
    ).as_binary()
    text_ids = np.searchsorted(texts.offsets, line_offsets[:-1][has_word], "right") - 1
    is_duplicate = pd.Index(
        _factorize_per_text(lines.filter(has_word), text_ids)
    ).duplicated()
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[is_duplicate], minlength=len(texts)
    )


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [stats[numer] / np.maximum(stats[denom], 1) for numer, denom, _ in FEATURES]
    )
