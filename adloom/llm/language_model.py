"""Score whole documents with a gated recurrent language model trained on the corpus.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. A null or empty
text yields only the end token. The *base* score comes from the corpus's add-one smoothed unigram model.

The network reads and predicts *symbols*. Each frequent token has a dedicated symbol. All other tokens are
bucketed by their first two bytes and share the bucket's probability by add-one smoothed count, so every text
has a proper probability. One softmax predicts the class of the next symbol, and a second predicts the symbol.

Counting and training use every training document. Documents are hash-partitioned into equally sized shards.
Each shard trains a replica of the network with truncated backpropagation, and the replicas are averaged after
each of a few rounds. Sharding depends only on the corpus, so the model is independent of file and task layout.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from adloom.llm.batches import (
    Ragged,
    lower_ascii,
    split_words,
    iter_text_batches,
    make_text_udf,
)
from adloom.llm.corpus import hash_fraction, in_fold, read_table, stored, to_valid_utf8
from adloom.llm.next_symbol import SymbolNetwork, Trainer
from adloom.operators.joins import join_skewed
from adloom.operators.tasks import get_shuffle_partitions
from adloom.schemas import BIGINT, BINARY, DOUBLE, build_schema

# Words never contain whitespace, so these markers cannot collide with a word.
_END, _DIGEST_MARK = b"\n", b" "
_MAX_TOKEN_BYTES = 48
_NUM_BUCKETS = 256
_COUNT_BATCH_SIZE = 1 << 20
_SCORE_BATCH_SIZE = 24 << 20
_PARAMETER_BLOCK_SIZE = 1 << 13
_REPLICAS_PER_TASK = 16
_AGGREGATION_FAN_IN = 512
_PARTIAL_SCORE_SCHEMA = build_schema(
    n_tokens=BIGINT,
    n_listed=BIGINT,
    log_counts=DOUBLE,
    score=DOUBLE,
    rare=ArrayType(BINARY),
)


@dataclass(frozen=True)
class Training:
    """Training settings. The top ``symbols`` tokens get a dedicated symbol; the top ``listed`` counts ship to tasks.

    ``rounds`` holds the cumulative fractions of the documents after which the replicas are averaged. Early
    rounds are short, because replicas that start far from a good network diverge and average poorly. Each
    round uses one replica per ``tokens_per_copy`` tokens.
    """

    symbols: int = 4096
    listed: int = 1 << 17
    classes: int = 32
    width: int = 16
    window: int = 16
    learning_rate: float = 0.02
    rounds: tuple[float, ...] = (0.04, 0.16, 0.44, 1.0)
    tokens_per_copy: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens in descending count order, and the mapping from any token to its symbol.

    ``symbol_of`` and ``log_mass`` have one entry per token with a dedicated symbol, followed by one per
    bucket. A bucket's mass is the sum of the add-one smoothed counts of its words, plus one unseen word.
    """

    listed: Ragged
    counts: np.ndarray
    symbol_of: np.ndarray
    log_mass: np.ndarray

    def read(self, texts: Ragged) -> tuple[Ragged, pa.Array, np.ndarray, np.ndarray]:
        """Return each text's token ids, the distinct tokens they index, and each one's entry index and count.

        Tokens that are not in ``listed`` get a count of -1.
        """
        token_ids, distinct_tokens = tokenize(texts)
        rank = (
            pc.index_in(distinct_tokens, self.listed.as_binary())
            .fill_null(-1)
            .to_numpy()
        )
        num_dedicated = len(self.symbol_of) - _NUM_BUCKETS
        entry_ids = np.where(
            (rank >= 0) & (rank < num_dedicated),
            rank,
            num_dedicated + _bucket(distinct_tokens),
        )
        return token_ids, distinct_tokens, entry_ids, np.append(self.counts, -1)[rank]

    def symbols(self, texts: Ragged) -> Ragged:
        token_ids, _, entry_ids, _ = self.read(texts)
        return Ragged(self.symbol_of[entry_ids][token_ids.values], token_ids.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is a DataFrame of every training ``token`` and its ``count``."""

    counts: DataFrame
    total: int
    distinct: int
    vocabulary: Vocabulary
    network: SymbolNetwork


def train_language_model(
    docs: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Count tokens and train the network on all of ``docs``. If ``docs`` is empty, every token is unseen."""
    texts = docs.select("doc_id", to_valid_utf8().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token binary, bucket int, count long"
    )
    counts = stored(
        partial_counts.groupBy("token", "bucket").agg(F.sum("count").alias("count"))
    )
    bucket_stats = counts.groupBy("bucket").agg(F.sum("count"), count("*")).collect()
    vocabulary, frequencies = _build_vocabulary(counts, bucket_stats, config)
    network = SymbolNetwork.start(
        frequencies, config.classes, config.width, config.seed
    )
    num_tokens, num_distinct = (
        sum(row[column] for row in bucket_stats) for column in (1, 2)
    )
    encoded_df = _encode_training_rounds(texts, vocabulary, config)
    for round_index, fraction in enumerate(np.diff([0.0, *config.rounds])):
        num_replicas = int(fraction * num_tokens) // config.tokens_per_copy + 1
        round_df = encoded_df.filter(col("round") == round_index)
        network = _train_round(
            round_df, vocabulary.symbol_of.dtype, num_replicas, network, config
        )
    return LanguageModel(
        counts.select("token", "count"), num_tokens, num_distinct, vocabulary, network
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, *passthrough_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the scores for every row. Both scores are log10 probabilities.

    ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the total training token count.
    Listed tokens are looked up within each task, so only the rare ones are joined to the counts table.
    """
    score_fn = partial(_score_batch, vocabulary=model.vocabulary, network=model.network)
    partial_score = make_text_udf(
        lambda: score_fn, _PARTIAL_SCORE_SCHEMA, _SCORE_BATCH_SIZE
    )(to_valid_utf8())
    partial_df = docs.select(
        struct("doc_id", *passthrough_cols).alias("own"), partial_score.alias("partial")
    )
    scored_df = stored(
        partial_df.select(
            monotonically_increasing_id().alias("row"), "own", "partial.*"
        )
    )
    rare_tokens_df = scored_df.select("row", explode("rare").alias("token"))
    rare_counts_df = join_skewed(rare_tokens_df, model.counts, ["token"], "inner")
    rare_stats_df = rare_counts_df.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_rare = coalesce("log_rare", lit(0.0))
    log_total = float(np.log10(model.total + model.distinct + 1))
    return (
        scored_df.drop("rare")
        .join(rare_stats_df, "row", "left")
        .select(
            "own.*",
            "n_tokens",
            (col("n_listed") + coalesce("n_rare", lit(0))).alias("n_known"),
            lit(model.total).cast(BIGINT).alias("train_tokens"),
            (col("log_counts") + log_rare - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("score") + log_rare).alias("score"),
        )
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds of the documents, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    return score_documents(
        docs, train_language_model(docs.filter(~held_out)), held_out.alias("held_out")
    )


def tokenize(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Return each text's token ids and the distinct tokens they index. Long words are keyed by their SHA-256."""
    words, words_by_text = split_words(lower_ascii(texts))
    encoded = words.as_binary().dictionary_encode()
    dictionary = encoded.dictionary
    is_long = pc.greater(pc.binary_length(encoded.dictionary), _MAX_TOKEN_BYTES)
    digests = [
        _DIGEST_MARK + hashlib.sha256(word).digest()
        for word in dictionary.filter(is_long).to_pylist()
    ]
    keys = (
        pc.replace_with_mask(dictionary, is_long, pa.array(digests, dictionary.type))
        if digests
        else dictionary
    )
    token_ids = np.insert(
        encoded.indices.to_numpy(), words_by_text.offsets[1:], len(keys)
    )
    distinct_tokens = pa.concat_arrays([keys, pa.array([_END], keys.type)])
    return Ragged.of_lengths(token_ids, words_by_text.lengths + 1), distinct_tokens


def _bucket(tokens: pa.Array) -> np.ndarray:
    keys = Ragged.of_arrow(tokens)
    first, second = (
        keys.values[keys.offsets[:-1] + shift].astype(np.int32)
        for shift in (0, keys.lengths > 1)
    )
    return (first * 37 + second) % _NUM_BUCKETS


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts within the task, so each token is shuffled roughly once per task."""
    seen_tokens, counts = pa.array([], pa.large_binary()), np.zeros(0, np.int64)

    def build_counts_batch() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "token": seen_tokens.cast(pa.binary()),
                "bucket": _bucket(seen_tokens),
                "count": counts,
            }
        )

    for batch in batches:
        for texts in iter_text_batches(batch["text"], 4 << 20):
            token_ids, distinct_tokens = tokenize(texts)
            merged = pa.concat_arrays(
                [seen_tokens, distinct_tokens]
            ).dictionary_encode()
            weights = np.concatenate([counts, np.bincount(token_ids.values)])
            seen_tokens = merged.dictionary
            counts = np.bincount(merged.indices.to_numpy(), weights).astype(np.int64)
            if len(seen_tokens) > _COUNT_BATCH_SIZE:
                yield build_counts_batch()
                seen_tokens, counts = seen_tokens[:0], counts[:0]
    yield build_counts_batch()


def _build_vocabulary(
    counts: DataFrame, bucket_stats: list, config: Training
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and each symbol's add-one smoothed frequency. Symbol ids follow descending frequency."""
    # Derive the minimum listed count from a histogram, so tasks don't send many tokens that miss the cutoff.
    histogram = (
        counts.groupBy("count").agg(count("*").alias("tokens")).orderBy(desc("count"))
    )
    count_values, num_tokens = np.array(histogram.take(config.listed) or [(0, 0)]).T
    min_count = int(
        count_values[
            min(
                np.searchsorted(num_tokens.cumsum(), config.listed),
                len(count_values) - 1,
            )
        ]
    )
    frequent_df = (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(config.listed)
    )
    top_tokens = frequent_df.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    listed_counts = top_tokens["count"].to_numpy()
    dedicated_tokens = top_tokens.slice(0, config.symbols)
    dedicated_mass = dedicated_tokens["count"].to_numpy() + 1
    mass = np.ones(_NUM_BUCKETS)
    for bucket, total_count, num_distinct in bucket_stats:
        mass[bucket] += total_count + num_distinct
    mass -= np.bincount(
        dedicated_tokens["bucket"].to_numpy(), dedicated_mass, _NUM_BUCKETS
    )
    mass = np.concatenate([dedicated_mass, mass])
    order = np.argsort(-mass, kind="stable")
    listed_tokens = Ragged.of_arrow(top_tokens["token"].combine_chunks())
    symbol_of = order.argsort().astype(np.min_scalar_type(len(order)))
    return (
        Vocabulary(listed_tokens, listed_counts, symbol_of, np.log10(mass)),
        mass[order],
    )


def _encode_training_rounds(
    texts: DataFrame, vocabulary: Vocabulary, config: Training
) -> DataFrame:
    """Encode each text as ``symbols`` with a hash-based training order (``turn``), and store them by ``round``."""

    def encode(batch: Ragged) -> dict:
        return {"symbols": vocabulary.symbols(batch).as_binary()}

    symbols_col = make_text_udf(lambda: encode, build_schema(symbols=BINARY))(
        col("text")
    )["symbols"]
    sort_key = hash_fraction("doc_id", "symbols").alias("turn")
    encoded_df = texts.select("doc_id", symbols_col.alias("symbols")).select(
        "symbols", sort_key
    )
    round_index = sum(
        ((col("turn") >= end).cast("int") for end in config.rounds), lit(0)
    )
    return stored(encoded_df.withColumn("round", round_index), "round")


def _train_round(
    docs: DataFrame,
    symbol_dtype: np.dtype,
    num_replicas: int,
    network: SymbolNetwork,
    config: Training,
) -> SymbolNetwork:
    """Train replicas and return their token-weighted average, summed per task and then per block in two stages."""

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, total_tokens = 0, 0
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, itemgetter(0)):
            trainer = Trainer(network, config.window, config.learning_rate)
            sequences = (np.frombuffer(symbols, symbol_dtype) for _, symbols in group)
            num_tokens = sum(
                map(
                    trainer.learn,
                    _batch_sequences(sequences, 2 * config.tokens_per_copy),
                )
            )
            weighted_sum, total_tokens = (
                weighted_sum + trainer.network.flattened().astype(float) * num_tokens,
                total_tokens + num_tokens,
            )
        if total_tokens:
            blocks = np.split(
                weighted_sum,
                range(_PARAMETER_BLOCK_SIZE, len(weighted_sum), _PARAMETER_BLOCK_SIZE),
            )
            yield _blocks_to_record_batch(
                {
                    block_id: (total_tokens, block)
                    for block_id, block in enumerate(blocks)
                }
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block_id, num_tokens, values in zip(*batch.to_pydict().values()):
                acc = sums.get(block_id, (0, 0))
                sums[block_id] = (acc[0] + num_tokens, acc[1] + np.frombuffer(values))
        if sums:
            yield _blocks_to_record_batch(sums)

    schema = "block long, tokens long, values binary"
    num_tasks = max(
        min(num_replicas, get_shuffle_partitions(docs.sparkSession)),
        num_replicas // _REPLICAS_PER_TASK,
    )
    sharded_df = docs.withColumn(
        "copy", pmod(xxhash64("turn"), num_replicas).cast("int")
    )
    sorted_df = sharded_df.repartitionById(num_tasks, "copy").sortWithinPartitions(
        "copy", "turn"
    )
    trained_df = sorted_df.select("copy", "symbols").mapInArrow(train_replicas, schema)
    salt = spark_partition_id() % (num_tasks // _AGGREGATION_FAN_IN + 1)
    salted_df = (
        trained_df.withColumn("lane", salt).repartition("block", "lane").drop("lane")
    )
    partial_sums_df = salted_df.mapInArrow(sum_blocks, schema).repartition("block")
    sums = sorted(partial_sums_df.mapInArrow(sum_blocks, schema).collect())
    if not sums:
        return network
    return network.with_values(
        np.concatenate(
            [np.frombuffer(values) / num_tokens for _, num_tokens, values in sums]
        )
    )


def _batch_sequences(
    sequences: Iterator[np.ndarray], target_size: int
) -> Iterator[Ragged]:
    """Group sequences into batches, emitting each batch as soon as it reaches ``target_size`` symbols."""
    buffer, size = [], 0
    for sequence in sequences:
        buffer.append(sequence)
        size += len(sequence)
        if size >= target_size:
            yield Ragged.of_lengths(np.concatenate(buffer), list(map(len, buffer)))
            buffer, size = [], 0
    if buffer:
        yield Ragged.of_lengths(np.concatenate(buffer), list(map(len, buffer)))


def _blocks_to_record_batch(sums: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    token_counts, values = zip(*sums.values())
    return pa.record_batch(
        {
            "block": list(sums),
            "tokens": token_counts,
            "values": [x.tobytes() for x in values],
        }
    )


def _score_batch(batch: Ragged, vocabulary: Vocabulary, network: SymbolNetwork) -> dict:
    """Return partial scores that exclude the counts of rare tokens, along with those tokens."""
    symbols, parts = [], []
    for texts in iter_text_batches(batch.as_binary()):
        token_ids, distinct_tokens, entry_ids, counts = vocabulary.read(texts)
        is_rare = (counts < 0)[token_ids.values]
        log_counts = token_ids.sums(
            np.log10(np.maximum(counts, 0) + 1)[token_ids.values], np.float64
        )
        emission_score = log_counts - token_ids.sums(
            vocabulary.log_mass[entry_ids][token_ids.values], np.float64
        )
        n_rare = token_ids.sums(is_rare)
        rare = pa.ListArray.from_arrays(
            np.append(0, n_rare.cumsum()),
            distinct_tokens.take(token_ids.values[is_rare]),
        )
        symbols.append(
            Ragged(vocabulary.symbol_of[entry_ids][token_ids.values], token_ids.offsets)
        )
        parts.append(
            (
                token_ids.lengths,
                token_ids.lengths - n_rare,
                log_counts,
                emission_score,
                rare,
            )
        )
    *numeric_columns, rare = zip(*parts)
    n_tokens, n_listed, log_counts, emission_score = map(
        np.concatenate, numeric_columns
    )
    score = emission_score + network.log_likelihood(Ragged.joined(symbols)) / np.log(10)
    return dict(
        zip(
            _PARTIAL_SCORE_SCHEMA.names,
            (n_tokens, n_listed, log_counts, score, pa.concat_arrays(rare)),
        )
    )
