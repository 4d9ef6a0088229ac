"""Exact top-k maximum inner product search, with one KD-tree per shard of the vectors.

Vectors are hash-partitioned into shards, so duplicates of a vector are spread across all of them. Each tree
is built once and immediately searched by the queries assigned to that shard (their home shard). A query's
kth score there is then used as a lower bound in all other shards, which prune bounding boxes that cannot
reach it and return only rows that do. In this second pass the queries are streamed to the trees from a
shared directory, so a task holds only one tree and one batch of queries in memory.

Vectors come from ``vectors.quantize``. Rows with a null id are ignored, and shorter vectors are zero-padded.
Duplicate rows and rows that share an id are treated as separate queries and as candidates for each other.
Components may be arbitrarily large: ranks stay exact, and a score that overflows 64 bits is null.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as datasets
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from adloom.llm.corpus import read_table, stored
from adloom.llm.kd_tree import NO_MIN_SCORE, KdTree
from adloom.llm.vectors import to_matrix, long_or_null, quantize
from adloom.schemas import BIGINT, BINARY, BOOLEAN, build_schema
from adloom.storage.objects import Store
from adloom.storage.workspace import Workspace, materialize

# ``order`` is a sort key for the score that cannot overflow. ``is_own`` flags a possible self-match.
_MATCH_SCHEMA = build_schema(
    query_no=BIGINT,
    query_id=BIGINT,
    vec_id=BIGINT,
    score=BIGINT,
    order=BINARY,
    is_own=BOOLEAN,
)
_MATCH_OR_TREE_SCHEMA = build_schema(_MATCH_SCHEMA, shard=BIGINT, tree=BINARY)

# Brute-force DuckDB equivalent of ``embedding_neighbours``, for vectors of equal length.
BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


@dataclass(frozen=True)
class ShardingConfig:
    """Target rows per shard, and maximum rows per query batch and per tree leaf."""

    shard_rows: int = 16_384
    block_rows: int = 1_024
    leaf_rows: int = 256


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` best candidates per query.

    Self-matches are excluded, and ties are broken by the smaller id.
    """
    query_rows_df = _with_row_id(queries_df).toDF("query_no", "query_id", "query")
    candidate_rows_df = _with_row_id(candidates_df)
    num_shards = max(1, -(-candidate_rows_df.count() // sharding.shard_rows))
    query_rows_df = query_rows_df.withColumn(
        "home", pmod(xxhash64("query_no"), num_shards)
    )
    candidate_rows_df = candidate_rows_df.withColumn(
        "shard", pmod(xxhash64("number"), num_shards)
    )

    # Search for k + 1 matches, because the self-match is only removed at the end.
    home_results_df = materialize(
        _search_home_shards(query_rows_df, candidate_rows_df, k + 1, sharding.leaf_rows)
    )
    matches_df = home_results_df.where(isnull("tree")).select(*_MATCH_SCHEMA.names)
    if num_shards > 1:
        kth_score = when(count("*") > k, min_by("score", "order")).alias("floor")
        bounded_queries_df = query_rows_df.join(
            matches_df.groupBy("query_no").agg(kth_score), "query_no", "left"
        )
        trees_df = home_results_df.where(isnotnull("tree")).repartitionById(
            num_shards, col("shard").cast("int")
        )
        matches_df = matches_df.union(
            _search_other_shards(
                bounded_queries_df, trees_df, k + 1, sharding.block_rows
            )
        )

    rank_window = Window.partitionBy("query_no").orderBy(desc("order"), "vec_id")
    rank = row_number().over(rank_window)
    running_window = rank_window.rowsBetween(Window.unboundedPreceding, 0)
    top_matches_df = matches_df.withColumn("rank", rank).where(col("rank") <= k + 1)
    flagged_df = top_matches_df.withColumn(
        "is_query", col("is_own") & (count_if("is_own").over(running_window) == 1)
    )
    neighbours_df = flagged_df.where(~col("is_query")).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return neighbours_df.where(col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each ``vec_id`` divisible by 100."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors_df.where(col("vec_id") % 100 == 0), vectors_df)


def _with_row_id(vectors_df: DataFrame) -> DataFrame:
    """Drop rows with a null id and add a unique row id, ``number``, materialized to keep it stable."""
    row_id = monotonically_increasing_id().alias("number")
    return stored(
        vectors_df.where(isnotnull("vec_id")).select(row_id, "vec_id", "vector")
    )


def _search_home_shards(
    queries_df: DataFrame, vectors_df: DataFrame, k: int, leaf_rows: int
) -> DataFrame:
    """Return each shard's serialized ``tree`` and each query's matches in its home shard."""
    schema = to_arrow_schema(_MATCH_OR_TREE_SCHEMA)

    def build_and_search(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return schema.empty_table()
        vectors = shard["vector"].combine_chunks()
        tree = KdTree.build(
            shard["vec_id"].to_numpy(),
            to_matrix(vectors, _max_dimension(vectors)),
            leaf_rows,
        )
        matches = [
            row
            for batch in shard_queries.to_batches()
            for row in _search_tree(tree, batch, k)
        ]
        return pa.Table.from_pylist(
            [{"shard": shard["shard"][0], "tree": tree.to_bytes()}, *matches], schema
        )

    unbounded_queries_df = queries_df.withColumn("floor", lit(None).cast(BIGINT))
    return (
        unbounded_queries_df.groupBy("home")
        .cogroup(vectors_df.groupBy("shard"))
        .applyInArrow(build_and_search, _MATCH_OR_TREE_SCHEMA)
    )


def _search_other_shards(
    queries_df: DataFrame, trees_df: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's matches outside its home shard that score at least its ``floor``."""
    spark = queries_df.sparkSession
    schema = to_arrow_schema(_MATCH_SCHEMA)
    queries_path = Workspace(spark).path("queries")
    queries_df.write.parquet(queries_path)
    store = Store.at(spark, queries_path)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, tree_bytes in (
            row for batch in batches for row in zip(batch["shard"], batch["tree"])
        ):
            tree = KdTree.from_bytes(tree_bytes.as_py())
            non_home_filter = datasets.field("home") != shard
            query_dataset = datasets.dataset(store.base, filesystem=store.system)
            for query_batch in query_dataset.to_batches(
                filter=non_home_filter, batch_size=block_rows, use_threads=False
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_search_tree(tree, query_batch, k)), schema
                )

    return trees_df.select("shard", "tree").mapInArrow(search_partition, _MATCH_SCHEMA)


def _search_tree(tree: KdTree, queries: pa.RecordBatch, k: int) -> Iterator[dict]:
    dimension = tree.vectors.shape[1]
    vectors = to_matrix(
        queries["query"], max(dimension, _max_dimension(queries["query"]))
    )
    for query, vector in zip(
        queries.select(["query_no", "query_id", "floor"]).to_pylist(), vectors
    ):
        min_score = NO_MIN_SCORE if query["floor"] is None else query["floor"]
        for vec_id, score in tree.search(vector[:dimension], k, min_score):
            is_self_match = vec_id == query["query_id"] and score == sum(
                int(x) ** 2 for x in vector
            )
            yield dict(
                query,
                vec_id=vec_id,
                score=long_or_null(score),
                order=_to_sortable_bytes(score),
                is_own=is_self_match,
            )


def _max_dimension(vectors: pa.ListArray) -> int:
    return np.max(vectors.value_lengths().to_numpy(), initial=1)


def _to_sortable_bytes(value: int) -> bytes:
    """Encode an integer as order-preserving bytes: its length (negated if negative), then its value."""
    length = -(-value.bit_length() // 8)
    signed_length = length if value > 0 else -length
    return (0x8000 + signed_length).to_bytes(2) + (value % 256**length).to_bytes(length)
