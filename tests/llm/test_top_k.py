"""Test top-k search against a brute-force reference."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from adloom.llm import top_k
from adloom.llm.kd_tree import KdTree
from adloom.llm.vectors import quantize
from tests.support.compare import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, score string, shard string"


def search(spark, rows, **options):
    vectors_df = quantize(
        spark.createDataFrame(
            [(*row, "extra", None) for row in rows], EMBEDDINGS_SCHEMA
        )
    )
    return top_k.top_k_search(
        vectors_df.filter(col("vec_id") % 10 == 0), vectors_df, **options
    )


def reference_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_index, (query_id, query) in enumerate(vectors):
        candidates = (
            vectors[:query_index] + vectors[query_index + 1 :]
            if query_id % 10 == 0
            else []
        )
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, (
                -neg_score if abs(neg_score) < 1 << 63 else None
            )


@pytest.mark.parametrize(
    "sharding",
    [
        top_k.ShardingConfig(),
        top_k.ShardingConfig(60, 8, 4),
        top_k.ShardingConfig(5, 100, 2),
    ],
)
def test_search_is_exact_with_ties_and_edge_case_rows(spark, sharding):
    rng = np.random.default_rng(0)
    rows = [(i - 50, rng.normal(size=5).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, [2.0, 2.0, 0.0, 0.0, 1.0]) for i in range(100)]
    rows += [
        (500, []),
        (510, [-1.0]),
        (511, [0.5] * 7),
        (20, [9.0] * 5),
        rows[3],
        (520, [3e5, 1.0]),
    ]
    rows += [(640, [1e30]), rows[10]]
    invalid_rows = [
        (None, [1.0]),
        (600, None),
        (610, [None, 1.0]),
        (620, [math.nan]),
        (630, [-math.inf]),
    ]
    assert_same_rows(
        search(spark, rows + invalid_rows, k=7, sharding=sharding),
        reference_top_k(rows, 7),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_candidates(spark, count):
    rows = [(i, [i + 0.5]) for i in range(count)]
    assert_same_rows(search(spark, rows), reference_top_k(rows, 10))


def test_kd_tree_search_excludes_scores_below_floor():
    tree = KdTree.build(np.arange(1000), np.arange(1000)[:, None], leaf_size=8)
    assert tree.search(np.array([2.0]), 5, floor=1994) == [
        (999, 1998),
        (998, 1996),
        (997, 1994),
    ]


@pytest.mark.parametrize(
    "sharding", [top_k.ShardingConfig(), top_k.ShardingConfig(4, 2, 2)]
)
def test_large_magnitude_vectors_are_included_and_ranked_exactly(spark, sharding):
    rows = [
        (0, [1.0, 0.0]),
        (1, [3e6, 0.0]),
        (100, [0.0, 3e6]),
        (2, [0.5, 0.25]),
        (10, [-1e200, 1.0, 1e200]),
    ]
    rows += [(20 + n, [3e38, (n + 1) / 1024]) for n in range(4)]
    rows += [(30 + n, [-3e38, -n / 1024]) for n in range(4)]
    expected = list(reference_top_k(rows, 5))
    assert (0, 5, 1, 1024 * 1024 * 3_000_000) in expected and (
        20,
        1,
        23,
        None,
    ) in expected
    assert_same_rows(search(spark, rows, k=5, sharding=sharding), expected)


def test_each_tree_is_built_once_across_query_blocks(spark, tmp_path, monkeypatch):
    log_path = tmp_path / "builds"
    original_build = KdTree.build.__func__

    def build_and_log(cls, ids, *args):
        with log_path.open("a") as log:
            log.write(f"{len(ids)}\n")
        return original_build(cls, ids, *args)

    monkeypatch.setattr(KdTree, "build", classmethod(build_and_log))
    rows = list(enumerate(np.random.default_rng(2).normal(size=(400, 4)).tolist()))
    assert_same_rows(
        search(spark, rows, sharding=top_k.ShardingConfig(100, 5, 8)),
        reference_top_k(rows, 10),
    )
    tree_sizes = list(map(int, log_path.read_text().split()))
    assert len(tree_sizes) == 4 and sum(tree_sizes) == 400


def test_embedding_neighbours_matches_reference_sql(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(450, 8)).tolist()
    embeddings_df = spark.createDataFrame(
        [*enumerate(vectors), (500, None)], "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(Path(tmp_path, "embeddings.parquet/*.parquet"))
        ).create_view("embeddings")
        expected = conn.sql(top_k.BEST_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(top_k.embedding_neighbours(spark, str(tmp_path)), expected)
