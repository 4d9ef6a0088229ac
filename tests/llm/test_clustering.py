"""Test centroid clustering against a brute-force Python reference implementation."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm import clustering
from adloom.llm.nearest_centroid import find_nearest_centroids
from adloom.llm.vectors import quantize
from tests.support.compare import assert_same_rows, read_input_records, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, cluster string, vector string, distance string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroid(vector, centroids) -> tuple[int, int]:
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    ]
    return min(distances), distances.index(min(distances))


def reference_clusters(rows) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in rows
        if embedding
        and len(embedding) == 64
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    shuffled_rows = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"3:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled_rows[:8]]
    for _ in range(10):
        labels = [
            find_nearest_centroid(vector, centroids)[1] for _, vector in valid_rows
        ]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in valid_rows
    ]
    inertias = [
        sum(distance for _, distance, label in assignments if label == cluster_id)
        for cluster_id in range(8)
    ]
    return [
        (
            vec_id,
            cluster_id,
            *[
                n if n < 1 << 63 else None
                for n in (distance, inertias[cluster_id], sum(inertias))
            ],
        )
        + (sha256(",".join(map(str, centroids[cluster_id]))),)
        for vec_id, distance, cluster_id in assignments
    ]


def run_clustering(spark, data_dir, rows):
    embeddings_df = spark.createDataFrame(
        [(*row, "extra", None, "extra") for row in rows], EMBEDDINGS_SCHEMA
    )
    embeddings_df.coalesce(3).write.parquet(str(data_dir / "embeddings.parquet"))
    return clustering.embedding_clusters(spark, str(data_dir))


def make_random_embeddings(count: int, seed: int = 0) -> list[tuple]:
    return list(
        enumerate(np.random.default_rng(seed).normal(size=(count, 64)).tolist())
    )


@settings(max_examples=300, deadline=None)
@given(
    st.data(), st.integers(1, 5), st.sampled_from([1, 1000, 1 << 25, 1 << 40, 1 << 200])
)
def test_search_returns_nearest_centroid_with_lowest_index(data, num_dims, scale):
    point_strategy = st.lists(
        st.integers(-3, 3).map(lambda x: x * scale),
        min_size=num_dims,
        max_size=num_dims,
    )
    vectors, centroids = (
        data.draw(st.lists(point_strategy, min_size=1)) for _ in range(2)
    )
    nearest = find_nearest_centroids(
        np.array(vectors, float), np.array(centroids, object)
    )
    assert list(zip(nearest.distance, nearest.cluster)) == [
        find_nearest_centroid(vector, centroids) for vector in vectors
    ]


@pytest.mark.parametrize("pattern", [[1, 1], [1, -1]], ids=["by mean", "by deviation"])
def test_search_prunes_distant_centroids(pattern):
    centroids = 1000 * np.arange(100)[:, None] * np.tile(pattern, 8)
    vectors = np.random.default_rng(0).integers(-20, 20, (50, 16))
    nearest = find_nearest_centroids(vectors - vectors[:, ::-1], centroids)
    assert set(nearest.cluster) == {0} and nearest.measured.max() == 1


def test_clusters_match_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_input_records(sample_dir, "embeddings")
    ]
    clusters_df = clustering.embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in clusters_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(clusters_df, reference_clusters(rows))


def test_handles_ties_duplicates_and_invalid_vectors(spark, tmp_path):
    rows = (
        make_random_embeddings(40)
        + [(100 + n, [0.25] * 64) for n in range(40)]
        + [(None, [-1e-30] * 64), (3, [1.0] * 64)]
    )
    rows += [rows[0], (200, None), (201, []), (202, [1.0] * 63), (203, [1.0] * 65)]
    rows += [
        (210, [invalid_value] + [1.0] * 63)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    expected = reference_clusters(rows)
    assert len(expected) == 83
    assert_same_rows(run_clustering(spark, tmp_path, rows), expected)


@pytest.mark.parametrize("component", [3e4, -3e38])
def test_large_components_do_not_lose_precision(spark, tmp_path, component):
    rows = make_random_embeddings(30) + [
        (50 + n, [component * (1 + n / 7)] * 64) for n in range(12)
    ]
    assert_same_rows(run_clustering(spark, tmp_path, rows), reference_clusters(rows))


@pytest.mark.parametrize("count", [0, 1, 5])
def test_fewer_vectors_than_clusters(spark, tmp_path, count):
    assert_same_rows(
        run_clustering(spark, tmp_path, make_random_embeddings(count)),
        reference_clusters(make_random_embeddings(count)),
    )


def test_mean_is_floored_and_empty_cluster_keeps_its_centroid(spark):
    rows = [
        (n, [value], None, None, None)
        for n, value in enumerate([0.0, 0.0, 0.0, 0.0, -1.0])
    ]
    vectors_df = quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), scale=1)
    seed = next(
        seed
        for seed in range(99)
        if max(range(5), key=lambda n: sha256(f"{seed}:{n}")) == 4
    )
    clusters = clustering.fit_clusters(vectors_df, count=3, rounds=1, seed=seed)
    assert collect_tuples(clusters.table(spark)) == [
        (0, 1, 0, 0, "-1"),
        (1, 4, 0, 0, "0"),
        (2, 0, 0, 0, "0"),
    ]
