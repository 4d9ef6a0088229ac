"""K-means clustering of embeddings, using exact integers so that partitioning and retries cannot affect it.

Each iteration is a single scan. Tasks find each vector's nearest centroid by equal-average equal-variance
search and emit only partial aggregates per cluster. Vectors are never shuffled, so skewed cluster sizes
add no cost.

Input vectors come from ``vectors.quantize`` and must have the same dimension. Duplicate rows are counted
separately, null IDs are kept, and extra columns are ignored. Distance ties go to the lowest cluster index.
Clustering stays exact for arbitrarily large components, but a distance or inertia that overflows 64 bits
is returned as null.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, lit, sha2, size

from adloom.llm.corpus import read_table, stored
from adloom.llm.nearest_centroid import find_nearest_centroids
from adloom.llm.vectors import to_python_ints, to_matrix, long_or_null, quantize
from adloom.schemas import BIGINT, INT, STRING, build_schema
from adloom.sources.tables import create_local_df, create_empty_df

ASSIGNMENT_SCHEMA = build_schema(vec_id=BIGINT, cluster=INT, distance=BIGINT)
CLUSTER_SCHEMA = build_schema(
    cluster=INT, members=BIGINT, cluster_inertia=BIGINT, inertia=BIGINT, centroid=STRING
)

_DIGIT_BITS = 32


@dataclass(frozen=True)
class ClusterStats:
    """Centroid, member count and inertia (sum of squared distances) of each cluster, as Python integers."""

    centroids: np.ndarray
    members: np.ndarray
    inertias: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one ``CLUSTER_SCHEMA`` row per cluster, with ``centroid`` as comma-separated integers."""
        total_inertia = long_or_null(sum(self.inertias))
        rows = [
            {
                "cluster": cluster,
                "members": self.members[cluster],
                "cluster_inertia": long_or_null(self.inertias[cluster]),
                "inertia": total_inertia,
                "centroid": ",".join(map(str, centroid)),
            }
            for cluster, centroid in enumerate(self.centroids)
        ]
        return create_local_df(spark, rows, CLUSTER_SCHEMA)


def init_centroids(vectors_df: DataFrame, count: int, seed: int) -> np.ndarray:
    """Select up to ``count`` initial centroids: the vectors with the lowest SHA-256 of '<seed>:<vec_id>'.

    Null IDs sort last, and duplicate IDs are ordered by ascending vector.
    """
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled_rows = (
        vectors_df.orderBy(sort_key.asc_nulls_last(), "vector")
        .select("vector")
        .take(count)
    )
    return to_python_ints(np.array([row.vector for row in sampled_rows]))


def fit_clusters(
    vectors_df: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3
) -> ClusterStats:
    """Run up to ``rounds`` k-means iterations, setting each centroid to the floored mean of its vectors.

    Empty clusters keep their centroid, and iteration stops early on convergence. ``vectors_df`` is
    scanned once per iteration, so pass a materialized table. Empty input produces no clusters.
    """
    centroids = init_centroids(vectors_df, count, seed)
    if not len(centroids):
        return ClusterStats(centroids, np.empty(0, object), np.empty(0, object))
    sizes, inertias, sums = _aggregate_clusters(vectors_df, centroids)
    for _ in range(rounds):
        new_centroids = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        sizes, inertias, sums = _aggregate_clusters(vectors_df, centroids)
    return ClusterStats(centroids, sizes, inertias)


def assign_clusters(vectors_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each vector's nearest ``cluster`` and squared ``distance``, or no rows without centroids."""
    if not len(centroids):
        return create_empty_df(vectors_df.sparkSession, ASSIGNMENT_SCHEMA)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = find_nearest_centroids(
                to_matrix(batch["vector"], centroids.shape[1]), centroids
            )
            distances = pa.array(
                map(long_or_null, nearest.distance.tolist()), pa.int64()
            )
            columns = [batch["vec_id"], nearest.cluster.astype(np.int32), distances]
            yield pa.record_batch(columns, ASSIGNMENT_SCHEMA.names)

    return vectors_df.select(col("vec_id").cast(BIGINT), "vector").mapInArrow(
        assign_partition, ASSIGNMENT_SCHEMA
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 64-dimensional embeddings into eight clusters and return assignments with inertia metrics."""
    vectors_df = stored(
        quantize(
            read_table(spark, data_dir, "embeddings").filter(size("embedding") == 64)
        )
    )
    stats = fit_clusters(vectors_df)
    centroid_hash = sha2("centroid", 256).alias("centroid_sha256")
    stats_df = stats.table(spark).select(
        "cluster", "cluster_inertia", "inertia", centroid_hash
    )
    joined_df = assign_clusters(vectors_df, stats.centroids).join(
        broadcast(stats_df), "cluster"
    )
    return joined_df.select(*ASSIGNMENT_SCHEMA.names, *stats_df.columns[1:])


def _aggregate_clusters(
    vectors_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign vectors to their nearest centroid and return each cluster's size, inertia and vector sum."""
    shape = len(centroids), 2 + centroids.shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            matrix = to_matrix(batch["vector"], centroids.shape[1])
            nearest = find_nearest_centroids(matrix, centroids)
            matrix = (
                to_python_ints(matrix)
                if nearest.distance.dtype == object
                else matrix.astype(np.int64)
            )
            for cluster in np.unique(nearest.cluster):
                members = np.flatnonzero(nearest.cluster == cluster)
                delta = [
                    len(members),
                    sum(nearest.distance[members].tolist()),
                    *matrix[members].sum(axis=0).tolist(),
                ]
                totals[cluster] += np.array(delta, object)
        yield from _split_into_digits(totals.ravel())

    digits_df = vectors_df.select("vector").mapInArrow(
        aggregate_partition, "cell long, place long, digit long"
    )
    totals = np.zeros(shape, object)
    for cell, place, digit in digits_df.groupBy("cell", "place").sum("digit").collect():
        totals.flat[cell] += digit << _DIGIT_BITS * place
    return totals[:, 0], totals[:, 1], totals[:, 2:]


def _split_into_digits(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split arbitrary-precision integers into signed digits that Spark can sum by place without overflow."""
    signs = np.sign(values)
    remaining = np.abs(values)
    place = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = (signs * (remaining % (1 << _DIGIT_BITS)))[cells].astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "place": np.full(len(cells), place), "digit": digits}
        )
        remaining = remaining >> _DIGIT_BITS
        place = place + 1
