"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, when

from adloom.llm.skew import with_group_minimum
from adloom.storage.workspace import materialize

EDGES_PER_TASK = 1 << 20


def connected_components(
    input_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_df`` is an edge list with bigint columns ``a`` and ``b``. Each task first contracts its local
    edges in chunks of about ``edges_per_task``. Large-star and small-star steps (Kiveris et al., 2014)
    then alternate until the graph is a star forest. The number of iterations is polylogarithmic in the
    size of the largest component.
    """
    edges_df = materialize(input_df.select("a", "b").dropna())
    # Coalesce to avoid underfilled partitions: a task with more edges can contract more paths locally.
    num_partitions = max(1, -(-edges_df.count() // edges_per_task))
    edges_df = materialize(
        _contract_edges(edges_df.coalesce(num_partitions), edges_per_task)
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _contract_edges(_small_star(_large_star(edges_df)), edges_per_task)
        )
    return edges_df.toDF("node", "root")


def _contract_edges(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Contract edges within each partition, returning distinct ``a > b`` edges with the same components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += batch.num_rows
            if num_edges >= chunk_size:
                yield _build_star_edges(np.hstack(buffer))
                buffer, num_edges = [], 0
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    # Row order determines which edges are contracted together, so sort to keep task retries deterministic.
    return (
        edges_df.sortWithinPartitions("a", "b")
        .mapInArrow(contract_partition, "a long, b long")
        .distinct()
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its component, given edges of shape (2, n)."""
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_child], "b": nodes[parent[is_child]]})


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_df = edges_df.union(edges_df.select("b", "a"))
    larger_df = with_group_minimum(symmetric_df, "a", "b", "least").filter(
        col("b") > col("a")
    )
    return larger_df.select(
        col("b").alias("a"), least("a", "least").alias("b")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    smaller_df = with_group_minimum(edges_df, "a", "b", "least")
    source_node = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    return smaller_df.select(source_node.alias("a"), col("least").alias("b"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every non-root node has exactly one parent and no children."""
    endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), "a")
    is_child = F.max(col("node") == col("a")).alias("is_child")
    degrees_df = endpoints_df.groupBy("node").agg(count("*").alias("links"), is_child)
    return degrees_df.filter(col("is_child") & (col("links") > 1)).count() == 0
