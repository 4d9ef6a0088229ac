"""Merge-on-read tables that accept streaming updates without a full rewrite for every batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adloom.operators.joins import join_summary
from adloom.sinks.datasets import write_snapshot
from adloom.sinks.tables import Table
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import materialize

_BATCH_MARKER_PREFIX = "/_BATCH-"


@dataclass(frozen=True)
class TableWithDeltas:
    """A base table plus pending deltas under ``root``. The table's generation counts its compacted batches.

    ``merge`` reduces existing rows and changes to the current rows for each ``key``. Small batches are
    written as deltas and merged on read. Deltas are compacted into the base table once they reach
    ``max_delta_share`` of its row count, or ``max_deltas`` have accumulated.
    """

    table: Table
    root: str
    key: str
    merge: Callable[[DataFrame], DataFrame]
    max_delta_share: float = 0.25
    max_deltas: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the base table merged with any pending deltas."""
        base_df = self.table.read(spark)
        deltas = self._deltas(spark)
        return self._merged(base_df, spark.read.parquet(*deltas)) if deltas else base_df

    def holds(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether a batch is already committed. A replayed batch must not be added again."""
        return (
            batch_id < self.table.generation(spark)
            or batch_id in self._deltas(spark).values()
        )

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        spark = changes_df.sparkSession
        base_df = self.table.read(spark)
        deltas = self._deltas(spark)
        pending_df = (
            changes_df.unionByName(spark.read.parquet(*deltas))
            if deltas
            else changes_df
        )
        force_compaction = len(deltas) >= self.max_deltas or not self.table.generation(
            spark
        )
        if (
            force_compaction
            or pending_df.count() >= self.max_delta_share * base_df.count()
        ):
            self.table.replace(self._merged(base_df, pending_df), batch_id + 1)
        else:
            # Delta directories are reused after compaction.
            delta_dir = f"{self.root}/deltas/{len(deltas)}"
            write_snapshot(changes_df, delta_dir)
            FileSystemClient(spark).touch(
                f"{delta_dir}{_BATCH_MARKER_PREFIX}{batch_id}"
            )

    def _deltas(self, spark: SparkSession) -> dict[str, int]:
        """Return a mapping from directory to batch ID for the deltas not yet compacted."""
        markers = [
            path.rpartition(_BATCH_MARKER_PREFIX)
            for path in FileSystemClient(spark).glob(
                f"{self.root}/deltas/*{_BATCH_MARKER_PREFIX}*"
            )
        ]
        num_compacted = self.table.generation(spark)
        return {
            delta_dir: int(batch_id)
            for delta_dir, _, batch_id in markers
            if int(batch_id) >= num_compacted
        }

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into base rows with matching keys. For small change sets, other rows are not shuffled."""
        if base_df.isEmpty():
            return self.merge(changes_df)
        changed_keys_df = materialize(changes_df.select(self.key).distinct())
        matched_df, unmatched_df = (
            join_summary(base_df, changed_keys_df, [self.key], how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(self.merge(matched_df.unionByName(changes_df)))
