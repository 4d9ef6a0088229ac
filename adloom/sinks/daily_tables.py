"""Catalog tables partitioned by day, so that a write rewrites only the affected partitions."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import count
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit, when
from pyspark.sql.types import StructType

from adloom.functions.predicates import in_allow_list
from adloom.operators.key_ranges import find_candidate_days, compute_key_ranges
from adloom.schemas import conform_to_schema
from adloom.sinks.datasets import (
    NULL_PARTITION,
    partition_folder,
    store_snapshot,
    write_partitions,
    write_snapshot,
)
from adloom.sinks.tables import MANIFESTS_DIR, Table, describe_table
from adloom.sources.tables import ensure_database, scan_table
from adloom.storage.folders import FileSystemClient

# Key ranges are append-only, so rebuild them after this many upserts to drop stale entries.
_UPSERTS_PER_SUMMARY = 64
# Directory of appended batches. Also the only manifest key that is not a partition.
_BATCHES_DIR = "_batches"


class DailyTable(Table):
    """A ``Table`` partitioned by its last column, a date, with each partition versioned independently.

    Each changed partition is written to a slot that no recent generation uses for it, so a partition
    never has more than ``kept_generations`` copies. A manifest of all partitions' slots commits the
    write, and the catalog's partition locations are then updated. A failed run leaves all partitions
    unchanged; if a run is interrupted after the commit, the next ``read`` syncs the catalog.

    An upsert stores each partition's key ranges (see ``compute_key_ranges``), which the next upsert
    uses for partition pruning. The manifest also lists the appended batches, so a single commit both
    adds a batch and records it as applied.

    Until its first write, this is the unpartitioned table with the same name and root. That table's
    catalog entry is then retained as '<name>_unpartitioned'.
    """

    @property
    def day_column(self) -> str:
        return self.schema.names[-1]

    def read(self, spark: SparkSession) -> DataFrame:
        generation = self.generation(spark)
        if not generation:
            return super().read(spark)
        self._point_catalog(spark, generation)
        return scan_table(spark, self.name)

    def generation(self, spark: SparkSession) -> int:
        manifests = FileSystemClient(spark).glob(f"{self.root}/{MANIFESTS_DIR}/*.json")
        return max(
            (int(path.rpartition("/")[2].removesuffix(".json")) for path in manifests),
            default=0,
        )

    def replace(
        self, df: DataFrame, generation: int | None = None, stored_at: str | None = None
    ) -> None:
        self.replace_days(df, None)

    def replace_days(self, df: DataFrame, days: Iterable[date | None] | None) -> None:
        """Overwrite the partitions for ``days`` (all if None) with ``df``, leaving others untouched."""
        spark = df.sparkSession
        if days is not None and not self.generation(spark):
            raise ValueError(
                f"{self.name} is not kept by day yet, so all of it has to be replaced"
            )
        self._commit(df, days, {} if days is None else self._batches(spark))

    def append_batch(self, df: DataFrame, batch_id: str) -> bool:
        """Append like ``Table.append_batch``. Once partitioned, rewrite the partitions that gain rows.

        A replayed batch is compared with a snapshot of the rows it added rather than with the table,
        so it does not restore rows that an upsert has since replaced.
        """
        spark = df.sparkSession
        df = conform_to_schema(df, self.schema)
        if not (generation := self.generation(spark)):
            return super().append_batch(df, batch_id)
        batches = self._batches(spark)
        part_id = uuid.uuid4().hex
        part_ids = batches.get(batch_id, [])
        *previous_paths, part_path = (
            f"{self.root}/{_BATCHES_DIR}/{name}" for name in (*part_ids, part_id)
        )
        if (new_df := self._rest_of_batch(df, batch_id, previous_paths)) is None:
            return False
        new_df = store_snapshot(new_df, part_path)
        if not (
            days := [
                day for (day,) in new_df.select(self.day_column).distinct().collect()
            ]
        ):
            return False
        existing_df = self.read(spark).filter(in_allow_list(col(self.day_column), days))
        self._commit(
            existing_df.unionByName(new_df),
            days,
            batches | {batch_id: [*part_ids, part_id]},
        )
        for marker in FileSystemClient(spark).glob(
            self._ranges_marker(generation, ["*"])
        ):
            self.record_keys(new_df, marker.rpartition(f"-{generation}-")[2].split(","))
        return True

    def rows_that_may_match(
        self, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read the partitions that may contain a key in ``lookup_df``, or all until key ranges are stored."""
        spark = lookup_df.sparkSession
        df = self.read(spark)
        if not FileSystemClient(spark).exists(
            self._ranges_marker(self.generation(spark), keys)
        ):
            return df
        ranges = spark.read.schema(
            compute_key_ranges(df, keys, self.day_column).schema
        ).parquet(self._ranges)
        days = find_candidate_days(
            ranges, conform_to_schema(lookup_df, df.select(*keys).schema), keys
        )
        return df.filter(in_allow_list(col(self.day_column), days))

    def record_keys(self, added_df: DataFrame, keys: Sequence[str]) -> None:
        """Append the key ranges of ``added_df``, the rows added by the latest commit.

        If the stored ranges do not cover the previous generation, rebuild them from the full table.
        """
        spark = added_df.sparkSession
        fs = FileSystemClient(added_df.sparkSession)
        generation = self.generation(spark)
        if generation % _UPSERTS_PER_SUMMARY and fs.exists(
            self._ranges_marker(generation - 1, keys)
        ):
            ranges = compute_key_ranges(
                conform_to_schema(added_df, self.schema), keys, self.day_column
            )
            ranges.write.mode("append").parquet(self._ranges)
        else:
            write_snapshot(
                compute_key_ranges(spark.table(self.name), keys, self.day_column),
                self._ranges,
            )
        fs.touch(self._ranges_marker(generation, keys))

    @property
    def _ranges(self) -> str:
        return f"{self.root}/_keys/ranges"

    def _ranges_marker(self, generation: int, keys: Sequence[str]) -> str:
        return f"{self._ranges}/_COVERS-{generation}-{','.join(keys)}"

    def _commit(
        self, df: DataFrame, days: Iterable[date | None] | None, batches: dict
    ) -> None:
        spark = df.sparkSession
        generation = self.generation(spark)
        self.read(spark)
        new_slots = self._write_days(conform_to_schema(df, self.schema), generation)

        replaced_days = {partition_folder(self.day_column, day) for day in days or ()}
        old_slots = {} if days is None else self._manifest(spark, generation)
        slots = {
            day: slot for day, slot in old_slots.items() if day not in replaced_days
        } | new_slots
        manifest_json = json.dumps(slots | {_BATCHES_DIR: batches})
        FileSystemClient(spark).write_note(
            f"{self.root}/{MANIFESTS_DIR}/{generation + 1}.json", manifest_json
        )
        self._point_catalog(spark, generation + 1)

    def _write_days(self, df: DataFrame, current_generation: int) -> dict[str, str]:
        """Overwrite each partition's first free slot, and return the slots of the non-empty partitions."""
        used_slots = defaultdict(set)
        for generation in range(
            current_generation,
            current_generation - max(self.kept_generations - 1, 1),
            -1,
        ):
            for day, slot in self._manifest(df.sparkSession, generation).items():
                used_slots[day].add(slot)
        free_slots = {
            day: next(n for n in count() if f"slot={n}" not in used)
            for day, used in used_slots.items()
        }

        folder = _partition_folder_expr(self.day_column)
        slot = lit(0)
        observation = Observation()
        for slot_id in set(free_slots.values()) - {0}:
            slot = when(
                folder.isin([day for day in free_slots if free_slots[day] == slot_id]),
                slot_id,
            ).otherwise(slot)
        observed_df = df.withColumn("slot", slot).observe(
            observation, collect_set(folder).alias("days")
        )
        write_partitions(observed_df, f"{self.root}/_days", ["slot", self.day_column])
        try:
            return {
                day: f"slot={free_slots.get(day, 0)}" for day in observation.get["days"]
            }
        except Py4JJavaError:
            # Spark drops the observation when it eliminates a stage that turns out to be empty.
            if df.isEmpty():
                return {}
            raise

    def _folder(self, slot: str) -> str:
        return f"{self.root}/_days/{slot}"

    def _manifest(self, spark: SparkSession, generation: int) -> dict[str, str]:
        """Return the partition-to-slot mapping for a generation."""
        return {
            day: slot
            for day, slot in self._note(spark, generation).items()
            if day != _BATCHES_DIR
        }

    def _batches(self, spark: SparkSession) -> dict[str, list[str]]:
        """Return the stored part IDs of each batch appended since the last ``replace``."""
        return self._note(spark, self.generation(spark)).get(_BATCHES_DIR, {})

    def _note(self, spark: SparkSession, generation: int) -> dict:
        manifest_path = f"{self.root}/{MANIFESTS_DIR}/{generation}.json"
        return (
            json.loads(FileSystemClient(spark).read_note(manifest_path))
            if generation > 0
            else {}
        )

    def _point_catalog(self, spark: SparkSession, generation: int) -> None:
        """Sync the catalog's partitions from its recorded generation to ``generation``. Idempotent."""

        def alter_table(action: str, **params: str) -> None:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) {action}", {"name": self.name, **params}
            )

        metadata = (
            describe_table(spark, self.name)
            if spark.catalog.tableExists(self.name)
            else None
        )
        if metadata and not metadata.get("partition_columns"):
            alter_table(
                "RENAME TO IDENTIFIER(:former)", former=f"{self.name}_unpartitioned"
            )
        catalog_generation = int(
            (metadata or {}).get("table_properties", {}).get("generation", 0)
        )
        if catalog_generation == generation:
            return
        ensure_daily_table(spark, self.name, self.schema, self._folder("none"))
        old_slots = self._manifest(spark, catalog_generation)
        new_slots = self._manifest(spark, generation)
        locations = {
            day: FileSystemClient(spark).qualify(f"{self._folder(slot)}/{day}")
            for day, slot in new_slots.items()
        }
        if added_days := {
            f"place_{n}": day
            for n, day in enumerate(new_slots.keys() - old_slots.keys())
        }:
            clauses = " ".join(
                f"{_partition_clause(day)} LOCATION :{param}"
                for param, day in added_days.items()
            )
            alter_table(
                f"ADD IF NOT EXISTS {clauses}",
                **{param: locations[day] for param, day in added_days.items()},
            )
        for day, slot in old_slots.items():
            if day not in new_slots:
                alter_table(f"DROP IF EXISTS {_partition_clause(day)}")
            elif slot != new_slots[day]:
                alter_table(
                    f"{_partition_clause(day)} SET LOCATION :place",
                    place=locations[day],
                )
        alter_table(f"SET TBLPROPERTIES (generation = {generation})")


def ensure_daily_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create an external Parquet table partitioned by its last column, if it does not exist."""
    ensure_database(spark, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
        f" PARTITIONED BY ({schema.names[-1]}) LOCATION :location",
        {"name": name, "location": FileSystemClient(spark).qualify(location)},
    )


def _partition_folder_expr(column: str) -> Column:
    """Build the column expression equivalent of ``partition_folder``."""
    return concat(
        lit(f"{column}="), coalesce(col(column).cast("string"), lit(NULL_PARTITION))
    )


def _partition_clause(folder: str) -> str:
    column, _, day = folder.partition("=")
    return f"PARTITION ({column} = {'NULL' if day == NULL_PARTITION else repr(unquote(day))})"
