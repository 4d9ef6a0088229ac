"""A data-skipping index on a lake's daily partitions that stays correct when other jobs modify the lake.

Loads, backfills, compactions and erasures all write to the lake without updating the index. Each
partition's key ranges (see ``compute_key_ranges``) are therefore stored with a fingerprint of its files,
and are valid only while the current listing matches that fingerprint. Any other partition may contain
any key until ``refresh`` reindexes it.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from adloom.functions.numbers import checksum
from adloom.functions.paths import is_hidden, relative_path, path_segment
from adloom.functions.predicates import in_allow_list
from adloom.operators.key_ranges import find_candidate_days, compute_key_ranges
from adloom.schemas import (
    DATE,
    FILE_LISTING_SCHEMA,
    STRING,
    conform_to_schema,
    build_schema,
)
from adloom.sinks.datasets import write_partitions, write_snapshot
from adloom.sources.files import list_files
from adloom.sources.tables import create_local_df, create_empty_df, read_dataset

PartitionFingerprints = Mapping[date | None, str]

_FINGERPRINT_SCHEMA = build_schema(day=DATE, stamp=STRING)


@dataclass(frozen=True)
class LakeIndex:
    """Index on ``keys`` for the lake at ``root``, stored in its '_keys' folder and partitioned by day."""

    root: str
    schema: StructType
    keys: Sequence[str]
    day_column: str

    def rows_that_may_match(self, lookup_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain a key in ``lookup_df``. Pruning opens no data files."""
        spark = lookup_df.sparkSession
        lake_df = read_dataset(spark, self.root, self.schema)
        recorded = self._recorded_stamps(spark)
        if not recorded:
            return lake_df
        unchanged = _get_unchanged_partitions(recorded, self._listed_stamps(spark))
        keys_df = conform_to_schema(lookup_df, lake_df.select(*self.keys).schema)
        pruned_days = unchanged.keys() - set(
            find_candidate_days(self._ranges(spark), keys_df, self.keys)
        )
        return lake_df.filter(~self._is_one_of(pruned_days))

    def refresh(self, spark: SparkSession) -> list[date | None]:
        """Reindex the partitions whose files have changed, and return their dates.

        A partition has no fingerprint while its ranges are rewritten, so an interrupted refresh only
        leaves it unindexed.
        """
        recorded = self._recorded_stamps(spark)
        listed = self._listed_stamps(spark)
        unchanged = _get_unchanged_partitions(recorded, listed)
        if unchanged != recorded:
            self._record(spark, unchanged)
        stale_days = [day for day in listed if day not in unchanged]
        if stale_days:
            lake_df = read_dataset(spark, self.root, self.schema)
            is_stale = self._is_one_of(stale_days)
            ranges = compute_key_ranges(
                lake_df.filter(is_stale), self.keys, self.day_column
            )
            write_partitions(ranges, self._path("ranges"), [self.day_column])
            self._record(spark, listed)
        return stale_days

    def _is_one_of(self, days: Iterable[date | None]) -> Column:
        return in_allow_list(col(self.day_column), days)

    def _path(self, name: str) -> str:
        # Equal keys of different types hash differently, so each key schema gets its own index.
        key_signature = "-".join(
            f"{key}-{self.schema[key].dataType.simpleString()}" for key in self.keys
        )
        return f"{self.root}/_keys/{quote(key_signature, safe='')}/{name}"

    def _ranges(self, spark: SparkSession) -> DataFrame:
        schema = compute_key_ranges(
            create_empty_df(spark, self.schema), self.keys, self.day_column
        ).schema
        return read_dataset(spark, self._path("ranges"), schema)

    def _listed_stamps(self, spark: SparkSession) -> PartitionFingerprints:
        """Compute each partition's fingerprint from its file paths, sizes and modification times."""
        path = col("path")
        prefix = f"{self.day_column}="
        day = relative_path(path_segment(path, 0), prefix).try_cast(DATE)
        files = list_files(spark, self.root, prefix).filter(~is_hidden(path))
        return dict(
            files.groupBy(day)
            .agg(checksum(*FILE_LISTING_SCHEMA.names).cast(STRING))
            .collect()
        )

    def _recorded_stamps(self, spark: SparkSession) -> PartitionFingerprints:
        return dict(
            read_dataset(spark, self._path("stamps"), _FINGERPRINT_SCHEMA).collect()
        )

    def _record(self, spark: SparkSession, stamps: PartitionFingerprints) -> None:
        rows = [
            {"day": day, "stamp": fingerprint} for day, fingerprint in stamps.items()
        ]
        write_snapshot(
            create_local_df(spark, rows, _FINGERPRINT_SCHEMA).coalesce(1),
            self._path("stamps"),
        )


def _get_unchanged_partitions(
    recorded: PartitionFingerprints, listed: PartitionFingerprints
) -> PartitionFingerprints:
    return dict(recorded.items() & listed.items())
