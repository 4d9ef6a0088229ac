"""Shared helpers for reading, splitting and sampling corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from adloom.sources.tables import input_path
from adloom.storage.workspace import Workspace

_HASH_FRACTION_RESOLUTION = 1 << 53
_OVERSAMPLING_FACTOR = 1.25


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the workspace: smaller than a checkpoint, and allows column pruning."""
    path = Workspace(df.sparkSession).path("rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def to_valid_utf8(column: Column | str = "text") -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. False for null IDs."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(assigned_fold == fold, lit(False))


def document_key() -> Column:
    """Return a 16-byte hash of ID and text that distinguishes documents with null or duplicate IDs."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat(doc_id, lit(":"), to_valid_utf8())))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return (
        pmod(xxhash64(*columns), _HASH_FRACTION_RESOLUTION) / _HASH_FRACTION_RESOLUTION
    )


def get_sample_fraction(target_rows: float, total_rows: int) -> float:
    """Return a hash sampling fraction that yields at least ``target_rows`` rows with high probability."""
    return min(1.0, _OVERSAMPLING_FACTOR * target_rows / max(total_rows, 1))


def bounded_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``keys``.

    Most rows are filtered out during the scan, so tasks do not each send ``size`` rows to the final sort.
    """
    fraction = hash_fraction(*keys)
    return (
        df.filter(fraction < get_sample_fraction(size, df.count()))
        .orderBy(fraction)
        .limit(size)
    )
