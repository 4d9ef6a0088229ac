"""Readers for previously delivered partner files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    substring_index,
    when,
)

from adloom.functions.dates import parse_date
from adloom.functions.paths import base_name
from adloom.schemas import BONUS_EXPORT_SCHEMA, DATE, build_schema
from adloom.sources.tables import create_empty_df
from adloom.storage.folders import FileSystemClient

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROWS_PER_PARTITION = 1 << 33


def read_partner_records(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Read records from all dated files under ``root``, adding a ``run_date`` parsed from the file name.

    Fields may contain line breaks, so files are read in parallel but are not splittable.
    """
    if not FileSystemClient(spark).glob(f"{root}/*/*{suffix}"):
        return create_empty_df(spark, build_schema(BONUS_EXPORT_SCHEMA, run_date=DATE))
    reader = spark.read.schema(BONUS_EXPORT_SCHEMA).options(
        multiLine=True,
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{suffix}",
    )
    file_name = base_name(col("_metadata.file_path"))
    records_df = reader.csv(root).withColumn(
        "run_date", parse_date(substring_index(file_name, "_", 1))
    )
    # Drop metadata lines, which have a single field. A leading '&' is ambiguous, as ad IDs can have one too.
    return records_df.filter(
        col("paid_order_ts").isNotNull() & col("run_date").isNotNull()
    )


def read_partner_lines(
    spark: SparkSession, path: str, preamble_lines: int
) -> DataFrame:
    """Read a file's lines. Each metadata line gets its own ``section``, and all records share the last."""
    lines_df = spark.read.text(path, lineSep="\n")
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    in_first_block = col("_metadata.file_block_start") == 0
    section_index = least(when(in_first_block, row_index), lit(preamble_lines))
    return lines_df.select(
        (section_index + 1).cast("int").alias("section"), col("value").alias("line")
    )
