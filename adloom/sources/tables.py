"""Readers and helpers for catalog tables and Parquet datasets."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.functions.paths import relative_path, path_matches, decode_source_path
from adloom.schemas import INPUT_TABLE_SCHEMAS, STRING, conform_to_schema, build_schema
from adloom.storage.folders import FileSystemClient


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        input_path(data_dir, name)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a file stream."""
    # Use a glob pattern so the path can be either a single file or a directory.
    return stream_dataset(
        spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLE_SCHEMAS[name]
    )


def stream_dataset(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, regardless of their modification times."""
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(options))
        .parquet(path)
    )


def file_stream_options(overrides: Mapping[str, str]) -> dict[str, str]:
    """Return file stream options with defaults for file age and batch size, merged with ``overrides``.

    By default, Spark silently skips files more than a week older than the newest it has seen. It also
    processes any backlog as a single micro-batch, which must be fully reprocessed after an interruption.
    """
    batch_limit = (
        {}
        if "maxFilesPerTrigger" in overrides
        else {"maxBytesPerTrigger": str(1 << 40)}
    )
    return {"maxFileAge": "36500d", **batch_limit, **overrides}


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as config values. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset, partitioned or not. Return an empty DataFrame if it does not exist.

    Partition columns use their declared types rather than inferred ones, so '007' stays a string.
    """
    if not FileSystemClient(spark).exists(path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a catalog table, picking up files added by other sessions."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def ensure_table(
    spark: SparkSession, name: str, schema: StructType, location: str, **options: str
) -> None:
    """Create an external Parquet table if it does not exist. It reads as empty until its location exists."""
    if not spark.catalog.tableExists(name):
        ensure_database(spark, name)
        spark.catalog.createTable(name, location, "parquet", schema, **options)


def ensure_database(spark: SparkSession, table_name: str) -> None:
    """Create the database of a qualified ``table_name`` if it does not exist. Ignore unqualified names."""
    if database := table_name.rpartition(".")[0]:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def validate_file_schema(
    spark: SparkSession, location: str, schema: StructType
) -> None:
    """Raise if ``location`` has files whose merged column names and types differ from ``schema``.

    Spark reads missing columns as null, which could leave a ledger silently matching no orders.
    """
    if not FileSystemClient(spark).glob(f"{location}/[^_.]*"):
        return
    try:
        actual_schema = (
            spark.read.options(recursiveFileLookup=True, mergeSchema=True)
            .parquet(location)
            .schema
        )
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"the files at {location} cannot be read as one Parquet table"
        ) from error
    if {(f.name, f.dataType) for f in actual_schema} != {
        (f.name, f.dataType) for f in schema
    }:
        raise ValueError(
            f"the files at {location} hold {actual_schema.simpleString()}, not {schema.simpleString()}"
        )


def scan_parquet_glob(
    spark: SparkSession, pattern: str, merge_schema: bool = True
) -> DataFrame:
    """Read all Parquet files matching a glob pattern into one DataFrame, inferring the schema.

    Columns are matched by name, and columns missing from a file are null.
    """
    return spark.read.option("mergeSchema", merge_schema).parquet(pattern)


def scan_parquet_tree(
    spark: SparkSession, root: str, schema: StructType, path_contains: str = ""
) -> DataFrame:
    """Recursively read the '.parquet' files under ``root``, adding each row's relative file ``path``.

    Only files whose relative path contains ``path_contains`` are opened, so other files may have
    incompatible schemas. Columns are matched by name, and missing columns are null.
    """
    fs = FileSystemClient(spark)
    if not fs.exists(root):
        return create_empty_df(spark, build_schema(build_schema(path=STRING), schema))
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    path = relative_path(decode_source_path(), f"{fs.qualify(root)}/")
    matched_df = reader.parquet(root).where(path_matches(path, contains=path_contains))
    return matched_df.select(path.alias("path"), *schema.names)


def union_frames(
    dfs: Iterable[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return union_df if schema is None else conform_to_schema(union_df, schema)
