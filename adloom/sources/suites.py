"""Data quality suites, one JSON file per channel. The channel is the file name up to the first dot.

The format is ``{"constraints": [{"name", "kind", "columns", "predicate", "min", "max"}, ...]}``.
All constraint fields are optional, and unknown fields are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType

from adloom.functions.paths import file_stem
from adloom.schemas import DOUBLE, STRING, build_schema
from adloom.sources.files import build_file_manifest, read_files, to_stored_files

SUITE_SUFFIX = ".json"
CONSTRAINT_SCHEMA = build_schema(
    name=STRING,
    kind=STRING,
    columns=ArrayType(STRING),
    predicate=STRING,
    min=DOUBLE,
    max=DOUBLE,
)

# Patterns for the Spark variant type names accepted for each declared type.
_JSON_TYPE_PATTERNS = {
    STRING: "STRING",
    DOUBLE: r"BIGINT|DOUBLE|DECIMAL\(.*",
    ArrayType(STRING): "ARRAY<(STRING|VOID)>",
}


def parse_suites(files_df: DataFrame) -> DataFrame:
    """Parse each suite into ``path``, ``channel`` and ``constraints`` (null if the suite is malformed).

    Spark's JSON reader coerces numbers to strings and ignores anything after the first value. These
    errors should be reported instead, so the structure is validated before casting.
    """
    json_array = concat(lit("["), col("content").cast("string"), lit("]"))
    documents = try_variant_get(try_parse_json(json_array), "$", "array<variant>")
    raw_constraints = try_variant_get(get(documents, 0), "$.constraints", "variant")
    entries = try_variant_get(raw_constraints, "$", "array<variant>")
    is_well_formed = (array_size(documents) == 1) & forall(
        entries, _is_valid_constraint
    )
    constraints = when(
        is_well_formed, raw_constraints.try_cast(ArrayType(CONSTRAINT_SCHEMA))
    )
    return files_df.filter(col("path").endswith(SUITE_SUFFIX)).select(
        "path",
        file_stem(col("path")).alias("channel"),
        constraints.alias("constraints"),
    )


def _is_valid_constraint(entry: Column) -> Column:
    column_names = try_variant_get(entry, "$.columns", "array<string>")
    is_valid = schema_of_variant(entry).startswith("OBJECT")
    is_valid &= coalesce(forall(column_names, isnotnull), lit(True))
    for field in CONSTRAINT_SCHEMA:
        actual_type = schema_of_variant(
            try_variant_get(entry, f"$.{field.name}", "variant")
        )
        is_valid &= actual_type.isNull() | actual_type.rlike(
            rf"\A(VOID|{_JSON_TYPE_PATTERNS[field.dataType]})\z"
        )
    return is_valid


def load_suites(spark: SparkSession, root: str) -> DataFrame:
    """Read the suite files under ``root`` and parse them with ``parse_suites``."""
    files_df = to_stored_files(
        build_file_manifest(spark, root, suffix=SUITE_SUFFIX), root
    )
    return parse_suites(read_files(files_df))


def explode_constraints(suites_df: DataFrame) -> DataFrame:
    """Explode well-formed suites into one row per constraint, with a 1-based ``position``."""
    exploded_df = suites_df.select(
        "path", "channel", posexplode("constraints").alias("index", "entry")
    )
    return exploded_df.select(
        "path", (col("index") + 1).alias("position"), "channel", "entry.*"
    )
