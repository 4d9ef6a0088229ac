"""Parse blocks of delimited text into typed rows, each traceable to its source line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    get,
    inline,
    lit,
    nullif,
    posexplode_outer,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from adloom.functions.dates import parse_date, parse_time
from adloom.functions.delimited import parse_header, split_fields
from adloom.functions.numbers import parse_bigint
from adloom.functions.predicates import all_not_null
from adloom.schemas import BIGINT, DATE, STRING, TIMESTAMP_NTZ

_PARSERS = {BIGINT: parse_bigint, TIMESTAMP_NTZ: parse_time, DATE: parse_date}
_BLOCK_COLUMNS = ("header", "first_line", "text")


def parse_records(
    blocks_df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-empty line into a row with ``line_no``, ``line``, ``reason`` and the typed values.

    Columns are resolved from each block's own header: missing columns are null, unknown columns are
    ignored, and a duplicate name uses its first occurrence. Empty fields are null, and whitespace is not
    trimmed. ``reason`` is null for a valid line, and otherwise the first of these that applies:

    - 'bad_shape': the quoting is malformed, or the field count differs from the header's;
    - 'bad_value': a non-empty field cannot be parsed as its column's type;
    - 'missing_key': a ``required`` column is null.

    A row of ``blocks_df`` without text is passed through once, with a null ``line_no``.
    """
    passthrough_columns = [
        name for name in blocks_df.columns if name not in _BLOCK_COLUMNS
    ]
    lines_df = _explode_lines(blocks_df, passthrough_columns, schema.names)
    fields_df = lines_df.withColumn("fields", split_fields(col("line")))
    raw_df = fields_df.withColumns(
        {f"text_{name}": _field_text(name) for name in schema.names}
    )
    typed_df = raw_df.withColumns({field.name: _cast_field(field) for field in schema})

    has_cast_error = lit(False)
    for field in schema:
        if field.dataType != STRING:
            has_cast_error |= (
                col(f"text_{field.name}").isNotNull() & col(field.name).isNull()
            )
    reason = (
        when(col("line").isNull(), None)
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_shape")
        .when(has_cast_error, "bad_value")
        .when(~all_not_null(*required), "missing_key")
    )
    # This generator blocks predicate pushdown. Callers filter on the parsed columns, and without it
    # Catalyst would inline the whole parse expression into their filters and split each line many times.
    parsed_cols = inline(array(struct(reason.alias("reason"), *schema.names)))
    return typed_df.select(*passthrough_columns, "line_no", "line", parsed_cols)


def _explode_lines(
    blocks_df: DataFrame, passthrough_columns: list[str], columns: list[str]
) -> DataFrame:
    """Split blocks into lines. The header is parsed once per block rather than once per line."""
    with_header_df = blocks_df.withColumn("names", parse_header(col("header")))
    positions = [
        (array_position("names", name) - 1).cast("int").alias(f"at_{name}")
        for name in columns
    ]
    field_count = array_size("names").alias("width")
    with_positions_df = with_header_df.select(
        *passthrough_columns, "first_line", "text", field_count, *positions
    )
    line_array = split(replace("text", lit("\r\n"), lit("\n")), "\n")
    lines_df = with_positions_df.select(
        "*", posexplode_outer(line_array).alias("offset", "line")
    )
    numbered_df = lines_df.withColumn("line_no", col("first_line") + col("offset"))
    return numbered_df.filter(~col("line").eqNullSafe(""))


def _field_text(name: str) -> Column:
    return nullif(get("fields", col(f"at_{name}")), lit(""))


def _cast_field(field: StructField) -> Column:
    text = col(f"text_{field.name}")
    parser = _PARSERS.get(field.dataType)
    return parser(text) if parser else text.try_cast(field.dataType)
