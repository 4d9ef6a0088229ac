"""Parsing for the vendor's CSV dialect and formatting for the partner's CSV dialect."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED, _BARE = '(?:[^"]++|"")*+', '[^",]*+'
_VENDOR_FIELD_PATTERN = f'(?:"({_QUOTED})"|({_BARE}))'
_VENDOR_LINE_PATTERN = rf"\A{_VENDOR_FIELD_PATTERN}(?:,{_VENDOR_FIELD_PATTERN})*+\z"

_TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))


def split_fields(line: Column) -> Column:
    """Split a vendor CSV line into unquoted fields, returning null if its quoting is malformed.

    Spark's CSV parser silently repairs stray quotes, but such lines must be returned to the vendor.
    """
    # Lines never contain a line feed, so it is a safe delimiter once the enclosing quotes are stripped.
    delimited = regexp_replace(
        concat(lit(","), line), f",{_VENDOR_FIELD_PATTERN}", "\n$1$2"
    )
    unquoted = split(replace(substr(delimited, lit(2)), lit('""'), lit('"')), "\n")
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VENDOR_LINE_PATTERN), unquoted
    )


def parse_header(header: Column) -> Column:
    """Parse a vendor header into an ordered array of column names."""
    return coalesce(split_fields(header), split(header, ","))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters from ``text``."""
    return btrim(text, lit(_TRIM_CHARS))


def format_partner_line(values: Iterable[Column]) -> Column:
    """Format one record in the partner's CSV dialect.

    Null is written as an empty field and an empty string as two quotes. Values are trimmed, and quoted
    if they contain a comma, quote or line break; inner quotes and backslashes are then backslash-escaped.
    """
    return concat_ws(
        ",", *[_format_partner_field(value.cast("string")) for value in values]
    )


def _format_partner_field(value: Column) -> Column:
    trimmed = trim_whitespace(value)
    escaped = replace(replace(trimmed, lit("\\"), lit("\\\\")), lit('"'), lit('\\"'))
    needs_quotes = trimmed.rlike(r'\A\z|[,"\r\n]')
    field = when(needs_quotes, concat(lit('"'), escaped, lit('"'))).otherwise(trimmed)
    return coalesce(field, lit(""))
