"""Resolve a crawl's 'not modified' revisit records to the responses they refer to.

When a server returns 304, a crawler stores only a revisit record. Its payload is that of the latest
earlier full response for the same canonical URL, provided that their validators match. Its headers
are that response's, updated with those of the 304 as an HTTP cache would (RFC 9111, section 3.2).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from adloom.llm.skew import salted_left_join
from adloom.llm.warc import get_header_value, index_warc, with_payloads
from adloom.operators.ordered import add_running_aggregate
from adloom.storage.workspace import materialize

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
]
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid)(=|$)"
_DEFAULT_PORT_PATTERN = "^(http://.*):80$|^(https://.*):443$"
_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)


def canonicalize_url(url: Column) -> Column:
    """Lowercase the scheme and host, default an empty path to '/', and sort the query parameters.

    User info, default ports, tracking parameters and the fragment are removed. Invalid URLs become null.
    """
    trimmed_url = btrim(url, lit("<> "))
    scheme, host, path, query = (
        regexp_extract(trimmed_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    base_url = concat(origin, coalesce(nullif(path, lit("")), lit("/")))
    return when(host != "", concat_ws("?", base_url, sorted_query))


def resolve_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Run ``resolve_revisits`` on the WARC files under ``root`` and add each resolved revisit's ``payload``."""
    return with_payloads(materialize(resolve_revisits(index_warc(spark, root))), root)


def resolve_revisits(index_df: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Return one row per not-modified revisit in a WARC index, with its ``outcome``.

    The outcome is 'resolved', 'validator_mismatch', 'no_earlier_response', or 'unusable' if the URL or
    date cannot be parsed. ``source_id`` and ``source_date`` identify the matched response. Only resolved
    revisits get the merged ``headers`` and the payload location, ``place``. Each corrupt section of a file
    adds a 'damaged' row with its ``error``, since it may have held a revisit or a more recent response.

    A full response has status 200 and is not truncated. It must be strictly earlier than the revisit, and
    timestamp ties go to the greatest ``place``. Duplicate revisits each get a row. Other records and
    extra columns are ignored. A URL's captures are partitioned into time blocks of ``block_seconds``, so
    a frequently polled URL does not skew a single task.
    """
    captures_df = materialize(_extract_captures(index_df))
    is_usable = col("url").isNotNull() & col("time").isNotNull()
    responses_df = captures_df.filter(is_usable & ~col("is_revisit"))
    stored_response = F.max(struct("record_id", "date", "digest", "headers")).alias(
        "stored"
    )
    sources_df = responses_df.groupBy(col("place").alias("source")).agg(stored_response)

    # Pre-aggregate to one row per (url, time) before sorting. That pair is also the ``moment`` join key.
    response_ref = when(~col("is_revisit"), struct("time", "place"))
    timeline_df = (
        captures_df.filter(is_usable)
        .groupBy("url", "time")
        .agg(F.max(response_ref).alias("response"))
    )
    block = floor(col("time") / (block_seconds * 1_000_000))
    latest_df = add_running_aggregate(
        timeline_df,
        "latest",
        "max",
        col("response"),
        keys=["url"],
        order="time",
        block=block,
    )
    join_key = struct("url", "time").alias("moment")
    prior_df = latest_df.select(join_key, col("latest.place").alias("source")).filter(
        col("source").isNotNull()
    )

    revisits_df = captures_df.filter("is_revisit").select("*", join_key)
    joined_df = salted_left_join(
        salted_left_join(revisits_df, prior_df, "moment", "place"),
        sources_df,
        "source",
        "place",
    )
    outcome = (
        when(~is_usable, "unusable")
        .when(col("source").isNull(), "no_earlier_response")
        .when(_validators_match(col("stored.headers"), col("headers")), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = col("outcome") == "resolved"
    outcomes_df = joined_df.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "date",
        "outcome",
        col("stored.record_id").alias("source_id"),
        col("stored.date").alias("source_date"),
        when(is_resolved, _merged(col("stored.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("source")).alias("place"),
    )
    errors_df = captures_df.filter(isnotnull("error")).select(
        lit("damaged").alias("outcome"), "error"
    )
    return outcomes_df.unionByName(errors_df, allowMissingColumns=True)


def _extract_captures(index_df: DataFrame) -> DataFrame:
    """Select full responses, not-modified revisits and error rows. ``time`` is in epoch microseconds."""

    def get_warc_header(name: str) -> Column:
        return get_header_value("warc_headers", name)

    is_not_modified = get_warc_header("WARC-Profile").endswith(
        "/server-not-modified"
    ) | (col("status") == 304)
    is_revisit = coalesce(
        (get_warc_header("WARC-Type") == "revisit") & is_not_modified, lit(False)
    )
    is_full = (
        (get_warc_header("WARC-Type") == "response")
        & (col("status") == 200)
        & get_warc_header("WARC-Truncated").isNull()
    )
    # Parse only dates with an explicit UTC offset, so the session time zone has no effect.
    date = get_warc_header("WARC-Date")
    timestamp = when(date.rlike(r"T.*(Z|[+-]\d\d:\d\d)$"), date.try_cast("timestamp"))
    return index_df.filter(is_revisit | is_full | isnotnull("error")).select(
        get_warc_header("WARC-Record-ID").alias("record_id"),
        canonicalize_url(get_warc_header("WARC-Target-URI")).alias("url"),
        date.alias("date"),
        unix_micros(timestamp).alias("time"),
        is_revisit.alias("is_revisit"),
        get_warc_header("WARC-Payload-Digest").alias("digest"),
        coalesce("http_headers", array()).alias("headers"),
        "place",
        "error",
    )


def _validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Compare the strongest validator present on both sides: payload digest, then ETag, then Last-Modified.

    ETags use weak comparison. With no validator in common, the revisit matches only if it has none at all.
    """

    def get_validators(digest: Column, headers: Column) -> list[Column]:
        etag = regexp_replace(get_header_value(headers, "ETag"), "^W/", "")
        return [lower(digest), etag, get_header_value(headers, "Last-Modified")]

    old = get_validators(col("stored.digest"), stored_headers)
    new = get_validators(col("digest"), revisit_headers)
    return coalesce(*[a == b for a, b in zip(old, new)], coalesce(*new).isNull())


def _merged(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the revisit's unprotected headers."""

    def get_header_names(headers: Column) -> Column:
        return transform(headers, lambda header: lower(header["name"]))

    connection = lower(
        coalesce(get_header_value(revisit_headers, "Connection"), lit(""))
    )
    protected_names = concat(lit(PROTECTED_HEADERS), split(connection, r"\s*,\s*"))
    updates = F.filter(
        revisit_headers,
        lambda header: ~array_contains(protected_names, lower(header["name"])),
    )
    updated_names = array_except(get_header_names(revisit_headers), protected_names)
    unchanged = F.filter(
        stored_headers,
        lambda header: ~array_contains(updated_names, lower(header["name"])),
    )
    return concat(unchanged, updates)
