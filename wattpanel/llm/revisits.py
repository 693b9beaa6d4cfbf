"""Reconstruct full responses from the "not modified" records in a web archive.

A crawler stores no payload for an HTTP 304. The payload is taken from the latest prior full response for the same URL,
provided their validators match, and the headers are updated using HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm.execution import store

# A 304 must not update headers that describe the stored payload or apply to a single connection.
_PAYLOAD_HEADERS = [
    "content-length",
    "content-encoding",
    "content-range",
    "content-md5",
    "content-digest",
    "digest",
]
_HOP_BY_HOP_HEADERS = [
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
]

_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"
_TRACKING_PARAM_PATTERN = "^(utm_[^=]*|gclid|fbclid)(=|$)"

_SECONDS_PER_PERIOD = 3600


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that all captures of a page share one key. Return null unless the URL is absolute.

    Lowercases the scheme and host, replaces an empty path with '/' and sorts query parameters. Drops credentials,
    default ports, tracking parameters and the fragment.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    path_and_query = F.concat_ws(
        "?", F.substr(path, F.lit(2)), F.array_join(F.sort_array(parameters), "&")
    )
    normalized_url = F.concat(origin, F.lit("/"), path_and_query)
    return F.when(host != "", F.regexp_replace(normalized_url, r"^([^?]*)\?$", "$1"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match not-modified records from ``warc.parse_records`` to their original full responses.

    Returns one row per not-modified record, including duplicates. A not-modified record is a revisit with the
    server-not-modified profile or any record with status 304. A full response has status 200 and is not truncated.
    ``original_id`` and ``original_date`` identify the latest strictly earlier full response, with ties broken by the
    highest id. The ``outcome`` is one of:

    - 'resolved': the validators match. Only these rows have merged ``headers`` and the original ``payload``.
    - 'changed': the validators differ, so the last full fetch of the page is not in these records.
    - 'unverified': the two records have no validator type in common.
    - 'no_original': there is no prior full response, or the record has no valid URL or date.
    """
    is_full = F.expr("type = 'response' AND status = 200 AND truncated IS NULL")
    is_revisit = F.expr(
        "status = 304 OR type = 'revisit' AND endswith(profile, '/server-not-modified')"
    )
    derived_cols = alias_columns(
        canonical_url=canonical_url(F.col("url")), is_full=is_full.eqNullSafe(True)
    )
    filtered = records.where(is_full | is_revisit).select(
        "record_id", "url", "date", "headers", "payload", *derived_cols
    )
    captures = store(filtered.withColumn("row", F.monotonically_increasing_id()))

    # Give each record without an original a unique, non-matching join key to avoid null-key skew.
    revisits = captures.where("NOT is_full").drop("payload")
    matched = revisits.join(
        _find_latest_prior_response(captures), ["canonical_url", "date"], "left"
    )
    matched = matched.withColumn("original", F.coalesce("original", -1 - F.col("row")))
    original_cols = alias_columns(
        original="row", original_id="record_id", original_date="date", stored="headers"
    )
    joined = matched.join(
        captures.where("is_full").select(*original_cols, "payload"), "original", "left"
    )

    is_match = _validators_match(F.col("stored"), F.col("headers"))
    outcome = (
        F.when(F.col("original") < 0, "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "changed")
    )
    result_cols = alias_columns(
        outcome=outcome.otherwise("unverified"),
        headers=F.when(is_match, _merge_headers(F.col("stored"), F.col("headers"))),
        payload=F.when(is_match, F.col("payload")),
    )
    return joined.select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        "original_id",
        "original_date",
        *result_cols,
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name``, which must be lowercase."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """Find the ``row`` of the latest prior full response for each URL and capture timestamp (an as-of join).

    Captures are first aggregated to one row per URL and timestamp. One window then runs within each hour and another
    across hours, so a heavily captured URL is not processed by a single task.
    """
    candidate = F.when(
        F.col("is_full"),
        F.struct("date", "record_id", F.xxhash64("headers").alias("digest"), "row"),
    )
    valid_captures = captures.dropna(subset=["canonical_url", "date"])
    by_timestamp = valid_captures.groupBy("canonical_url", "date").agg(
        F.max(candidate).alias("latest")
    )
    by_timestamp = by_timestamp.withColumn(
        "period", F.floor(F.unix_seconds("date") / _SECONDS_PER_PERIOD)
    )

    def get_latest_prior(order_col: str, *keys: str) -> Column:
        return F.max("latest").over(
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    by_period = by_timestamp.groupBy("canonical_url", "period").agg(
        *alias_columns(latest="max(latest)")
    )
    across_periods = by_period.select(
        "canonical_url",
        "period",
        get_latest_prior("period", "canonical_url").alias("carried"),
    )
    within_period = by_timestamp.withColumn(
        "recent", get_latest_prior("date", "canonical_url", "period")
    )
    joined = within_period.join(across_periods, ["canonical_url", "period"])
    return joined.select(
        "canonical_url", "date", *alias_columns(original="nvl(recent, carried).row")
    )


def _validators_match(old_headers: Column, new_headers: Column) -> Column:
    """Compare ETags if both sides have one, otherwise Last-Modified. A strong new ETag only matches a strong old one."""
    old_etag = header_value(old_headers, "etag")
    new_etag = header_value(new_headers, "etag")
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    return F.coalesce(
        etags_match,
        header_value(old_headers, "last-modified")
        == header_value(new_headers, "last-modified"),
    )


def _merge_headers(old_headers: Column, new_headers: Column) -> Column:
    """Upsert the 304's updatable headers into the stored headers, replacing all existing values for each name."""

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(
            headers,
            lambda header: ~F.array_contains(
                F.array_compact(names), F.lower(header["name"])
            ),
        )

    connection_values = F.filter(
        new_headers, lambda header: F.lower(header["name"]) == "connection"
    )["value"]
    connection_options = F.split(
        F.lower(F.array_join(connection_values, ",")), r"\s*,\s*"
    )
    updates = drop_headers(
        new_headers,
        F.concat(F.lit([*_PAYLOAD_HEADERS, *_HOP_BY_HOP_HEADERS]), connection_options),
    )
    return F.concat(
        drop_headers(
            old_headers, F.transform(updates["name"], lambda name: F.lower(name))
        ),
        updates,
    )
