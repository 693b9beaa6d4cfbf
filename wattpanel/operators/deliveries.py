"""Deduplication, versioning and change detection for late, resent and corrected bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.operators.numbering import with_row_number
from wattpanel.operators.staging import filter_known_household
from wattpanel.schema import BILL_KEY
from wattpanel.sources.scratch import measure

# Versions are ordered by send time, not arrival time; the delivery id breaks ties.
VERSION_COLUMNS = ("sent_at", "delivery_id")


def get_latest_records(df: DataFrame, **aggregates: Column | str) -> DataFrame:
    """Return the latest record per household and month, with optional ``aggregates`` over all its versions.

    Rows without a household cannot be keyed and are dropped. Using an aggregation instead of a
    window lets hot keys be reduced on the map side, and also supports streaming DataFrames.
    """
    non_key_columns = [name for name in df.columns if name not in BILL_KEY]
    latest_struct = F.max_by(F.struct(*non_key_columns), F.struct(*VERSION_COLUMNS))
    latest = (
        filter_known_household(df)
        .groupBy(*BILL_KEY)
        .agg(*alias_columns(winner=latest_struct, **aggregates))
    )
    return latest.select(*BILL_KEY, "winner.*", *aggregates)


def number_versions(deliveries: DataFrame) -> DataFrame:
    """Add a 1-based bill ``version`` and ``valid_to`` (the next version's ``sent_at``) to deduplicated deliveries.

    Versions are derived from a global row number instead of a window, since placeholder ids can cause key skew.
    """
    keys = list(BILL_KEY)
    ranked = with_row_number(deliveries, [*BILL_KEY, *VERSION_COLUMNS], "rank")
    first_ranks = measure(ranked.groupBy(*keys).agg(*alias_columns(first="min(rank)")))
    next_versions = ranked.select(
        *keys, *alias_columns(rank="rank - 1", valid_to="sent_at")
    )
    joined = ranked.join(next_versions, [*keys, "rank"], "left").join(
        first_ranks.join_side(), keys
    )
    return joined.select(
        *deliveries.columns, *alias_columns(version="rank - first + 1"), "valid_to"
    )


def find_pending_changes(stored: DataFrame, staged_deliveries: DataFrame) -> DataFrame:
    """Return the rows to upsert, with their ``action``: each key's latest delivery, if newer than any stored row.

    Rows from the initial load have no version, so any delivery supersedes them. The action is 'updated' if
    the bill was in that load and 'inserted' otherwise, regardless of how many deliveries have followed.
    """
    latest = measure(get_latest_records(staged_deliveries))
    incoming_version = F.struct(*VERSION_COLUMNS)
    stored_versions = (
        latest.prefilter(stored, BILL_KEY)
        .groupBy(*BILL_KEY)
        .agg(
            # Only unversioned rows from the initial load can share a key, so these maxima come from the same row.
            F.struct(*(F.max(name).alias(name) for name in VERSION_COLUMNS)).alias(
                "held"
            ),
            *alias_columns(was_loaded="bool_or(action IS DISTINCT FROM 'inserted')"),
        )
    )
    return (
        latest.rows.join(stored_versions, list(BILL_KEY), "left")
        .where(F.isnull("held.delivery_id") | (incoming_version > F.col("held")))
        .select(
            *latest.rows.columns,
            *alias_columns(action="if(was_loaded, 'updated', 'inserted')"),
        )
    )


def find_changed_months(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``period_date`` values for which two curated DataFrames differ. Only checksums are shuffled.

    A bill gets a new ``ingestion_ts`` on every load or merge, so its remaining columns do not need to be read.
    """
    checksum = F.xxhash64(
        "ingestion_ts", "hh_id", "zipcode", "mozip", "lusage", "was_imputed"
    ).cast("decimal(28)")
    signed_checksums = expected.select(
        "period_date", *alias_columns(checksum=checksum)
    ).union(stored.select("period_date", -checksum))
    checksum_diffs = signed_checksums.groupBy("period_date").agg(
        *alias_columns(balance="sum(checksum)")
    )
    return checksum_diffs.where("balance != 0").select("period_date")
