"""Unit tests for the operators, each using a small set of example bills."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.support import make_bill, make_delivery, make_df, values
from wattpanel.functions.scalars import utc_date
from wattpanel.operators import baseline, consistency, distributions, insights, quality
from wattpanel.operators.baseline_checks import leave_one_out_errors
from wattpanel.operators.deliveries import get_latest_records
from wattpanel.operators.staging import stage, with_period_date
from wattpanel.schema import (
    BILL_SCHEMA,
    CURATED_SCHEMA,
    REQUIRED_COLUMNS,
    SIZE_FLAGS,
    StudyWindow,
    parse_schema,
)
from wattpanel.session import session_settings


def test_declared_schemas():
    assert (len(BILL_SCHEMA), len(CURATED_SCHEMA)) == (27, 31)
    assert REQUIRED_COLUMNS == (
        "hh_id",
        "year",
        "month",
        "zipcode",
        "mozip",
        "period_date",
        "ingestion_ts",
    )
    with pytest.raises(ValueError, match="column area has type"):
        parse_schema('[{"name": "area", "type": "POLYGON"}]')


def test_study_window_is_configurable(spark):
    bills = make_df(
        spark,
        [
            make_bill(),
            make_bill(year=2024, month=12, lusage=math.inf),
            make_bill(year=2024, month=13),
        ],
    )
    staged = stage(bills, StudyWindow((2024,), 1, 12))
    assert values(staged, "period_date", "lusage") == [(dt.date(2024, 12, 1), None)]
    with pytest.raises(ValueError):
        StudyWindow((2024,), 9, 3)


def test_invalid_dates_are_null(spark):
    dates = [
        (2010, 13),
        (2010, 0),
        (11, 4),
        (20110, 4),
        (2**62, 4),
        (None, 4),
        (1000, 1),
    ]
    result = with_period_date(
        make_df(spark, [make_bill(year=year, month=month) for year, month in dates])
    )
    assert values(result, "period_date") == [None] * 6 + [dt.date(1000, 1, 1)]


def test_missing_usage_is_imputed_from_most_specific_group(spark):
    bills = [
        *(make_bill(lusage=reading) for reading in (1.0, 2.0, 3.0, 4.0)),
        make_bill(mozip=None, lusage=10.0),
        make_bill(zipcode="Z2", mozip="M2", lusage=20.0),
        make_bill(hh_id="same location"),
        make_bill(hh_id="same zipcode in the other year", year=2011),
        make_bill(hh_id="null keys are not pooled", mozip=None),
        make_bill(hh_id="alone", month=5),
    ]
    assert values(
        baseline.trace_fills(make_df(spark, bills)),
        "hh_id",
        "fill",
        "impute_level",
        "n_donors",
    ) == [
        ("alone", 3.5, 3, 6),
        ("null keys are not pooled", 3.0, 2, 5),
        ("same location", 2.5, 1, 4),
        ("same zipcode in the other year", 3.0, 2, 5),
    ]


def test_leave_one_out_keeps_duplicates_of_held_out_reading(spark):
    bills = make_df(spark, [make_bill(lusage=reading) for reading in (1.0, 1.0, 4.0)])
    assert values(leave_one_out_errors(bills), "impute_level", "n", "mae") == [
        (1, 3, (1.5 + 1.5 + 3) / 3)
    ]


def test_one_hot_check_fails_only_for_multiple_true_flags(spark):
    flags = [
        (True, True, None, False),
        (None, None, None, True),
        (False,) * 4,
        (False, None, False, False),
    ]
    bills = make_df(spark, [make_bill(**dict(zip(SIZE_FLAGS, row))) for row in flags])
    assert values(quality.run_checks(bills), "n", "bad_hhsize", "bad_income") == [
        (4, 1, 0)
    ]
    assert values(insights.with_segment(bills), "persons") == [
        "1",
        "5plus",
        "conflict",
        "unknown",
    ]


def test_panel_gap_can_span_year_boundary(spark):
    months = [(2010, 4), (2010, 6), (2010, 6), (2011, 5)]
    bills = stage(
        make_df(
            spark,
            [make_bill(year=year, month=month) for year, month in months]
            + [make_bill(lusage=6.0)],
        )
    )
    assert values(
        consistency.find_panel_gaps(bills),
        "n_months",
        "n_unread",
        "n_absent",
        "longest_gap",
    ) == [(3, 2, 4, 3)]


def test_panel_gaps_over_ten_year_window(spark):
    window = StudyWindow(tuple(range(2010, 2020)), 1, 12)
    readings = {1: 6.0, 2: None, 60: 6.0, 63: None, 64: 6.0, 119: 6.0}
    bills = [
        make_bill(year=2010 + offset // 12, month=offset % 12 + 1, lusage=reading)
        for offset, reading in readings.items()
    ]
    bills += [make_bill(hh_id="H2", year=year, month=1) for year in (2014, 2017)]
    gaps = consistency.find_panel_gaps(stage(make_df(spark, bills), window), window)
    assert values(gaps, "n_months", "n_unread", "n_absent", "longest_gap") == [
        (2, 2, 35, 35),
        (6, 2, 113, 57),
    ]


def test_key_variant_ties_prefer_normalized_spelling(spark):
    household_ids = [" H1", "H1", "h1", "h2", "h2", "H2", "H3"]
    variants = consistency.find_key_variants(
        make_df(spark, [make_bill(hh_id=hh_id) for hh_id in household_ids])
    )
    expected = [(" H1", "H1", 1), ("H2", "h2", 2), ("h1", "H1", 1)]
    assert values(variants, "spelling", "main_spelling", "main_n") == expected


def test_unit_error_detection_uses_history_with_location_fallback(spark):
    bills = [make_bill(lusage=6.0)] * 4 + [
        make_bill(hh_id="in Wh", lusage=12.0, lusage1=4.0, lusage6=6.0),
        make_bill(hh_id="always high", lusage=12.0, lusage1=11.0),
        make_bill(hh_id="new", lusage=13.0),
    ]
    assert values(
        consistency.find_unit_errors(make_df(spark, bills)),
        "hh_id",
        "expected",
        "corrected",
    ) == [
        ("in Wh", 5.0, pytest.approx(5.0922, abs=1e-4)),
        ("new", 6.0, pytest.approx(6.0922, abs=1e-4)),
    ]


def test_missingness_by_trait_reports_two_proportion_z_score(spark):
    tenants = [make_bill(owner=False)] * 30 + [make_bill(owner=False, lusage=6.0)] * 20
    owners = [make_bill(owner=True)] * 20 + [make_bill(owner=True, lusage=6.0)] * 30
    result = insights.missingness_by_trait(make_df(spark, tenants + owners)).where(
        "trait IN ('owner', 'children')"
    )
    # The missing rates differ by 0.2, with a standard error of sqrt(0.5 * 0.5 * (1 / 50 + 1 / 50)) = 0.1.
    expected = [
        ("false", 0.6, pytest.approx(2)),
        ("true", 0.4, pytest.approx(-2)),
        ("unknown", 0.5, None),
    ]
    assert values(result, "level", "miss_share", "z_score") == expected


def test_duplicates_with_different_null_flags_count_as_distinct_versions(spark):
    bills = make_df(
        spark,
        [make_bill(income2=True), make_bill(income3=True), make_bill(income3=True)],
    )
    assert values(
        consistency.find_duplicate_bills(bills), "n", "n_versions", "n_readings"
    ) == [(3, 2, 0)]


def test_last_histogram_bin_includes_maximum(spark):
    bills = make_df(
        spark, [make_bill(lusage=reading) for reading in (0.0, 0.9, 4.0, None)]
    )
    assert values(distributions.histogram(bills, "lusage", bins=4)) == [
        (1, 0.0, 1.0, 2),
        (2, 1.0, 2.0, 0),
        (3, 2.0, 3.0, 0),
        (4, 3.0, 4.0, 1),
    ]


def test_deduplication_keeps_latest_record_without_merging_fields(spark):
    feed = [
        make_delivery(9, 1, lusage=1.0, owner=True),
        make_delivery(2, 5, lusage=2.0),
        make_delivery(3, 5),
    ]
    feed.append(make_delivery(4, 9, hh_id=None))
    assert values(
        get_latest_records(make_df(spark, feed, "usage_feed")),
        "delivery_id",
        "lusage",
        "owner",
    ) == [(3, None, None)]


def test_utc_date_ignores_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates = make_df(spark, [make_delivery(1, 0)], "usage_feed").select(
            utc_date(F.col("sent_at"))
        )
        assert values(dates) == [(dt.date(2010, 5, 1),)]
