"""Build an analysis panel with exactly one usage value per household and month, from its first bill to its last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.operators.baseline import fill_usage
from wattpanel.operators.staging import filter_known_household
from wattpanel.schema import STUDY_WINDOW, StudyWindow
from wattpanel.sources.scratch import materialize


def build_household_panel(
    staged: DataFrame, study_window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Return one row per household and study month, with ``n_bills``, ``lusage`` and the usage ``source``.

    A 'read' month uses the mean of its distinct readings. Months that are 'unread' (no reading) or 'absent' (no bill)
    are imputed with the median of the zipcode's 'read' months, following the baseline imputer's fallback hierarchy.
    Each month uses the minimum zipcode on its bills; 'absent' months forward-fill it from the previous month.
    """
    readings = filter_known_household(staged).groupBy("hh_id", "period_date", "lusage")
    readings = readings.agg(*alias_columns(n_bills="count(*)", zipcode="min(zipcode)"))
    billed_months = readings.groupBy("hh_id", "period_date")
    billed_months = billed_months.agg(
        *alias_columns(
            n_bills="sum(n_bills)", zipcode="min(zipcode)", lusage="avg(lusage)"
        )
    )

    # Each household now has at most one row per study month, so window partitions stay small even for hot keys.
    calendar = F.lit([dt.date(year, month, 1) for year, month in study_window.months])
    month_index = F.array_position(calendar, F.col("period_date")).cast("int")
    month_offset = F.col("skipped")
    months_to_next_bill = (
        F.lead(month_index).over(Window.partitionBy("hh_id").orderBy("period_date"))
        - month_index
    )
    spans = billed_months.withColumn("span", F.coalesce(months_to_next_bill, F.lit(1)))
    all_months = spans.withColumn(
        "skipped", F.expr("explode(sequence(0, span - 1))")
    ).select(
        "hh_id",
        *alias_columns(
            period_date=F.get(calendar, month_index + month_offset - 1),
            zipcode="zipcode",
        ),
        *alias_columns(
            n_bills="if(skipped = 0, n_bills, 0)",
            lusage="if(skipped = 0, lusage, NULL)",
        ),
        *alias_columns(
            source="CASE WHEN skipped > 0 THEN 'absent' WHEN lusage IS NULL THEN 'unread' ELSE 'read' END"
        ),
    )
    location_keys = alias_columns(
        year="year(period_date)", month="month(period_date)", mozip="zipcode"
    )
    panel = materialize(all_months).select("*", *location_keys)
    return fill_usage(panel).select(
        "hh_id", "period_date", "zipcode", "n_bills", "source", "lusage"
    )
