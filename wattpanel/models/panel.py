"""Panel imputation, which models usage as the global mean plus a household effect and a location effect.

Unlike the other imputers, it uses the household's other bills. Both effects are shrunk towards
zero, with stronger shrinkage for those estimated from fewer readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.models.effects import CrossedEffects
from wattpanel.operators.staging import (
    filter_known_household,
    filter_known_usage,
    filter_missing_usage,
)

# Imputed values are accurate to about eight digits. Each extra digit costs another pass over the households.
_TOLERANCE = 2e-9


def compute_panel_fills(staged: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Return bills with missing usage, adding the imputed ``fill`` and the household's reading count, ``n_household``.

    The effect is zero for a household or location with no readings.
    """
    train_df = filter_known_household(filter_known_usage(staged)).where(
        "mozip IS NOT NULL"
    )
    global_mean = F.lit(train_df.agg(F.avg("lusage")).first()[0]).cast("double")
    cells = train_df.select(
        "hh_id",
        "mozip",
        "zipcode",
        *alias_columns(n="1L", total=F.col("lusage") - global_mean),
    )
    by_household, by_location = CrossedEffects(
        ["hh_id"], ["mozip"], alpha, _TOLERANCE, cluster="zipcode"
    ).solve(cells)
    household_effects = by_household.join_side().selectExpr(
        "hh_id", "n AS readings", "effect AS of_household"
    )
    location_effects = by_location.join_side().selectExpr(
        "mozip", "effect AS of_location"
    )
    fill_value = (
        global_mean + F.zeroifnull("of_household") + F.zeroifnull("of_location")
    )
    return (
        filter_missing_usage(staged)
        .join(location_effects, "mozip", "left")
        .join(household_effects, "hh_id", "left")
        .select(
            *staged.columns,
            *alias_columns(n_household=F.zeroifnull("readings"), fill=fill_value),
        )
    )
