"""Row-level and column-level access control for curated data.

Access is denied by default: a principal can read only the zipcodes granted to it by a row policy, and a
tagged column only if it has been granted the tag. Names are matched exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns, not_true
from wattpanel.schema import INCOME_FLAGS
from wattpanel.session import create_local_dataframe
from wattpanel.sources.inputs import SCHEMAS, read_input
from wattpanel.sources.scratch import MaterializedFrame, measure


@dataclass(frozen=True)
class Policies:
    """The three access policy tables.

    ``row_policies`` has the arrays ``grantees`` and ``zipcodes``; ``column_tags`` has ``tagged_column``
    and ``policy_tag``; ``tag_grants`` has ``policy_tag`` and ``grantee``.
    """

    row_policies: DataFrame
    column_tags: DataFrame
    tag_grants: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Policies:
        """Load the three policy tables from Parquet files in ``folder``."""
        return cls(
            *(
                read_input(spark, folder, name)
                for name in ("row_policies", "column_tags", "tag_grants")
            )
        )

    def grantees(self) -> DataFrame:
        """Return the distinct principals listed in the row policies."""
        return (
            self.row_policies.select(F.explode("grantees").alias("grantee"))
            .dropna()
            .distinct()
        )

    @cached_property
    def scopes(self) -> MaterializedFrame:
        """Permitted (grantee, zipcode) pairs, deduplicated so that overlapping policies cannot cause join fan-out."""
        exploded = self.row_policies.select(
            F.explode("grantees").alias("grantee"), "zipcodes"
        )
        return measure(
            exploded.select("grantee", F.explode("zipcodes").alias("zipcode"))
            .dropna()
            .distinct()
        )

    def column_rights(self, grantees: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the ``policy_tag`` and a ``readable`` flag for each grantee and column."""
        grants = self.tag_grants.selectExpr(
            "grantee", "policy_tag", "true AS held"
        ).distinct()
        return (
            grantees.select(
                "grantee", F.explode(F.lit(list(columns))).alias("column_name")
            )
            .join(
                self.column_tags.withColumnRenamed("tagged_column", "column_name"),
                "column_name",
                "left",
            )
            .join(grants, ["grantee", "policy_tag"], "left")
            .selectExpr(
                "grantee",
                "column_name",
                "policy_tag",
                "policy_tag IS NULL OR held IS NOT NULL AS readable",
            )
        )

    def reader_rights(self, columns: Sequence[str]) -> DataFrame:
        """Return ``scopes`` with a ``hidden`` array of the ``columns`` that the grantee cannot read."""
        permissions = self.column_rights(self.grantees(), columns)
        hidden = permissions.groupBy("grantee").agg(
            *alias_columns(hidden="collect_set(if(readable, NULL, column_name))")
        )
        return self.scopes.rows.join(hidden, "grantee")

    def granting(self, grantee: str, tag: str) -> Policies:
        """Return a copy with ``tag`` granted to ``grantee``."""
        grant = create_local_dataframe(
            self.tag_grants.sparkSession, [(tag, grantee)], SCHEMAS["tag_grants"]
        )
        return replace(
            self, tag_grants=self.revoking(grantee, tag).tag_grants.unionByName(grant)
        )

    def revoking(self, grantee: str, tag: str | None = None) -> Policies:
        """Return a copy with ``tag`` revoked from ``grantee``, or with all its tags revoked if ``tag`` is None."""
        is_revoked = (F.col("grantee") == grantee) & (
            F.lit(True) if tag is None else F.col("policy_tag") == tag
        )
        return replace(self, tag_grants=self.tag_grants.where(not_true(is_revoked)))

    def tagging(self, column: str, tag: str) -> Policies:
        """Return a copy with ``tag`` set on ``column``, replacing any existing tag."""
        new_tag = create_local_dataframe(
            self.column_tags.sparkSession, [(column, tag)], SCHEMAS["column_tags"]
        )
        return replace(
            self,
            column_tags=self.column_tags.where(
                F.col("tagged_column") != column
            ).unionByName(new_tag),
        )

    def dropping(self, policy_name: str) -> Policies:
        """Return a copy without the named row policy."""
        return replace(
            self,
            row_policies=self.row_policies.where(
                not_true(F.col("policy_name") == policy_name)
            ),
        )


def apply_access_policies(curated: DataFrame, policies: Policies) -> DataFrame:
    """Return one copy of each row per authorized ``grantee``, with restricted columns masked as null."""
    permissions = policies.column_rights(policies.grantees(), curated.columns)
    read_flags = {name: f"may_read_{name}" for name in curated.columns}
    by_grantee = (
        permissions.groupBy("grantee")
        .pivot("column_name", curated.columns)
        .agg(F.bool_and("readable"))
    )
    return (
        curated.join(policies.scopes.join_side(), "zipcode")
        .join(measure(by_grantee.withColumnsRenamed(read_flags)).join_side(), "grantee")
        .select(
            "grantee",
            *(
                F.when(F.col(flag), F.col(name)).alias(name)
                for name, flag in read_flags.items()
            ),
        )
    )


def totals_by_grantee(curated: DataFrame, policies: Policies) -> DataFrame:
    """Aggregate the rows visible to each grantee. Bills are pre-aggregated by zipcode before the policy join."""
    zipcode_totals = curated.groupBy("zipcode").agg(
        *alias_columns(
            bills="count(*)",
            fills="count_if(was_imputed)",
            readings="count(lusage)",
            total="sum(lusage)",
        )
    )
    visible = policies.grantees().join(
        zipcode_totals.join(policies.scopes.join_side(), "zipcode"), "grantee", "left"
    )
    return visible.groupBy("grantee").agg(
        *alias_columns(
            n="coalesce(sum(bills), 0)",
            n_zipcodes="count(zipcode)",
            imputed_n="coalesce(sum(fills), 0)",
            avg_lusage="try_divide(sum(total), sum(readings))",
        )
    )


def audit_exposure(
    curated: DataFrame, policies: Policies, columns: Sequence[str] = INCOME_FLAGS
) -> DataFrame:
    """Count the households with readable non-null values for each principal and sensitive column."""
    by_zipcode_household = (
        policies.scopes.prefilter(curated, ["zipcode"])
        .groupBy("zipcode", "hh_id")
        .agg(
            *alias_columns(
                bills="count(*)", **{name: F.count(name) for name in columns}
            )
        )
    )
    by_grantee_household = (
        by_zipcode_household.join(policies.scopes.join_side(), "zipcode")
        .groupBy("grantee", "hh_id")
        .agg(*(F.sum(name).alias(name) for name in ("bills", *columns)))
    )
    visible_counts = (
        by_grantee_household.groupBy("grantee")
        .agg(
            *alias_columns(
                bills="sum(bills)",
                **{name: F.count_if(F.col(name) > 0) for name in columns},
            )
        )
        .unpivot(["grantee", "bills"], list(columns), "column_name", "households")
    )
    principals = (
        policies.grantees()
        .union(policies.tag_grants.select("grantee").dropna())
        .distinct()
    )
    permissions = policies.column_rights(principals, columns)
    return permissions.join(visible_counts, ["grantee", "column_name"], "left").select(
        *permissions.columns,
        *alias_columns(
            n_visible="coalesce(bills, 0)",
            n_households_exposed="if(readable, coalesce(households, 0), 0)",
        ),
    )
