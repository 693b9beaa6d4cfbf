"""Test that views and extracts enforce row- and column-level security for each principal."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_duckdb_query, values
from wattpanel.operators.access import Policies
from wattpanel.plans.publishing import (
    publish_view,
    set_policies,
    load_policies,
    write_extracts,
)
from wattpanel.queries.common import IMPUTED_COLUMNS, create_curated_warehouse
from wattpanel.sources.tables import EXTRACTS


@pytest.fixture(scope="module")
def curated(spark, odd_dir):
    return create_curated_warehouse(spark, odd_dir)


@pytest.fixture
def policies(spark, odd_dir, curated):
    """Apply the input policies to the curated warehouse and return them."""
    input_policies = Policies.read(spark, odd_dir)
    set_policies(curated, input_policies)
    return input_policies


# The last name simulates a SQL injection attempt.
@pytest.mark.parametrize("reader", ["stranger", "nobody", "x' OR 'a' = 'a"])
def test_reader_without_zipcode_grants_sees_no_rows(curated, policies, reader):
    assert publish_view(curated, reader, "nothing").isEmpty()


def test_republishing_replaces_only_target_view(spark, curated, policies):
    publish_view(curated, "o'brien/..", "kept")
    publish_view(curated, "o'brien/..", "replaced")
    publish_view(curated, "group:Analysts", "replaced")
    unchanged_df, replaced_df = (
        spark.table(curated.full_name(view)) for view in ("kept", "replaced")
    )
    assert set(values(unchanged_df, "income2", "income3", "zipcode")) == {
        (None, None, None)
    }
    assert set(values(replaced_df, "income2", "income3")) == {
        (None, None),
        (False, None),
        (True, None),
    }
    assert unchanged_df.count() != replaced_df.count()


def test_view_reflects_policy_changes_without_republishing(spark, curated, policies):
    def get_visible_values(column):
        return set(values(spark.table(curated.full_name("followed")), column))

    publish_view(curated, "group:Analysts", "followed")
    assert (
        get_visible_values("income2")
        == get_visible_values("owner")
        == {None, False, True}
    )
    set_policies(
        curated,
        load_policies(curated).revoking("group:Analysts").tagging("owner", "tenure"),
    )
    publish_view(curated, "o'brien/..", "another")
    assert get_visible_values("income2") == get_visible_values("owner") == {None}
    set_policies(
        curated,
        load_policies(curated)
        .granting("group:Analysts", "tenure")
        .dropping("no such policy"),
    )
    assert (get_visible_values("income2"), get_visible_values("owner")) == (
        {None},
        {None, False, True},
    )


def test_extracts_reflect_grants_and_revocations(spark, curated, policies, odd_dir):
    extracts_dir = Path(curated.path(EXTRACTS).removeprefix("file:"))
    totals_df = write_extracts(curated, policies)
    extracts_df = curated.read(EXTRACTS)
    assert (
        len({path.name.lower() for path in extracts_dir.glob("principal=*")})
        == totals_df.count()
        == 5
    )
    assert values(extracts_df.groupBy("grantee").count()) == values(
        totals_df.where("n > 0"), "grantee", "n"
    )
    analyst_df = extracts_df.where("grantee = 'group:analysts'").select(
        *IMPUTED_COLUMNS
    )
    assert_same_rows(analyst_df, run_duckdb_query("publish_analyst_view", odd_dir))

    restricted_policies = Policies(
        policies.row_policies.where("policy_name = 'b'"),
        policies.column_tags,
        policies.tag_grants,
    )
    write_extracts(curated, restricted_policies)
    assert len(list(extracts_dir.glob("principal=*"))) == 2
    assert set(values(curated.read(EXTRACTS), "grantee")) == {
        "group:analysts",
        "group:Analysts",
    }
