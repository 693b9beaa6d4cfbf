"""Tests for warehouse table layout, idempotent writes and recovery from interrupted writes."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_bill,
    list_data_files,
    make_df,
    get_physical_plan,
    values,
)
from wattpanel.operators.baseline import fill_usage
from wattpanel.operators.staging import stage, with_ingestion_ts
from wattpanel.plans import layers, updates
from wattpanel.queries.common import create_curated_warehouse, read_raw_bills
from wattpanel.schema import CURATED_SCHEMA
from wattpanel.session import run_in_parallel, session_settings
from wattpanel.sources.inputs import read_bills, read_input
from wattpanel.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from wattpanel.sources.tables import (
    CLUSTER_COLUMNS,
    CURATED,
    CURATED_QUARANTINE,
    RAW,
    STAGING,
)
from wattpanel.sources.warehouse import Table, Warehouse, quote_sql_string

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def make_imputed_df(spark, *bills):
    return with_ingestion_ts(stage(make_df(spark, bills))).selectExpr(
        "*", "false AS was_imputed", "NULL AS impute_strategy"
    )


def cluster_keys(file):
    rows = pq.ParquetFile(file).read(CLUSTER_COLUMNS).to_pylist()
    return [
        [(row[name] is not None, row[name] or "") for name in CLUSTER_COLUMNS]
        for row in rows
    ]


def assert_file_ranges_disjoint(table_path):
    partition_dirs = {file.parent for file in list_data_files(table_path)}
    assert len(list_data_files(table_path)) > len(partition_dirs)
    for partition_dir in partition_dirs:
        keys = [
            key
            for file_keys in sorted(
                map(cluster_keys, list_data_files(str(partition_dir)))
            )
            for key in file_keys
        ]
        assert keys == sorted(keys)


def test_curated_is_clustered_after_unsorted_load_and_refresh(
    spark, sample_dir, tmp_path
):
    read_raw_bills(spark, sample_dir).repartition(4).write.parquet(
        str(tmp_path / "raw_usage.parquet")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        warehouse = create_curated_warehouse(spark, str(tmp_path))
        assert_file_ranges_disjoint(warehouse.path(CURATED))
        updates.merge_deliveries(warehouse, read_input(spark, sample_dir, "usage_feed"))
        assert updates.refresh_curated(warehouse)
        assert_file_ranges_disjoint(warehouse.path(CURATED))


def test_layers_are_partitioned_by_month_and_clustered(spark, warehouse, sample_dir):
    with session_settings(spark, NO_COALESCE_CONF):
        layers.build_layers(warehouse, read_raw_bills(spark, sample_dir))
        layers.append_curated(
            warehouse, fill_usage(layers.read_staging(warehouse)), "baseline"
        )
    for table in (RAW, STAGING, CURATED):
        assert list_data_files(warehouse.path(table))
        for file in list_data_files(warehouse.path(table)):
            assert cluster_keys(file) == sorted(cluster_keys(file))
    assert_file_ranges_disjoint(warehouse.path(RAW))

    for pruned_file in list_data_files(warehouse.path(RAW)) - list_data_files(
        f"{warehouse.path(RAW)}/period=2010-05"
    ):
        pruned_file.write_text(
            "made unreadable, to show that only one month is touched"
        )
    may_df = warehouse.read(RAW).where("period = '2010-05'")
    assert set(values(may_df, "year", "month")) == {(2010, 5)}
    assert "= 2010-05)]" in get_physical_plan(may_df).partition("PartitionFilters")[2]


def test_input_columns_are_cast_to_declared_schema(spark, warehouse, tmp_path):
    column_exprs = {
        "year": "'2010'",
        "month": "4Y",
        "lusage": "6.5BD",
        "owner": "1",
        "size_sqft": "900D",
        "note": "'x'",
    }
    bills_df = make_df(spark, [make_bill()]).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    bills_df.write.parquet(str(tmp_path / "bills"))
    layers.build_layers(warehouse, read_bills(spark, str(tmp_path / "bills")))
    expected = make_df(spark, [make_bill(lusage=6.5, owner=True, size_sqft=900)])
    assert_same_rows(warehouse.read(STAGING).select(*expected.columns), expected)


def test_skewed_key_is_distributed_across_write_tasks(spark, warehouse):
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            layers.load_raw(
                warehouse,
                materialize(make_df(spark, [make_bill()] * 800).repartition(8)),
            )
            == 800
        )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(warehouse.path(RAW))
        )
        <= 400
    )


def test_rebuilding_layers_preserves_curated_rows(spark, warehouse):
    bills_df = make_df(spark, [make_bill(), make_bill(month=5), make_bill(month=13)])
    layers.build_layers(warehouse, bills_df)
    assert layers.read_curated(warehouse).columns == CURATED_SCHEMA.names
    assert not warehouse.has_rows(CURATED)
    layers.append_curated(warehouse, make_imputed_df(spark, make_bill()), "baseline")

    layers.build_layers(warehouse, bills_df)
    assert [warehouse.read(table).count() for table in (RAW, STAGING, CURATED)] == [
        3,
        2,
        1,
    ]
    assert len(set(values(warehouse.read(STAGING), "ingestion_ts"))) == 1


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rerun_overwrites_only_its_own_partitions_and_is_visible_in_sql(
    spark, warehouse, mode
):
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        layers.append_curated(
            warehouse,
            make_imputed_df(spark, make_bill(hh_id="old", month=8)),
            "baseline",
        )
        layers.append_curated(
            warehouse, make_imputed_df(spark, make_bill(hh_id="other")), "model"
        )
        assert spark.table(warehouse.full_name(CURATED.name)).count() == 2
        df = make_imputed_df(spark, make_bill(hh_id="new"), make_bill(hh_id=None))
        layers.append_curated(
            warehouse,
            df.select(F.lit(1).alias("surplus"), *reversed(df.columns)),
            "baseline",
        )
    expected = [("baseline", "new"), ("model", "other")]
    assert values(warehouse.read(CURATED), "run", "hh_id") == expected
    assert (
        values(spark.table(warehouse.full_name(CURATED.name)), "run", "hh_id")
        == expected
    )
    assert values(warehouse.read(CURATED_QUARANTINE), "run", "lacking") == [
        ("baseline", ["hh_id"])
    ]


def test_write_registers_only_its_own_partitions(spark, warehouse):
    layers.append_curated(
        warehouse, make_imputed_df(spark, make_bill(month=8)), "baseline"
    )
    Path(
        warehouse.path(CURATED).removeprefix("file:"),
        "run=unlisted",
        "period_date=2010-04-01",
    ).mkdir(parents=True)
    layers.append_curated(warehouse, make_imputed_df(spark, make_bill()), "baseline")
    partitions = values(
        spark.sql(f"SHOW PARTITIONS {warehouse.full_name(CURATED.name)}"), "partition"
    )
    assert partitions == ["run=baseline/period_date=2010-04-01"]


def test_append_with_missing_column_is_rejected(spark, warehouse):
    layers.append_curated(warehouse, make_imputed_df(spark, make_bill()), "baseline")
    with pytest.raises(ValueError, match="lack the columns ingestion_ts"):
        layers.append_curated(
            warehouse,
            make_imputed_df(spark, make_bill()).drop("ingestion_ts"),
            "baseline",
        )
    assert layers.read_curated(warehouse).count() == 1


def test_orphaned_task_output_is_not_committed_by_later_runs(spark, warehouse):
    layers.append_curated(warehouse, make_imputed_df(spark, make_bill()), "baseline")
    (file,) = list_data_files(warehouse.path(CURATED))
    orphaned_task_dir = (
        file.parent.parent
        / "_temporary"
        / "0"
        / "task_0001_m_000000"
        / file.parent.name
    )
    shutil.copytree(file.parent, orphaned_task_dir)

    layers.append_curated(warehouse, make_imputed_df(spark, make_bill()), "model")
    layers.append_curated(warehouse, make_imputed_df(spark, make_bill()), "baseline")
    assert values(warehouse.read(CURATED), "run") == ["baseline", "model"]


def test_new_catalog_registers_existing_table_files(spark, tmp_path):
    location = str(tmp_path / "our data, 100% o'clock")
    layers.build_layers(
        Warehouse(spark, "first_catalog", location), make_df(spark, [make_bill()])
    )
    new_warehouse = Warehouse(spark, "second_catalog", location)
    new_warehouse.create(STAGING)
    assert (
        spark.table("second_catalog.stg_usage").count()
        == new_warehouse.read(STAGING).count()
        == 1
    )
    assert list_data_files(f"{location}/{STAGING.name}")
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, "second_catalog", str(tmp_path / "elsewhere"))


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="stg_usage does not exist"):
        layers.read_staging(warehouse)


@pytest.mark.parametrize("name", ["", "..", "a/b", "_updates", "a`b"])
def test_unsafe_table_names_are_rejected(name):
    with pytest.raises(ValueError):
        Table(name)


def test_quote_sql_string_round_trips_special_characters(spark):
    text = "it's \\' ${env:HOME} {x} é\n"
    assert spark.sql(f"SELECT {quote_sql_string(text)}").first()[0] == text


def test_materialize_writes_to_checkpoint_dir(spark):
    for file in materialize(spark.range(3)).inputFiles():
        assert Path(file.removeprefix("file:")).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_in_parallel(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert scoped_files
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert existing_df.count() == materialize(spark.range(3)).count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
