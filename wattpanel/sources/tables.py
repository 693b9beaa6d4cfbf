"""Definitions of the warehouse tables that the jobs maintain."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from wattpanel.schema import (
    BILL_KEY,
    BILL_SCHEMA,
    CURATED_SCHEMA,
    DELIVERY_SCHEMA,
    with_fields,
)
from wattpanel.sources.warehouse import Table

CLUSTER_COLUMNS = ("zipcode", "mozip", "hh_id")
MONTH_PARTITION_COLUMNS = ("period_date",)

# All loaded bills, unmodified. period is 'YYYY-MM', or 'undated' if year and month do not form a valid date.
RAW = Table(
    "raw_usage",
    with_fields(BILL_SCHEMA, file_id=LongType(), period=StringType()),
    partition_by=("period",),
    cluster_by=CLUSTER_COLUMNS,
    optional=("file_id",),
)

# Bills within the study window. The optional lineage columns identify each row's source file or delivery.
STAGING = Table(
    "stg_usage",
    with_fields(
        BILL_SCHEMA,
        period_date=DateType(),
        ingestion_ts=TimestampType(),
        file_id=LongType(),
        delivery_id=LongType(),
        sent_at=TimestampType(),
        action=StringType(),
    ),
    partition_by=MONTH_PARTITION_COLUMNS,
    cluster_by=CLUSTER_COLUMNS,
    optional=("file_id", "delivery_id", "sent_at", "action"),
    key=BILL_KEY,
)

# The 31 curated columns. Each imputation run writes to its own run partition.
CURATED = Table(
    "curated_usage",
    with_fields(CURATED_SCHEMA, run=StringType()),
    ("run", *MONTH_PARTITION_COLUMNS),
    CLUSTER_COLUMNS,
)
CURATED_QUARANTINE = Table(
    "curated_quarantine",
    with_fields(CURATED_SCHEMA, lacking=ArrayType(StringType()), run=StringType()),
    partition_by=("run",),
)

IMPUTED_BASELINE = Table("imputed_baseline", CURATED_SCHEMA, MONTH_PARTITION_COLUMNS)
IMPUTED_APPROX = Table(
    "imputed_baseline_approx", CURATED_SCHEMA, MONTH_PARTITION_COLUMNS
)
IMPUTED_MODEL = Table(
    "imputed_model",
    with_fields(CURATED_SCHEMA, split=StringType(), lusage_pred_model=DoubleType()),
    partition_by=MONTH_PARTITION_COLUMNS,
)

CSV_QUARANTINE = Table(
    "csv_quarantine",
    with_fields(
        file_id=LongType(),
        object_name=StringType(),
        record_no=LongType(),
        reason=StringType(),
        bad_columns=ArrayType(StringType()),
        first_bad_value=StringType(),
        cells=ArrayType(StringType()),
        ingestion_ts=TimestampType(),
    ),
)

# One partition, and so one folder, per principal.
EXTRACTS = Table(
    "scoped_extracts",
    with_fields(CURATED_SCHEMA, grantee=StringType(), principal=StringType()),
    partition_by=("principal",),
)

# Bill history: the loaded bills, and each delivered version, which is valid until the next one was sent.
LOADED_VERSIONS = Table(
    "loaded_versions",
    with_fields(BILL_SCHEMA, period_date=DateType()),
    MONTH_PARTITION_COLUMNS,
)
DELIVERED_VERSIONS = Table(
    "delivered_versions",
    with_fields(
        DELIVERY_SCHEMA,
        period_date=DateType(),
        version=LongType(),
        valid_to=TimestampType(),
    ),
    partition_by=MONTH_PARTITION_COLUMNS,
    key=("delivery_id",),
)

HOUSEHOLD_PANEL = Table(
    "household_panel",
    with_fields(
        hh_id=StringType(),
        period_date=DateType(),
        zipcode=StringType(),
        n_bills=LongType(),
        source=StringType(),
        lusage=DoubleType(),
    ),
    partition_by=MONTH_PARTITION_COLUMNS,
)

REJECTED_FILES = Table("refused_files")
QUALITY_REPORT = Table("quality_report")
FAILED_ROWS = Table("quality_failed_rows")
PASSED_ROWS = Table("quality_passed_rows")
LOCATION_MEDIANS = Table("location_medians")
FALLBACK_MEDIANS = Table("fallback_medians")
MODEL_METRICS = Table("model_metrics")
FEATURE_FILLS = Table("feature_fills")
FEATURE_SLOTS = Table("feature_slots")

# Active access policies, and the effective permissions per principal and zipcode. Published views read READER_RIGHTS.
ROW_POLICIES = Table("row_policies")
COLUMN_TAGS = Table("column_tags")
TAG_GRANTS = Table("tag_grants")
READER_RIGHTS = Table("reader_rights")

# Tables maintained by streams. Each micro-batch writes its own batch_id partition, so a replay overwrites its rows.
STREAMED_STAGING = replace(
    STAGING,
    schema=with_fields(STAGING.schema, batch_id=LongType()),
    partition_by=("batch_id", *MONTH_PARTITION_COLUMNS),
    key=(),
)
STREAMED_QUARANTINE = Table(
    "csv_stream_quarantine",
    with_fields(CSV_QUARANTINE.schema, batch_id=LongType()),
    partition_by=("batch_id",),
)
LATEST_BILLS = Table(
    "latest_bills",
    with_fields(
        BILL_SCHEMA,
        period_date=DateType(),
        delivery_id=LongType(),
        sent_at=TimestampType(),
        n_versions=LongType(),
    ),
    partition_by=MONTH_PARTITION_COLUMNS,
    cluster_by=CLUSTER_COLUMNS,
    key=BILL_KEY,
)
LATEST_USAGE = Table(
    "latest_monthly_usage",
    with_fields(
        period_date=DateType(),
        n=LongType(),
        miss_lusage=LongType(),
        avg_lusage=DoubleType(),
        max_lusage=DoubleType(),
    ),
    partition_by=MONTH_PARTITION_COLUMNS,
)
_IMPUTED_DELIVERY_SCHEMA = with_fields(
    DELIVERY_SCHEMA,
    period_date=DateType(),
    was_imputed=BooleanType(),
    impute_strategy=StringType(),
)
DELIVERIES_BASELINE = Table(
    "deliveries_baseline", _IMPUTED_DELIVERY_SCHEMA, MONTH_PARTITION_COLUMNS
)
DELIVERIES_MODEL = Table(
    "deliveries_model",
    with_fields(_IMPUTED_DELIVERY_SCHEMA, lusage_pred_model=DoubleType()),
    MONTH_PARTITION_COLUMNS,
)
DELIVERY_MEDIANS = Table("delivery_medians")
DELIVERY_QUALITY = Table("delivery_quality")
DELIVERY_ERRORS = Table("delivery_model_errors")


def named_table(name: str) -> Table:
    """Return a definition for reading the stored table with the given name."""
    return {table.name: table for table in (STAGING, LATEST_BILLS)}.get(name) or Table(
        name
    )


def model_table(name: str) -> Table:
    """Return the table that stores the named model."""
    base_schema = with_fields(
        feature=StringType(), level=StringType(), n=LongType(), weight=DoubleType()
    )
    return Table(
        f"saved_model_{name}",
        with_fields(base_schema, fill_number=DoubleType(), fill_text=StringType()),
    )


def report_table(name: str) -> Table:
    """Return the table that stores the latest version of the named report."""
    return Table(f"report_{name}")
