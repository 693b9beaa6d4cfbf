"""CSV ingestion: valid records overwrite the raw table, and bad records are quarantined."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattpanel.operators.staging import with_ingestion_ts
from wattpanel.operators.upload_audit import find_rejected_files
from wattpanel.plans.layers import load_raw, rebuild_staging
from wattpanel.schema import BILL_SCHEMA, STUDY_WINDOW, StudyWindow
from wattpanel.session import SMALL_FILES_CONF, WIDE_ROWS_CONF, default_settings
from wattpanel.sources.csv_records import parse_bills, parsed_once
from wattpanel.sources.landing import read_records
from wattpanel.sources.scratch import measure
from wattpanel.sources.tables import CSV_QUARANTINE, REJECTED_FILES
from wattpanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for a load. See the quarantine and rejected files tables for details."""

    n_loaded: int
    n_bad_records: int
    n_refused_files: int


def ingest(
    warehouse: Warehouse,
    landing_dir: str,
    schema: StructType = BILL_SCHEMA,
    window: StudyWindow | None = STUDY_WINDOW,
    strict: bool = False,
) -> LoadReport:
    """Load the CSV files in ``landing_dir`` into the raw table, then rebuild staging from it."""
    report = load_records(
        warehouse, read_records(warehouse.spark, landing_dir), schema, strict
    )
    rebuild_staging(warehouse, window)
    return report


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    schema: StructType = BILL_SCHEMA,
    strict: bool = False,
) -> LoadReport:
    """Overwrite the raw and quarantine tables. If ``strict``, reject any file that contains a bad record."""
    settings = default_settings(warehouse.spark, SMALL_FILES_CONF | WIDE_ROWS_CONF)
    with settings, parsed_once(records, schema) as (bills, bad_records):
        n_bad_records = warehouse.load(CSV_QUARANTINE, with_ingestion_ts(bad_records))
        n_rejected_files = 0
        if strict:
            rejected_files = measure(
                find_rejected_files(warehouse.read(CSV_QUARANTINE))
            )
            n_rejected_files = warehouse.load(REJECTED_FILES, rejected_files.rows)
            bills = bills.join(rejected_files.join_side(), "file_id", "left_anti")
        elif warehouse.exists(REJECTED_FILES):
            warehouse.replace(REJECTED_FILES, find_rejected_files(bad_records.limit(0)))
        report = LoadReport(load_raw(warehouse, bills), n_bad_records, n_rejected_files)
    log.info(
        "quarantined %d bad records and refused %d files",
        n_bad_records,
        n_rejected_files,
    )
    return report


def quarantine_records(
    warehouse: Warehouse, records: DataFrame, schema: StructType = BILL_SCHEMA
) -> DataFrame:
    """Overwrite and return the quarantine table without loading the raw table."""
    return warehouse.store(
        CSV_QUARANTINE,
        with_ingestion_ts(parse_bills(records, schema).where("reason IS NOT NULL")),
    )
