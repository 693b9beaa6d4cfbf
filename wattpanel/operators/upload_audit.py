"""Audit the contents of uploaded files before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattpanel.functions.columns import alias_columns
from wattpanel.schema import BILL_SCHEMA
from wattpanel.sources.csv_records import parse_records_from_uploads, cast_records
from wattpanel.sources.scratch import materialize, measure


def audit_uploads(uploads: DataFrame, schema: StructType = BILL_SCHEMA) -> DataFrame:
    """Return one row per file: record counts by outcome, header validity, and the file it duplicates, if any."""
    header = F.transform("cells", lambda cell: F.lower(F.btrim(cell, F.lit(" \t"))))
    expected_header = F.lit([name.lower() for name in schema.names])
    is_loadable = F.expr("record_no > 0 AND reason IS NULL")
    counts = {
        "n_records": "count_if(record_no > 0)",
        "n_bad": "count_if(record_no > 0 AND reason IS NOT NULL)",
        "n_loaded": F.count_if(is_loadable),
        "n_short": F.count_if(is_loadable & (F.size("cells") < len(schema))),
    }
    file_stats = (
        cast_records(parse_records_from_uploads(uploads), schema)
        .groupBy("file_id")
        .agg(
            *alias_columns(
                **counts,
                header_ok=F.bool_or(
                    F.expr("record_no = 0") & (header == expected_header)
                ),
            )
        )
    )
    return (
        _with_original_file_id(uploads)
        .join(file_stats, "file_id", "left")
        .fillna({**dict.fromkeys(counts, 0), "header_ok": False})
        .select(
            "file_id",
            "object_name",
            *counts,
            "header_ok",
            *alias_columns(copy_of="nullif(original, file_id)"),
        )
    )


def _with_original_file_id(uploads: DataFrame) -> DataFrame:
    """Tag files that have identical content with the lowest file ID among them. Only digests are shuffled."""
    digests = materialize(
        uploads.select(
            "file_id", "object_name", F.sha2("csv_text", 256).alias("digest")
        )
    )
    digest_stats = digests.groupBy("digest").agg(
        *alias_columns(original="min(file_id)", copies="count(*)")
    )
    return digests.join(
        measure(digest_stats.where("copies > 1")).join_side(), "digest", "left"
    )


def find_rejected_files(bad_records: DataFrame) -> DataFrame:
    """Return the files that contain bad records, with the count in ``n_bad``."""
    return bad_records.groupBy("file_id", "object_name").agg(
        *alias_columns(n_bad="count(*)")
    )
