"""Read the input tables of a data folder, each stored as ``<name>.parquet``, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattpanel.schema import BILL_SCHEMA, DELIVERY_SCHEMA

# A backlog is processed in micro-batches of this size.
BYTES_PER_BATCH = 16 * 1024**3

SCHEMAS: dict[str, StructType | str] = {
    "raw_usage": BILL_SCHEMA,
    "usage_feed": DELIVERY_SCHEMA,
    "usage_files": "file_id bigint, object_name string, uploaded_at timestamp, csv_text string",
    "row_policies": "policy_name string, grantees array<string>, zipcodes array<string>",
    "column_tags": "tagged_column string, policy_tag string",
    "tag_grants": "policy_tag string, grantee string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, stored as a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_bills(spark: SparkSession, path: str) -> DataFrame:
    """Read bills from Parquet and cast them to ``BILL_SCHEMA``: flags may be stored as 0 and 1, for example."""
    return spark.read.parquet(path).select(
        *(F.col(field.name).cast(field.dataType) for field in BILL_SCHEMA)
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered bills from Parquet files."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)


def stream_deliveries(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream delivered bills from Parquet files that arrive in a folder or match a glob."""
    return (
        file_stream(spark)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .schema(DELIVERY_SCHEMA)
        .parquet(path)
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes every file regardless of age.

    By default Spark skips files whose modification time is more than a week older than the newest file's.
    """
    return spark.readStream.option("maxFileAge", "36500d")
