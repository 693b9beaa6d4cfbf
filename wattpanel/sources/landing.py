"""Read and write the landing folder, which holds CSV files awaiting ingestion.

A file named ``upload-<number>.csv`` has that number as its ``file_id``, so it must be unique; any other file
is identified by a hash of its path. Names that start with ``.`` or ``_`` are ignored, so producers can write
under such a name and rename the file once it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.limits import MAX_WHOLE_FILE_BYTES
from wattpanel.sources import folders
from wattpanel.sources.csv_blocks import parse_records_from_lines
from wattpanel.sources.csv_records import parse_records_from_texts
from wattpanel.sources.inputs import file_stream

FILES_PER_BATCH = 10_000


def read_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the CSV records of every file in a folder, recursively."""
    is_large = F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES.of(spark)
    records_df = _parse_whole_files(
        spark.read.text(landing_dir, wholetext=True, recursiveFileLookup=True).where(
            ~is_large
        )
    )
    lines_df = spark.read.text(
        landing_dir, lineSep="\n", recursiveFileLookup=True
    ).where(is_large)
    return (
        records_df
        if lines_df.isEmpty()
        else records_df.unionByName(_parse_file_blocks(lines_df))
    )


def stream_arrivals(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` and ``length`` of every file that arrives in the folder, without reading its content."""
    reader = file_stream(spark).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    schema_ddl = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        reader.format("binaryFile")
        .schema(schema_ddl)
        .load(landing_dir)
        .select("path", "length")
    )


def read_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Read the records of the files in one ``stream_arrivals`` micro-batch. The batch size bounds the collect."""
    spark = arrivals_df.sparkSession
    max_bytes = MAX_WHOLE_FILE_BYTES.of(spark)
    small_files, large_files = [], []
    for path, length in arrivals_df.collect():
        (large_files if length > max_bytes else small_files).append(
            folders.escape_glob(path)
        )
    records_df = _parse_whole_files(spark.read.text(small_files, wholetext=True))
    return (
        records_df.unionByName(
            _parse_file_blocks(spark.read.text(large_files, lineSep="\n"))
        )
        if large_files
        else records_df
    )


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    return parse_records_from_texts(
        files_df.select(*_file_identity_columns(), *alias_columns(csv_text="value"))
    )


def _parse_file_blocks(lines_df: DataFrame) -> DataFrame:
    return parse_records_from_lines(
        lines_df.select(
            *_file_identity_columns(),
            *alias_columns(block="_metadata.file_block_start", line="value"),
        )
    )


def _file_identity_columns() -> list[Column]:
    upload_id = F.regexp_extract(
        "_metadata.file_name", r"\Aupload-(-?\d+)\.csv\z", 1
    ).try_cast("bigint")
    return alias_columns(
        file_id=F.coalesce(upload_id, F.xxhash64("_metadata.file_path")),
        object_name="_metadata.file_path",
    )


def land_uploads(uploads_df: DataFrame, landing_dir: str) -> int:
    """Write each row of an uploads table to the landing folder as a file and return the file count.

    Files are written on the executors and become visible only when complete. Task retries are
    idempotent: they write the same bytes under the same name.
    """
    landing_uri = folders.to_uri(uploads_df.sparkSession, landing_dir).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(landing_uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["csv_text"]
            ):
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{folder}/upload-{file_id}.csv")
            yield batch.select(["file_id"])

    folders.create(uploads_df.sparkSession, landing_dir)
    return (
        uploads_df.select("file_id", "csv_text")
        .mapInArrow(write_files, "file_id bigint")
        .count()
    )
