"""Parse CSV text into numbered records, and records into typed cells.

Spark's CSV reader is unsuitable for quarantining bad records: it silently drops extra cells, cannot
distinguish empty cells from missing ones, does not number records, and reads each file in a single
task in multi-line mode. This module parses the text with built-in string functions instead.

A *records* DataFrame has ``file_id``, ``object_name``, ``record_no`` and ``record``. Empty lines are
skipped, and record 0 is the header.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from wattpanel.functions.columns import true_condition_names
from wattpanel.limits import MAX_WHOLE_FILE_BYTES
from wattpanel.schema import BILL_SCHEMA
from wattpanel.session import cached

# The CSV dialect as regular expressions. They never backtrack, so a cell may be of any length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n|\z))++'
_CELL_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
_STAYS_QUOTED_PATTERN = r'(?:[^"]++|"")*+\z'
_ENDS_QUOTED_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+"{_STAYS_QUOTED_PATTERN}'
)
_NUMBER = (
    r"(?i)\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)\s*+\z"
)
_WORD = r"\A\s*+[+-]?+\w++\s*+\z"
_NAN_PATTERN = r"(?i)\A\s*[+-]?nan\s*\z"
_BYTE_ORDER_MARK = "\N{BOM}"

# Common boolean literals.
_TRUE_VALUES = ("1", "true", "t", "Y", "yes", "True", "TRUE", "T", "y", "Yes")
_FALSE_VALUES = ("0", "false", "f", "N", "no", "False", "FALSE", "F", "n", "No")


def ends_in_quotes(text: Column) -> Column:
    """Check whether a record prefix ends inside a quoted cell. Only a quote at the start of a cell opens one."""
    return text.contains('"') & text.rlike(_ENDS_QUOTED_PATTERN)


def can_close_quotes(text: Column) -> Column:
    """Check whether ``text`` contains a quote that is not escaped by doubling."""
    return text.contains('"') & ~text.rlike(rf"\A{_STAYS_QUOTED_PATTERN}")


def parse_records_from_texts(files_df: DataFrame) -> DataFrame:
    """Split the whole-file contents in ``csv_text`` into records, without a shuffle."""
    text = F.col("csv_text")
    text_without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    records = F.regexp_extract_all(text_without_bom, F.lit(_RECORD_PATTERN), 0)
    return files_df.select(
        "file_id", "object_name", F.posexplode(records).alias("record_no", "record")
    )


def parse_records_from_uploads(uploads_df: DataFrame) -> DataFrame:
    """Apply ``parse_records_from_texts`` to uploads of any size, repartitioning the records of large files."""
    spark = uploads_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism

    def parse_and_repartition(files_df: DataFrame) -> DataFrame:
        return parse_records_from_texts(files_df).repartition(
            parallelism, "file_id", "record_no"
        )

    # Text compresses so well that even a full table scan may have too few partitions to keep all cores busy.
    if uploads_df.rdd.getNumPartitions() <= parallelism:
        return parse_and_repartition(uploads_df)
    is_large = F.octet_length("csv_text") > MAX_WHOLE_FILE_BYTES.of(spark)
    return parse_records_from_texts(uploads_df.where(~is_large)).union(
        parse_and_repartition(uploads_df.where(is_large))
    )


def with_cells(records_df: DataFrame) -> DataFrame:
    """Replace ``record`` with ``cells``, an array of its unquoted but untrimmed values."""
    record = F.col("record")
    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1),
        _unquote_cell,
    )
    cells = F.when(record.contains('"'), unquoted_cells).otherwise(F.split(record, ","))
    return records_df.withColumn("cells", cells).drop("record")


def _unquote_cell(cell: Column) -> Column:
    content = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def cast_records(records_df: DataFrame, schema: StructType = BILL_SCHEMA) -> DataFrame:
    """Cast the cells of every record, including headers, to the types in ``schema`` by position.

    Adds the schema's columns, null for empty or missing cells, and validation columns: ``reason`` is null
    for a valid record, otherwise 'unclosed_quote', 'extra_cells' or 'bad_cell'; ``bad_columns``
    lists the columns that failed to cast and ``first_bad_value`` holds the raw value of the first.
    """
    cells = {
        name: F.get("cells", position) for position, name in enumerate(schema.names)
    }
    cast_failures = {
        field.name: F.isnull(field.name) & cells[field.name].rlike(r"\S")
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    reason = (
        F.when(F.col("is_unclosed"), "unclosed_quote")
        .when(F.size("cells") > len(schema), "extra_cells")
        .when(F.size("bad_columns") > 0, "bad_cell")
    )
    first_bad_index = (
        F.array_position(F.lit(schema.names), F.get("bad_columns", 0)).cast("int") - 1
    )
    return (
        with_cells(
            records_df.withColumn("is_unclosed", ends_in_quotes(F.col("record")))
        )
        .withColumns(
            {
                field.name: _cast_cell(cells[field.name], field.dataType)
                for field in schema
            }
        )
        # Wrapping the validation result in a generator blocks filter pushdown, which would
        # otherwise split the record again for every column.
        .withColumn(
            "bad_columns", F.explode(F.array(true_condition_names(cast_failures)))
        )
        .withColumns(
            {"reason": reason, "first_bad_value": F.get("cells", first_bad_index)}
        )
        .drop("is_unclosed")
    )


def parse_bills(records_df: DataFrame, schema: StructType = BILL_SCHEMA) -> DataFrame:
    """Apply ``cast_records`` to non-header records. Only invalid records keep their ``cells``."""
    typed_df = cast_records(records_df.where("record_no > 0"), schema)
    return typed_df.withColumn("cells", F.expr("if(reason IS NULL, NULL, cells)"))


@contextmanager
def parsed_once(
    records_df: DataFrame, schema: StructType = BILL_SCHEMA
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid bills and the invalid records from a single parse, cached until the context exits."""
    with cached(parse_bills(records_df, schema)) as parsed_df:
        yield parsed_df.where("reason IS NULL").select(
            "file_id", *schema.names
        ), parsed_df.where("reason IS NOT NULL")


def _cast_cell(cell: Column, kind: DataType) -> Column:
    """Cast a cell to the given type, or null if invalid. Regex validation is slow, so common values skip it."""
    if isinstance(kind, BooleanType):
        return (
            F.when(cell.isin(*_FALSE_VALUES), False)
            .when(cell.isin(*_TRUE_VALUES), True)
            .otherwise(_validate_and_cast_cell(cell, kind))
        )
    if isinstance(kind, (LongType, DoubleType)):
        # A value that starts with 1-9 and ends with a digit has no padding, type suffix or hexadecimal prefix.
        is_plain_number = F.substring(cell, 1, 1).between("1", "9") & F.substring(
            cell, -1, 1
        ).between("0", "9")
        return F.when(is_plain_number, cell.try_cast(kind.simpleString())).otherwise(
            _validate_and_cast_cell(cell, kind)
        )
    return _validate_and_cast_cell(cell, kind)


def _validate_and_cast_cell(cell: Column, kind: DataType) -> Column:
    """Validate and cast a cell of any format (the slow path of ``_cast_cell``). Casts trim whitespace themselves."""
    if isinstance(kind, DoubleType):
        # A plain cast would also accept Java literals such as 1f and 0x1p3.
        return F.when(cell.rlike(_NUMBER), cell.try_cast("double")).when(
            cell.rlike(_NAN_PATTERN), math.nan
        )
    if isinstance(kind, (LongType, BooleanType)):
        # A plain cast would also trim control characters.
        return F.when(cell.rlike(_WORD), cell.try_cast(kind.simpleString()))
    return F.when(cell != "", cell.try_cast(kind.simpleString()))
