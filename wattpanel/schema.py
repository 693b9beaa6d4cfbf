"""Bill schemas, column groups and the study window."""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Type names allowed in a schema file.
_TYPES = {
    "STRING": StringType(),
    "INT64": LongType(),
    "FLOAT64": DoubleType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}


def parse_schema(schema_json: str) -> StructType:
    """Parse a JSON list of ``{"name", "type", "mode"}`` into a schema; ``REQUIRED`` fields are non-nullable."""
    schema = StructType()
    for column in json.loads(schema_json):
        if column["type"] not in _TYPES:
            raise ValueError(
                f"column {column['name']} has type {column['type']}; use one of {', '.join(_TYPES)}"
            )
        schema.add(
            column["name"],
            _TYPES[column["type"]],
            nullable=column.get("mode") != "REQUIRED",
        )
    return schema


def load_schema(path: str | Path) -> StructType:
    """Read a JSON schema file."""
    return parse_schema(Path(path).read_text(encoding="utf-8"))


def with_fields(schema: StructType | None = None, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` (empty by default) with the given nullable fields appended."""
    return StructType(
        [
            *(schema or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def _load_packaged_schema(file_name: str) -> StructType:
    return parse_schema(
        (resources.files(__package__) / "schemas" / file_name).read_text(
            encoding="utf-8"
        )
    )


BILL_SCHEMA = _load_packaged_schema("bills.json")
CURATED_SCHEMA = _load_packaged_schema("curated.json")
DELIVERY_SCHEMA = StructType(
    [*with_fields(delivery_id=LongType(), sent_at=TimestampType()), *BILL_SCHEMA]
)

BILL_COLUMNS = tuple(BILL_SCHEMA.names)
REQUIRED_COLUMNS = tuple(field.name for field in CURATED_SCHEMA if not field.nullable)
BILL_KEY = ("hh_id", "year", "month")
KEY_AND_PLACE = (*BILL_KEY, "zipcode", "mozip")
LOCATION = ("year", "month", "mozip")

# The history columns hold fixed months, April to September 2009. They are not rolling lags.
HISTORY = ("lusage1", "lusage2", "lusage3", "lusage4", "lusage5", "lusage6")
HISTORY_BY_MONTH = dict(enumerate(HISTORY, start=4))
USAGE = ("lusage", *HISTORY)

# Size and income are dummy-encoded: at most one flag per group should be true; all false means the lowest level.
SIZE_FLAGS = ("hhsize2", "hhsize3", "hhsize4", "hhsize5plus")
INCOME_FLAGS = (
    "income2",
    "income3",
    "income4",
    "income5",
    "income6",
    "income7",
    "income8",
    "income9",
)
FLAGS = ("children", "owner", *SIZE_FLAGS, *INCOME_FLAGS)


@dataclass(frozen=True)
class StudyWindow:
    """A range of calendar months that applies to each study year."""

    years: tuple[int, ...] = (2010, 2011)
    first_month: int = 4
    last_month: int = 8

    def __post_init__(self) -> None:
        if not self.years or not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(
                "a study window needs a year and 1 <= first_month <= last_month <= 12"
            )

    def has_year(self) -> Column:
        """Return whether a bill's ``year`` is in the study window, or null for a null year."""
        return F.col("year").isin(*self.years)

    def has_month(self) -> Column:
        """Return whether a bill's ``month`` is in the study window, or null for a null month."""
        return F.col("month").between(self.first_month, self.last_month)

    @property
    def months(self) -> list[tuple[int, int]]:
        """All (year, month) pairs in the window, in chronological order."""
        month_range = range(self.first_month, self.last_month + 1)
        return [
            (year, month) for year in sorted(set(self.years)) for month in month_range
        ]


STUDY_WINDOW = StudyWindow()
