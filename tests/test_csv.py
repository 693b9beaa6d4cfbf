"""Tests for CSV ingestion. All file contents are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io
import json
import math
import random

import pytest

from tests.support import assert_same_rows, list_data_files, values
from wattpanel.limits import MAX_WHOLE_FILE_BYTES
from wattpanel.plans.ingest import LoadReport, ingest
from wattpanel.schema import BILL_COLUMNS, BILL_SCHEMA, load_schema, parse_schema
from wattpanel.session import session_settings, create_local_dataframe
from wattpanel.sources import csv_records, tables
from wattpanel.sources.csv_records import (
    parse_bills,
    parse_records_from_texts,
    parse_records_from_uploads,
    with_cells,
)
from wattpanel.sources.inputs import read_input
from wattpanel.sources.landing import read_records
from wattpanel.sources.warehouse import Warehouse
from wattpanel.streaming.uploads import stage_uploads

BAD_CELL = "bad_cell"
HEADER = ",".join(BILL_COLUMNS) + "\n"
SMALL_BLOCK_CONF = {
    MAX_WHOLE_FILE_BYTES.key: 100,
    "spark.sql.files.maxPartitionBytes": 211,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
}
SPECIAL_CHARS_TEXT = 'say "hi",\r\nthen go'


def parse_csv_text(spark, text, schema):
    files = create_local_dataframe(
        spark,
        [(1, "file", text)],
        "file_id bigint, object_name string, csv_text string",
    )
    return parse_bills(parse_records_from_texts(files), schema)


def make_schema(**types):
    return parse_schema(
        json.dumps([{"name": name, "type": dtype} for name, dtype in types.items()])
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "INT64",
            {"7": 7, " +007 ": 7, str(-(2**63)): -(2**63), "": None, "  ": None},
            [
                str(2**63),
                "2010.0",
                "1e3",
                "1L",
                "-",
                "1 2",
                "1_0",
                "0x1",
                "٣",
                "\x012010",
                "7\x7f",
            ],
        ),
        (
            "FLOAT64",
            {
                "6.5": 6.5,
                " -.5E+1": -5.0,
                "5.": 5.0,
                "-INF": -math.inf,
                "+inf ": math.inf,
                " nAn": math.nan,
                "": None,
            },
            ["6,41", "n/a", "1f", "1d", "0x1p3", ".", "e5", "1e", "in", "1_0"],
        ),
        (
            "BOOL",
            {
                "TRUE": True,
                " t ": True,
                "Yes": True,
                "y": True,
                "1": True,
                "F": False,
                "no": False,
                "0": False,
            },
            ["maybe", "2", "1.0", "on", "01", "\x01true", "+1"],
        ),
        (
            "STRING",
            {
                " a ": " a ",
                SPECIAL_CHARS_TEXT: SPECIAL_CHARS_TEXT,
                '"': '"',
                "null": "null",
                "": None,
            },
            [],
        ),
    ],
)
def test_cells_are_cast_strictly(spark, kind, good, bad):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
        [cell] for cell in ["header", *good, *bad]
    )
    actual = values(
        parse_csv_text(spark, buffer.getvalue(), make_schema(x=kind)),
        "record_no",
        "x",
        "reason",
        "first_bad_value",
    )
    expected = [(value, None, None) for value in good.values()] + [
        (None, BAD_CELL, cell) for cell in bad
    ]
    assert repr([row[1:] for row in actual]) == repr(expected)


@pytest.mark.parametrize(
    ("kind", "cells"),
    [
        ("INT64", {"2010": 2010, "2010.0": None, "1e3": None, "1 2": None}),
        ("FLOAT64", {"6.5": 6.5, "1e3": 1000.0, "1f1": None, "1x1p3": None}),
        ("BOOL", {"Y": True, "false": False}),
    ],
)
def test_common_values_are_cast_without_regex(spark, monkeypatch, kind, cells):
    for pattern in ("_NUMBER", "_WORD"):
        monkeypatch.setattr(csv_records, pattern, "(?!)")
    actual = values(
        parse_csv_text(spark, "\n".join(["header", *cells]), make_schema(x=kind)),
        "record_no",
        "x",
        "reason",
    )
    assert [row[1:] for row in actual] == [
        (value, BAD_CELL if value is None else None) for value in cells.values()
    ]


def test_small_files_share_partitions_in_external_session(spark, tmp_path):
    n_files = 64 * spark.sparkContext.defaultParallelism
    for file_id in range(n_files):
        (tmp_path / f"upload-{file_id}.csv").write_text(HEADER + "H1,no year\n")
    external_session = spark.newSession()
    external_session.conf.unset("spark.sql.files.openCostInBytes")
    warehouse = Warehouse.scratch(external_session)
    assert ingest(warehouse, str(tmp_path)) == LoadReport(0, n_files, 0)
    assert (
        len(list_data_files(warehouse.path(tables.CSV_QUARANTINE)))
        <= spark.sparkContext.defaultParallelism
    )
    assert external_session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_accepts_missing_cells_and_rejects_extra_cells(spark):
    text = "\N{BOM}\r\nname,a,b\n\nshort\r\n\r\nlong,1,2,\nboth,x, y ,3\n \nlast,1,2"
    parsed = parse_csv_text(
        spark, text, make_schema(name="STRING", a="INT64", b="INT64")
    )
    assert values(parsed, "record_no", "name", "reason", "bad_columns", "cells") == [
        (1, "short", None, [], None),
        (2, "long", "extra_cells", [], ["long", "1", "2", ""]),
        (3, "both", "extra_cells", ["a", "b"], ["both", "x", " y ", "3"]),
        (4, " ", None, [], None),
        (5, "last", None, [], None),
    ]


def test_parses_very_long_cell(spark):
    cell = 'line,"quoted"\n' * 50_000
    text = 'header\n"' + cell.replace('"', '""') + '"'
    assert values(parse_csv_text(spark, text, make_schema(x="STRING")), "x") == [cell]


@pytest.mark.parametrize("settings", [{}, SMALL_BLOCK_CONF])
def test_csv_writer_output_round_trips(spark, tmp_path, settings):
    rng, expected = random.Random(0), []
    for file_id, (line_ending, n_records) in enumerate(
        [("\n", 150), ("\r\n", 150), ("\n", 2)]
    ):
        tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\n\n", "long " * 9]
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(n_records)
        ]
        with open(
            tmp_path / f"upload-{file_id}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                row for record in records for row in (record, [])
            )
        expected += [
            (file_id, record_no, record) for record_no, record in enumerate(records)
        ]
    with session_settings(spark, settings):
        assert (
            values(
                with_cells(read_records(spark, str(tmp_path))),
                "file_id",
                "record_no",
                "cells",
            )
            == expected
        )


def test_no_records_lost_when_partition_size_changes_before_execution(spark, tmp_path):
    (tmp_path / "bills.csv").write_text(
        "".join(f"record {record_no}\n" for record_no in range(300))
    )
    with session_settings(spark, SMALL_BLOCK_CONF):
        records = read_records(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert values(records, "record_no", "record") == [
            (record_no, f"record {record_no}") for record_no in range(300)
        ]


def test_parses_all_records_from_mixed_size_uploads_in_large_table(spark, odd_dir):
    uploads = read_input(spark, odd_dir, "usage_files")
    with session_settings(spark, {MAX_WHOLE_FILE_BYTES.key: 1000}):
        assert_same_rows(
            parse_records_from_uploads(uploads.repartition(64)),
            parse_records_from_texts(uploads),
        )


def test_malformed_quoting_parses_identically_in_whole_and_split_files(spark, tmp_path):
    rng = random.Random(1)
    for file_id in range(40):
        tokens = [
            "word",
            ",",
            "\n",
            "\n",
            "\r\n",
            "\r",
            '""',
            *['"', ',"', '\n"'][: file_id % 4],
        ]
        text = (
            "".join(rng.choices(tokens, k=300))
            + rng.choice(["", ',"'])
            + "".join(rng.choices(tokens[:7], k=200))
        )
        (tmp_path / f"upload-{file_id}.csv").write_bytes(
            (rng.choice(["", '\N{BOM}"']) + text).encode()
        )
    whole_file_records = values(read_records(spark, str(tmp_path)))
    with session_settings(
        spark, {**SMALL_BLOCK_CONF, "spark.sql.files.maxPartitionNum": 8}
    ):
        assert values(read_records(spark, str(tmp_path))) == whole_file_records


@pytest.mark.parametrize("limit", [100, MAX_WHOLE_FILE_BYTES.default])
@pytest.mark.parametrize("is_stream", [False, True])
def test_unbalanced_quotes_and_large_cells_do_not_affect_other_records(
    spark, warehouse, tmp_path, limit, is_stream
):
    household_ids = ['H5"x', "line\n" * 50_000, *(f"H{i}" for i in range(4000))]
    cells = [
        household_ids[0],
        f'"{household_ids[1]}"',
        '"never closed',
        *household_ids[2:],
    ]
    (tmp_path / "bills.csv").write_text(
        HEADER + "".join(f"{cell},2010,4,Z1,M1\n" for cell in cells)
    )
    with session_settings(
        spark,
        {MAX_WHOLE_FILE_BYTES.key: limit, "spark.sql.files.maxPartitionBytes": 30_000},
    ):
        if is_stream:
            stage_uploads(warehouse, str(tmp_path)).awaitTermination()
        else:
            ingest(warehouse, str(tmp_path))
    assert values(warehouse.read(tables.STAGING), "hh_id") == sorted(household_ids)
    quarantine = warehouse.read(
        tables.STREAMED_QUARANTINE if is_stream else tables.CSV_QUARANTINE
    )
    assert values(quarantine, "record_no", "reason") == [(3, "unclosed_quote")]


def test_ingest_overwrites_previous_load_and_reports_counts(warehouse, tmp_path):
    (tmp_path / "office 2").mkdir()
    (tmp_path / "office 2" / "good.csv").write_text(
        HEADER + "H1,2010,4,Z1,M1,6.5\nH2,1999,4,Z1,M1\n"
    )
    (tmp_path / "upload-7.csv").write_text(
        HEADER + "H3,2011,8,Z1,M2\nH4,Apr\n" + HEADER
    )
    (tmp_path / "_unfinished.csv").write_text(HEADER + "H5,2011,8,Z1,M2\n")

    assert ingest(warehouse, str(tmp_path)) == LoadReport(
        n_loaded=3, n_bad_records=2, n_refused_files=0
    )
    assert values(warehouse.read(tables.STAGING), "hh_id") == ["H1", "H3"]
    assert values(
        warehouse.read(tables.CSV_QUARANTINE), "file_id", "record_no", "cells"
    ) == [
        (7, 2, ["H4", "Apr"]),
        (7, 3, list(BILL_COLUMNS)),
    ]

    assert ingest(warehouse, str(tmp_path), strict=True) == LoadReport(2, 2, 1)
    assert values(warehouse.read(tables.RAW), "hh_id", "period") == [
        ("H1", "2010-04"),
        ("H2", "1999-04"),
    ]
    assert values(warehouse.read(tables.REJECTED_FILES), "file_id", "n_bad") == [(7, 2)]

    assert ingest(warehouse, str(tmp_path)).n_loaded == 3
    assert warehouse.read(tables.REJECTED_FILES).isEmpty()


def test_schema_file_defines_column_order(warehouse, tmp_path):
    type_names = {
        "string": "STRING",
        "bigint": "INT64",
        "double": "FLOAT64",
        "boolean": "BOOL",
    }
    columns = [
        {"name": field.name, "type": type_names[field.dataType.simpleString()]}
        for field in BILL_SCHEMA
    ]
    (tmp_path / "_schema.json").write_text(json.dumps(columns[4::-1] + columns[5:]))
    (tmp_path / "bills.csv").write_text("header\nM1,Z1,4,2010,H1\n")
    ingest(warehouse, str(tmp_path), load_schema(tmp_path / "_schema.json"))
    assert values(warehouse.read(tables.STAGING), "hh_id", "mozip") == [("H1", "M1")]
