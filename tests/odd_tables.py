"""Synthetic input tables that cover a wide range of data quality issues in a few hundred rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random
from typing import Any

from tests.support import make_delivery
from wattpanel.schema import BILL_COLUMNS, FLAGS, HISTORY, USAGE

_EDGE_CASE_IDS = [
    "",
    "UNKNOWN",
    "h3",
    " H3",
    "Ｈ７-Süd",
    'H5, unit "B"\nrear',
    "x" * 3000,
]
_ZIPCODES = ["Z1", "Z1", "Z1", "Z2", "Z3", "Z4", "z1", "", "Zé", "Z\U0001f3e0", "Z￥"]


def make_edge_case_bills(count: int, seed: int) -> list[dict[str, Any]]:
    """Generate bills with nulls in any column, non-finite usage, invalid dates, outages, duplicates and household skew."""
    rng = random.Random(seed)
    bills = [_random_bill(rng) for _ in range(count)]
    return bills + rng.choices(bills, k=count // 10)


def make_all_tables() -> dict[str, list[dict[str, Any]]]:
    """Generate rows for each input table, keyed by table name."""
    rng = random.Random(0)
    feed = [
        make_delivery(delivery_id, rng.randrange(4) * 25, **bill)
        for delivery_id, bill in enumerate(make_edge_case_bills(300, seed=2))
    ]
    csv_texts = [
        _random_csv_text(make_edge_case_bills(40, seed), random.Random(seed))
        for seed in range(3, 9)
    ]
    csv_texts += ["", "\n\r\n", ",".join(BILL_COLUMNS), csv_texts[0], csv_texts[0], ""]
    uploaded_at = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
    return {
        "raw_usage": make_edge_case_bills(700, seed=1),
        "usage_feed": feed + rng.choices(feed, k=60),
        "usage_files": [
            {
                "file_id": i - 2,
                "object_name": f"in/{i % 9}.csv",
                "uploaded_at": uploaded_at,
                "csv_text": text,
            }
            for i, text in enumerate(csv_texts)
        ],
        "row_policies": [
            {
                "policy_name": "a",
                "grantees": ["group:analysts", None, "o'brien/.."],
                "zipcodes": ["Z1", None, ""] * 2,
            },
            {
                "policy_name": "b",
                "grantees": ["group:analysts", "group:Analysts"],
                "zipcodes": ["Z1", "Z3"],
            },
            {"policy_name": "c", "grantees": ["nobody", ""], "zipcodes": None},
            {"policy_name": "d", "grantees": None, "zipcodes": ["Z2"]},
        ],
        "column_tags": [
            {"tagged_column": column, "policy_tag": tag}
            for column, tag in {
                "income2": "pay",
                "income3": "open",
                "zipcode": "place",
                "absent": "pay",
            }.items()
        ],
        "tag_grants": [
            {"policy_tag": tag, "grantee": grantee}
            for tag, grantee in [("open", "group:analysts")] * 2
            + [("pay", "group:Analysts"), ("Pay", "stranger")]
        ],
    }


def _random_bill(rng: random.Random) -> dict[str, Any]:
    household_index = rng.randrange(50)
    household_rng = random.Random(household_index)
    base_log_usage = household_rng.gauss(6.5, 0.6)
    zipcode = (rng if rng.random() < 0.05 else household_rng).choice(_ZIPCODES)
    year = rng.choice([2010, 2011] * 15 + [2009, 11, 1200, 2**40])
    month = rng.choice([4, 5, 6, 7, 8] * 8 + [0, 9, 13])
    bill = {
        "hh_id": rng.choice(
            [f"H{household_index}"] * 5 + ["UNKNOWN"] * 2 + [rng.choice(_EDGE_CASE_IDS)]
        ),
        "year": year,
        "month": month,
        "zipcode": zipcode,
        "mozip": rng.choice([f"{zipcode}-{month}-{year}"] * 25 + ["", "Z2-4-2010"]),
        "lusage": int(
            (
                base_log_usage
                + month / 10
                + rng.gauss(0, 0.2)
                + 7 * (rng.random() < 0.02)
            )
            * 50
        )
        / 50,
        **{
            column: base_log_usage + household_rng.gauss(0, 0.2) + (rng.random() < 0.01)
            for column in HISTORY
        },
        **{
            column: (household_rng.random() < 0.2) != (rng.random() < 0.01)
            for column in FLAGS
        },
        "size_sqft": household_rng.choice([0, 25_000, *range(600, 3000, 150)]),
    }
    if (zipcode, month) == ("Z3", 6) or (zipcode, month, year) == ("Z1", 5, 2011):
        bill["lusage"] = None
    for column in BILL_COLUMNS:
        if rng.random() < 0.05:
            bill[column] = (
                rng.choice([None, math.nan, math.inf, -math.inf])
                if column in USAGE
                else None
            )
    return bill


def _random_csv_text(bills: list[dict[str, Any]], rng: random.Random) -> str:
    """Serialize bills as CSV in a random dialect. About half of the files are deliberately corrupted."""
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BOM}", "\n"]))
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, csv.QUOTE_ALL]),
    )
    writer.writerow(
        rng.choice(
            [
                BILL_COLUMNS,
                [f" {column.upper()}" for column in BILL_COLUMNS],
                BILL_COLUMNS[::-1],
            ]
        )
    )
    is_corrupted = rng.random() < 0.5
    for bill in bills:
        fields = [bill[column] for column in BILL_COLUMNS]
        if is_corrupted and rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(
                ["n/a", "6,41", "2010.0", " maybe", "1f", str(2**63)]
            )
        if is_corrupted and rng.random() < 0.05:
            fields.append("")
        writer.writerows(
            [fields[: rng.choice([None] * 9 + [7])], *[[]] * (rng.random() < 0.1)]
        )
    return buffer.getvalue()
