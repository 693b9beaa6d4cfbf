"""Command-line interface with one subcommand per job, each run against the configured warehouse."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattpanel.models.regression import RIDGE_ALPHA
from wattpanel.operators.access import Policies
from wattpanel.operators.drift import build_drift_report
from wattpanel.operators.staging import stage
from wattpanel.plans import (
    checks,
    history,
    imputation,
    ingest,
    layers,
    modelling,
    publishing,
    reports,
    updates,
)
from wattpanel.plans.workflow import run_workflow
from wattpanel.schema import BILL_SCHEMA, STUDY_WINDOW, StudyWindow, load_schema
from wattpanel.session import get_session
from wattpanel.sources.inputs import read_bills, read_deliveries, stream_deliveries
from wattpanel.sources.tables import RAW, STAGING, named_table
from wattpanel.sources.warehouse import Warehouse
from wattpanel.streaming import deliveries
from wattpanel.streaming.uploads import stage_uploads

_MAX_DISPLAY_ROWS = 100
_REPORTS = {
    "explore": reports.explore_staging,
    "imputation": reports.compare_imputation,
    "insights": reports.report_insights,
}
_STREAMS = {
    "quality": deliveries.monitor_quality,
    "latest-bills": deliveries.keep_latest_bills,
    "median-fill": deliveries.fill_from_medians,
    "model-fill": deliveries.fill_from_saved_model,
    "model-error": deliveries.monitor_model,
}
_ARGUMENTS = {
    "landing": {"help": "folder of CSV files"},
    "bills": {"help": "Parquet file or folder of typed bills"},
    "deliveries": {"help": "Parquet folder of delivered bills"},
    "policies": {
        "help": "folder with row_policies.parquet, column_tags.parquet and tag_grants.parquet"
    },
    "run": {
        "choices": [layers.BASELINE_RUN, layers.MODEL_RUN],
        "help": "group medians or ridge regression",
    },
    "moment": {
        "type": dt.datetime.fromisoformat,
        "help": "time, such as 2011-06-01T00:00+00:00",
    },
    "report": {"choices": _REPORTS},
    "stream": {"choices": _STREAMS},
    "--run-id": {
        "required": True,
        "help": "name of this run, in letters, digits and underscores",
    },
    "--schema": {
        "type": load_schema,
        "default": BILL_SCHEMA,
        "help": "JSON file with the columns in file order",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a whole file for one bad record",
    },
    "--unfiltered": {
        "action": "store_true",
        "help": "stage every raw row, whatever its date",
    },
    "--alpha": {"type": float, "default": RIDGE_ALPHA, "help": "ridge penalty"},
    "--model": {
        "choices": [modelling.LINEAR_MODEL, modelling.RIDGE_MODEL],
        "default": modelling.LINEAR_MODEL,
    },
    "--table": {
        "type": named_table,
        "default": STAGING,
        "help": "table of bills; by default staging",
    },
    "--label": {"default": "lusage", "help": "column with the true values"},
    "--reader": {"required": True, "help": "principal, such as group:analysts"},
    "--view": {"required": True, "help": "name of the view"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop when caught up"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its result, if any."""
    args = _build_parser().parse_args(argv)
    args.window = StudyWindow(args.years, *args.months)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattpanel").setLevel(logging.INFO)

    result = args.job(
        Warehouse(get_session(args.master), args.database, args.location), args
    )
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, reports.Reports):
        for name, table in result.tables.items():
            print(name)
            table.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run the full pipeline from CSV files to reports. Rerun with the same run id to resume."""
    run_workflow(warehouse, args.landing, args.run_id, args.window)


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV files into the raw table and rebuild staging."""
    window = None if args.unfiltered else args.window
    ingest.ingest(warehouse, args.landing, args.schema, window, args.strict)


def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Set up all three layers from typed bills."""
    layers.build_layers(warehouse, read_bills(warehouse.spark, args.bills), args.window)


def _check(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the quality checks on staging."""
    return checks.check_staging(warehouse, args.window)


def _impute(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Fill missing usage and write the curated table."""
    if args.run == layers.MODEL_RUN:
        return imputation.impute_with_model(warehouse, args.alpha)
    return imputation.impute_with_medians(warehouse)


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a regression model on staging and save it."""
    train = (
        modelling.train_ridge_model
        if args.model == modelling.RIDGE_MODEL
        else modelling.train_linear_model
    )
    train(warehouse, layers.read_staging(warehouse))


def _evaluate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compute error metrics for a saved model on a table."""
    return modelling.evaluate_model(warehouse, args.model, args.table, args.label)


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert late and corrected bills into staging."""
    updates.merge_deliveries(
        warehouse, read_deliveries(warehouse.spark, args.deliveries), args.window
    )


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table's change sets into its base files to speed up reads."""
    warehouse.compact(args.table)


def _refresh(warehouse: Warehouse, _: Namespace) -> None:
    """Refresh the curated baseline rows from staging."""
    updates.refresh_curated(warehouse)


def _build_panel(warehouse: Warehouse, args: Namespace) -> None:
    """Build the panel table with one usage value per household and month."""
    imputation.build_panel(warehouse, args.window)


def _check_drift(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Report drift between delivered bills and staging before a merge, largest distance first."""
    delivered_df = stage(read_deliveries(warehouse.spark, args.deliveries), args.window)
    return build_drift_report(layers.read_staging(warehouse), delivered_df).orderBy(
        "distance", ascending=False
    )


def _init_history(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize the bill history from the raw table."""
    history.initialize_history(warehouse, warehouse.read(RAW), args.window)


def _add_versions(warehouse: Warehouse, args: Namespace) -> None:
    """Add delivered bills to the history."""
    history.add_versions(
        warehouse, read_deliveries(warehouse.spark, args.deliveries), args.window
    )


def _read_as_of(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the bills as of a given timestamp."""
    return history.read_bills_as_of(warehouse, args.moment)


def _report(warehouse: Warehouse, args: Namespace) -> reports.Reports:
    """Store and print a set of reports."""
    return _REPORTS[args.report](warehouse)


def _enforce_policies(warehouse: Warehouse, args: Namespace) -> None:
    """Apply access policies. They take effect immediately in all published views."""
    publishing.set_policies(warehouse, Policies.read(warehouse.spark, args.policies))


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Apply access policies and create a view of the curated table for one reader."""
    _enforce_policies(warehouse, args)
    publishing.publish_view(warehouse, args.reader, args.view)


def _extract(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write an extract of the curated table for each principal."""
    return publishing.write_extracts(
        warehouse, Policies.read(warehouse.spark, args.policies)
    )


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Stage CSV files as they land."""
    stage_uploads(
        warehouse, args.landing, args.schema, args.window, every=args.every
    ).awaitTermination()


def _stream_deliveries(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming query that updates a table as bills are delivered."""
    inputs = [stream_deliveries(warehouse.spark, args.deliveries)]
    if _STREAMS[args.stream] is deliveries.fill_from_medians:
        inputs.append(layers.read_staging(warehouse))
    _STREAMS[args.stream](
        warehouse, *inputs, window=args.window, every=args.every
    ).awaitTermination()


def _parse_years(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattpanel", description="Jobs over a warehouse of electricity bills."
    )
    parser.add_argument(
        "--database", default="wattpanel", help="catalog database, created if absent"
    )
    parser.add_argument(
        "--location", help="folder of the database; by default the catalog decides"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--years",
        type=_parse_years,
        default=STUDY_WINDOW.years,
        help="years under study, as in 2010,2011",
    )
    months = (STUDY_WINDOW.first_month, STUDY_WINDOW.last_month)
    parser.add_argument(
        "--months",
        type=int,
        nargs=2,
        default=months,
        metavar=("FIRST", "LAST"),
        help="their months",
    )

    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arg_names) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


_JOBS = {
    "run": (_run, ["landing", "--run-id"]),
    "ingest": (_ingest, ["landing", "--schema", "--strict", "--unfiltered"]),
    "build": (_build, ["bills"]),
    "check": (_check, []),
    "impute": (_impute, ["run", "--alpha"]),
    "train": (_train, ["--model"]),
    "evaluate": (_evaluate, ["--model", "--table", "--label"]),
    "merge": (_merge, ["deliveries"]),
    "compact": (_compact, ["--table"]),
    "refresh": (_refresh, []),
    "panel": (_build_panel, []),
    "drift": (_check_drift, ["deliveries"]),
    "start-history": (_init_history, []),
    "add-versions": (_add_versions, ["deliveries"]),
    "as-of": (_read_as_of, ["moment"]),
    "report": (_report, ["report"]),
    "enforce": (_enforce_policies, ["policies"]),
    "publish": (_publish, ["policies", "--reader", "--view"]),
    "extract": (_extract, ["policies"]),
    "watch": (_watch, ["landing", "--schema", "--every"]),
    "follow": (_stream_deliveries, ["stream", "deliveries", "--every"]),
}
