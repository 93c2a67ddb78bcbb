"""Command-line interface for loading feeds, publishing reports and running built-in queries."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from indicator_mart import queries, schemas
from indicator_mart.errors import LoadValidationError
from indicator_mart.operators.integrity import row_counts
from indicator_mart.plans import downloads, load, maintenance, marts, reports
from indicator_mart.session import build_session
from indicator_mart.sources import csv_files
from indicator_mart.sources.default_lookups import build_default_lookups
from indicator_mart.sources.releases import ReleaseNotFoundError, Target, read_parquet
from indicator_mart.sources.tables import DataFolder, Lookups, Warehouse

_QUERY_OPTIONS = ("target", "indicator", "year", "weight_indicator", "moment")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (LoadValidationError, ReleaseNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(args: argparse.Namespace) -> None:
    """Replace a warehouse with the contents of a CSV export."""
    spark = _get_spark_session()
    options = load.LoadOptions(args.strict, args.database, args.partition_by_indicator)
    load_result = load.load_export(
        spark, args.csv, _load_lookups(spark, args), args.warehouse, options
    )
    for name, report in {
        **load_result.reports(),
        "tables": load_result.row_counts(),
    }.items():
        _show_result(name, report, args)


def _load_files(args: argparse.Namespace) -> None:
    """Append new, valid files from a download folder to a fact table."""
    spark = _get_spark_session()
    records = csv_files.read_records(spark, args.folder)
    ledger = downloads.load_downloads(
        records, _load_lookups(spark, args).catalog, args.target
    )
    _show_result("files", ledger.groupBy("status").count(), args)
    _show_result("refused", downloads.read_rejected_files(spark, args.target), args)


def _revise(args: argparse.Namespace) -> None:
    """Apply a Parquet table of corrections and withdrawals to a warehouse."""
    spark = _get_spark_session()
    revisions = read_parquet(spark, args.revisions, schemas.REVISIONS.schema)
    current = Warehouse.published(spark, args.warehouse)
    revised = maintenance.revise_warehouse(
        current, revisions, args.warehouse, args.database
    )
    _show_result("tables", row_counts(revised.tables()), args)


def _report(args: argparse.Namespace) -> None:
    """Publish the standard audits and analyses of a warehouse."""
    settings_kwargs = {
        field.name: getattr(args, field.name) for field in fields(reports.SuiteSettings)
    }
    warehouse = Warehouse.published(_get_spark_session(), args.warehouse)
    settings = reports.SuiteSettings(**settings_kwargs)
    published = reports.run_suite(warehouse, args.output, settings, args.database)
    _show_result("reports", row_counts(published, "report_name"), args)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query against a warehouse or a data folder."""
    query = queries.get_queries()[args.name]
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        sys.exit(f"error: {args.name} takes no --{name.replace('_', '-')}")
    result = query(_get_spark_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show_result(args.name, result, args)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against a warehouse's tables and its benchmark view."""
    spark = _get_spark_session()
    # A warehouse without a stored view gets the default one, for this session only.
    marts.create_benchmark_view(marts.open_warehouse(DataFolder(spark, args.warehouse)))
    _show_result("result", spark.sql(args.statement), args)


def _releases(args: argparse.Namespace) -> None:
    """List a target's releases. Replaced and failed ones can be deleted safely."""
    for folder, state in Target(_get_spark_session(), args.target).states().items():
        print(state, folder, sep="\t")


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in queries.get_queries().items():
        print(f"{name}: {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="indicator-mart", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        return subparser

    warehouse_help = "the folder that the warehouse is published in"
    load_parser = add_command(
        "load", _load, csv="a file, folder or glob", warehouse=warehouse_help
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse the feed if any row is bad"
    )
    load_parser.add_argument(
        "--partition-by-indicator",
        action="store_true",
        help="one folder of facts per indicator",
    )
    load_files_parser = add_command(
        "load-files", _load_files, folder="the downloads", target="where to append"
    )
    revise_parser = add_command(
        "revise",
        _revise,
        revisions="a Parquet file or folder",
        warehouse=warehouse_help,
    )

    report_parser = add_command(
        "report",
        _report,
        warehouse=warehouse_help,
        output="where to publish the reports",
    )
    defaults = reports.SuiteSettings()
    report_parser.add_argument(
        "--coverage-indicator", default=defaults.coverage_indicator
    )
    report_parser.add_argument(
        "--mortality-indicator", default=defaults.mortality_indicator
    )
    report_parser.add_argument(
        "--snapshot-year", type=int, default=defaults.snapshot_year
    )
    report_parser.add_argument(
        "--step-years", type=int, nargs="+", default=defaults.step_years
    )
    report_parser.add_argument(
        "--sparse-below", type=int, default=defaults.sparse_below
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=queries.get_queries(), metavar="name", help="see 'list'"
    )
    query_parser.add_argument(
        "data_dir", help="a warehouse, or a folder of <table>.parquet entries"
    )
    query_parser.add_argument(
        "--target", help="where a publishing query keeps its tables"
    )
    query_parser.add_argument(
        "--indicator", help="the indicator that an analysis is about"
    )
    query_parser.add_argument("--year", type=int, help="the year of a snapshot")
    query_parser.add_argument(
        "--weight-indicator", help="the indicator that holds births"
    )
    query_parser.add_argument(
        "--moment", type=datetime.fromisoformat, help="a past moment, in UTC"
    )
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    add_command("sql", _sql, warehouse=warehouse_help, statement="the statement")
    add_command("releases", _releases, target="a folder that jobs publish in")
    add_command("list", _list)

    for command_parser in (load_parser, load_files_parser):
        command_parser.add_argument(
            "--lookups", help="a folder of lookup tables (default: built-in)"
        )
    for publishing_parser in (load_parser, revise_parser, report_parser):
        publishing_parser.add_argument(
            "--database", help="the catalog database that holds the views"
        )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups:
    return (
        DataFolder(spark, args.lookups).lookups
        if args.lookups
        else build_default_lookups(spark)
    )


def _show_result(title: str, result: DataFrame, args: argparse.Namespace) -> None:
    print(title)
    result.show(args.rows, truncate=False)
