"""Command-line interface: `python -m tillhouse <command>`. Cluster settings come from spark-submit or `--conf`."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.analytics.run_history import stage_summary
from tillhouse.config import ELT, ETL
from tillhouse.errors import ConstraintError, InputError
from tillhouse.operators.profiling import build_table_manifest
from tillhouse.plans import csv_folders, exports, flows, ingest
from tillhouse.session import build_session
from tillhouse.sources.csv_files import scan_lines
from tillhouse.sources.inputs import Sources
from tillhouse.sources.lake import Lake

_FLOW_COMMANDS = {
    "etl": (
        flows.run_etl,
        ETL,
        "land, clean and enrich the sales, load the star and export its reports",
    ),
    "elt-wide": (
        flows.run_elt_wide,
        ELT,
        "load the raw tables, build the wide fact and marts and export the reports",
    ),
    "elt-star": (
        flows.run_elt_star,
        ELT,
        "load the raw tables, build the keyed star and export its reports",
    ),
}
_INGEST_JOBS = {"sales": ingest.ingest_sales, "signal": ingest.ingest_signal}
_FORMATS = ("csv", "parquet")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in arguments.conf)
    )
    try:
        result = arguments.run(Lake(spark, arguments.lake), arguments)
    except (InputError, ConstraintError) as error:
        raise SystemExit(f"tillhouse {arguments.command}: {error}") from error
    result.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--lake", required=True, help="the folder that holds the output"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="how many result rows to print",
    )
    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further sale date pattern, as dd.MM.yyyy",
    )
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Warehouse jobs for till sales and search interest.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    for name, (_, _, summary) in _FLOW_COMMANDS.items():
        flow = commands.add_parser(name, parents=[common, dates], help=summary)
        flow.add_argument(
            "--sales", required=True, help="the sales: a file, folder or glob"
        )
        flow.add_argument(
            "--signal",
            required=True,
            help="the daily search interest: a file, folder or glob",
        )
        flow.add_argument(
            "--format",
            choices=_FORMATS,
            default="csv",
            help="the format of both sources",
        )
        flow.add_argument(
            "--single-line",
            action="store_true",
            help="no CSV value holds a line break: split big files",
        )
        flow.add_argument(
            "--skip-damaged",
            action="store_true",
            help="quarantine bad CSV records instead of failing",
        )
        flow.add_argument(
            "--report-format",
            choices=_FORMATS,
            default="csv",
            help="the format of the exports",
        )
        flow.add_argument(
            "--run-id",
            help="a name for this run; give it again to skip the stages that finished",
        )
        flow.set_defaults(run=_run_flow)

    enrich = commands.add_parser(
        "enrich", parents=[common, dates], help="enrich folders of differing CSV files"
    )
    enrich.add_argument("--sales", required=True, help="the folder of till exports")
    enrich.add_argument(
        "--signal", required=True, help="the folder of search-interest files"
    )
    enrich.set_defaults(run=_enrich)

    ingest_cmd = commands.add_parser(
        "ingest",
        parents=[common],
        help="read CSV files whose headers differ into one table",
    )
    ingest_cmd.add_argument("kind", choices=_INGEST_JOBS)
    ingest_cmd.add_argument("files", help="a file, folder or glob")
    ingest_cmd.set_defaults(run=_ingest)

    sql = commands.add_parser(
        "sql", parents=[common], help="run a query on the warehouse's tables"
    )
    sql.add_argument("statement")
    sql.set_defaults(run=_query)

    report = commands.add_parser(
        "report", parents=[common], help="export a dataset for each of some SQL files"
    )
    report.add_argument(
        "files",
        nargs="+",
        type=Path,
        help="a file with one query; its name names the report",
    )
    report.add_argument(
        "--report-format",
        choices=_FORMATS,
        default="csv",
        help="the format of the exports",
    )
    report.set_defaults(run=_report)

    compact = commands.add_parser(
        "compact", parents=[common], help="rewrite each warehouse table in one piece"
    )
    compact.set_defaults(run=_compact)

    history = commands.add_parser(
        "history", parents=[common], help="summarise the lake's run log"
    )
    history.set_defaults(run=_history)
    return parser


def _run_flow(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    flow, conventions, _ = _FLOW_COMMANDS[arguments.command]
    conventions = replace(conventions, date_formats=tuple(arguments.date_format))
    csv_options = {
        "multiline": not arguments.single_line,
        "skip_damaged": arguments.skip_damaged,
    }
    sources = Sources(
        arguments.sales, arguments.signal, arguments.format, **csv_options
    )
    manifest = flow(
        sources,
        lake,
        conventions,
        run_id=arguments.run_id,
        report_format=arguments.report_format,
    )
    _print_exports(lake)
    return manifest.drop("column_names")


def _print_exports(lake: Lake) -> None:
    exported = lake.exports.current()
    for name in exported.table_names():
        print(name, *exported.paths(name))


def _enrich(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    conventions = replace(ETL, date_formats=tuple(arguments.date_format))
    csv_folders.transform_csv_folders(
        arguments.sales, arguments.signal, lake, conventions
    )
    return build_table_manifest(lake.curated.read_all()).drop("column_names")


def _report(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    reports = partial(
        exports.sql_reports,
        statements={file.stem: file.read_text() for file in arguments.files},
    )
    exported = exports.export_reports(lake, reports, arguments.report_format)
    _print_exports(lake)
    return build_table_manifest(exported).drop("column_names")


def _compact(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    lake.warehouse.compact()
    return flows.warehouse_manifest(lake).drop("column_names")


def _ingest(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    _INGEST_JOBS[arguments.kind](lake, scan_lines(lake.spark, arguments.files))
    return build_table_manifest(lake.curated.read_all()).drop("column_names")


def _query(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    return exports.sql_reports(lake, {"result": arguments.statement})["result"]


def _history(lake: Lake, arguments: argparse.Namespace) -> DataFrame:
    return (
        stage_summary(lake.log.lines(site=arguments.lake)).drop("site").orderBy("stage")
    )
