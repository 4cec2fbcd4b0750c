"""Command-line interface: ``python -m tillsift`` or ``spark-submit tillsift/__main__.py``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillsift.catalog import named_queries
from tillsift.jobs.discovery import load_inferred
from tillsift.jobs.guards import guarded
from tillsift.jobs.loads import load_orders, load_payments
from tillsift.jobs.quarantine import run_tolerant_report_job
from tillsift.jobs.refresh import refresh_report
from tillsift.jobs.report_job import run_report_job
from tillsift.jobs.settings import ReportSettings
from tillsift.sources.lines import read_lines
from tillsift.sources.tables import TABLE_SCHEMAS, replace_table, table_path

QUERY_PARAMETERS = ("year", "zone", "store", "strict")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Stop the SparkSession afterwards only if this call created it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    _set_up_logging(args.log_file)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        args.prepare(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    active_session = SparkSession.getActiveSession()
    spark = active_session or _start_session(args.session)
    try:
        args.run(spark, args)
    finally:
        if not active_session:
            spark.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsift", description="Order and payment reporting."
    )
    parser.add_argument("--log-file", help="write the log to this file too")
    parser.set_defaults(prepare=lambda args: None, session={})
    subparsers = parser.add_subparsers(dest="command", required=True)

    report = subparsers.add_parser(
        "report", help="write the report from the two feed folders"
    )
    report.add_argument(
        "--settings", type=Path, help="a YAML or JSON file; flags override it"
    )
    report.add_argument("--orders", help="the folder of CSV order files")
    report.add_argument("--payments", help="the folder of JSON Lines payment files")
    report.add_argument("--output", help="the Parquet folder to replace")
    report.add_argument("--year", type=int, help="the year of the orders")
    report.add_argument("--zone", help="the time zone in which the year is cut")
    for feed, example in (
        ("order", "sep=,"),
        ("payment", "timeZone=America/Sao_Paulo"),
    ):
        report.add_argument(
            f"--{feed}-option",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help=f"an option of the {feed} reader, such as {example}",
        )
    mode_group = report.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--quarantine", help="set malformed records aside here, and carry on"
    )
    mode_group.add_argument(
        "--run-no", type=int, help="add only new files' rows, under this number"
    )
    report.set_defaults(prepare=_prepare_report, run=_run_report)

    load = subparsers.add_parser("load", help="load a feed folder into a Parquet table")
    load.add_argument("kind", choices=list(LOADERS))
    load.add_argument("--feed", required=True, help="the folder of feed files")
    load.add_argument("--table", required=True, help="the Parquet folder to replace")
    load.set_defaults(
        run=lambda spark, args: LOADERS[args.kind](spark, args.feed, args.table)
    )

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of tables"
    )
    query.add_argument("name", help="see the list command")
    query.add_argument("--data", required=True, help="the folder that holds the tables")
    query.add_argument(
        "--output", help="the Parquet folder to replace; without it, print rows"
    )
    query.add_argument("--year", type=int, help="the report year")
    query.add_argument("--zone", help="the business's time zone")
    query.add_argument(
        "--store", help="where a job keeps its tables, model or checkpoint"
    )
    query.add_argument(
        "--strict", action="store_const", const=True, help="fail on a bad file"
    )
    query.set_defaults(prepare=_prepare_query, run=_run_query)

    subparsers.add_parser("list", help="list the named queries")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _set_up_logging(log_file: str | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("tillsift").setLevel(logging.INFO)


def _start_session(settings: dict[str, str]) -> SparkSession:
    builder = SparkSession.builder.appName(settings.get("app_name", "tillsift"))
    if "master" in settings:
        builder = builder.master(settings["master"])
    return builder.getOrCreate()


def _read_settings(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "YAML settings need PyYAML; install it, or use a .json file."
        ) from error
    return yaml.safe_load(text) or {}


def _prepare_report(args: argparse.Namespace) -> None:
    sections = _read_settings(args.settings) if args.settings else {}
    args.session = sections.get("spark") or {}
    args.job = ReportSettings.from_sections(
        sections,
        orders_path=args.orders,
        payments_path=args.payments,
        output_path=args.output,
        year=args.year,
        zone=args.zone,
        order_options=dict(args.order_option),
        payment_options=dict(args.payment_option),
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.quarantine:
        run_tolerant_report_job(spark, args.job, args.quarantine)
    elif args.run_no is not None:
        refresh_report(spark, args.job, args.run_no)
    else:
        run_report_job(spark, args.job)


def _load_lines(spark: SparkSession, feed: str, table: str) -> None:
    with guarded(spark, "The line load", reads=[feed], writes=[table]):
        replace_table(read_lines(spark, feed), table)


def _load_inferred(spark: SparkSession, feed: str, table: str) -> None:
    fields_df = load_inferred(spark, feed, table).fields
    print(*fields_df.columns, sep="\t")
    for row in fields_df.orderBy("field_path").toLocalIterator():
        print(*row, sep="\t")


LOADERS = {
    "orders": load_orders,
    "payments": load_payments,
    "lines": _load_lines,
    "inferred": _load_inferred,
}


def _prepare_query(args: argparse.Namespace) -> None:
    args.query = named_queries().get(args.name)
    if args.query is None:
        raise ValueError(f"There is no query {args.name}.")
    args.parameters = {
        name: value
        for name in QUERY_PARAMETERS
        if (value := getattr(args, name)) is not None
    }
    if (
        unsupported := args.parameters.keys()
        - inspect.signature(args.query).parameters.keys()
    ):
        raise ValueError(
            f"{args.name} does not take --{', --'.join(sorted(unsupported))}."
        )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    input_paths = [table_path(args.data, name) for name in TABLE_SCHEMAS]
    output_paths = [path for path in (args.output, args.store) if path]
    with guarded(spark, f"Query {args.name}", reads=input_paths, writes=output_paths):
        result_df: DataFrame = args.query(spark, args.data, **args.parameters)
        if args.output:
            replace_table(result_df, args.output)
        else:
            result_df.show(truncate=False)
