"""The command line: the daily job, each of its stages alone, the rate export, the streams and the queries."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from waybill.catalog import discover_queries
from waybill.functions.periods import Period
from waybill.plans.daily import ingest, run_daily
from waybill.plans.gate import (
    cross_foot_gold,
    publish_gold,
    run_gate,
    compute_stored_totals,
)
from waybill.plans.gold import build_gold
from waybill.plans.intraday import IntradayPipeline
from waybill.plans.rates import export_snapshots
from waybill.plans.silver import build_silver, build_stored_suites
from waybill.plans.star import build_star
from waybill.quality.reconciliation import ExpectedTotals, GateError
from waybill.quality.standard import write_quarantine
from waybill.session import build_session
from waybill.settings import DEFAULTS, RATE_PERIOD, Settings
from waybill.sources.inputs import CHANGE_SCHEMA
from waybill.sources.rate_feed import readable_responses
from waybill.sources.warehouse import Warehouse
from waybill.streaming.alerts import LateHandoverAlerts, OverdueOrders
from waybill.streaming.bronze import BronzeIngest
from waybill.streaming.monitors import ChangeChecks, ComplaintWindows
from waybill.streaming.orders import LiveOrders, WeeklyCustomerKpis
from waybill.streaming.revenue import SupplierRevenue
from waybill.streaming.sources import change_stream, read_export_stream

log = logging.getLogger(__name__)

# Streaming job name -> (job class, CLI options for its inputs).
STREAMS = {
    "bronze-items": (BronzeIngest, ["items"]),
    "live-orders": (LiveOrders, ["changes"]),
    "weekly-customer-kpis": (WeeklyCustomerKpis, ["changes"]),
    "supplier-revenue": (SupplierRevenue, ["items", "orders", "rates"]),
    "complaint-windows": (ComplaintWindows, ["reviews"]),
    "change-checks": (ChangeChecks, ["changes"]),
    "late-handovers": (LateHandoverAlerts, ["items", "changes"]),
    "overdue-orders": (OverdueOrders, ["changes"]),
}

# Input option -> (help text, reader function).
STREAM_INPUTS = {
    "items": (
        "landing folder of item CSV files",
        lambda spark, path: read_export_stream(spark, path, "order_items"),
    ),
    "reviews": (
        "landing folder of review CSV files",
        lambda spark, path: read_export_stream(spark, path, "order_reviews"),
    ),
    "changes": ("landing folder of the change feed's Parquet files", change_stream),
    "orders": (
        "folder of the silver_orders table",
        lambda spark, path: spark.read.parquet(path),
    ),
    "rates": (
        "folder of the silver_fx_daily table",
        lambda spark, path: spark.read.parquet(path),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if an input is missing or the quality gate fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )
    try:
        arguments.run(arguments)
    except (GateError, FileNotFoundError) as error:
        if isinstance(error, GateError):
            _show_all(error.report)
        log.error("%s", error)
        return 1
    return 0


def _daily(arguments: Namespace) -> None:
    """Run all stages, from the raw files to the gate, and show the run's report."""
    settings = _settings(arguments)
    run = run_daily(
        _warehouse(arguments),
        arguments.raw_dir,
        _load_expected_totals(arguments),
        settings,
        arguments.hold_back_gold,
    )
    _show_all(run.report())


def _bronze(arguments: Namespace) -> None:
    """Load the CSV exports and the new exchange rates."""
    ingest(_warehouse(arguments), arguments.raw_dir, _settings(arguments))


def _silver(arguments: Namespace) -> None:
    """Build the silver tables and record their quality checks."""
    build_silver(_warehouse(arguments), _settings(arguments))


def _gold(arguments: Namespace) -> None:
    """Build the facts and the KPI tables."""
    build_gold(_warehouse(arguments), _settings(arguments))


def _star(arguments: Namespace) -> None:
    """Build the dimensions for dashboards, and copies of the facts with their keys."""
    build_star(_warehouse(arguments))


def _validate(arguments: Namespace) -> None:
    """Compare the stored tables' control totals with the expected ones."""
    _show_all(
        run_gate(
            _warehouse(arguments),
            _load_expected_totals(arguments),
            _settings(arguments),
        )
    )


def _cross_foot(arguments: Namespace) -> None:
    """Check that the four gold tables agree with each other, which needs no expected totals."""
    cross_foot_gold(_warehouse(arguments)).show(truncate=False)


def _publish(arguments: Namespace) -> None:
    """Build gold aside, and publish it only if the gate passes."""
    _show_all(
        publish_gold(
            _warehouse(arguments),
            _load_expected_totals(arguments),
            _settings(arguments),
        )
    )


def _totals(arguments: Namespace) -> None:
    """Print the stored tables' control totals in the format that --expected takes."""
    print(
        json.dumps(
            dict(compute_stored_totals(_warehouse(arguments)).collect()),
            indent=2,
            default=str,
        )
    )


def _quarantine(arguments: Namespace) -> None:
    """Store the silver rows that fail the standard checks, for their owners to repair."""
    warehouse = _warehouse(arguments)
    failures = write_quarantine(warehouse, build_stored_suites(warehouse))
    failures.groupBy("check_id", "check_name").count().orderBy("check_id").show(
        truncate=False
    )


def _merge_changes(arguments: Namespace) -> None:
    """Bring the intraday orders and supplier scorecard up to date with a batch of the change feed."""
    warehouse = _warehouse(arguments)
    changes = warehouse.spark.read.schema(CHANGE_SCHEMA).parquet(arguments.changes)
    IntradayPipeline(warehouse, arguments.name, _settings(arguments)).merge(changes)


def _export_rates(arguments: Namespace) -> None:
    """Write the feed's published rates as CSV snapshots."""
    responses, _ = readable_responses(build_session(), arguments.feed)
    export_snapshots(
        responses,
        arguments.out,
        arguments.currencies,
        Period(arguments.start, arguments.end),
    )


def _stream(arguments: Namespace) -> None:
    """Start or resume a streaming job."""
    spark = build_session()
    job_class, input_names = STREAMS[arguments.job]
    job = job_class(
        spark, arguments.folder, arguments.interval, arguments.state_partitions
    )
    sources = [
        STREAM_INPUTS[name][1](spark, getattr(arguments, name)) for name in input_names
    ]
    job.start(*sources).awaitTermination()
    if arguments.show:
        job.result().show(truncate=False)


def _query(arguments: Namespace) -> None:
    """Run a query over a folder of input tables, or over the tables that the daily job stored."""
    result = discover_queries()[arguments.name](
        build_session(), arguments.data_dir or _warehouse(arguments)
    )
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show(truncate=False)


def _list(_: Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _show_all(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.schema, arguments.location)


def _settings(arguments: Namespace) -> Settings:
    return Settings.from_file(arguments.settings) if arguments.settings else DEFAULTS


def _load_expected_totals(arguments: Namespace) -> ExpectedTotals:
    return json.loads(
        arguments.expected.read_text(encoding="utf-8"), parse_float=Decimal
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="waybill", description=__doc__)
    parser.add_argument(
        "--quiet",
        action="store_true",
        help="skip the run log and the row counts that it needs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    stage_parser, raw_parser, gate_parser = _build_parent_parsers()
    daily_parser = add_command("daily", _daily, stage_parser, raw_parser, gate_parser)
    daily_parser.add_argument(
        "--hold-back-gold",
        action="store_true",
        help="keep the published gold unless the gate passes",
    )
    add_command("bronze", _bronze, stage_parser, raw_parser)
    add_command("silver", _silver, stage_parser)
    add_command("gold", _gold, stage_parser)
    add_command("star", _star, stage_parser)
    add_command("validate", _validate, stage_parser, gate_parser)
    add_command("cross-foot", _cross_foot, stage_parser)
    add_command("publish", _publish, stage_parser, gate_parser)
    add_command("totals", _totals, stage_parser)
    add_command("quarantine", _quarantine, stage_parser)
    merge_parser = add_command("merge-changes", _merge_changes, stage_parser)
    merge_parser.add_argument(
        "--changes", required=True, help="Parquet file or folder of order changes"
    )
    merge_parser.add_argument(
        "--name",
        default="intraday",
        help="folder in the schema; a new one starts again from silver",
    )
    _add_export_options(add_command("export-rates", _export_rates))
    _add_stream_options(add_command("stream", _stream))
    _add_query_options(add_command("query", _query))
    add_command("list", _list)
    return parser


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    stage_parser, raw_parser, gate_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    stage_parser.add_argument(
        "--schema",
        required=True,
        help="catalog schema of the tables; created if absent",
    )
    stage_parser.add_argument(
        "--location", help="folder of the schema; by default the catalog decides"
    )
    stage_parser.add_argument(
        "--settings",
        type=Path,
        help="JSON file of the settings that differ from the defaults",
    )
    raw_parser.add_argument(
        "--raw-dir",
        required=True,
        help="folder with the CSV exports and the rate feed or its snapshot",
    )
    gate_parser.add_argument(
        "--expected",
        required=True,
        type=Path,
        help="JSON file of expected control totals by test name",
    )
    return stage_parser, raw_parser, gate_parser


def _add_export_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, help="Parquet folder of landed feed responses"
    )
    parser.add_argument("--out", required=True, help="folder of the snapshots")
    parser.add_argument(
        "--currencies", nargs="+", help="currency codes; by default all"
    )
    parser.add_argument("--start", type=date.fromisoformat, default=RATE_PERIOD.start)
    parser.add_argument("--end", type=date.fromisoformat, default=RATE_PERIOD.end)


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="folder with one TABLE.parquet per input table"
    )
    source_group.add_argument(
        "--schema", help="catalog schema that the daily job has filled"
    )
    parser.add_argument(
        "--location", help="folder of the schema; by default the catalog decides"
    )
    parser.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, (job_class, input_names) in STREAMS.items():
        job_parser = subparsers.add_parser(name, help=job_class.__doc__.splitlines()[0])
        job_parser.add_argument(
            "--folder",
            required=True,
            help="shared folder for the job's checkpoint and tables",
        )
        job_parser.add_argument(
            "--interval",
            help='such as "5 minutes"; without it the job ends once it has caught up',
        )
        job_parser.add_argument(
            "--state-partitions",
            type=int,
            help="by default the session's shuffle partitions",
        )
        job_parser.add_argument(
            "--show",
            action="store_true",
            help="show the first rows of the job's table when it ends",
        )
        for input_name in input_names:
            job_parser.add_argument(
                f"--{input_name}", required=True, help=STREAM_INPUTS[input_name][0]
            )
