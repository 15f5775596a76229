"""The command line. Every location is a path or URI that Spark can read, local or remote."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.errors import InputError
from tallyhouse.jobs.compaction import SMALL_FILE_BYTES, compact_orders
from tallyhouse.jobs.incremental import load_batch, sync_monthly_kpis, upsert_orders
from tallyhouse.jobs.load import LoadSource, load_and_train, load_warehouse
from tallyhouse.jobs.raw_files import build_load_test_files
from tallyhouse.jobs.report import compute_control_totals, publish_report
from tallyhouse.jobs.resellers import load_reseller_lines
from tallyhouse.models.experiments import build_candidate_grid, select_forecaster
from tallyhouse.models.forecaster import ForecasterStore, ForestSettings
from tallyhouse.models.registry import ModelRegistry
from tallyhouse.operators.series import daily_series
from tallyhouse.operators.synthetic import ShopSize
from tallyhouse.plans.catalog import discover_queries
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import read_csv_lines
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.warehouse import Warehouse, run_sql
from tallyhouse.streaming.inbox import read_inbox
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.monitoring import AnomalyScoresJob, ForecastJob
from tallyhouse.streaming.raw_orders import (
    CleanOrdersJob,
    DailyRevenueJob,
    FeedHealthJob,
)
from tallyhouse.streaming.stock_alerts import StockAlertsJob
from tallyhouse.streaming.stored_orders import MonthlyKpisJob, TopProductsJob

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 1000

_PATH_ARG_HELP = {
    "raw": "folder with orders.csv, customers.csv, products.csv and inventory.csv",
    "warehouse": "folder of the warehouse tables",
    "model": "folder of the saved forecaster",
    "registry": "folder that keeps every version of the forecaster",
    "files": "folder of CSV order files, each with a header of its own",
    "report": "folder of the published report",
    "export": "raw order rows as Parquet, numbered in line_no",
    "kpis": "folder of the stored monthly KPI table",
    "inbox": "folder that Parquet files are delivered to",
    "state": "folder for the stream's checkpoint and output",
    "history": "Parquet orders from before the stream; must not change while the stream lives",
    "tables": "folder with the shop's tables as <name>.parquet",
}
_RAW_ORDER_STREAMS = (
    "clean-orders",
    "daily-revenue",
    "feed-health",
    "stock-alerts",
    "anomaly-scores",
    "forecast",
)
_CLEAN_ORDER_STREAMS = ("monthly-kpis", "top-products")


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a made-up shop of any size as raw CSV files."""
    size = ShopSize(args.customers, args.products, args.orders)
    build_load_test_files(spark, args.raw, size, args.seed)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the raw files and replace the warehouse tables."""
    return load_warehouse(_build_load_source(args), Warehouse(spark, args.warehouse))


def _load_resellers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the orders by those of resellers' CSV files, and quarantine their other lines."""
    return load_reseller_lines(
        read_csv_lines(spark, args.files), Warehouse(spark, args.warehouse)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the warehouse, then retrain and save the forecaster."""
    store = ForecasterStore(spark, args.model)
    settings = ForestSettings(trees=args.trees)
    return load_and_train(
        _build_load_source(args), Warehouse(spark, args.warehouse), store, settings
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare forest settings and save the best as the forecaster."""
    series = daily_series(Warehouse(spark, args.warehouse).orders.read())
    return select_forecaster(
        series, ForecasterStore(spark, args.model), build_candidate_grid(args.trees)
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a new version of the forecaster, and serve it if it beats the serving one."""
    series = daily_series(Warehouse(spark, args.warehouse).orders.read())
    return ModelRegistry(spark, args.registry).retrain(
        series, ForestSettings(trees=args.trees)
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast revenue with the registry's serving version, or a named one."""
    registry = ModelRegistry(spark, args.registry)
    store = registry.version(args.version) if args.version else registry.serving()
    series = daily_series(Warehouse(spark, args.warehouse).orders.read())
    return store.load().forecast(series, args.days).select("date", "forecast_revenue")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish every table of the dashboard."""
    shop = Warehouse(spark, args.warehouse).read()
    store = ForecasterStore(spark, args.model)
    return compute_control_totals(
        publish_report(shop, store, SnapshotStore(spark, args.report))
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print a table of the published report."""
    return SnapshotStore(spark, args.report).read(args.section)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a batch of raw orders to the warehouse; an order's first version wins."""
    load_batch(
        Warehouse(spark, args.warehouse),
        spark.read.parquet(args.export),
        args.date_format,
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge raw orders into the warehouse; an order's latest valid version wins."""
    orders = Warehouse(spark, args.warehouse).orders
    upsert_orders(
        orders, spark.read.parquet(args.export), date_formats=args.date_format
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the stored monthly KPIs for the months that have changed since the last refresh."""
    return sync_monthly_kpis(
        SnapshotStore(spark, args.kpis), Warehouse(spark, args.warehouse).orders
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the months of orders that many appends have left in small files."""
    return compact_orders(
        Warehouse(spark, args.warehouse).orders, args.small_file_bytes
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from arriving order files."""
    job = _build_stream_job(spark, args)
    schema = schemas.RAW_ORDERS if args.job in _RAW_ORDER_STREAMS else schemas.ORDERS
    input_stream = read_inbox(
        spark, args.inbox, schema, args.max_batch_size, args.date_format
    )
    job.start(input_stream, args.every).awaitTermination()
    return job.result()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer SQL over the warehouse's orders, customers, products and inventory."""
    return run_sql(
        Warehouse(spark, args.warehouse).read(), args.statement, dict(args.param)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    return discover_queries()[args.name](spark, args.tables)


def _build_load_source(args: argparse.Namespace) -> LoadSource:
    return LoadSource(args.raw, args.date_format)


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    def require_path(name: str) -> str:
        if not getattr(args, name):
            raise InputError(f"The {args.job} stream needs --{name}.")
        return getattr(args, name)

    def get_warehouse() -> Warehouse:
        return Warehouse(spark, require_path("warehouse"))

    match args.job:
        case "clean-orders":
            return CleanOrdersJob(spark, args.state, get_warehouse())
        case "daily-revenue":
            return DailyRevenueJob(spark, args.state)
        case "feed-health":
            return FeedHealthJob(spark, args.state)
        case "stock-alerts":
            return StockAlertsJob(spark, args.state, get_warehouse().inventory.read())
        case "anomaly-scores":
            return AnomalyScoresJob(
                spark, args.state, spark.read.parquet(require_path("history"))
            )
        case "forecast":
            store = ForecasterStore(spark, require_path("model"))
            return ForecastJob(
                spark, args.state, spark.read.parquet(require_path("history")), store
            )
        case "monthly-kpis":
            return MonthlyKpisJob(spark, args.state)
        case _:
            return TopProductsJob(spark, args.state, get_warehouse().products.read())


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to plain text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The selected subcommand's handler is stored in ``args.command``."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        if command not in (_generate, _append, _upsert):
            subparser.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=_MAX_DISPLAY_ROWS, help="rows to print"
            )
        return subparser

    generate = add_command("generate", _generate, "raw")
    for table in ("customers", "products", "orders"):
        generate.add_argument(f"--{table}", type=int, default=getattr(ShopSize, table))
    generate.add_argument("--seed", type=int, default=42)

    load = add_command("load", _load, "raw", "warehouse")
    run = add_command("run", _run, "raw", "warehouse", "model")
    add_command("load-resellers", _load_resellers, "files", "warehouse")

    tune = add_command("tune", _tune, "warehouse", "model")
    promote = add_command("promote", _promote, "warehouse", "registry")
    for training_parser in (run, tune, promote):
        training_parser.add_argument("--trees", type=int, default=ForestSettings.trees)
    forecast = add_command("forecast", _forecast, "warehouse", "registry")
    forecast.add_argument("--version", type=int)
    forecast.add_argument("--days", type=int, default=7)

    add_command("report", _report, "warehouse", "model", "report")
    add_command("show", _show, "report").add_argument("section")
    append = add_command("append", _append, "warehouse", "export")
    upsert = add_command("upsert", _upsert, "warehouse", "export")
    add_command("refresh", _refresh, "warehouse", "kpis")
    compact = add_command("compact", _compact, "warehouse")
    compact.add_argument("--small-file-bytes", type=int, default=SMALL_FILE_BYTES)

    stream = add_command("stream", _stream, "inbox", "state")
    stream.add_argument("job", choices=_RAW_ORDER_STREAMS + _CLEAN_ORDER_STREAMS)
    for path_arg in ("warehouse", "history", "model"):
        stream.add_argument(f"--{path_arg}", help=_PATH_ARG_HELP[path_arg])
    stream.add_argument(
        "--every", help="keep running at this interval, e.g. '1 minute'"
    )
    stream.add_argument(
        "--max-batch-size", help="spread a backlog over batches, e.g. 500g"
    )
    for ingest_parser in (load, run, append, upsert, stream):
        ingest_parser.add_argument(
            "--date-format", action="append", default=[], help="e.g. dd.MM.yyyy"
        )

    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
    )
    query = add_command("query", _query, "tables")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except InputError as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
