"""Build, update and query a data lake of economic releases and prices."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratewake import plans, schemas
from ratewake.jobs import forecasting, loading, runs
from ratewake.operators import serving
from ratewake.operators.alignment import gold_features
from ratewake.operators.coverage import count_layers
from ratewake.operators.monthly import monthly_features
from ratewake.session import build_session
from ratewake.settings import HOURLY, PERIOD_FORMATS, Bounds, Coverage, LiveLayout
from ratewake.sources import catalog, files, inventory
from ratewake.sources.inputs import Inputs
from ratewake.sources.lake import DEFAULT_NAMESPACE, Lake
from ratewake.streaming import features, loads, monitors, runner

Arguments = argparse.Namespace

# Reports on the typed calendar and price tables. These support pair and date filters.
TYPED_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "gold": gold_features,
    "latest-events": serving.latest_events,
    "scatter": lambda *tables: serving.select_scatter_points(
        serving.latest_events(*tables)
    ),
    "features": monthly_features,
    "layers": count_layers,
}
LAKE_REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "outlook": lambda lake: serving.outlook(lake.predictions.read()),
    "registry": lambda lake: serving.registry(lake.predictions.read()),
    "folders": inventory.typed_folders,
    "failed-documents": lambda lake: lake.calendar_log.failures(),
    "rejected-files": lambda lake: lake.prices_log.failures(),
}
REPORTS = (*TYPED_REPORTS, *LAKE_REPORTS)

# Streaming job name -> (job function, streaming inputs, static inputs).
STREAM_SPECS: dict[
    str, tuple[Callable[..., DataStreamWriter], list[str], list[str]]
] = {
    "calendar": (loads.follow_documents, ["payloads"], ["currencies"]),
    "prices": (loads.follow_price_files, ["files"], []),
    "daily-bars": (loads.follow_vendor_bars, ["pulls"], []),
    "gold-rows": (features.follow_gold_rows, ["events", "candles"], []),
    "monthly-features": (features.follow_monthly_features, ["events"], ["candles"]),
    "alerts": (monitors.follow_alerts, ["events"], []),
    "feed-health": (monitors.follow_feed_health, ["pulls"], []),
}
SOURCE_SCHEMAS = {
    "payloads": schemas.CALENDAR_PAYLOADS_SCHEMA,
    "files": schemas.PRICE_FILES_SCHEMA,
    "pulls": schemas.VENDOR_BARS_SCHEMA,
    "events": schemas.CALENDAR_EVENTS_SCHEMA,
    "candles": schemas.CANDLES_SCHEMA,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``ratewake.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in [import_module(info.name) for info in module_infos]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Ingest, parse, publish and forecast each year in a date range."""
    inputs = Inputs(spark, args.data)
    coverage = Coverage(args.start, args.end, tuple(args.pairs) if args.pairs else None)
    lake = _create_lake(spark, args)
    runs.backfill(
        lake, coverage, inputs.payloads, inputs.vendor_bars, inputs.currencies
    )


def run_year(spark: SparkSession, args: Arguments) -> None:
    """Run the daily job: load a year's missing data, refresh the catalog and forecast."""
    inputs = Inputs(spark, args.data)
    lake = _create_lake(spark, args)
    tables = inputs.payloads, inputs.price_files, inputs.currencies
    runs.run_year(lake, args.year, *tables, pairs=args.pairs)


def run_files(spark: SparkSession, args: Arguments) -> None:
    """Run the daily job on individual documents and CSV files instead of input tables."""
    payloads = files.read_document_files(spark, args.documents)
    prices = files.read_price_files(spark, args.prices, args.timeframe, args.pattern)
    runs.run_year(
        _create_lake(spark, args), args.year, payloads, prices, pairs=args.pairs
    )


def reload_month(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one calendar month from the latest fetches."""
    inputs = Inputs(spark, args.data)
    lake = _create_lake(spark, args)
    loading.reload_month(
        lake, inputs.payloads, args.year, args.month, inputs.currencies
    )
    catalog.publish_catalog(lake)


def reload_prices(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one year's typed price partitions from all their source files."""
    price_files = Inputs(spark, args.data).price_files
    lake = _create_lake(spark, args)
    predicate = (F.col("year") == args.year) & (F.col("timeframe") == args.timeframe)
    if args.pairs:
        predicate &= F.col("pair").isin(args.pairs)
    loading.reload_prices(lake, price_files, price_files.filter(predicate))
    catalog.publish_catalog(lake)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Register the typed tables, their partitions and the feature view in the catalog."""
    catalog.publish_catalog(_create_lake(spark, args))


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the trend model's holdout error and directional accuracy on a lake."""
    return forecasting.train_and_evaluate(
        _create_lake(spark, args), by_time=args.by_time
    )


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one of a lake's reports."""
    lake = _create_lake(spark, args)
    bounds = Bounds(tuple(args.pairs) if args.pairs else None, args.since, args.before)
    if args.name in TYPED_REPORTS:
        return TYPED_REPORTS[args.name](
            lake.calendar.read(bounds), lake.prices.read(bounds)
        )
    if bounds != Bounds():
        raise SystemExit(
            f"only these reports take pairs or dates: {', '.join(TYPED_REPORTS)}"
        )
    return LAKE_REPORTS[args.name](lake)


def follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the lake's inbox directories."""
    job, streaming_inputs, static_inputs = STREAM_SPECS[args.name]
    if static_inputs and not args.data:
        raise SystemExit(
            f"the {args.name} stream needs --data for its {' and '.join(static_inputs)}"
        )
    live_layout = LiveLayout(args.live_period, args.live_buckets)
    inputs = Inputs(spark, args.data)
    lake = _create_lake(spark, args, live_layout)
    writer = job(
        lake,
        **{
            name: runner.read_inbox(lake, name, SOURCE_SCHEMAS[name])
            for name in streaming_inputs
        },
        **{name: getattr(inputs, name) for name in static_inputs},
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        runner.run_available_now(writer)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over the input tables."""
    return discover_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand is named after its handler function."""
    lake_args, data_args, year_args, pair_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument(
        "--lake", required=True, help="root folder or URI of the lake"
    )
    lake_args.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="its name in the catalog"
    )
    lake_args.add_argument(
        "--timeframe", default=HOURLY, help="the timeframe of its prices"
    )
    data_args.add_argument(
        "--data", required=True, help="folder of the delivered tables"
    )
    year_args.add_argument("--year", required=True, help="four digits")
    pair_args.add_argument("--pairs", nargs="+", help="default: all pairs")
    output_args.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        "ratewake", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command(backfill, lake_args, data_args, pair_args)
    command.add_argument("--start", type=date.fromisoformat, default=Coverage.start)
    command.add_argument("--end", type=date.fromisoformat, default=Coverage.end)
    add_command(run_year, lake_args, data_args, year_args, pair_args)
    command = add_command(run_files, lake_args, year_args, pair_args)
    command.add_argument(
        "--documents", required=True, help="holds year=Y/month=MM folders"
    )
    command.add_argument("--prices", required=True, help="holds pair=P/year=Y folders")
    command.add_argument(
        "--pattern", default="*.csv", help="names of the price files to read"
    )
    command = add_command(reload_month, lake_args, data_args, year_args)
    command.add_argument(
        "--month", required=True, choices=[f"{n:02d}" for n in range(1, 13)]
    )
    add_command(reload_prices, lake_args, data_args, year_args, pair_args)
    add_command(publish, lake_args)
    command = add_command(evaluate, lake_args, output_args)
    command.add_argument(
        "--by-time", action="store_true", help="test on the latest months"
    )
    command = add_command(report, lake_args, pair_args, output_args)
    command.add_argument("name", choices=REPORTS)
    command.add_argument(
        "--since", type=date.fromisoformat, help="first UTC day to read"
    )
    command.add_argument(
        "--before", type=date.fromisoformat, help="first UTC day to leave out"
    )
    command = add_command(follow, lake_args)
    command.add_argument(
        "--data", help="folder of the delivered tables, for jobs that join one"
    )
    command.add_argument("name", choices=STREAM_SPECS)
    command.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    command.add_argument(
        "--live-period",
        default=LiveLayout.period,
        choices=PERIOD_FORMATS,
        help="span of a folder",
    )
    command.add_argument(
        "--live-buckets",
        type=int,
        default=LiveLayout.buckets,
        help="folders per period",
    )
    add_command(query, data_args, output_args).add_argument(
        "name", choices=sorted(discover_queries())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or write its result, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratewake").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _create_lake(
    spark: SparkSession, args: Arguments, live_layout: LiveLayout = LiveLayout()
) -> Lake:
    return Lake(spark, args.lake, args.namespace, args.timeframe, live_layout)
