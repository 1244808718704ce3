"""Command-line interface: ``python -m tripmart <command> ...``."""

import argparse
import importlib
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.estimator import estimates, geocoding
from tripmart.months import parse_month
from tripmart.operators.routes import compute_route_averages
from tripmart.operators.sampling import UNSAMPLED
from tripmart.reports import revenue
from tripmart.session import build_session, create_local_df
from tripmart.sources.database import Database
from tripmart.sources.dataset import read_export
from tripmart.sources.shape_feed import scan_zone_shapes
from tripmart.sources.trip_files import list_delivered_months, scan_trip_months
from tripmart.sources.zone_list import scan_zone_lookup
from tripmart.streaming.loading import start_trip_load
from tripmart.streaming.runner import read_inbox, supervise
from tripmart.warehouse import corrections, importing, loading, publishing, repair
from tripmart.warehouse.store import Warehouse
from tripmart.warehouse.summaries import RouteHistory

_PLAN_MODULES = (
    "reports quality loading maintenance exports estimator models streams".split()
)
_DATABASE_VARIABLES = {"user": "TRIPMART_DB_USER", "password": "TRIPMART_DB_PASSWORD"}
_GEOCODER_VARIABLES = {"Authorization": "TRIPMART_GEOCODER_KEY"}

_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--source": {"required": True, "help": "folder of monthly trip files"},
    "--zones": {"required": True, "help": "the zone list as CSV"},
    "--first": {
        "type": parse_month,
        "default": loading.FIRST_MONTH,
        "metavar": "YYYY-MM",
    },
    "--last": {
        "type": parse_month,
        "default": loading.LAST_BACKFILL_MONTH,
        "metavar": "YYYY-MM",
    },
    "--drop": {
        "type": float,
        "help": "share of each file to discard; fixed by the first backfill",
    },
    "--seed": {"type": int, "help": "seed that picks the discarded rows"},
    "--updates": {"required": True, "help": "zone updates as Parquet"},
    "--requests": {"required": True, "help": "trip requests as Parquet"},
    "--gazetteer": {"required": True, "help": "stored geocoder answers as Parquet"},
    "--shapes": {"required": True, "help": "the JSON feed of zone shapes"},
    "--history": {
        "help": "use these stored route statistics instead of scanning the trips"
    },
    "--geocoder-url": {
        "help": "URL in which {address} stands for an address that is not stored"
    },
    "--tolerant": {
        "action": "store_true",
        "help": "guess at misspelt and nearby addresses",
    },
    "--jdbc-url": {"required": True, "help": "the database, without credentials"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "tasks that use the database at once",
    },
    "--prefix": {
        "default": "",
        "help": "what the names of the exported tables begin with",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files of raw trips arrive",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--every": {
        "help": "polling interval such as '1 minute'; without it, stop once caught up"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "help": "print only so many rows, instead of all"},
    "months": {"type": parse_month, "nargs": "+", "metavar": "YYYY-MM"},
    "report": {"choices": ["time", "place", "payment"]},
    "query": {"help": "SQL over the seven tables"},
    "history": {"help": "folder of the stored route statistics"},
    "zone_ids": {"type": int, "nargs": 2, "metavar": "ZONE_ID"},
    "addresses": {"nargs": 2, "metavar": "ADDRESS"},
    "export": {
        "help": "folder with the seven tables of another system, as <table>.parquet"
    },
    "target": {"help": "new folder for the repaired tables"},
    "plan": {"help": "name of a function in tripmart.plans"},
    "data_dir": {"help": "dataset folder"},
}
_LOAD_ARGS = ("--warehouse", "--source", "--drop", "--seed")
_ESTIMATE_ARGS = (
    "--warehouse",
    "--gazetteer",
    "--shapes",
    "--history",
    "--geocoder-url",
    "--tolerant",
)
_DATABASE_ARGS = ("--warehouse", "--jdbc-url", "--connections")
_OUTPUT_ARGS = ("--output", "--show")
_MAX_PRINTED_ROWS = 100_000

Handler = Callable[[SparkSession, Namespace], DataFrame | list | None]
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _command(name: str, *arg_names: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arg_names
        return handler

    return register


def _read_env_vars(env_vars: dict[str, str]) -> dict[str, str]:
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.require_created()
    return warehouse


@_command("backfill", *_LOAD_ARGS, "--zones", "--first", "--last")
def _backfill(spark: SparkSession, args: Namespace) -> list:
    """Create a warehouse and load a range of months; run it again to resume.

    A new warehouse drops half of the rows in each file unless overridden with --drop.
    """
    warehouse = Warehouse(spark, args.warehouse)
    zones_df = scan_zone_lookup(spark, args.zones)
    return loading.backfill(
        warehouse, args.source, zones_df, args.first, args.last, args.drop, args.seed
    )


@_command("next-month", *_LOAD_ARGS)
def _next_month(spark: SparkSession, args: Namespace) -> list:
    """Load the month after the latest loaded month."""
    warehouse = _open_existing_warehouse(spark, args)
    return [loading.load_next_month(warehouse, args.source, args.drop, args.seed)]


@_command("catch-up", *_LOAD_ARGS)
def _catch_up(spark: SparkSession, args: Namespace) -> list:
    """Load consecutive months until the next month has no source file."""
    return loading.catch_up(
        _open_existing_warehouse(spark, args), args.source, args.drop, args.seed
    )


@_command("load", *_LOAD_ARGS, "months")
def _load(spark: SparkSession, args: Namespace) -> list:
    """Load or overwrite the given months, such as reissued ones or those after a gap."""
    warehouse = _open_existing_warehouse(spark, args)
    return loading.load_months(
        warehouse, args.source, args.months, args.drop, args.seed
    )


@_command("merge-late", "--warehouse", "--source")
def _merge_late(spark: SparkSession, args: Namespace) -> list:
    """Merge trips delivered in another month's file into their pickup month."""
    warehouse = _open_existing_warehouse(spark, args)
    warehouse.require_whole()
    first_pending = loading.get_next_month_to_load(warehouse)
    months = [
        month
        for month in list_delivered_months(spark, args.source)
        if month < first_pending
    ]
    return corrections.merge_late_trips(
        warehouse, scan_trip_months(spark, args.source, months)
    )


@_command("update-zones", "--warehouse", "--updates")
def _update_zones(spark: SparkSession, args: Namespace) -> list:
    """Apply zone updates, then replay quarantined trips whose zones are now known."""
    warehouse = _open_existing_warehouse(spark, args)
    updates_df = spark.read.schema(schemas.ZONE_UPDATES).parquet(args.updates)
    corrections.update_zones(warehouse, updates_df)
    return corrections.replay_quarantine(warehouse)


@_command("stream", "--warehouse", "--inbox", "--progress", "--every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream raw trips into an existing warehouse as their files arrive."""
    raw_df = read_inbox(spark, args.inbox, schemas.RAW_TRIPS)
    warehouse = _open_existing_warehouse(spark, args)
    supervise(start_trip_load(raw_df, args.progress, warehouse, args.every))


@_command("verify", "--warehouse")
def _verify(spark: SparkSession, args: Namespace) -> list:
    """Check all primary and foreign keys; fail if any is violated."""
    _open_existing_warehouse(spark, args).verify()
    return ["all keys are sound"]


@_command("report", "--warehouse", "report", *_OUTPUT_ARGS)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report revenue by time or place, or summarize trips by payment type."""
    warehouse = _open_existing_warehouse(spark, args)
    warehouse.require_whole()
    return revenue.STORED_REPORTS[args.report](warehouse.tables())


@_command("sql", "--warehouse", "query", *_OUTPUT_ARGS)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the star schema."""
    return _open_existing_warehouse(spark, args).sql(args.query)


@_command("route", "--warehouse", "zone_ids", *_OUTPUT_ARGS)
def _route(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the average trip duration and price between two zones."""
    return estimates.single_route_estimate(
        _open_existing_warehouse(spark, args), *args.zone_ids
    )


@_command("merge-history", "--warehouse", "history")
def _merge_history(spark: SparkSession, args: Namespace) -> list:
    """Refresh the stored route statistics so estimates can avoid scanning the fact table."""
    return RouteHistory(spark, args.history).refresh(
        _open_existing_warehouse(spark, args)
    )


def _update_gazetteer(
    requests_df: DataFrame, args: Namespace
) -> geocoding.GeocodingRun:
    gazetteer = geocoding.gazetteer_table(requests_df.sparkSession, args.gazetteer)
    fetcher = geocoding.make_http_fetcher(
        args.geocoder_url, _read_env_vars(_GEOCODER_VARIABLES)
    )
    return geocoding.geocode_new_addresses(
        requests_df, gazetteer, geocoding.make_retrying_geocoder(fetcher)
    )


def _compute_estimates(requests_df: DataFrame, args: Namespace) -> DataFrame:
    spark = requests_df.sparkSession
    warehouse = _open_existing_warehouse(spark, args)
    if args.history:
        history = RouteHistory(spark, args.history)
        if outdated_months := history.outdated_months(warehouse):
            raise SystemExit(
                f"{len(outdated_months)} months have changed; run merge-history first"
            )
        averages_df = history.averages()
    else:
        averages_df = compute_route_averages(warehouse.trips(dates=False))
    if args.geocoder_url:
        _update_gazetteer(requests_df, args)
    gazetteer_df = spark.read.schema(schemas.GAZETTEER).parquet(args.gazetteer)
    estimate_fn = (
        estimates.estimate_trips_tolerantly
        if args.tolerant
        else estimates.estimate_trips
    )
    return estimate_fn(
        requests_df, gazetteer_df, scan_zone_shapes(spark, args.shapes), averages_df
    )


@_command("estimate", *_ESTIMATE_ARGS, "--requests", *_OUTPUT_ARGS)
def _estimate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate duration and price for a table of trip requests."""
    return _compute_estimates(
        spark.read.schema(schemas.TRIP_REQUESTS).parquet(args.requests), args
    )


@_command("quote", *_ESTIMATE_ARGS, "addresses", *_OUTPUT_ARGS)
def _quote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate duration and price for a trip between two addresses."""
    request = (1, *args.addresses, None, None)
    return _compute_estimates(
        create_local_df(spark, [request], schemas.TRIP_REQUESTS), args
    )


@_command("geocode", "--requests", "--gazetteer", "--geocoder-url", *_OUTPUT_ARGS)
def _geocode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Geocode new addresses using TRIPMART_GEOCODER_KEY and list any that remain unresolved."""
    if not args.geocoder_url:
        raise SystemExit("geocode needs --geocoder-url")
    requests_df = spark.read.schema(schemas.TRIP_REQUESTS).parquet(args.requests)
    return _update_gazetteer(requests_df, args).unanswered()


def _database(spark: SparkSession, args: Namespace) -> Database:
    return Database(
        spark, args.jdbc_url, _read_env_vars(_DATABASE_VARIABLES), args.connections
    )


@_command("publish", *_DATABASE_ARGS, *_OUTPUT_ARGS)
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish new and changed months over JDBC using TRIPMART_DB_USER and TRIPMART_DB_PASSWORD."""
    publishing.publish(_open_existing_warehouse(spark, args), _database(spark, args))
    return publishing.published_figures(_database(spark, args))


@_command("import", *_DATABASE_ARGS, "--drop", "--seed")
def _import(spark: SparkSession, args: Namespace) -> list:
    """Import a database's star schema into a warehouse; pass --drop if its data was sampled."""
    warehouse = Warehouse(spark, args.warehouse)
    database = _database(spark, args)
    sampling = UNSAMPLED.overridden(args.drop, args.seed)
    row_counts = importing.import_warehouse(
        database, warehouse, args.connections, sampling
    )
    return [f"{name}: {count} rows" for name, count in row_counts.items()]


@_command("audit-export", "export", "--prefix", *_OUTPUT_ARGS)
def _audit_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the key violations of an exported star schema."""
    return repair.audit_keys(read_export(spark, args.export, args.prefix))


@_command("repair-export", "export", "target", "--prefix", *_OUTPUT_ARGS)
def _repair_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of an exported star schema with key violations fixed, and list the changes."""
    return repair.repair_keys(read_export(spark, args.export, args.prefix), args.target)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public plan functions, keyed by name."""
    modules = [
        importlib.import_module(f"tripmart.plans.{name}") for name in _PLAN_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@_command("plan", "plan", "data_dir", *_OUTPUT_ARGS)
def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in plan on a dataset directory."""
    plans = all_plans()
    if args.plan not in plans:
        raise SystemExit(
            f"no plan is named {args.plan}; choose from {', '.join(sorted(plans))}"
        )
    return plans[args.plan](spark, args.data_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripmart", description="Taxi trip warehouse and estimator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _print_all_rows(df: DataFrame) -> None:
    arrow_table = df.limit(_MAX_PRINTED_ROWS + 1).toArrow()
    if len(arrow_table) > _MAX_PRINTED_ROWS:
        raise SystemExit(
            "the result is too long to print; use --output, or --show for a part"
        )
    df.sparkSession.createDataFrame(arrow_table, df.schema).show(
        len(arrow_table), truncate=False
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result or write it to Parquet."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    result = args.handler(spark or build_session(), args)
    if not isinstance(result, DataFrame):
        for line in result or []:
            print(line)
    elif args.output:
        result.write.parquet(args.output)
    elif args.show is not None:
        result.show(args.show, truncate=False)
    else:
        _print_all_rows(result)
