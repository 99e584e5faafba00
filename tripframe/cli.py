"""Harvest flights, load the result files and search them for weekend trips."""

import argparse
import inspect
import json
import os
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripframe.config import (
    DEFAULT_HARVEST,
    DEFAULT_SEARCH,
    LOWCOST_NAMES,
    HarvestSettings,
    Market,
    SearchSettings,
    Service,
    Span,
)
from tripframe.jobs.harvesting import harvest_live, harvest_trips, routes_folder
from tripframe.jobs.landing import LandingZone
from tripframe.jobs.repricing import reprice
from tripframe.jobs.retiring import RouteStore
from tripframe.jobs.searching import ItineraryTable
from tripframe.operators.itineraries import weekend_itineraries
from tripframe.operators.trips import (
    invalid_dates,
    create_single_trip,
    filter_trips_by_dates,
)
from tripframe.plans.catalog import discover_plans
from tripframe.scaling.joins import build_semi_join_filter
from tripframe.schemas import RecordSchemas
from tripframe.session import build_session
from tripframe.sources.responses import read_landed_responses
from tripframe.sources.route_files import stream_lines
from tripframe.sources.tables import read_table
from tripframe.sources.views import publish_table_view
from tripframe.streaming.job import BATCH_BYTES
from tripframe.streaming.routes import RouteLoader

_RECORD_KINDS = ("flight", "airport", "airline")


def service_from_environment(
    name: str, environment: Mapping[str, str], **limits: int
) -> Service:
    """Build a Service from TRIPFRAME_<name>_HOST and JSON credentials in _PARAMS and _HEADERS."""
    prefix = f"TRIPFRAME_{name}"
    if f"{prefix}_HOST" not in environment:
        raise SystemExit(f"a live harvest needs {prefix}_HOST")
    return Service(
        environment[f"{prefix}_HOST"],
        params=json.loads(environment.get(f"{prefix}_PARAMS", "{}")),
        headers=json.loads(environment.get(f"{prefix}_HEADERS", "{}")),
        **limits,
    )


def _read_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    trips = read_table(spark, args.data, "trips")
    if args.dates:
        return filter_trips_by_dates(trips, *args.dates)
    return trips.where(col("trip_id").isin(args.trips)) if args.trips else trips


def _build_record_schemas(args: argparse.Namespace) -> RecordSchemas:
    ddl_by_kind = {kind: getattr(args, f"{kind}_keys") for kind in _RECORD_KINDS}
    try:
        extra_schemas = {
            kind: StructType.fromDDL(ddl) for kind, ddl in ddl_by_kind.items() if ddl
        }
        schemas = RecordSchemas().with_further_keys(**extra_schemas)
    except (ParseException, ValueError) as error:
        raise SystemExit(str(error)) from error
    return schemas.with_every_key() if args.every_key else schemas


def _build_service(name: str, args: argparse.Namespace) -> Service:
    limits = {"tasks": args.calls, "calls_per_save": args.calls_per_save}
    return service_from_environment(name, os.environ, **limits)


def _harvest(args: argparse.Namespace) -> None:
    services = {}
    if args.live:
        services = {
            "schedules": _build_service("SCHEDULES", args),
            "quotes": _build_service("QUOTES", args),
        }
    scope = tuple(args.homes), Span(*args.hours), Market(*args.market)
    options = {"stop_at_bad_flight": not args.skip_bad_flights}

    spark = build_session()
    settings = HarvestSettings(*scope, _build_record_schemas(args), **services)
    if args.dates and (
        invalid := invalid_dates(create_single_trip(spark, *args.dates)).first()
    ):
        raise SystemExit(f"{invalid.bad_value!r} is no date like 2025-06-13")
    if args.live:
        landing = LandingZone(spark, args.data, settings)
        if args.dates:
            trips = landing.add_trip(*args.dates)
            print(f"if this run stops, resume it with --trips {trips.first().trip_id}")
        else:
            trips = _read_trips(spark, args)
        result = harvest_live(
            trips, landing, args.out, retry_failed=args.retry_failed, **options
        )
    else:
        trips = _read_trips(spark, args)
        responses = read_landed_responses(spark, args.data).transform(
            build_semi_join_filter(trips, "trip_id")
        )
        result = harvest_trips(trips, responses, args.out, settings, **options)
    out_dir = args.out.rstrip("/")
    print(f"{result.routes.count()} routes appended to {routes_folder(out_dir)}")
    for name, report in result.reports.items():
        print(f"{report.count()} rows reported in {out_dir}/{name}")


def _load(args: argparse.Namespace) -> None:
    spark = build_session()
    loader = RouteLoader(spark, args.table, _build_record_schemas(args))
    loader.start(
        stream_lines(spark, args.files, BATCH_BYTES), args.every
    ).awaitTermination()
    route_count = loader.table.routes().count()
    rejected_count = loader.table.quarantine().count()
    print(
        f"{args.table} holds {route_count} routes and {rejected_count} rejected lines"
    )


def _reprice(args: argparse.Namespace) -> None:
    spark = build_session()
    routes = RouteLoader(spark, args.table, _build_record_schemas(args)).result()
    settings = HarvestSettings(
        market=Market(*args.market), quotes=_build_service("QUOTES", args)
    )
    result, failed_requests = reprice(routes, args.out, settings)
    print(
        f"{result.where('repriced').count()} of {result.count()} routes repriced in {args.out}"
    )
    print(f"{failed_requests.count()} requests failed")


def _retire(args: argparse.Namespace) -> None:
    spark = build_session()
    store = RouteStore(spark, args.store, _build_record_schemas(args))
    if args.add:
        store.add(RouteLoader(spark, args.add, _build_record_schemas(args)).result())
    print(f"{store.retire(args.before)} harvests retired")
    print(
        f"{store.live().count()} routes are live and {store.archive().count()} archived"
    )
    for folder in store.outdated_folders():
        print(f"no longer read: {folder}")


def _search(args: argparse.Namespace) -> None:
    if (args.view or args.new) and not args.append_to:
        raise SystemExit("--view and --new need an itinerary table: add --append-to")
    spark = build_session()
    if args.store:
        routes = RouteStore(spark, args.table).live()
    else:
        routes = RouteLoader(spark, args.table).result()
    if args.harvests:
        routes = routes.where(col("harvest_id").isin(args.harvests))
    if args.priced:
        routes = routes.dropna(subset="minFare")
    lowcost_names = (
        spark.read.text(args.lowcost).toDF("lowcost_name")
        if args.lowcost
        else LOWCOST_NAMES
    )
    settings = SearchSettings(
        Span(*args.outbound_hours),
        Span(*args.inbound_hours),
        carriers=args.carriers and tuple(args.carriers),
    )
    if args.append_to:
        table = ItineraryTable(spark, args.append_to)
        routes_to_search = table.unsearched(routes) if args.new else routes
        itineraries = table.cheapest_first(
            table.append_search(routes_to_search, lowcost_names, settings)
        )
        if args.view:
            publish_table_view(spark, table.path, args.view)
    else:
        itineraries = weekend_itineraries(routes, lowcost_names, settings)
    leg_columns = [
        "flight_id",
        "departureTime",
        "inbound_flight_id",
        "inbound_departureTime",
    ]
    summary = itineraries.select(
        "min_total_fare", "departureAirportFsCode", "arrival_city", *leg_columns
    )
    summary.show(args.show, truncate=False)


def _query(args: argparse.Namespace) -> None:
    plan = discover_plans()[args.name]
    accepts_out_dir = "out_dir" in inspect.signature(plan).parameters
    result = plan(
        build_session(), args.data, **({"out_dir": args.out} if accepts_out_dir else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show)


def _list(_: argparse.Namespace) -> None:
    for name, plan in discover_plans().items():
        print(f"{name:31} {inspect.getdoc(plan).splitlines()[0]}")


def _add_range_option(
    parser: argparse.ArgumentParser, option: str, default: Span
) -> None:
    help_text = f"default: {default.first} {default.last}"
    parser.add_argument(
        option,
        nargs=2,
        type=int,
        default=default,
        metavar=("FIRST", "LAST"),
        help=help_text,
    )


def _add_api_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--calls", type=int, default=4, help="live calls in flight at most"
    )
    parser.add_argument(
        "--calls-per-save",
        type=int,
        default=500,
        help="about the most calls that a stop loses",
    )
    metavars = ("COUNTRY", "CURRENCY", "LOCALE")
    parser.add_argument(
        "--market", nargs=3, default=DEFAULT_HARVEST.market, metavar=metavars
    )


def _add_further_keys(parser: argparse.ArgumentParser) -> None:
    for kind in _RECORD_KINDS:
        help_text = (
            f"further {kind} keys to keep, such as 'rating double, active boolean'"
        )
        parser.add_argument(f"--{kind}-keys", metavar="KEYS", help=help_text)
    parser.add_argument(
        "--every-key", action="store_true", help="keep all unnamed keys as well"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    harvest = subparsers.add_parser(
        "harvest", help="turn trips into result files of routes"
    )
    harvest.set_defaults(run=_harvest)
    harvest.add_argument(
        "--data", required=True, help="the folder of the trips and responses"
    )
    harvest.add_argument(
        "--out", required=True, help="the folder for result files and reports"
    )
    trip_filter = harvest.add_mutually_exclusive_group()
    trip_filter.add_argument(
        "--dates",
        nargs=2,
        metavar=("OUTBOUND", "INBOUND"),
        help="the stored trips for these dates or, with --live, a new one",
    )
    trip_filter.add_argument(
        "--trips", nargs="+", type=int, metavar="ID", help="default: all stored"
    )
    harvest.add_argument(
        "--live", action="store_true", help="first make all open requests"
    )
    harvest.add_argument(
        "--retry-failed", action="store_true", help="make failed calls again"
    )
    harvest.add_argument(
        "--skip-bad-flights", action="store_true", help="and don't stop the trip"
    )
    harvest.add_argument(
        "--homes", nargs="+", default=DEFAULT_HARVEST.homes, metavar="CODE"
    )
    _add_range_option(harvest, "--hours", DEFAULT_HARVEST.hours)
    _add_api_options(harvest)
    _add_further_keys(harvest)

    load = subparsers.add_parser(
        "load", help="load new result files into a route table"
    )
    load.set_defaults(run=_load)
    load.add_argument("files", help="the folder of the result files")
    load.add_argument("table", help="the folder of the route table")
    load.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    _add_further_keys(load)

    repricing = subparsers.add_parser(
        "reprice", help="ask for the fares of a route table again"
    )
    repricing.set_defaults(run=_reprice)
    repricing.add_argument("table", help="the folder of the route table")
    repricing.add_argument(
        "out", help="the folder for the repriced routes, replies and failures"
    )
    _add_api_options(repricing)
    _add_further_keys(repricing)

    retire = subparsers.add_parser("retire", help="move flown harvests to an archive")
    retire.set_defaults(run=_retire)
    retire.add_argument("store", help="the folder of the live routes and their archive")
    retire.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="DATE"
    )
    retire.add_argument(
        "--add", metavar="TABLE", help="first take in a route table's new routes"
    )
    _add_further_keys(retire)

    search = subparsers.add_parser(
        "search", help="search a route table for weekend trips"
    )
    search.set_defaults(run=_search)
    search.add_argument("table", help="the folder of the route table")
    search.add_argument(
        "--store", action="store_true", help="the folder is one that retire keeps"
    )
    search.add_argument("--append-to", metavar="FOLDER", help="an itinerary table")
    search.add_argument(
        "--new", action="store_true", help="skip the harvests that it already has"
    )
    search.add_argument(
        "--view", metavar="NAME", help="a catalog view of it for the next 48 hours"
    )
    search.add_argument(
        "--harvests", nargs="+", type=int, metavar="ID", help="default: all"
    )
    search.add_argument("--carriers", nargs="+", metavar="NAME", help="default: all")
    search.add_argument(
        "--priced", action="store_true", help="leave out routes without a fare"
    )
    search.add_argument(
        "--lowcost", metavar="FILE", help="lower-case airline names, one per line"
    )
    search.add_argument("--show", type=int, default=20, metavar="ROWS")
    _add_range_option(search, "--outbound-hours", DEFAULT_SEARCH.outbound_hours)
    _add_range_option(search, "--inbound-hours", DEFAULT_SEARCH.inbound_hours)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(run=_query)
    query.add_argument(
        "name", choices=discover_plans(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="the folder of the input tables")
    query.add_argument(
        "--out", help="the folder for the tables that the query maintains"
    )
    query.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    query.add_argument("--show", type=int, default=20, metavar="ROWS")

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)
