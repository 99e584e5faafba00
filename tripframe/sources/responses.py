"""Read landed service responses and decode their bodies.

An invalid response never raises. It is tagged with a `failure` and yields no flights or fare.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_size, col, get, lit, posexplode, when
from pyspark.sql.types import ArrayType, StructType

from tripframe.functions.documents import json_number, parse_json_object
from tripframe.functions.urls import DEPARTURES_PATH, QUOTE_PATH, ROUTE_PATH
from tripframe.schemas import DOUBLE, TABLE_SCHEMAS, build_schema
from tripframe.sources.tables import empty_table, read_table


class RequestKind(NamedTuple):
    """A request type with its landing table, key columns and URL path."""

    name: str
    table: str
    keys: tuple[str, ...]
    path: str


DEPARTURES = RequestKind(
    "departures",
    "departure_responses",
    ("trip_id", "origin", "flight_date", "hour_of_day"),
    DEPARTURES_PATH,
)
ROUTE_SCHEDULE = RequestKind(
    "route", "route_responses", ("trip_id", "origin", "dest", "flight_date"), ROUTE_PATH
)
QUOTE = RequestKind(
    "quote",
    "quote_responses",
    ("trip_id", "country", "currency", "locale", "origin", "dest", "flight_date"),
    QUOTE_PATH,
)
REQUEST_KINDS = (DEPARTURES, ROUTE_SCHEDULE, QUOTE)

QUOTE_FAILURES = ("no_body", "bad_json", "no_price")

_EMPTY_SCHEMA = build_schema()
_QUOTE_BODY_SCHEMA = build_schema(Quotes=ArrayType(build_schema(MinPrice=DOUBLE)))


class Landed(NamedTuple):
    """The three tables of landed responses, in the order of REQUEST_KINDS."""

    departures: DataFrame
    routes: DataFrame
    quotes: DataFrame

    def of(self, kind: RequestKind) -> DataFrame:
        """Return the responses for the given request kind."""
        return self[REQUEST_KINDS.index(kind)]

    def where(self, condition: Column) -> "Landed":
        """Filter each table by the condition."""
        return self.transform(lambda responses: responses.where(condition))

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "Landed":
        """Apply a transformation, such as one from `build_semi_join_filter`, to each table."""
        return Landed(*map(step, self))

    def all(self) -> DataFrame:
        """Union all three tables, adding a `source` column."""
        return union_responses(dict(zip(REQUEST_KINDS, self)))


def read_landed_responses(
    spark: SparkSession, data_dir: str, kinds: Collection[RequestKind] = REQUEST_KINDS
) -> Landed:
    """Read the response tables for `kinds`. The others are treated as empty and need not exist."""

    def read_responses(kind: RequestKind) -> DataFrame:
        if kind in kinds:
            return read_table(spark, data_dir, kind.table)
        return empty_table(spark, TABLE_SCHEMAS[kind.table])

    return Landed(*map(read_responses, REQUEST_KINDS))


def read_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the departure and route responses in `data_dir`."""
    departures = read_table(spark, data_dir, DEPARTURES.table)
    return union_schedule_responses(
        departures, read_table(spark, data_dir, ROUTE_SCHEDULE.table)
    )


def union_responses(dfs_by_kind: Mapping[RequestKind, DataFrame]) -> DataFrame:
    """Union responses of several kinds, adding each row's table name as `source`."""
    tagged_dfs = [
        df.withColumn("source", lit(kind.table)) for kind, df in dfs_by_kind.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def union_schedule_responses(departures: DataFrame, routes: DataFrame) -> DataFrame:
    """Union the departure and route responses, adding a `source` column."""
    return union_responses({DEPARTURES: departures, ROUTE_SCHEDULE: routes})


def decode_schedules(
    responses: DataFrame, flight: StructType = _EMPTY_SCHEMA, **appendix: StructType
) -> DataFrame:
    """Replace `body` with a `flights` array, the requested appendix arrays and `failure`.

    Only fields in the `flight` and `appendix` (airports, airlines) schemas are parsed, so pass
    minimal schemas. `failure` is 'no_body', 'bad_json', 'no_flights' or null. The appendix is
    parsed even if the response has no flights.
    """
    array_types = {name: ArrayType(schema) for name, schema in appendix.items()}
    schema = build_schema(
        scheduledFlights=ArrayType(flight), appendix=build_schema(**array_types)
    )
    flights = col("document.scheduledFlights")
    return _decode_body(
        responses,
        schema,
        flights=flights,
        **{name: col(f"document.appendix.{name}") for name in array_types},
        failure=_parse_failure_reason().when(flights.isNull(), "no_flights"),
    )


def decode_quotes(responses: DataFrame) -> DataFrame:
    """Replace `body` with `quote_count`, `minFare`, `lowest_price` and `failure`.

    `minFare` is the price of the first quote, even if a later one is cheaper. `quote_count` is null
    if the quotes array is missing. `failure` is 'no_body', 'bad_json', 'no_price' or null. A
    response with no quotes is valid and is not marked as a failure.
    """
    quotes = col("document.Quotes")
    first_price = json_number(get(quotes, 0)["MinPrice"])
    return _decode_body(
        responses,
        _QUOTE_BODY_SCHEMA,
        quote_count=array_size(quotes),
        minFare=first_price,
        lowest_price=array_min(F.transform(quotes["MinPrice"], json_number)),
        failure=_parse_failure_reason().when(
            (array_size(quotes) > 0) & first_price.isNull(), "no_price"
        ),
    )


def _decode_body(
    responses: DataFrame, schema: StructType, **columns: Column
) -> DataFrame:
    return (
        responses.withColumn("has_body", col("body").isNotNull())
        .withColumn("document", parse_json_object("body", schema))
        .withColumns(columns)
        .drop("body", "has_body", "document")
    )


def _parse_failure_reason() -> Column:
    return when(~col("has_body"), "no_body").when(col("document").isNull(), "bad_json")


def explode_list(df: DataFrame, array_column: str, *keep_columns: str) -> DataFrame:
    """Explode an array of structs into rows of `keep_columns`, 0-based `pos` and struct fields."""
    exploded = df.select(
        *keep_columns, posexplode(array_column).alias("pos", "element")
    )
    return exploded.select(*keep_columns, "pos", "element.*")
