"""Builders for small input tables. All flights, airports, airlines and fares are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripframe.config import DEFAULT_MARKET, HOME_AIRPORTS
from tripframe.schemas import AIRLINE, AIRPORT, LONG, TABLE_SCHEMAS, build_schema
from tripframe.sources.responses import REQUEST_KINDS, Landed
from tripframe.sources.tables import table_path

SCHEMAS = TABLE_SCHEMAS | {
    "airport_records": build_schema(build_schema(record_id=LONG), AIRPORT),
    "airline_records": build_schema(build_schema(record_id=LONG), AIRLINE),
}
FRIDAY = date(2025, 6, 13)
SUNDAY = date(2025, 6, 15)
REQUESTED_AT = datetime(2025, 5, 1, 12)


def _to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. IDs default to the 1-based row number."""
    schema = SCHEMAS[name]
    rows_with_ids = [
        {schema.names[0]: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Append one Parquet file to each named table in `data_dir` and return the directory."""
    for name, rows in tables.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        # Write and then rename, so that a running stream never sees a partial file.
        pq.write_table(_to_arrow_table(name, rows), path / "_pending")
        (path / "_pending").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_landed_responses(
    spark: SparkSession, departures=(), routes=(), quotes=()
) -> Landed:
    rows_by_kind = zip(REQUEST_KINDS, (departures, routes, quotes))
    return Landed(*(table(spark, kind.table, rows) for kind, rows in rows_by_kind))


def at(day: date, time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def trip(
    outbound: str | None = str(FRIDAY), inbound: str | None = str(SUNDAY), **fields
) -> dict:
    return {
        "outbound_date": outbound,
        "inbound_date": inbound,
        "started_at": REQUESTED_AT,
    } | fields


def airport(code: str, **fields) -> dict:
    details = {
        "name": f"{code} Airport",
        "city": f"{code} City",
        "countryName": "Somewhere",
    }
    return {"fs": code, **details, "latitude": 50.0, "longitude": 5.0} | fields


def airline(code: str = "Z9", name: str | None = "Zephyrhop") -> dict:
    return {"fs": code, "name": name}


def flight(origin: str | None, dest: str | None, leaves: datetime, **fields) -> dict:
    """Build a two-hour flight record in the schedule service's format."""
    return {
        "carrierFsCode": "Z9",
        "flightNumber": "100",
        "departureAirportFsCode": origin,
        "arrivalAirportFsCode": dest,
        "departureTime": leaves.isoformat(timespec="milliseconds"),
        "arrivalTime": (leaves + timedelta(hours=2)).isoformat(timespec="milliseconds"),
    } | fields


def route(
    origin: str, dest: str, leaves: datetime, fare: float | None = 30.0, **fields
) -> dict:
    """Build a loaded route row for harvest 1. It is outbound if `origin` is a home airport."""
    times = {"departureTime": leaves, "arrivalTime": leaves + timedelta(hours=2)}
    return {
        "harvest_id": 1,
        **flight(origin, dest, leaves, **times),
        "minFare": fare,
        "direction": "outbound" if origin in HOME_AIRPORTS else "inbound",
        **with_prefix("departure_", airport(origin)),
        **with_prefix("arrival_", airport(dest)),
        **with_prefix("carrier_", airline()),
        "fetchedAt": REQUESTED_AT,
    } | fields


def with_prefix(prefix: str, fields: Mapping) -> dict:
    return {prefix + name: value for name, value in fields.items()}


def route_line(route_row: Mapping, **fields) -> str:
    """Serialize a `route` as a result file JSON line. `fields` overrides keys; None drops them."""
    record = {
        name: value for name, value in route_row.items() if not name.endswith("_id")
    }
    for name in ("departureTime", "arrivalTime"):
        record[name] = record[name] and record[name].isoformat(timespec="milliseconds")
    fare = record["minFare"]
    record["minFare"] = "NaN" if fare is None or fare != fare else fare
    record["fetchedAt"] = str(record["fetchedAt"])
    return json.dumps(
        {key: value for key, value in (record | fields).items() if value is not None}
    )


def schedule_body(flights: Sequence[Mapping], airports=None, airlines=None) -> str:
    """Build a schedule response body.

    By default, the appendix lists every airport the flights use and the default airline.
    """
    if airports is None:
        codes = [
            record[f"{side}AirportFsCode"]
            for record in flights
            for side in ("departure", "arrival")
        ]
        airports = [airport(code) for code in dict.fromkeys(codes)]
    appendix = {
        "airports": airports,
        "airlines": [airline()] if airlines is None else airlines,
    }
    return json.dumps({"scheduledFlights": flights, "appendix": appendix})


def quote_body(*prices) -> str:
    return json.dumps({"Quotes": [{"MinPrice": price} for price in prices]})


def _response(body: str | None, fields: Mapping, **request) -> dict:
    outcome = {"body": body, "error_text": "timeout" if body is None else None}
    return {"trip_id": 1, **request, **outcome, "received_at": REQUESTED_AT, **fields}


def departure_response(origin: str, hour: int, body: str | None, **fields) -> dict:
    return _response(body, fields, origin=origin, flight_date=FRIDAY, hour_of_day=hour)


def route_response(origin: str, dest: str, body: str | None, **fields) -> dict:
    return _response(body, fields, origin=origin, dest=dest, flight_date=SUNDAY)


def quote_response(
    origin: str, dest: str, day: date, body: str | None, **fields
) -> dict:
    market = DEFAULT_MARKET._asdict()
    return _response(body, fields, **market, origin=origin, dest=dest, flight_date=day)
