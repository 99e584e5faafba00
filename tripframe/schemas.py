"""Schema definitions for the service records and the tables built from them."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
VOID = NullType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Merge `schemas`, then `fields`. A duplicate name keeps its first position and last type."""
    types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def prefix_fields(schema: StructType, prefix: str) -> StructType:
    """Return the schema with `prefix` prepended to every field name."""
    return build_schema(**{prefix + field.name: field.dataType for field in schema})


def only(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


# The service returns flight times as strings. They are parsed in a separate step so that a
# malformed timestamp invalidates one flight rather than the whole response.
FLIGHT = build_schema(
    carrierFsCode=STRING,
    flightNumber=STRING,
    departureAirportFsCode=STRING,
    arrivalAirportFsCode=STRING,
    stops=LONG,
    arrivalTerminal=STRING,
    departureTime=STRING,
    arrivalTime=STRING,
    flightEquipmentIataCode=STRING,
    isCodeshare=BOOLEAN,
    isWetlease=BOOLEAN,
    serviceType=STRING,
    serviceClasses=STRINGS,
    trafficRestrictions=STRINGS,
    codeshares=STRINGS,
    wetleaseOperatorFsCode=STRING,
    referenceCode=STRING,
)
AIRPORT_DETAILS = build_schema(
    name=STRING, city=STRING, countryName=STRING, latitude=DOUBLE, longitude=DOUBLE
)
AIRPORT = build_schema(build_schema(fs=STRING), AIRPORT_DETAILS)
AIRLINE = build_schema(fs=STRING, name=STRING)

# JSON fields not declared in the schema, stored as key-value pairs with JSON-encoded values.
EXTRA_FIELDS = build_schema(
    further_keys=ArrayType(build_schema(key=STRING, value=STRING))
)
(FURTHER_KEYS,) = EXTRA_FIELDS

# Lowercase names of the columns that harvesting and loading add alongside a record's fields.
_RESERVED_REFERENCE_COLUMNS = frozenset({"trip_id", "call", "pos"})
_RESERVED_FLIGHT_COLUMNS = _RESERVED_REFERENCE_COLUMNS | frozenset(
    "arrival_call batch carrier_call departure_call departure_text direction document fare_date"
    " fetchedat file_id file_path fingerprint harvest_id key_rows lane line_text minfare place"
    " problems quote reject_reason response_id route_id stop verdict".split()
)


@dataclass(frozen=True)
class RecordSchemas:
    """The schemas used to read flight, airport and airline records.

    `with_further_keys` propagates additional service fields through harvesting and loading as typed
    columns. `with_every_key` also preserves all undeclared fields.
    """

    flight: StructType = FLIGHT
    airport: StructType = AIRPORT
    airline: StructType = AIRLINE

    def with_further_keys(self, **extra_schemas: StructType) -> "RecordSchemas":
        """Return a copy with extra fields, for example `airport=build_schema(elevationFeet=LONG)`.

        Flight fields are not prefixed; on a name collision, the prefixed airport or airline field
        takes precedence. Existing fields are unchanged. A new name must be a valid identifier and
        must not match another field or a reserved column, ignoring case.
        """
        extended = {}
        for kind, extra_schema in extra_schemas.items():
            base_schema = getattr(self, kind)
            new_fields = [
                field for field in extra_schema if field.name not in base_schema.names
            ]
            reserved = (
                _RESERVED_FLIGHT_COLUMNS
                if kind == "flight"
                else _RESERVED_REFERENCE_COLUMNS
            )
            used_names = {name.lower() for name in base_schema.names} | reserved
            for field in new_fields:
                if not field.name.isidentifier() or field.name.lower() in used_names:
                    raise ValueError(
                        f"the {kind} key {field.name!r} cannot be a column of its own"
                    )
                used_names.add(field.name.lower())
            extended[kind] = build_schema(base_schema, StructType(new_fields))
        return replace(self, **extended)

    def with_every_key(self) -> "RecordSchemas":
        """Return a copy that preserves undeclared fields of any type in FURTHER_KEYS arrays.

        They are written as separate keys in result files, and loaded as one array per route.
        """
        return self.with_further_keys(
            flight=EXTRA_FIELDS, airport=EXTRA_FIELDS, airline=EXTRA_FIELDS
        )

    @property
    def route(self) -> StructType:
        """The schema of a flight with its fare, direction, airports, airline and fetch time."""
        return build_schema(
            self.flight,
            build_schema(minFare=DOUBLE, direction=STRING),
            prefix_fields(self.airport, "departure_"),
            prefix_fields(self.airport, "arrival_"),
            prefix_fields(self.airline, "carrier_"),
            departureTime=TIMESTAMP_NTZ,
            arrivalTime=TIMESTAMP_NTZ,
            fetchedAt=TIMESTAMP_NTZ,
        )


DEFAULT_RECORD_SCHEMAS = RecordSchemas()
ROUTE = DEFAULT_RECORD_SCHEMAS.route
ROUTE_IDS = build_schema(route_id=LONG, harvest_id=LONG)

_LEG_AIRPORTS = build_schema(
    build_schema(flight_id=STRING, departureAirportFsCode=STRING),
    prefix_fields(AIRPORT_DETAILS, "departure_"),
    build_schema(arrivalAirportFsCode=STRING),
    prefix_fields(AIRPORT_DETAILS, "arrival_"),
)
_LEG_FLIGHT = build_schema(
    departureDate=DATE,
    departureTime=STRING,
    departureHour=LONG,
    arrivalTime=TIMESTAMP_NTZ,
    flightNumber=STRING,
    carrierFsCode=STRING,
    carrier_name=STRING,
    is_lowcost=STRING,
    direction=STRING,
    minFare=DOUBLE,
)
LEG = build_schema(_LEG_AIRPORTS, _LEG_FLIGHT)
ITINERARY = build_schema(
    build_schema(harvest_id=LONG),
    _LEG_AIRPORTS,
    build_schema(arrival_city_lat_lon=STRING),
    _LEG_FLIGHT,
    prefix_fields(LEG, "inbound_"),
    min_total_fare=LONG,
    outbound_flights_per_day=LONG,
    inbound_flights_per_day=LONG,
    is_true_total_price=STRING,
)

_RESPONSE_IDS = build_schema(response_id=LONG, trip_id=LONG)
_MARKET = build_schema(country=STRING, currency=STRING, locale=STRING)
_ROUTE_DAY = build_schema(origin=STRING, dest=STRING, flight_date=DATE)
FETCH_RESULT = build_schema(body=STRING, error_text=STRING, received_at=TIMESTAMP_NTZ)

TABLE_SCHEMAS = {
    "trips": build_schema(
        trip_id=LONG,
        outbound_date=STRING,
        inbound_date=STRING,
        started_at=TIMESTAMP_NTZ,
    ),
    "departure_responses": build_schema(
        _RESPONSE_IDS,
        build_schema(origin=STRING, flight_date=DATE, hour_of_day=INT),
        FETCH_RESULT,
    ),
    "route_responses": build_schema(_RESPONSE_IDS, _ROUTE_DAY, FETCH_RESULT),
    "quote_responses": build_schema(_RESPONSE_IDS, _MARKET, _ROUTE_DAY, FETCH_RESULT),
    "flights": build_schema(build_schema(record_id=LONG, trip_id=LONG), FLIGHT),
    "route_lines": build_schema(line_id=LONG, file_id=LONG, line_text=STRING),
    "routes": build_schema(ROUTE_IDS, ROUTE),
    "lowcost_names": build_schema(lowcost_name=STRING),
}
