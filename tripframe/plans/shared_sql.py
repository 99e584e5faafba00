"""DuckDB SQL expression builders and CTEs shared by the reference queries."""

HOME_AIRPORTS_ARRAY = "['STN', 'LTN', 'LGW', 'LCY', 'LHR', 'SEN']"
MARKET_FILTER = "country = 'UK' AND currency = 'GBP' AND locale = 'en-UK'"
SCHEDULE_HOST = "https://schedules.example.invalid"

DEPARTURES_URL = f"""printf('{SCHEDULE_HOST}/v1/json/from/%s/departing/%d/%d/%d/%d',
    origin, year(flight_date), month(flight_date), day(flight_date), hour_of_day)"""
ROUTE_URL = f"""printf('{SCHEDULE_HOST}/v1/json/from/%s/to/%s/departing/%d/%d/%d',
    origin, dest, year(flight_date), month(flight_date), day(flight_date))"""
QUOTE_URL = """printf(
    'https://quotes.example.invalid/apiservices/browsequotes/v1.0/%s/%s/%s/%s-sky/%s-sky/%s',
    country, currency, locale, origin, dest, flight_date::VARCHAR)"""

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def try_parse_date(expr: str) -> str:
    """Parse a yyyy-M-d string as a date, or null if it is invalid."""
    pattern = r"\d{4}-\d{1,2}-\d{1,2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


def try_parse_timestamp(
    expr: str, pattern: str = rf"\d{{4}}-\d\d-\d\dT{_TIME_PATTERN}\.\d{{1,6}}"
) -> str:
    """Parse a timestamp matching `pattern` (default: the flight format), or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATETIME) END"


def document(expr: str) -> str:
    """Parse a string as JSON, or null if it is not a single complete object."""
    return f"CASE WHEN regexp_matches({expr}, '^\\s*[{{]') THEN try_cast({expr} AS JSON) END"


def number(json_expr: str) -> str:
    """Cast a JSON value to a double, or null if it is not a number."""
    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type({json_expr}) IN {numeric_types} THEN try_cast({json_expr} AS DOUBLE) END"


def elements(path: str) -> str:
    """Extract the JSON array elements at `path` in the `doc` column, or null if not an array."""
    return f"CASE json_type(doc, '{path}') WHEN 'ARRAY' THEN json_extract(doc, '{path}[*]') END"


def fare(expr: str) -> str:
    """Normalize a fare by converting NaN to null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def lowcost(carrier_name: str) -> str:
    """Check whether a carrier name is on the low-cost list; false for null."""
    return f"coalesce(lower({carrier_name}) IN (SELECT lowcost_name FROM lowcost_names), false)"


def yes_no(condition: str) -> str:
    """Convert a condition to 'Y' if true, otherwise 'N'."""
    return f"CASE WHEN {condition} THEN 'Y' ELSE 'N' END"


def distance_km(from_prefix: str, to_prefix: str) -> str:
    """Compute the haversine distance in km between two prefixed latitude/longitude column pairs."""
    return f"""2 * 6371 * asin(sqrt(
        pow(sin(radians({to_prefix}latitude - {from_prefix}latitude) / 2), 2)
        + cos(radians({from_prefix}latitude)) * cos(radians({to_prefix}latitude))
        * pow(sin(radians({to_prefix}longitude - {from_prefix}longitude) / 2), 2)))"""


def flight_fields(json_expr: str) -> str:
    """Extract typed flight columns from a JSON object."""

    def extract_string(key: str) -> str:
        return f"({json_expr} ->> '{key}')"

    def cast_field(key: str, sql_type: str) -> str:
        return f"try_cast({json_expr} -> '{key}' AS {sql_type}) AS {key}"

    string_fields = """carrierFsCode flightNumber departureAirportFsCode arrivalAirportFsCode serviceType
        arrivalTerminal flightEquipmentIataCode wetleaseOperatorFsCode referenceCode""".split()
    array_fields = ["serviceClasses", "trafficRestrictions", "codeshares"]
    return ", ".join(
        [f"{extract_string(key)} AS {key}" for key in string_fields]
        + [
            f"{try_parse_timestamp(extract_string(key))} AS {key}"
            for key in ("departureTime", "arrivalTime")
        ]
        + [
            cast_field("stops", "BIGINT"),
            cast_field("isCodeshare", "BOOL"),
            cast_field("isWetlease", "BOOL"),
        ]
        + [cast_field(key, "VARCHAR[]") for key in array_fields]
    )


def airport_fields(json_expr: str, prefix: str = "") -> str:
    """Extract typed airport columns from a JSON object whose keys start with `prefix`."""
    string_fields = [prefix + key for key in ("fs", "name", "city", "countryName")]
    numeric_fields = [prefix + key for key in ("latitude", "longitude")]
    return ", ".join(
        [f"({json_expr} ->> '{key}') AS {key}" for key in string_fields]
        + [f"({json_expr} ->> '{key}')::DOUBLE AS {key}" for key in numeric_fields]
    )


def airport_details(table: str, prefix: str) -> str:
    """Select a table's airport attribute columns, aliased with `prefix`."""
    column_names = ("name", "city", "countryName", "latitude", "longitude")
    return ", ".join(f"{table}.{name} AS {prefix}{name}" for name in column_names)


def flight_id(leg: str) -> str:
    """Build a route's flight ID from its carrier code, flight number and departure date."""
    return (
        f"{leg}.carrierFsCode || {leg}.flightNumber || ' ' || {leg}.departureTime::DATE"
    )


def geo_label(leg: str) -> str:
    """Format a route's arrival coordinates and city as a map label."""

    def format_coordinate(name: str) -> str:
        return f"regexp_replace(printf('%.6f', {leg}.arrival_{name}), '0{{1,5}}$', '')"

    coordinates = (
        f"{format_coordinate('latitude')} || ',' || {format_coordinate('longitude')}"
    )
    return f"{coordinates} || ' (' || {leg}.arrival_city || ')'"


TOTAL_FARE = f"(round({fare('a.minFare')}) + round({fare('b.minFare')}))::BIGINT"
EVENING_LEGS_CONDITION = """a.direction = 'outbound' AND a.arrivalAirportFsCode = b.departureAirportFsCode
    AND hour(a.departureTime) BETWEEN 17 AND 21 AND hour(b.departureTime) BETWEEN 16 AND 22"""
VALID_RETURN_CONDITION = """b.direction = 'inbound'
    AND b.departureTime::DATE - a.departureTime::DATE BETWEEN 1 AND 4"""


def pairs_with_counts_cte(routes_table: str = "routes") -> str:
    """Build the main search's `pairs` CTE, exposing the two routes as structs `a` and `b`."""
    return f"""pairs AS (
    SELECT a, b, a.route_id, b.route_id AS inbound_route_id, a.harvest_id,
        a.arrivalAirportFsCode AS destination, coalesce({TOTAL_FARE}, 0) AS min_total_fare,
        count(*) OVER (PARTITION BY a.harvest_id, day(a.departureTime),
            a.departureAirportFsCode, a.arrivalAirportFsCode) AS outbound_flights_per_day,
        count(*) OVER (PARTITION BY b.harvest_id, day(b.departureTime),
            b.departureAirportFsCode, b.arrivalAirportFsCode) AS inbound_flights_per_day,
        {yes_no("outbound_flights_per_day = 1 AND inbound_flights_per_day = 1")}
            AS is_true_total_price
    FROM {routes_table} a JOIN {routes_table} b ON a.harvest_id = b.harvest_id AND {EVENING_LEGS_CONDITION}
)"""


TRIP_DATES_CTE = f"""trip_dates AS (
    SELECT trip_id, {try_parse_date("trips.outbound_date")} AS outbound_date,
        {try_parse_date("trips.inbound_date")} AS inbound_date
    FROM trips
)"""

DEPARTURE_REQUESTS_CTE = f"""departure_requests AS (
    SELECT trip_id, origin, hour::INT AS hour_of_day, outbound_date AS flight_date,
        row_number() OVER (
            PARTITION BY trip_id ORDER BY list_position({HOME_AIRPORTS_ARRAY}, origin), hour
        )::INT AS call_no,
        {DEPARTURES_URL} AS url
    FROM trip_dates, unnest({HOME_AIRPORTS_ARRAY}) homes(origin), range(6, 24) hours(hour)
    WHERE outbound_date IS NOT NULL
)"""

SCHEDULES = f"""schedules AS (
    SELECT *, {elements("$.scheduledFlights")} AS listed,
        {elements("$.appendix.airports")} AS airports,
        {elements("$.appendix.airlines")} AS airlines,
        CASE WHEN body IS NULL THEN 'no_body' WHEN doc IS NULL THEN 'bad_json'
             WHEN listed IS NULL THEN 'no_flights' END AS failure,
        response_id = max(response_id) OVER (
            PARTITION BY source, trip_id, origin, dest, flight_date, hour_of_day) AS is_last
    FROM (
        SELECT *, {document("body")} AS doc FROM (
            SELECT DISTINCT 'departure_responses' AS source, * FROM departure_responses
            UNION ALL BY NAME SELECT DISTINCT 'route_responses' AS source, * FROM route_responses
        )
    )
), listed_flights AS (
    SELECT source, response_id, pos, trip_id, {flight_fields("flight")},
        flight ->> 'departureTime' AS departure_text
    FROM (
        SELECT source, response_id, trip_id, unnest(listed) AS flight,
            (generate_subscripts(listed, 1) - 1)::INT AS pos
        FROM schedules
    )
), airport_sightings AS (
    SELECT source, response_id, received_at, pos, {airport_fields("airport")} FROM (
        SELECT source, response_id, received_at, unnest(airports) AS airport,
            (generate_subscripts(airports, 1) - 1)::INT AS pos
        FROM schedules
    ) WHERE fs IS NOT NULL
), airline_sightings AS (
    SELECT source, response_id, received_at, pos,
        airline ->> 'fs' AS fs, airline ->> 'name' AS name
    FROM (
        SELECT source, response_id, received_at, unnest(airlines) AS airline,
            (generate_subscripts(airlines, 1) - 1)::INT AS pos
        FROM schedules
    ) WHERE fs IS NOT NULL
)"""

QUOTES = f"""quotes AS (
    SELECT *, {elements("$.Quotes")} AS listed,
        {number("(listed[1] -> 'MinPrice')")} AS minFare,
        CASE WHEN body IS NULL THEN 'no_body' WHEN doc IS NULL THEN 'bad_json'
             WHEN len(listed) > 0 AND minFare IS NULL THEN 'no_price' END AS failure,
        response_id = max(response_id) OVER (
            PARTITION BY trip_id, country, currency, locale, origin, dest, flight_date) AS is_last
    FROM (SELECT *, {document("body")} AS doc FROM (SELECT DISTINCT * FROM quote_responses))
), trip_fares AS (
    SELECT * FROM quotes WHERE is_last AND {MARKET_FILTER}
), observations AS (
    SELECT *, minFare AS fare FROM quotes WHERE minFare IS NOT NULL AND {MARKET_FILTER}
)"""

CALLS_CTE = f"""{SCHEDULES}, {QUOTES}, calls AS (
    SELECT * FROM schedules UNION ALL BY NAME SELECT 'quote_responses' AS source, * FROM quotes
)"""

MATCHED_RESPONSES_CTE = f"""{TRIP_DATES_CTE}, {DEPARTURE_REQUESTS_CTE}, {SCHEDULES}, departure_answers AS (
    SELECT r.*, source, response_id, body, error_text, failure
    FROM departure_requests r LEFT JOIN (FROM schedules WHERE is_last)
        USING (trip_id, origin, flight_date, hour_of_day)
), destinations AS (
    SELECT DISTINCT f.trip_id, arrivalAirportFsCode AS destination
    FROM departure_answers JOIN listed_flights f USING (source, response_id)
    WHERE destination IS NOT NULL
), route_requests AS (
    SELECT trip_id, destination AS origin, dest, inbound_date AS flight_date, {ROUTE_URL} AS url
    FROM destinations JOIN trip_dates USING (trip_id), unnest({HOME_AIRPORTS_ARRAY}) homes(dest)
    WHERE inbound_date IS NOT NULL
), route_answers AS (
    SELECT r.*, source, response_id, body, error_text, failure
    FROM route_requests r LEFT JOIN (FROM schedules WHERE is_last)
        USING (trip_id, origin, dest, flight_date)
)"""

RECORDS_CTE = f"""records AS (
    SELECT DISTINCT * REPLACE (
        {try_parse_timestamp("departureTime")} AS departureTime, {try_parse_timestamp("arrivalTime")} AS arrivalTime)
    FROM flights
), usable AS (
    SELECT *, departureAirportFsCode AS origin, arrivalAirportFsCode AS dest,
        departureTime::DATE AS flight_date
    FROM records WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
)"""

FIRST_RECORDS_CTE = """first_airports AS (
    FROM airport_records QUALIFY record_id = min(record_id) OVER (PARTITION BY fs)
), first_airlines AS (
    FROM airline_records QUALIFY record_id = min(record_id) OVER (PARTITION BY fs)
)"""

_FETCHED_AT = try_parse_timestamp(
    "(doc ->> 'fetchedAt')", rf"\d{{4}}-\d\d-\d\d {_TIME_PATTERN}"
)
ACCEPTED_LINES_CTE = f"""accepted_lines AS (
    SELECT line_id, file_id, {flight_fields("doc")}, {number("(doc -> 'minFare')")} AS minFare,
        doc ->> 'direction' AS direction,
        {airport_fields("doc", "departure_")}, {airport_fields("doc", "arrival_")},
        doc ->> 'carrier_fs' AS carrier_fs, doc ->> 'carrier_name' AS carrier_name,
        {_FETCHED_AT} AS fetchedAt
    FROM (SELECT *, {document("line_text")} AS doc FROM route_lines)
    WHERE carrierFsCode IS NOT NULL AND direction IS NOT NULL
        AND departureAirportFsCode IS NOT NULL AND arrivalAirportFsCode IS NOT NULL
        AND departureTime IS NOT NULL AND fetchedAt IS NOT NULL
)"""
