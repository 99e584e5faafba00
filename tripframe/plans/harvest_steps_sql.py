"""DuckDB SQL equivalents of the plans in plans.harvest_steps."""

from tripframe.plans.flight_feed_sql import ENRICH_FLIGHTS, RECORD_COLUMNS
from tripframe.plans.shared_sql import (
    MATCHED_RESPONSES_CTE,
    CALLS_CTE,
    DEPARTURES_URL,
    HOME_AIRPORTS_ARRAY,
    QUOTE_URL,
    QUOTES,
    RECORDS_CTE,
    ROUTE_URL,
    SCHEDULES,
    try_parse_date,
)

_RESPONSE_COLUMNS = "response_id, body, error_text"

SCAN_DEPARTURES = f"""
WITH {MATCHED_RESPONSES_CTE} SELECT trip_id, origin, flight_date, hour_of_day, {_RESPONSE_COLUMNS} FROM departure_answers
"""

SCAN_ROUTE_SCHEDULE = f"""
WITH {MATCHED_RESPONSES_CTE} SELECT trip_id, origin, dest, flight_date, {_RESPONSE_COLUMNS} FROM route_answers
"""

SCAN_FARE_QUOTES = f"""
WITH {RECORDS_CTE}, {QUOTES}
SELECT DISTINCT trip_id, 'UK' AS country, 'GBP' AS currency, 'en-UK' AS locale,
    origin, dest, flight_date, {_RESPONSE_COLUMNS}
FROM usable LEFT JOIN trip_fares USING (trip_id, origin, dest, flight_date)
"""

TOLERATE_BAD_RESPONSES = f"""
WITH {CALLS_CTE} SELECT source, response_id, len(listed)::INT AS listed, minFare, failure FROM calls
"""

REQUEST_URLS = f"""
SELECT 'departure_responses' AS source, response_id, {DEPARTURES_URL} AS url
FROM departure_responses
UNION SELECT 'route_responses', response_id, {ROUTE_URL} FROM route_responses
UNION SELECT 'quote_responses', response_id, {QUOTE_URL} FROM quote_responses
"""

REQUEST_DATE_PARTS = f"""
WITH typed_dates AS (
    SELECT trip_id, unnest(['outbound_date', 'inbound_date']) AS field,
        unnest([outbound_date, inbound_date]) AS typed
    FROM trips
)
SELECT trip_id, field, typed,
    year(parsed)::INT AS year, month(parsed)::INT AS month, day(parsed)::INT AS day
FROM (SELECT *, {try_parse_date("typed")} AS parsed FROM typed_dates)
"""

EXPLODE_APPENDIX = f"""
WITH {SCHEDULES}
SELECT *, 'airport' AS kind FROM airport_sightings
UNION ALL BY NAME SELECT *, 'airline' AS kind FROM airline_sightings
"""

FIRST_QUOTE_PRICE = f"""
WITH {QUOTES} SELECT response_id, origin, dest, flight_date, minFare FROM quotes
"""

FARE_DATE = f"WITH {RECORDS_CTE} SELECT record_id, departureTime::DATE AS fare_date FROM records"

ATTACH_FARE = f"SELECT {RECORD_COLUMNS}, minFare FROM ({ENRICH_FLIGHTS}) f"

ATTACH_AIRPORTS = f"""
SELECT {RECORD_COLUMNS}, columns('^(departure|arrival)_') FROM ({ENRICH_FLIGHTS}) f
"""

ATTACH_CARRIER = (
    f"SELECT {RECORD_COLUMNS}, carrier_fs, carrier_name FROM ({ENRICH_FLIGHTS}) f"
)

PREFIX_COLUMNS = f"""
WITH {SCHEDULES} SELECT * RENAME (fs AS carrier_fs, name AS carrier_name) FROM airline_sightings
"""

UNION_DIRECTIONS = f"""
WITH {RECORDS_CTE}
SELECT {RECORD_COLUMNS}, 'outbound' AS direction
FROM records f WHERE departureAirportFsCode IN {HOME_AIRPORTS_ARRAY}
UNION ALL
SELECT {RECORD_COLUMNS}, 'inbound' FROM records f WHERE arrivalAirportFsCode IN {HOME_AIRPORTS_ARRAY}
"""

TAG_DIRECTION = f"FROM ({UNION_DIRECTIONS}) WHERE direction = 'outbound'"
