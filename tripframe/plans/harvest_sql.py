"""DuckDB SQL equivalents of the plans in plans.harvest."""

from tripframe.plans.shared_sql import (
    MATCHED_RESPONSES_CTE,
    DEPARTURE_REQUESTS_CTE,
    HOME_AIRPORTS_ARRAY,
    QUOTE_URL,
    QUOTES,
    RECORDS_CTE,
    TRIP_DATES_CTE,
    airport_details,
    pairs_with_counts_cte,
    flight_id,
    lowcost,
    number,
    yes_no,
)
from tripframe.schemas import TABLE_SCHEMAS

_CALL_ORDER_CTES = f"""{MATCHED_RESPONSES_CTE}, {QUOTES}, turns AS (
    SELECT trip_id, direction, source, response_id,
        row_number() OVER (PARTITION BY trip_id
            ORDER BY direction DESC, call_no, origin, list_position({HOME_AIRPORTS_ARRAY}, dest)) AS turn
    FROM (
        SELECT 'outbound' AS direction, * FROM departure_answers
        UNION ALL BY NAME SELECT 'inbound' AS direction, * FROM route_answers
    )
)"""

# Requires the `turns` CTE, which numbers each trip's responses in processing order.
VALIDATED_FLIGHTS_CTES = f"""known_airports AS (
    FROM turns JOIN airport_sightings USING (source, response_id)
    QUALIFY row_number() OVER (PARTITION BY trip_id, fs ORDER BY turn, pos) = 1
), known_airlines AS (
    FROM turns JOIN airline_sightings USING (source, response_id)
    QUALIFY row_number() OVER (PARTITION BY trip_id, fs ORDER BY turn, pos) = 1
), judged AS (
    SELECT t.trip_id, t.direction, t.response_id, f.pos, carrierFsCode, flightNumber,
        departureAirportFsCode, arrivalAirportFsCode, departureTime, arrivalTime, q.minFare,
        {airport_details("d", "departure_")}, {airport_details("a", "arrival_")},
        c.name AS carrier_name, t.turn,
        list_filter([
            ('bad_departure_time', departure_text, departureTime IS NOT NULL),
            ('unknown_departure', departureAirportFsCode, d.turn <= t.turn),
            ('unknown_arrival', arrivalAirportFsCode, a.turn <= t.turn),
            ('unknown_carrier', carrierFsCode, c.turn <= t.turn)
        ], lambda test: test[3] IS NOT TRUE) AS problems
    FROM turns t JOIN listed_flights f ON (f.source, f.response_id) = (t.source, t.response_id)
    LEFT JOIN known_airports d ON d.trip_id = t.trip_id AND d.fs = departureAirportFsCode
    LEFT JOIN known_airports a ON a.trip_id = t.trip_id AND a.fs = arrivalAirportFsCode
    LEFT JOIN known_airlines c ON c.trip_id = t.trip_id AND c.fs = carrierFsCode
    LEFT JOIN trip_fares q ON q.trip_id = t.trip_id AND q.origin = departureAirportFsCode
        AND q.dest = arrivalAirportFsCode AND q.flight_date = departureTime::DATE
)"""

_HARVESTED_CTES = f"""{_CALL_ORDER_CTES}, {VALIDATED_FLIGHTS_CTES}, harvested AS (
    SELECT * EXCLUDE (turn, problems) FROM judged
    QUALIFY bool_and(len(problems) = 0) OVER (PARTITION BY trip_id ORDER BY turn)
)"""

HARVEST_ROUTES = f"WITH {_HARVESTED_CTES} FROM harvested"

HARVEST_OUTBOUND = f"""
WITH {_CALL_ORDER_CTES}, {VALIDATED_FLIGHTS_CTES}
SELECT * EXCLUDE (turn, problems) FROM judged WHERE len(problems) = 0 AND direction = 'outbound'
"""

HARVEST_INBOUND = f"""
WITH {_CALL_ORDER_CTES}, {VALIDATED_FLIGHTS_CTES}
SELECT * EXCLUDE (turn, problems) FROM judged WHERE len(problems) = 0 AND direction = 'inbound'
"""

KEEP_EXTRA_SERVICE_KEYS = f"""
WITH {_HARVESTED_CTES}, airport_keys AS (
    SELECT k.trip_id, fs, {number("(airports[pos + 1] -> 'utcOffsetHours')")} AS utcOffsetHours,
        {number("(airports[pos + 1] -> 'elevationFeet')")}::BIGINT AS elevationFeet
    FROM known_airports k JOIN schedules USING (source, response_id)
), airline_keys AS (
    SELECT k.trip_id, fs, try_cast(airlines[pos + 1] -> 'active' AS BOOL) AS active
    FROM known_airlines k JOIN schedules USING (source, response_id)
)
SELECT h.trip_id, direction, carrierFsCode, flightNumber, departureAirportFsCode,
    arrivalAirportFsCode, departureTime, minFare, departure_name, arrival_name, carrier_name,
    d.utcOffsetHours AS departure_utcOffsetHours, d.elevationFeet AS departure_elevationFeet,
    a.utcOffsetHours AS arrival_utcOffsetHours, a.elevationFeet AS arrival_elevationFeet,
    c.active AS carrier_active
FROM harvested h
JOIN airport_keys d ON d.trip_id = h.trip_id AND d.fs = departureAirportFsCode
JOIN airport_keys a ON a.trip_id = h.trip_id AND a.fs = arrivalAirportFsCode
JOIN airline_keys c ON c.trip_id = h.trip_id AND c.fs = carrierFsCode
"""

HARVEST_EVERY_KEY = f"""
WITH {_HARVESTED_CTES}, described AS (
    SELECT k.trip_id, fs, unnest(['departure_', 'arrival_']) AS prefix, airports[pos + 1] AS record
    FROM known_airports k JOIN schedules USING (source, response_id)
    UNION ALL
    SELECT k.trip_id, fs, 'carrier_', airlines[pos + 1]
    FROM known_airlines k JOIN schedules USING (source, response_id)
), parts AS (
    SELECT h.trip_id, direction, response_id, pos, '' AS prefix, listed[pos + 1] AS record
    FROM harvested h JOIN turns USING (direction, response_id)
    JOIN schedules USING (source, response_id)
    UNION ALL
    SELECT h.trip_id, direction, response_id, pos, prefix, record
    FROM harvested h JOIN described d ON d.trip_id = h.trip_id AND fs = CASE prefix
        WHEN 'departure_' THEN departureAirportFsCode WHEN 'arrival_' THEN arrivalAirportFsCode
        ELSE carrierFsCode END
), entries AS (
    SELECT trip_id, direction, response_id, pos, prefix || key AS json_key, value
    FROM (SELECT *, unnest(map_entries(record::MAP(VARCHAR, JSON)), max_depth := 2) FROM parts)
    QUALIFY row_number() OVER (
        PARTITION BY direction, response_id, pos, json_key ORDER BY prefix DESC) = 1
)
SELECT * EXCLUDE (value),
    CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    {number("value")} AS number_value,
    CASE WHEN json_type(value) IN ('VARCHAR', 'BOOLEAN') THEN value ->> '$' END AS text_value
FROM entries WHERE json_type(value) <> 'NULL'
    AND json_key NOT IN {("trip_id", "response_id", "pos", *TABLE_SCHEMAS["routes"].names)}
"""

HARVEST_STOPS = f"""
WITH {_CALL_ORDER_CTES}, {VALIDATED_FLIGHTS_CTES}, stops AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS bad_flights
    FROM judged WHERE len(problems) > 0
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY turn, pos) = 1
)
SELECT trip_id, response_id, pos, direction, test[1] AS problem, test[2] AS bad_value, bad_flights
FROM (SELECT *, unnest(problems) AS test FROM stops)
"""

HARVEST_TO_ITINERARIES = f"""
WITH {_HARVESTED_CTES},
loaded AS (SELECT *, trip_id AS harvest_id, NULL AS route_id FROM harvested),
{pairs_with_counts_cte("loaded")}
SELECT a.trip_id, {flight_id("a")} AS flight_id, a.departureAirportFsCode, a.arrivalAirportFsCode,
    a.arrival_city, a.carrier_name, {yes_no(lowcost("a.carrier_name"))} AS is_lowcost, a.minFare,
    {flight_id("b")} AS inbound_flight_id, b.arrivalAirportFsCode AS inbound_arrivalAirportFsCode,
    b.direction AS inbound_direction, {yes_no(lowcost("b.carrier_name"))} AS inbound_is_lowcost,
    b.minFare AS inbound_minFare, min_total_fare, is_true_total_price
FROM pairs
"""

RESUME_HARVEST = f"""
WITH {MATCHED_RESPONSES_CTE}, {QUOTES}, schedule_answers AS (
    SELECT 'departures' AS kind, hour_of_day::VARCHAR AS target, * FROM departure_answers
    UNION ALL BY NAME SELECT 'route' AS kind, dest AS target, * FROM route_answers
), quote_requests AS (
    SELECT DISTINCT f.trip_id, departureAirportFsCode AS origin, arrivalAirportFsCode AS dest,
        departureTime::DATE AS flight_date
    FROM schedule_answers JOIN listed_flights f USING (source, response_id)
    WHERE departureAirportFsCode || arrivalAirportFsCode || departureTime IS NOT NULL
), due AS (
    SELECT trip_id, kind, origin, target, flight_date, response_id, failure IS NULL AS is_usable
    FROM schedule_answers
    UNION ALL
    SELECT trip_id, 'quote', origin, dest, flight_date, response_id, doc IS NOT NULL
    FROM quote_requests LEFT JOIN trip_fares USING (trip_id, origin, dest, flight_date)
)
SELECT trip_id, kind, origin, target, flight_date,
    CASE WHEN response_id IS NULL THEN 'missing' ELSE 'failed' END AS reason
FROM due WHERE response_id IS NULL OR NOT is_usable
"""

OUTBOUND_REQUEST_GRID = (
    f"WITH {TRIP_DATES_CTE}, {DEPARTURE_REQUESTS_CTE} FROM departure_requests"
)

TRIP_DESTINATIONS = f"WITH {MATCHED_RESPONSES_CTE} FROM destinations"

INBOUND_REQUEST_GRID = f"WITH {MATCHED_RESPONSES_CTE} FROM route_requests"

FARE_REQUEST_LIST = f"""
WITH {RECORDS_CTE}
SELECT trip_id, origin, dest, flight_date, count(*) AS flights, {QUOTE_URL} AS url
FROM (SELECT *, 'UK' AS country, 'GBP' AS currency, 'en-UK' AS locale FROM usable) GROUP BY ALL
"""
