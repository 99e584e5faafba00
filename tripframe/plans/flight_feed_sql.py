"""DuckDB SQL reference queries for plans.flight_feed."""

from tripframe.plans.shared_sql import (
    FIRST_RECORDS_CTE,
    HOME_AIRPORTS_ARRAY,
    QUOTES,
    RECORDS_CTE,
    TRIP_DATES_CTE,
    airport_details,
    try_parse_timestamp,
)

RECORD_COLUMNS = """f.record_id, f.trip_id, f.carrierFsCode, f.flightNumber,
    f.departureAirportFsCode, f.arrivalAirportFsCode, f.departureTime"""

ENRICH_FLIGHTS = f"""
WITH {RECORDS_CTE}, {QUOTES}, {FIRST_RECORDS_CTE}
SELECT {RECORD_COLUMNS}, q.minFare,
    d.fs AS departure_fs, {airport_details("d", "departure_")},
    a.fs AS arrival_fs, {airport_details("a", "arrival_")},
    c.fs AS carrier_fs, c.name AS carrier_name
FROM records f
LEFT JOIN first_airports d ON d.fs = departureAirportFsCode
LEFT JOIN first_airports a ON a.fs = arrivalAirportFsCode
LEFT JOIN first_airlines c ON c.fs = carrierFsCode
LEFT JOIN trip_fares q ON q.trip_id = f.trip_id AND q.origin = departureAirportFsCode
    AND q.dest = arrivalAirportFsCode AND q.flight_date = departureTime::DATE
"""

REACHABLE_RETURNS = f"""
WITH {RECORDS_CTE}, {TRIP_DATES_CTE}
SELECT {RECORD_COLUMNS}, 'inbound' AS direction
FROM usable f JOIN trip_dates t ON t.trip_id = f.trip_id AND t.inbound_date = f.flight_date
WHERE f.dest IN {HOME_AIRPORTS_ARRAY} AND EXISTS (
    FROM usable there
    WHERE there.trip_id = f.trip_id AND there.dest = f.origin AND there.origin IN {HOME_AIRPORTS_ARRAY}
        AND there.flight_date = t.outbound_date AND hour(there.departureTime) >= 6
)
"""

MERGE_DESTINATIONS = f"""
WITH {RECORDS_CTE}, known AS (
    SELECT DISTINCT departureTime::DATE AS flight_date, arrivalAirportFsCode AS destination,
        true AS is_known
    FROM routes WHERE direction = 'outbound'
), incoming AS (
    SELECT DISTINCT flight_date, dest AS destination, true AS is_incoming
    FROM usable WHERE origin IN {HOME_AIRPORTS_ARRAY}
)
SELECT flight_date, destination,
    CASE WHEN is_known AND is_incoming THEN 'both' WHEN is_known THEN 'known' ELSE 'new' END
        AS status
FROM known FULL JOIN incoming USING (flight_date, destination)
"""

VALIDATE_FLIGHTS = f"""
SELECT record_id, 'unknown_carrier' AS problem, trip_id, carrierFsCode AS bad_value
FROM flights ANTI JOIN airline_records ON fs = carrierFsCode
UNION
SELECT record_id, 'unknown_departure', trip_id, departureAirportFsCode
FROM flights ANTI JOIN airport_records ON fs = departureAirportFsCode
UNION
SELECT record_id, 'unknown_arrival', trip_id, arrivalAirportFsCode
FROM flights ANTI JOIN airport_records ON fs = arrivalAirportFsCode
UNION
SELECT record_id, 'bad_departure_time', trip_id, departureTime
FROM flights WHERE {try_parse_timestamp("departureTime")} IS NULL
"""

COLLAPSE_CODESHARES = f"""
WITH {RECORDS_CTE}, listings AS (
    SELECT *, carrierFsCode || ' ' || flightNumber AS listing, isCodeshare IS TRUE AS is_resold
    FROM usable WHERE listing IS NOT NULL AND arrivalTime IS NOT NULL
)
SELECT trip_id, departureAirportFsCode, arrivalAirportFsCode, departureTime, arrivalTime,
    first(l.record_id ORDER BY is_resold, l.record_id) AS record_id,
    first(l.carrierFsCode ORDER BY is_resold, l.record_id) AS carrierFsCode,
    first(l.flightNumber ORDER BY is_resold, l.record_id) AS flightNumber,
    NOT bool_and(is_resold) AS operator_known, count(DISTINCT listing) AS listings,
    string_agg(DISTINCT listing, ',' ORDER BY listing) AS sold_as
FROM listings l GROUP BY ALL
"""

ONE_STOP_CONNECTIONS = f"""
WITH {RECORDS_CTE}, timed AS (FROM usable WHERE arrivalTime IS NOT NULL)
SELECT a.record_id AS first_record_id, b.record_id AS second_record_id, a.trip_id,
    a.origin AS home, a.dest AS via, b.dest AS destination,
    floor(epoch(b.departureTime - a.arrivalTime) / 60)::BIGINT AS layover_minutes,
    (a.carrierFsCode = b.carrierFsCode) IS TRUE AS same_carrier,
    EXISTS (
        FROM timed direct
        WHERE direct.trip_id = a.trip_id AND direct.origin IN {HOME_AIRPORTS_ARRAY}
            AND direct.dest = b.dest AND direct.flight_date = a.flight_date
    ) AS has_direct
FROM timed a JOIN timed b ON a.trip_id = b.trip_id AND a.dest = b.origin
WHERE a.origin IN {HOME_AIRPORTS_ARRAY} AND a.dest NOT IN {HOME_AIRPORTS_ARRAY}
    AND b.dest NOT IN {HOME_AIRPORTS_ARRAY} AND b.dest <> b.origin
    AND epoch(b.departureTime - a.arrivalTime) BETWEEN 45 * 60 AND 240 * 60
"""
