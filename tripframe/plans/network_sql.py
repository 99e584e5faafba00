"""DuckDB SQL equivalents of the plans in plans.network."""

from tripframe.plans.shared_sql import (
    FIRST_RECORDS_CTE,
    HOME_AIRPORTS_ARRAY,
    QUOTES,
    RECORDS_CTE,
    TRIP_DATES_CTE,
    distance_km,
    fare,
)

FEWEST_LEGS_FROM_HOME = f"""
WITH RECURSIVE {RECORDS_CTE},
reached(flight_date, airport, legs, previous_airport) USING KEY (flight_date, airport) AS (
    SELECT flight_date, dest, 1, min(origin) FROM usable WHERE origin IN {HOME_AIRPORTS_ARRAY} GROUP BY 1, 2
    UNION ALL
    SELECT u.flight_date, u.dest, min(r.legs) + 1, min(u.origin)
    FROM reached r JOIN usable u ON u.flight_date = r.flight_date AND u.origin = r.airport
    ANTI JOIN recurring.reached old ON old.flight_date = u.flight_date AND old.airport = u.dest
    GROUP BY 1, 2
)
FROM reached WHERE airport NOT IN {HOME_AIRPORTS_ARRAY}
"""

CHEAPEST_MULTI_LEG_FARES = f"""
WITH RECURSIVE {QUOTES}, links AS (
    SELECT trip_id, flight_date, origin, dest, round(minFare)::BIGINT AS price
    FROM trip_fares WHERE minFare >= 0
), direct AS (
    SELECT trip_id, flight_date, dest AS airport, min(price) AS direct_fare
    FROM links WHERE origin IN {HOME_AIRPORTS_ARRAY} GROUP BY ALL
), best(trip_id, flight_date, airport, cost) USING KEY (trip_id, flight_date, airport) AS (
    SELECT trip_id, flight_date, airport, [direct_fare, 1] FROM direct
    UNION ALL
    SELECT l.trip_id, l.flight_date, l.dest, min([b.cost[1] + l.price, b.cost[2] + 1]) AS offer
    FROM best b
    JOIN links l ON l.trip_id = b.trip_id AND l.flight_date = b.flight_date AND l.origin = b.airport
    LEFT JOIN recurring.best old
        ON old.trip_id = l.trip_id AND old.flight_date = l.flight_date AND old.airport = l.dest
    GROUP BY 1, 2, 3 HAVING min(old.cost) IS NULL OR offer < min(old.cost)
)
SELECT trip_id, flight_date, airport, cost[1] AS total_fare, cost[2]::INT AS legs, direct_fare
FROM best LEFT JOIN direct USING (trip_id, flight_date, airport) WHERE airport NOT IN {HOME_AIRPORTS_ARRAY}
"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE {RECORDS_CTE}, {TRIP_DATES_CTE}, timed AS (FROM usable WHERE arrivalTime IS NOT NULL),
landings(trip_id, airport, landed_at, is_direct) AS (
    SELECT trip_id, dest, arrivalTime, true FROM timed JOIN trip_dates USING (trip_id)
    WHERE origin IN {HOME_AIRPORTS_ARRAY} AND flight_date = outbound_date
    UNION
    SELECT f.trip_id, dest, arrivalTime, false
    FROM landings l JOIN timed f ON f.trip_id = l.trip_id AND origin = airport
    WHERE departureTime >= landed_at + INTERVAL 45 MINUTE
)
SELECT trip_id, airport, min(landed_at) AS earliest_arrival,
    min(landed_at) FILTER (is_direct) AS direct_arrival
FROM landings WHERE airport NOT IN {HOME_AIRPORTS_ARRAY} GROUP BY ALL
"""

AIRPORT_AREAS = f"""
WITH RECURSIVE outbound AS (
    SELECT *, arrivalAirportFsCode AS destination FROM routes WHERE direction = 'outbound'
), places AS (
    SELECT destination, arrival_latitude AS latitude, arrival_longitude AS longitude
    FROM outbound WHERE latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY fetchedAt, route_id) = 1
), steps AS (
    SELECT a.destination AS here, b.destination AS there
    FROM places a JOIN places b ON {distance_km("a.", "b.")} <= 60
), joined(destination, here) AS (
    SELECT DISTINCT destination, destination FROM outbound
    UNION SELECT destination, there FROM joined JOIN steps USING (here)
), members AS (
    SELECT destination, min(here) AS area, count(*) AS area_airports FROM joined GROUP BY ALL
), areas AS (
    SELECT area, count(*) AS area_routes, min({fare("minFare")}) AS area_cheapest
    FROM members JOIN outbound USING (destination) GROUP BY area
)
FROM members JOIN areas USING (area)
"""

NEARBY_CHEAPER_AIRPORTS = f"""
WITH {FIRST_RECORDS_CTE}, fares AS (
    SELECT departureTime::DATE AS outbound_date, fs, latitude, longitude, min(minFare) AS fare
    FROM routes JOIN first_airports ON fs = arrivalAirportFsCode
    WHERE direction = 'outbound' AND NOT isnan(minFare) GROUP BY ALL
)
SELECT a.outbound_date, a.fs AS destination, a.fare, b.fs AS alternative,
    b.fare AS alternative_fare, {distance_km("a.", "b.")} AS distance_km
FROM fares a JOIN fares b ON a.outbound_date = b.outbound_date AND b.fare < a.fare
WHERE distance_km <= 150
QUALIFY row_number() OVER (PARTITION BY a.outbound_date, a.fs ORDER BY b.fare, b.fs) = 1
"""

# Weighted edge list of the monthly graphs used by airport_hub_rank.
MONTHLY_LINKS = f"""
WITH {RECORDS_CTE}
SELECT strftime(departureTime, '%Y-%m') AS flight_month, origin, dest, count(*) AS weight
FROM usable WHERE origin <> dest GROUP BY ALL
"""
