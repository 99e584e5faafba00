"""DuckDB SQL reference queries for plans.routes."""

from tripframe.plans.shared_sql import (
    EVENING_LEGS_CONDITION,
    distance_km,
    fare,
    flight_id,
    lowcost,
    yes_no,
)

_FLIGHT_KEYS = (
    "carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode"
)
_RUNS_CTE = """runs AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY harvest_id ORDER BY fetchedAt)
        AS run_no
    FROM (
        SELECT *, epoch(fetchedAt - lag(fetchedAt) OVER (
            PARTITION BY harvest_id ORDER BY fetchedAt)) AS pause
        FROM routes
    )
)"""

FARE_OUTLIERS = """
SELECT route_id, departureAirportFsCode, arrivalAirportFsCode, minFare,
    median(minFare) OVER alike AS median_fare, count(*) OVER alike AS group_size,
    CASE WHEN minFare > 3 * median_fare THEN 'high' WHEN 3 * minFare < median_fare THEN 'low' END
        AS kind
FROM routes WHERE NOT isnan(minFare)
WINDOW alike AS (PARTITION BY departureAirportFsCode, arrivalAirportFsCode)
QUALIFY group_size >= 5 AND kind IS NOT NULL
"""

FARE_PER_KM = f"""
WITH measured AS (
    SELECT departureAirportFsCode AS home, {distance_km("departure_", "arrival_")} AS km,
        {yes_no(lowcost("carrier_name"))} AS is_lowcost, minFare
    FROM routes WHERE direction = 'outbound' AND NOT isnan(minFare)
)
SELECT home, (floor(km / 500) * 500)::INT AS band_km, is_lowcost, count(*) AS routes,
    avg(km) AS mean_km, sum(minFare) / sum(km) AS fare_per_km
FROM measured WHERE km > 0 GROUP BY ALL
"""

LOWCOST_SHARE_ROLLUP = f"""
WITH copies AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth, {lowcost("carrier_name")} AS is_lowcost
    FROM routes WHERE direction = 'outbound'
)
SELECT depth,
    if(depth > 0, departureAirportFsCode, '(all)') AS home,
    if(depth > 1, coalesce(arrival_countryName, '(unknown)'), '(all)') AS country,
    if(depth > 2, strftime(departureTime, '%Y-%m'), '(all)') AS flight_month,
    count(*) AS routes, count(DISTINCT arrivalAirportFsCode) AS destinations,
    avg(is_lowcost::INT) AS lowcost_share, avg({fare("minFare")}) AS mean_fare
FROM copies GROUP BY ALL
"""

FLIGHT_ID_COLLISIONS = f"""
SELECT {flight_id("r")} AS flight_id, count(DISTINCT ({_FLIGHT_KEYS})) AS flights,
    count(DISTINCT carrierFsCode) AS carriers, count(*) AS routes,
    count(DISTINCT harvest_id) AS harvests
FROM routes r WHERE flightNumber IS NOT NULL GROUP BY 1 HAVING flights > 1
"""

ROUTE_FLYING_TIMES = """
WITH ways AS (
    SELECT strftime(departureTime, '%Y-%m') AS flight_month, departureAirportFsCode AS origin,
        arrivalAirportFsCode AS dest, count(*) AS routes,
        median(trunc(epoch(arrivalTime - departureTime) / 60)) AS clock_minutes
    FROM routes WHERE stops = 0 AND arrivalTime IS NOT NULL GROUP BY ALL
)
SELECT a.*, b.routes AS routes_back, (a.clock_minutes + b.clock_minutes) / 2 AS flying_minutes,
    a.clock_minutes - flying_minutes AS clock_ahead_minutes
FROM ways a JOIN ways b ON (a.flight_month, a.origin, a.dest) = (b.flight_month, b.dest, b.origin)
"""

LOWCOST_NAME_GAPS = f"""
WITH names AS (
    SELECT carrierFsCode, carrier_name, {lowcost("carrier_name")} AS listed, count(*) AS routes
    FROM routes GROUP BY ALL
), airlines AS (
    SELECT carrierFsCode, sum(routes) AS all_routes,
        first(carrier_name ORDER BY routes DESC, carrier_name) FILTER (listed) AS listed_name
    FROM names GROUP BY ALL
)
SELECT carrierFsCode, carrier_name, listed_name, routes, routes / all_routes AS share
FROM names JOIN airlines USING (carrierFsCode)
WHERE NOT listed AND listed_name IS NOT NULL AND carrier_name IS NOT NULL
"""

SCHEDULE_CHANGES = f"""
WITH {_RUNS_CTE}, timetable AS (
    SELECT harvest_id, run_no::INT AS run_no, {_FLIGHT_KEYS}, departureTime::DATE AS departureDate,
        min(departureTime) AS leaves
    FROM runs WHERE flightNumber IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(run_no) OVER (PARTITION BY harvest_id, departureDate ORDER BY run_no) AS old_run
    FROM (SELECT DISTINCT harvest_id, departureDate, run_no FROM timetable)
    QUALIFY old_run IS NOT NULL
), earlier AS (
    SELECT s.harvest_id, s.run_no, {_FLIGHT_KEYS}, s.departureDate, leaves AS old_time
    FROM steps s JOIN timetable t
        ON (t.harvest_id, t.departureDate, t.run_no) = (s.harvest_id, s.departureDate, s.old_run)
), later AS (
    SELECT harvest_id, run_no, {_FLIGHT_KEYS}, departureDate, leaves AS new_time
    FROM steps JOIN timetable USING (harvest_id, departureDate, run_no)
)
SELECT *, CASE WHEN old_time IS NULL THEN 'added' WHEN new_time IS NULL THEN 'dropped'
    ELSE 'retimed' END AS change
FROM earlier FULL JOIN later USING (harvest_id, run_no, {_FLIGHT_KEYS}, departureDate)
WHERE old_time IS DISTINCT FROM new_time
"""

RERUN_DUPLICATE_REPORT = f"""
WITH {_RUNS_CTE}, marked AS (
    SELECT *, route_id = min(route_id) OVER (
        PARTITION BY harvest_id, direction, {_FLIGHT_KEYS}, departureTime) AS is_original
    FROM runs
), pair_counts AS (
    SELECT a.harvest_id, count(*) AS pairs,
        count(*) FILTER (a.is_original AND b.is_original) AS distinct_pairs
    FROM marked a JOIN marked b ON a.harvest_id = b.harvest_id AND {EVENING_LEGS_CONDITION} GROUP BY ALL
)
SELECT harvest_id, max(run_no) AS runs, count(*) AS routes,
    count(*) FILTER (is_original) AS distinct_routes,
    coalesce(max(p.pairs), 0) AS pairs, coalesce(max(p.distinct_pairs), 0) AS distinct_pairs
FROM marked LEFT JOIN pair_counts p USING (harvest_id) GROUP BY harvest_id
"""

APPROX_BUSIEST_ROUTES = """
SELECT carrierFsCode, departureAirportFsCode, arrivalAirportFsCode, count(*) AS estimated_routes,
    sum(count(*)) OVER ()::BIGINT AS total_routes
FROM routes GROUP BY 1, 2, 3 QUALIFY estimated_routes >= 0.0015::DOUBLE * total_routes
"""

# The exact counts that approx_distinct_flights estimates.
DISTINCT_FLIGHTS = f"""
SELECT departureAirportFsCode, flight_month, count(*) AS routes,
    count(DISTINCT ({_FLIGHT_KEYS}, departureTime::DATE)) AS flights
FROM (SELECT *, unnest([strftime(departureTime, '%Y-%m'), '(all)']) AS flight_month FROM routes)
GROUP BY ALL
"""
