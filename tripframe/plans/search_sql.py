"""DuckDB SQL reference queries for plans.search, computed by enumerating every pair."""

from tripframe.plans.fares_sql import FILL_FARES_AS_OF
from tripframe.plans.shared_sql import (
    EVENING_LEGS_CONDITION,
    VALID_RETURN_CONDITION,
    TOTAL_FARE,
    pairs_with_counts_cte,
    distance_km,
    fare,
    flight_id,
    geo_label,
    lowcost,
    yes_no,
)

_PASSTHROUGH_COLUMNS = """
    departureAirportFsCode departure_name departure_city departure_countryName departure_latitude
    departure_longitude arrivalAirportFsCode arrival_name arrival_city arrival_countryName
    arrival_latitude arrival_longitude arrivalTime flightNumber carrierFsCode carrier_name direction
""".split()
_PAIR_METRIC_COLUMNS = "min_total_fare, outbound_flights_per_day, inbound_flights_per_day, is_true_total_price"


def _leg_columns(leg: str, prefix: str) -> str:
    columns = {name: f"{leg}.{name}" for name in _PASSTHROUGH_COLUMNS} | {
        "flight_id": flight_id(leg),
        "departureDate": f"{leg}.departureTime::DATE",
        "departureTime": f"strftime({leg}.departureTime, '%H:%M:%S')",
        "departureHour": f"hour({leg}.departureTime)",
        "is_lowcost": yes_no(lowcost(f"{leg}.carrier_name")),
        "minFare": fare(f"{leg}.minFare"),
    }
    return ", ".join(f"{expr} AS {prefix}{name}" for name, expr in columns.items())


_ROUND_TRIP_COLUMNS = f"""a, b, a.route_id, b.route_id AS inbound_route_id, a.harvest_id,
    a.arrivalAirportFsCode AS destination, a.departureTime::DATE AS outbound_date,
    a.departureAirportFsCode AS home, b.arrivalAirportFsCode AS return_home,
    {TOTAL_FARE} AS total_fare"""
_ROUND_TRIPS_CTE = f"""round_trips AS (
    SELECT {_ROUND_TRIP_COLUMNS}
    FROM routes a JOIN routes b ON a.harvest_id = b.harvest_id AND {EVENING_LEGS_CONDITION} AND {VALID_RETURN_CONDITION}
), priced AS (FROM round_trips WHERE total_fare IS NOT NULL)"""

WEEKEND_ITINERARIES = f"""
WITH {pairs_with_counts_cte()}
SELECT harvest_id, {_leg_columns("a", "")}, {geo_label("a")} AS arrival_city_lat_lon,
    {_leg_columns("b", "inbound_")}, {_PAIR_METRIC_COLUMNS}
FROM pairs ORDER BY min_total_fare
"""

CARRIER_FILTERED_ITINERARIES = f"""
WITH chosen AS (FROM routes WHERE carrier_name IN ('Zephyrhop', 'Quillwing')),
{pairs_with_counts_cte("chosen")}
SELECT route_id, inbound_route_id, harvest_id, destination,
    a.carrier_name, b.carrier_name AS inbound_carrier_name, {_PAIR_METRIC_COLUMNS}
FROM pairs ORDER BY min_total_fare
"""

STRICT_WEEKEND_ITINERARIES = f"""
WITH kept AS (
    FROM routes QUALIFY row_number() OVER (
        PARTITION BY harvest_id, direction, carrierFsCode, flightNumber,
            departureAirportFsCode, arrivalAirportFsCode, departureTime::DATE
        ORDER BY fetchedAt DESC, route_id DESC) = 1
), round_trips AS (
    SELECT {_ROUND_TRIP_COLUMNS}
    FROM kept a JOIN kept b ON a.harvest_id = b.harvest_id AND {EVENING_LEGS_CONDITION} AND {VALID_RETURN_CONDITION}
)
SELECT route_id, inbound_route_id, harvest_id, destination, outbound_date, total_fare,
    home = return_home AS same_home,
    count(DISTINCT route_id) OVER alike AS outbound_choices,
    count(DISTINCT inbound_route_id) OVER alike AS inbound_choices
FROM round_trips WINDOW alike AS (PARTITION BY harvest_id, destination, outbound_date)
ORDER BY total_fare NULLS LAST
"""

OPEN_JAW_ITINERARIES = f"""
SELECT a.route_id, b.route_id AS inbound_route_id, a.harvest_id, a.arrival_city,
    a.arrival_countryName, a.arrivalAirportFsCode AS land_at,
    b.departureAirportFsCode AS leave_from, {TOTAL_FARE} AS total_fare,
    {distance_km("a.arrival_", "b.departure_")} AS transfer_km
FROM routes a JOIN routes b ON a.harvest_id = b.harvest_id
    AND a.arrival_city = b.departure_city AND a.arrival_countryName = b.departure_countryName
WHERE a.direction = 'outbound' AND land_at <> leave_from AND {VALID_RETURN_CONDITION}
    AND hour(a.departureTime) BETWEEN 17 AND 21 AND hour(b.departureTime) BETWEEN 16 AND 22
"""

PAIR_COUNTS_ALL_HARVESTS = f"""
WITH pairs AS (
    SELECT a.route_id AS first_id, b.route_id AS second_id
    FROM routes a JOIN routes b ON {EVENING_LEGS_CONDITION}
), uses AS (
    SELECT 'first' AS leg, first_id AS route_id, count(*) AS pairs FROM pairs GROUP BY ALL
    UNION ALL SELECT 'second', second_id, count(*) FROM pairs GROUP BY ALL
)
SELECT leg, day(departureTime)::INT AS day_of_month, departureAirportFsCode AS origin,
    arrivalAirportFsCode AS dest, count(*) AS routes, sum(uses.pairs)::BIGINT AS pairs
FROM uses JOIN routes USING (route_id) GROUP BY ALL
"""

CHEAPEST_TRIP_PER_DESTINATION = f"""
WITH {_ROUND_TRIPS_CTE}
SELECT harvest_id, outbound_date, destination, route_id, inbound_route_id, home, return_home,
    total_fare, count(*) OVER alike AS options
FROM priced WINDOW alike AS (PARTITION BY harvest_id, outbound_date, destination)
QUALIFY row_number() OVER (alike ORDER BY total_fare, route_id, inbound_route_id) = 1
"""

HIDDEN_BARGAINS = f"""
WITH filled AS (
    SELECT r.* REPLACE (coalesce({fare("r.minFare")}, quoted.fare) AS minFare)
    FROM routes r LEFT JOIN ({FILL_FARES_AS_OF}) quoted USING (route_id)
), likely AS (
    SELECT {_ROUND_TRIP_COLUMNS}
    FROM filled a JOIN filled b ON a.harvest_id = b.harvest_id AND {EVENING_LEGS_CONDITION} AND {VALID_RETURN_CONDITION}
), {_ROUND_TRIPS_CTE}, certain AS (
    SELECT harvest_id, outbound_date, destination, min(total_fare) AS priced_total
    FROM priced GROUP BY ALL
)
SELECT harvest_id, outbound_date, destination, route_id, inbound_route_id, home, return_home,
    total_fare AS likely_total, priced_total
FROM likely LEFT JOIN certain USING (harvest_id, outbound_date, destination)
WHERE total_fare < priced_total OR (total_fare IS NOT NULL AND priced_total IS NULL)
QUALIFY row_number() OVER (PARTITION BY harvest_id, outbound_date, destination
    ORDER BY total_fare, route_id, inbound_route_id) = 1
"""

TOP_DEALS_PER_HOME = f"""
WITH {_ROUND_TRIPS_CTE}, offers AS (
    SELECT home, outbound_date, destination, min(total_fare) AS total_fare,
        count(DISTINCT harvest_id) AS harvests
    FROM priced WHERE home = return_home GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY home, outbound_date ORDER BY total_fare, destination)::INT AS deal_rank
FROM offers QUALIFY deal_rank <= 5
"""

CHEAPEST_PAIRS_ALL_HARVESTS = f"""
WITH candidates AS (
    SELECT a.arrivalAirportFsCode AS destination, a.departureTime::DATE AS outbound_date,
        a.route_id, b.route_id AS inbound_route_id, {TOTAL_FARE} AS total_fare
    FROM routes a JOIN routes b ON {EVENING_LEGS_CONDITION} AND {VALID_RETURN_CONDITION}
)
SELECT *, row_number() OVER (PARTITION BY destination, outbound_date
    ORDER BY total_fare, route_id, inbound_route_id)::INT AS deal_rank
FROM candidates WHERE total_fare IS NOT NULL QUALIFY deal_rank <= 10
"""

DESTINATION_MAP_SUMMARY = f"""
WITH {_ROUND_TRIPS_CTE}, points AS (
    SELECT destination, first(a ORDER BY a.fetchedAt DESC, route_id DESC) AS latest,
        count(*) AS round_trips, count(total_fare) AS priced_trips, min(total_fare) AS cheapest,
        median(total_fare) AS median_total,
        avg(({lowcost("a.carrier_name")} AND {lowcost("b.carrier_name")})::INT) AS lowcost_share
    FROM round_trips GROUP BY destination
)
SELECT * EXCLUDE (latest), latest.arrival_city, latest.arrival_countryName,
    latest.arrival_latitude, latest.arrival_longitude
FROM points
"""

WEEKEND_FARE_CALENDAR = f"""
WITH {_ROUND_TRIPS_CTE}, from_latest_harvest AS (
    FROM priced QUALIFY harvest_id = first_value(harvest_id) OVER (
        PARTITION BY destination, outbound_date ORDER BY a.fetchedAt DESC, harvest_id DESC)
), dates AS (
    SELECT destination, outbound_date, harvest_id, min(total_fare) AS total_fare
    FROM from_latest_harvest GROUP BY ALL
)
SELECT *,
    total_fare - lag(total_fare) OVER (PARTITION BY destination ORDER BY outbound_date)
        AS fare_change,
    rank() OVER (PARTITION BY destination ORDER BY total_fare)::INT AS price_rank
FROM dates
"""

PRICE_STAY_FRONTIER = f"""
WITH {_ROUND_TRIPS_CTE}, offers AS (
    SELECT harvest_id, outbound_date, destination, total_fare,
        floor(epoch(b.departureTime - a.arrivalTime) / 60)::BIGINT AS stay_minutes,
        count(*) AS options
    FROM priced WHERE stay_minutes > 0 GROUP BY ALL
)
FROM offers o WHERE NOT EXISTS (
    FROM offers better
    WHERE better.harvest_id = o.harvest_id AND better.outbound_date = o.outbound_date
        AND better.destination = o.destination
        AND better.total_fare <= o.total_fare AND better.stay_minutes >= o.stay_minutes
        AND (better.total_fare < o.total_fare OR better.stay_minutes > o.stay_minutes)
)
"""

DEPARTURE_HOUR_TRADEOFF = f"""
SELECT a.departureAirportFsCode AS home, hour(a.departureTime)::INT AS outbound_hour,
    hour(b.departureTime)::INT AS inbound_hour, count(*) AS candidates,
    count(DISTINCT a.arrivalAirportFsCode) AS destinations,
    min({TOTAL_FARE}) AS cheapest, avg({TOTAL_FARE}) AS mean_total
FROM routes a JOIN routes b
    ON a.harvest_id = b.harvest_id AND a.arrivalAirportFsCode = b.departureAirportFsCode
WHERE a.direction = 'outbound' AND {VALID_RETURN_CONDITION} GROUP BY ALL
"""

FLIGHTS_WITHOUT_RETURN = f"""
SELECT a.route_id, a.harvest_id, a.arrivalAirportFsCode AS destination,
    a.departureTime::DATE AS outbound_date,
    max(b.departureTime) FILTER ({VALID_RETURN_CONDITION}) AS latest_return,
    CASE WHEN count(b.route_id) = 0 THEN 'no_inbound'
         WHEN latest_return IS NULL THEN 'wrong_days' ELSE 'wrong_hours' END AS reason
FROM routes a LEFT JOIN (FROM routes WHERE direction = 'inbound') b
    ON a.harvest_id = b.harvest_id AND a.arrivalAirportFsCode = b.departureAirportFsCode
WHERE a.direction = 'outbound' AND hour(a.departureTime) BETWEEN 17 AND 21
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER ({EVENING_LEGS_CONDITION} AND {VALID_RETURN_CONDITION}) = 0
"""

# The exact distribution that approx_trip_price_quantiles estimates.
PAIR_TOTAL_HISTOGRAM = f"""
SELECT a.arrivalAirportFsCode AS destination, {TOTAL_FARE} AS total_fare, count(*) AS pairs
FROM routes a JOIN routes b ON {EVENING_LEGS_CONDITION} WHERE total_fare IS NOT NULL GROUP BY ALL
"""
