"""DuckDB SQL reference queries for plans.search_steps."""

from tripframe.plans.search_sql import WEEKEND_ITINERARIES
from tripframe.plans.shared_sql import (
    pairs_with_counts_cte,
    fare,
    flight_id,
    geo_label,
    lowcost,
    yes_no,
)

_ROUTE_COLUMNS = """route_id, harvest_id, direction, carrierFsCode, flightNumber,
    departureAirportFsCode, arrivalAirportFsCode, departureTime, carrier_name"""
_SELECT_PAIR = f"WITH {pairs_with_counts_cte()} SELECT route_id, inbound_route_id, harvest_id, destination"

FILTER_OUTBOUND_LEG = (
    f"SELECT {_ROUTE_COLUMNS} FROM routes WHERE direction = 'outbound'"
)

FILTER_DEPARTURE_HOURS = f"""
SELECT {_ROUTE_COLUMNS}, 'first' AS leg FROM routes WHERE hour(departureTime) BETWEEN 17 AND 21
UNION ALL SELECT {_ROUTE_COLUMNS}, 'second' FROM routes WHERE hour(departureTime) BETWEEN 16 AND 22
"""

FILTER_CARRIERS = f"SELECT {_ROUTE_COLUMNS} FROM routes WHERE carrier_name IN ('Zephyrhop', 'Quillwing')"

FLAG_LOW_COST = f"""
SELECT route_id, carrier_name, {yes_no(lowcost("carrier_name"))} AS is_lowcost FROM routes
"""

FLIGHT_ID = f"SELECT route_id, {flight_id('routes')} AS flight_id FROM routes"

GEO_LABEL = (
    f"SELECT route_id, {geo_label('routes')} AS arrival_city_lat_lon FROM routes"
)

DEPARTURE_PARTS = """
SELECT route_id, r.departureTime::DATE AS departureDate,
    strftime(r.departureTime, '%H:%M:%S') AS departureTime,
    hour(r.departureTime) AS departureHour, day(r.departureTime)::INT AS day_of_month
FROM routes r
"""

NORMALIZE_FARE = f"SELECT route_id, {fare('routes.minFare')} AS minFare FROM routes"

PAIR_ROUND_TRIPS = f"{_SELECT_PAIR} FROM pairs"

TOTAL_FARE = f"{_SELECT_PAIR}, min_total_fare FROM pairs"

ORDER_BY_TOTAL_FARE = f"{TOTAL_FARE} ORDER BY min_total_fare"

OUTBOUND_FLIGHTS_PER_DAY = f"{_SELECT_PAIR}, outbound_flights_per_day FROM pairs"

INBOUND_FLIGHTS_PER_DAY = f"{_SELECT_PAIR}, inbound_flights_per_day FROM pairs"

FLAG_TRUE_TOTAL_PRICE = f"{_SELECT_PAIR}, is_true_total_price FROM pairs"

PROJECT_ITINERARY = WEEKEND_ITINERARIES

PUBLISH_VIEW = WEEKEND_ITINERARIES
