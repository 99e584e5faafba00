"""DuckDB SQL equivalents of the plans.predictions columns that are not model outputs."""

from tripframe.plans.fares_sql import TIMELINE_WINDOW
from tripframe.plans.shared_sql import QUOTES, fare, lowcost

ROUTES_TO_ESTIMATE = f"""
SELECT route_id, harvest_id % 5 = 0 AS held_out, {fare("routes.minFare")} AS minFare
FROM routes WHERE held_out OR {fare("routes.minFare")} IS NULL
"""

FARE_SNAPSHOTS = f"""
WITH {QUOTES}, snapshots AS (
    FROM observations
    QUALIFY response_id = max(response_id) OVER (PARTITION BY trip_id, origin, dest, flight_date)
)
SELECT response_id, origin, dest, flight_date, fare, received_at >= '2025-04-15' AS held_out,
    lead(fare) OVER ({TIMELINE_WINDOW}) > fare AS rose
FROM snapshots
"""

CARRIERS_TO_SCORE = f"""
SELECT carrierFsCode, count(*) AS routes, bool_or({lowcost("carrier_name")}) AS listed
FROM routes WHERE isCodeshare IS NOT TRUE GROUP BY carrierFsCode HAVING count(*) >= 20
"""

DESTINATION_PROFILES = f"""
SELECT arrivalAirportFsCode AS destination, count(*) AS routes,
    median({fare("minFare")}) AS median_fare,
    avg((hour(departureTime) BETWEEN 17 AND 21)::INT) AS evening_share,
    avg({lowcost("carrier_name")}::INT) AS lowcost_share
FROM routes WHERE direction = 'outbound' GROUP BY 1 HAVING median_fare IS NOT NULL
"""
