"""DuckDB SQL equivalents of the results of plans.storage."""

from tripframe.plans.search_sql import WEEKEND_ITINERARIES
from tripframe.plans.shared_sql import (
    ACCEPTED_LINES_CTE,
    pairs_with_counts_cte,
    document,
    fare,
    lowcost,
)

ROUTE_LINE_KEY_CENSUS = f"""
WITH complete AS (
    SELECT line_id, file_id, {document("line_text")} AS doc FROM route_lines WHERE doc IS NOT NULL
), entries AS (
    SELECT line_id, file_id, unnest(map_entries(doc::MAP(VARCHAR, JSON)), max_depth := 2)
    FROM complete
)
SELECT key AS json_key,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count, min(line_id) AS first_line_id,
    count(*) / (SELECT count(*) FROM complete) AS share
FROM entries GROUP BY 1, 2
"""

UPSERT_CURRENT_ROUTES = f"""
WITH {ACCEPTED_LINES_CTE}, versions AS (
    SELECT *, 'routes' AS source, route_id AS source_id FROM routes
    UNION ALL BY NAME SELECT *, 'route_lines' AS source, line_id AS source_id FROM accepted_lines
)
SELECT carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode,
    departureTime::DATE AS departureDate, departureTime, direction,
    {fare("versions.minFare")} AS minFare, fetchedAt, source, source_id
FROM versions WHERE flightNumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carrierFsCode, flightNumber, departureAirportFsCode, arrivalAirportFsCode,
        departureDate
    ORDER BY fetchedAt DESC, source = 'routes', source_id DESC) = 1
"""

RETIRE_FLOWN_HARVESTS = f"""
WITH harvests AS (
    SELECT harvest_id, CASE WHEN max(departureTime) < '2025-03-30' THEN DATE '2025-03-30'
        WHEN max(departureTime) < '2025-06-01' THEN DATE '2025-06-01' END AS retired_on
    FROM routes GROUP BY harvest_id
)
SELECT route_id, harvest_id, CASE WHEN retired_on IS NULL THEN 'live' ELSE 'archive' END AS place,
    retired_on, departureAirportFsCode, arrivalAirportFsCode, departureTime,
    {fare("routes.minFare")} AS minFare
FROM routes JOIN harvests USING (harvest_id)
"""

SEARCH_RELOADED_ARCHIVE = f"""
SELECT harvest_id, flight_id, departureAirportFsCode, arrivalAirportFsCode, arrival_city,
    departureTime, inbound_flight_id, inbound_arrivalAirportFsCode, inbound_departureTime,
    min_total_fare, outbound_flights_per_day, inbound_flights_per_day, is_true_total_price
FROM ({WEEKEND_ITINERARIES}) ORDER BY min_total_fare
"""

APPEND_ITINERARIES = f"""
WITH {pairs_with_counts_cte()}, loads AS (
    SELECT harvest_id, CASE WHEN min(fetchedAt) < '2025-03-01' THEN 1 ELSE 2 END AS load_no
    FROM routes GROUP BY harvest_id
)
SELECT harvest_id, destination, load_no, count(*) AS itineraries,
    count(*) FILTER (min_total_fare = 0) AS zero_totals, sum(min_total_fare)::BIGINT AS fare_sum,
    count(*) FILTER ({lowcost("a.carrier_name")} AND {lowcost("b.carrier_name")}) AS both_lowcost
FROM pairs JOIN loads USING (harvest_id) GROUP BY 1, 2, 3
"""

PUBLISH_ITINERARY_VIEW = f"""
WITH {pairs_with_counts_cte()}, seen AS (
    SELECT 1 AS read_hour, destination, min_total_fare FROM pairs
    UNION ALL
    SELECT unnest([25, 71]), destination, min_total_fare FROM pairs WHERE min_total_fare > 0
)
SELECT read_hour, count(destination) AS itineraries, count(DISTINCT destination) AS destinations,
    coalesce(sum(min_total_fare), 0)::BIGINT AS fare_sum
FROM unnest([1, 25, 71, 72]) hours(read_hour) LEFT JOIN seen USING (read_hour) GROUP BY read_hour
"""
