"""DuckDB SQL equivalents of the results of plans.streams once all input has been processed."""

from tripframe.plans.fares_sql import TIMELINE_WINDOW
from tripframe.plans.harvest_sql import VALIDATED_FLIGHTS_CTES
from tripframe.plans.shared_sql import (
    HOME_AIRPORTS_ARRAY,
    QUOTES,
    SCHEDULES,
    pairs_with_counts_cte,
)

INCREMENTAL_INGEST = f"""
WITH {SCHEDULES}, {QUOTES}, turns AS (
    SELECT trip_id, if(source = 'route_responses', 'inbound', 'outbound') AS direction,
        source, response_id,
        row_number() OVER (PARTITION BY trip_id ORDER BY direction DESC, response_id) AS turn
    FROM schedules
), {VALIDATED_FLIGHTS_CTES}
SELECT * EXCLUDE (turn, problems) FROM judged WHERE len(problems) = 0
"""

INCREMENTAL_DESTINATIONS = f"""
WITH {SCHEDULES}
SELECT DISTINCT trip_id, arrivalAirportFsCode AS destination
FROM schedules JOIN listed_flights USING (source, response_id, trip_id)
WHERE origin IN {HOME_AIRPORTS_ARRAY} AND hour_of_day BETWEEN 6 AND 23 AND destination IS NOT NULL
"""

STREAM_ROUND_TRIPS = f"""
WITH {pairs_with_counts_cte()}
SELECT route_id, inbound_route_id, harvest_id, destination, min_total_fare,
    greatest(a.fetchedAt, b.fetchedAt) AS complete_at
FROM pairs
"""

STREAM_LATEST_FARES = f"""
WITH {QUOTES}
SELECT origin, dest, flight_date, fare, received_at, response_id,
    min(fare) OVER ({TIMELINE_WINDOW}) AS lowest_fare
FROM observations QUALIFY lead(response_id) OVER ({TIMELINE_WINDOW}) IS NULL
"""

STREAM_FARE_DROP_ALERTS = f"""
WITH {QUOTES}
SELECT response_id, origin, dest, flight_date, received_at,
    lag(fare) OVER ({TIMELINE_WINDOW}) AS previous_fare, fare
FROM observations QUALIFY previous_fare > 0 AND 5 * fare <= 4 * previous_fare
"""

STREAM_FAILURE_RATES = f"""
WITH {QUOTES}
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) - to_minutes(earlier) AS window_start,
    count(*) AS calls, count(*) - count(listed) AS failed,
    count(listed) - count(minFare) AS unpriced, failed / calls AS failure_rate
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM quotes) GROUP BY window_start
"""
