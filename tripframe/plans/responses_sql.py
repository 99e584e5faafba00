"""DuckDB SQL equivalents of the plans in plans.responses."""

from tripframe.plans.shared_sql import CALLS_CTE, QUOTES, SCHEDULES, lowcost, yes_no

_FIRST_SEEN_WINDOW = (
    "PARTITION BY fs ORDER BY received_at, source = 'route_responses', response_id, pos"
)

EXPLODE_FLIGHTS = (
    f"WITH {SCHEDULES} SELECT * EXCLUDE (departure_text) FROM listed_flights"
)

FIRST_SEEN_AIRPORTS = f"""
WITH {SCHEDULES}
SELECT fs, name, city, countryName, latitude, longitude, received_at AS first_seen_at,
    count(*) OVER (PARTITION BY fs) AS sightings
FROM airport_sightings QUALIFY row_number() OVER ({_FIRST_SEEN_WINDOW}) = 1
"""

FIRST_SEEN_AIRLINES = f"""
WITH {SCHEDULES}
SELECT fs, name, {yes_no(lowcost("name"))} AS is_lowcost, received_at AS first_seen_at,
    count(*) OVER (PARTITION BY fs) AS sightings
FROM airline_sightings QUALIFY row_number() OVER ({_FIRST_SEEN_WINDOW}) = 1
"""

AIRPORT_RECORD_CONFLICTS = f"""
WITH {SCHEDULES}, counted AS (
    SELECT fs, name, city, countryName, latitude, longitude,
        count(*) AS usual_sightings, min(turn) AS debut
    FROM (SELECT *, row_number() OVER ({_FIRST_SEEN_WINDOW}) AS turn FROM airport_sightings) GROUP BY ALL
)
SELECT * EXCLUDE (debut), debut = 1 AS first_is_usual, count(*) OVER (PARTITION BY fs) AS versions,
    sum(usual_sightings) OVER (PARTITION BY fs)::BIGINT AS sightings
FROM counted
QUALIFY versions > 1 AND row_number() OVER (PARTITION BY fs ORDER BY -usual_sightings, debut) = 1
"""

FAILED_REQUEST_REPORT = f"""
WITH {CALLS_CTE}
SELECT source, response_id, trip_id, origin, dest, flight_date, hour_of_day,
    failure AS reason, error_text
FROM calls WHERE failure IS NOT NULL
"""

HARVEST_RUN_SUMMARY = f"""
WITH {CALLS_CTE}
SELECT trip_id,
    count(*) FILTER (NOT is_quote) AS schedule_calls,
    count(failure) FILTER (NOT is_quote) AS failed_schedule_calls,
    coalesce(sum(len(listed)) FILTER (NOT is_quote), 0)::BIGINT AS flights,
    count(*) FILTER (is_quote) AS quote_calls,
    count(minFare) AS priced_quotes,
    trunc(epoch(max(received_at) - started_at))::BIGINT AS elapsed_seconds
FROM trips LEFT JOIN (SELECT *, source = 'quote_responses' AS is_quote FROM calls) USING (trip_id)
GROUP BY trip_id, started_at
"""

OUTAGE_STREAKS = f"""
WITH {CALLS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, trip_id ORDER BY response_id)
        - row_number() OVER (PARTITION BY source, trip_id, listed IS NULL ORDER BY response_id)
        AS island
    FROM calls
)
SELECT source, min(response_id) AS first_response_id, trip_id, max(response_id) AS last_response_id,
    count(*) AS calls, min(received_at) AS began_at, max(received_at) AS ended_at
FROM numbered WHERE listed IS NULL GROUP BY source, trip_id, island HAVING count(*) >= 3
"""

DEPARTURE_REQUEST_YIELD = f"""
WITH {SCHEDULES}
SELECT origin, isodow(flight_date)::INT AS weekday, hour_of_day, count(*) AS calls,
    sum(len(listed))::BIGINT AS flights, avg((len(listed) = 0)::INT) AS empty_share
FROM schedules WHERE source = 'departure_responses' AND failure IS NULL GROUP BY ALL
"""

REPEATED_QUOTE_CALLS = f"""
WITH {QUOTES}, compared AS (
    SELECT *, count(DISTINCT minFare) OVER request AS fares,
        min(minFare) FILTER (minFare > 0) OVER request AS lowest
    FROM quotes
    WINDOW request AS (PARTITION BY trip_id, country, currency, locale, origin, dest, flight_date)
)
SELECT trip_id, count(*) FILTER (is_last) AS requests,
    count(*) FILTER (NOT is_last) AS repeated_calls,
    count(*) FILTER (is_last AND fares > 1) AS drifted_requests,
    max(minFare / lowest - 1) FILTER (minFare > 0) AS widest_drift
FROM compared GROUP BY trip_id
"""
