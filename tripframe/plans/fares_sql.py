"""DuckDB SQL reference queries for plans.fares."""

from tripframe.plans.shared_sql import QUOTES, fare, number

TIMELINE_WINDOW = (
    "PARTITION BY origin, dest, flight_date ORDER BY received_at, response_id"
)

FIRST_QUOTE_FARES = f"""
WITH {QUOTES}
SELECT trip_id, country, currency, locale, origin, dest, flight_date, response_id,
    count(*) OVER (PARTITION BY trip_id, country, currency, locale, origin, dest, flight_date)
        AS calls,
    CASE WHEN failure IS NOT NULL THEN 'failed' WHEN len(listed) > 0 THEN 'priced'
         ELSE 'no_quote' END AS status,
    minFare
FROM quotes QUALIFY is_last
"""

FARE_HISTORY = f"""
WITH {QUOTES}, marked AS (
    SELECT *, fare IS DISTINCT FROM lag(fare) OVER ({TIMELINE_WINDOW}) AS starts FROM observations
), versions AS (
    SELECT origin, dest, flight_date, version_no, fare,
        min(received_at) AS valid_from, count(*) AS observations
    FROM (SELECT *, sum(starts::INT) OVER ({TIMELINE_WINDOW})::INT AS version_no FROM marked) GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY origin, dest, flight_date ORDER BY version_no)
    AS valid_to
FROM versions
"""

FILL_FARES_AS_OF = f"""
WITH {QUOTES}
SELECT route_id, harvest_id, fare, response_id,
    trunc(epoch(fetchedAt - received_at))::BIGINT AS age_seconds
FROM routes r LEFT JOIN observations
    ON origin = departureAirportFsCode AND dest = arrivalAirportFsCode
    AND flight_date = departureTime::DATE AND received_at <= fetchedAt
WHERE {fare("r.minFare")} IS NULL
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY received_at DESC, response_id DESC) = 1
"""

FIRST_QUOTE_OVERCHARGE = f"""
WITH {QUOTES}, gaps AS (
    SELECT origin, dest, response_id, max(fare - {number("(quote -> 'MinPrice')")}) AS gap
    FROM (SELECT *, unnest(listed) AS quote FROM observations) GROUP BY ALL
)
SELECT origin, dest, count(*) AS observations, count(*) FILTER (gap > 0) AS undercut,
    avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps GROUP BY ALL
"""

BOOKING_LEAD_CURVE = f"""
WITH {QUOTES}, ratios AS (
    SELECT origin, dest, flight_date, ((flight_date - received_at::DATE) // 7)::INT AS lead_weeks,
        fare / avg(fare) OVER route_day AS ratio
    FROM observations WHERE fare > 0 AND received_at::DATE <= flight_date
    WINDOW route_day AS (PARTITION BY origin, dest, flight_date)
    QUALIFY count(DISTINCT lead_weeks) OVER route_day > 1
)
SELECT origin, lead_weeks, count(*) AS observations,
    count(DISTINCT (dest, flight_date)) AS route_days, avg(ratio) AS mean_ratio
FROM ratios GROUP BY ALL
"""

# The exact distribution that approx_fare_quantiles estimates.
SORTED_ROUTE_FARES = f"""
WITH {QUOTES} SELECT origin, dest, list(fare ORDER BY fare) AS fares FROM observations GROUP BY ALL
"""
