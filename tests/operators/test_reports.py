"""Edge-case tests for the report operators, with hand-computed expected results."""

from datetime import timedelta

from tests.support.compare import sorted_values, values
from tests.support.rows import (
    REQUESTED_AT,
    FRIDAY,
    SUNDAY,
    at,
    flight,
    make_landed_responses,
    quote_body,
    quote_response,
    route,
    table,
)
from tripframe.operators import deals, flights, monitoring, quotes, reruns, route_stats


def time_after(minutes, seconds=0):
    return REQUESTED_AT + timedelta(minutes=minutes, seconds=seconds)


def make_quote_responses(*fares):
    """Build quote responses for one route and day, one minute apart; None means a failed call."""
    return [
        quote_response(
            "STN", "AMS", FRIDAY, fare and quote_body(fare), received_at=time_after(i)
        )
        for i, fare in enumerate(fares)
    ]


def test_fare_history_adds_version_for_reverted_fare_and_ignores_failed_calls(spark):
    history = quotes.fare_history(
        table(spark, "quote_responses", make_quote_responses(30, None, 30, 40, 30))
    )
    assert sorted_values(
        history, "version_no", "fare", "valid_from", "valid_to", "observations"
    ) == [
        (1, 30, time_after(0), time_after(3), 2),
        (2, 40, time_after(3), time_after(4), 1),
        (3, 30, time_after(4), None, 1),
    ]


def test_fares_as_of_uses_latest_quote_at_or_before_fetch_time(spark):
    fetch_times = [time_after(0, -1), time_after(1, -1), time_after(1)]
    unpriced = [
        route("STN", "AMS", at(FRIDAY, "18:00"), None, fetchedAt=time)
        for time in fetch_times
    ]
    responses = table(spark, "quote_responses", make_quote_responses(30, 40, 50))
    filled = quotes.fares_as_of(table(spark, "routes", unpriced), responses)
    expected = [(1, None, None), (2, 30, 59), (3, 40, 0)]
    assert sorted_values(filled, "route_id", "fare", "age_seconds") == expected


def test_outage_requires_at_least_three_consecutive_failures(spark):
    calls = make_quote_responses(None, None, 30, None, None, None, 30)
    streaks = monitoring.outage_streaks(make_landed_responses(spark, quotes=calls))
    assert values(streaks, "first_response_id", "last_response_id", "calls") == [
        (4, 6, 3)
    ]


def test_new_run_starts_after_gap_over_thirty_minutes(spark):
    def make_route(flight_number, departure_time, fetched_at):
        return route(
            "STN",
            "AMS",
            at(FRIDAY, departure_time),
            flightNumber=flight_number,
            fetchedAt=fetched_at,
        )

    first_run = [
        make_route("1", "18:00", time_after(0)),
        make_route("2", "19:00", time_after(30)),
    ]
    second_run = [
        make_route("2", "19:30", time_after(60, 1)),
        make_route("3", "20:00", time_after(61)),
    ]
    changes = reruns.schedule_changes(table(spark, "routes", first_run + second_run))
    assert sorted_values(changes, "run_no", "flightNumber", "change") == [
        (2, "1", "dropped"),
        (2, "2", "retimed"),
        (2, "3", "added"),
    ]


def test_layover_bounds_are_inclusive_and_layover_can_cross_midnight(spark):
    arrival_time = at(FRIDAY, "23:00")
    layovers = [
        timedelta(minutes=bound, seconds=offset)
        for bound in (45, 240)
        for offset in (-1, 0, 1)
    ]
    legs = [flight("STN", "AMS", at(FRIDAY, "21:00"))]
    legs += [flight("AMS", "VIE", arrival_time + layover) for layover in layovers]
    records = table(spark, "flights", [leg | {"trip_id": 1} for leg in legs])
    assert sorted_values(flights.one_stop_connections(records), "layover_minutes") == [
        45,
        45,
        239,
        240,
    ]


def test_price_stay_frontier_keeps_only_pareto_optimal_offers(spark):
    return_fares = {"16:00": 10, "17:00": 30, "18:00": 20, "18:00:30": 20, "20:00": 50}
    legs = [route("STN", "AMS", at(FRIDAY, "18:00"), 30)]
    legs += [
        route("AMS", "STN", at(SUNDAY, time), fare)
        for time, fare in return_fares.items()
    ]
    frontier = deals.price_stay_frontier(table(spark, "routes", legs))
    assert sorted_values(frontier, "total_fare", "stay_minutes", "options") == [
        (40, 44 * 60, 1),
        (50, 46 * 60, 2),
        (80, 48 * 60, 1),
    ]


def test_flying_time_and_timezone_offset_are_derived_from_both_directions(spark):
    outbound = route(
        "STN", "AMS", at(FRIDAY, "18:00"), stops=0, arrivalTime=at(FRIDAY, "19:50")
    )
    inbound = route(
        "AMS", "STN", at(SUNDAY, "18:00"), stops=0, arrivalTime=at(SUNDAY, "17:50")
    )
    one_way = route("STN", "VIE", at(FRIDAY, "18:00"), stops=0)
    result = route_stats.estimate_flying_times(
        table(spark, "routes", [outbound, inbound, one_way])
    )
    assert sorted_values(result, "dest", "flying_minutes", "clock_ahead_minutes") == [
        ("AMS", 50, 60),
        ("STN", 50, -60),
    ]
