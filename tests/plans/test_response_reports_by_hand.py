"""Tests for reports on landed responses, with hand-computed expected results.

Some response bodies are truncated on purpose.
"""

import json
from datetime import timedelta

from pytest import approx

from tests.support.compare import sorted_values
from tests.support.rows import (
    REQUESTED_AT,
    FRIDAY,
    SUNDAY,
    airline,
    airport,
    at,
    departure_response,
    flight,
    quote_body,
    quote_response,
    route_response,
    schedule_body,
    trip,
)

FLIGHT = flight("STN", "AMS", at(FRIDAY, "18:00"))


def minutes_after_request(minutes):
    return REQUESTED_AT + timedelta(minutes=minutes)


def appendix(**records):
    return json.dumps({"appendix": records})


def make_quote_response(*prices, dest="AMS", **fields):
    return quote_response("STN", dest, FRIDAY, quote_body(*prices), **fields)


def test_explode_flights_skips_truncated_bodies_and_tolerates_malformed_fields(run):
    malformed_flight = {
        "flightNumber": 7,
        "departureTime": "2025-06-13T18:00:00",
        "codeshares": [],
    }
    body = schedule_body([FLIGHT, FLIGHT, malformed_flight], airports=[])
    result = run(
        "explode_flights",
        departure_responses=[departure_response("STN", 18, body, response_id=1)] * 2,
        route_responses=[
            route_response("AMS", "STN", route_body)
            for route_body in (schedule_body([FLIGHT]), body[:-1])
        ],
    )
    fields = ["flightNumber", "departureTime", "codeshares"]
    assert sorted_values(result, "source", "response_id", "pos", *fields) == [
        ("departure_responses", 1, 0, "100", at(FRIDAY, "18:00"), None),
        ("departure_responses", 1, 1, "100", at(FRIDAY, "18:00"), None),
        ("departure_responses", 1, 2, "7", None, []),
        ("route_responses", 1, 0, "100", at(FRIDAY, "18:00"), None),
    ]


def test_first_seen_airports_keeps_first_record_by_time_source_id_and_position(run):
    def make_body(name, *codes):
        return appendix(airports=[airport(code, name=name) for code in codes])

    sparse_first_body = appendix(
        airports=[{"fs": "DDD"}, airport("DDD"), airport("ddd"), {"name": "x"}]
    )
    result = run(
        "first_seen_airports",
        departure_responses=[
            *[
                departure_response(
                    "STN", 6, make_body("higher id", "CCC"), response_id=9
                )
            ]
            * 2,
            departure_response(
                "STN", 7, make_body("departure", "AAA", "BBB", "CCC"), response_id=8
            ),
            departure_response("STN", 8, sparse_first_body),
            departure_response(
                "STN",
                9,
                make_body("cut", "AAA")[:-1],
                received_at=minutes_after_request(-9),
            ),
        ],
        route_responses=[
            route_response("AMS", "STN", make_body("route", "BBB")),
            route_response(
                "AMS",
                "STN",
                make_body("earlier", "AAA"),
                received_at=minutes_after_request(-1),
            ),
        ],
    )
    assert sorted_values(
        result, "fs", "name", "latitude", "first_seen_at", "sightings"
    ) == [
        ("AAA", "earlier", 50, minutes_after_request(-1), 2),
        ("BBB", "departure", 50, REQUESTED_AT, 2),
        ("CCC", "departure", 50, REQUESTED_AT, 2),
        ("DDD", None, None, REQUESTED_AT, 2),
        ("ddd", "ddd Airport", 50, REQUESTED_AT, 1),
    ]


def test_lowcost_flag_uses_first_airline_name_even_if_null(run):
    first_records = [
        airline("AA", "ZEPHYRHOP"),
        airline("BB", None),
        airline("CC", "Zephyrhop "),
    ]
    bodies = appendix(airlines=first_records), appendix(
        airlines=[airline("BB"), airline(None)]
    )
    responses = [route_response("AMS", "STN", body) for body in bodies]
    assert sorted_values(run("first_seen_airlines", route_responses=responses)) == [
        ("AA", "ZEPHYRHOP", "Y", REQUESTED_AT, 1),
        ("BB", None, "N", REQUESTED_AT, 2),
        ("CC", "Zephyrhop ", "N", REQUESTED_AT, 1),
    ]


def test_airport_conflicts_pick_most_frequent_version_with_first_seen_tiebreak(run):
    records = [
        airport("AAA"),
        *[airport("AAA", city=None)] * 2,
        airport("BBB", name="z"),
    ]
    records += [airport("BBB"), airport("CCC"), airport("CCC", elevationFeet=3)]
    responses = [
        route_response("AMS", "STN", appendix(airports=records), response_id=1)
    ] * 2
    assert sorted_values(
        run("airport_record_conflicts", route_responses=responses)
    ) == [
        ("AAA", 2, 3, 2, "AAA Airport", None, "Somewhere", 50, 5, False),
        ("BBB", 2, 2, 1, "z", "BBB City", "Somewhere", 50, 5, True),
    ]


def test_failed_responses_are_reported_once_with_first_matching_reason(run):
    quotes = [
        quote_body(None, 5),
        quote_body("5"),
        '{"Quotes":[{"MinPrice":NaN}]}',
        quote_body(),
    ]
    quotes += [
        '{"error":"busy"}',
        '{"Quotes":[{"MinPrice":5},{"MinPrice":"x"}],"a":1,"a":2}',
    ]
    result = run(
        "failed_request_report",
        departure_responses=[departure_response("STN", 6, None, response_id=1)] * 2
        + [departure_response("STN", 6, schedule_body([]))],
        route_responses=[
            route_response("AMS", "STN", body)
            for body in ("", '{"scheduledFlights":1}')
        ],
        quote_responses=[
            quote_response("STN", "AMS", FRIDAY, body, country="FR") for body in quotes
        ],
    )
    assert sorted_values(result) == [
        ("departure_responses", 1, 1, "STN", None, FRIDAY, 6, "no_body", "timeout"),
        ("quote_responses", 1, 1, "STN", "AMS", FRIDAY, None, "no_price", None),
        ("quote_responses", 2, 1, "STN", "AMS", FRIDAY, None, "no_price", None),
        ("quote_responses", 3, 1, "STN", "AMS", FRIDAY, None, "bad_json", None),
        ("route_responses", 1, 1, "AMS", "STN", SUNDAY, None, "bad_json", None),
        ("route_responses", 2, 1, "AMS", "STN", SUNDAY, None, "no_flights", None),
    ]


def test_run_summary_aggregates_distinct_responses_for_every_trip(run):
    unrequested_response = departure_response(
        "XXX", 2, schedule_body([FLIGHT] * 3), response_id=1
    )
    result = run(
        "harvest_run_summary",
        trips=[trip(), trip("soon")],
        departure_responses=[unrequested_response, unrequested_response],
        route_responses=[route_response("AMS", "STN", "{}")],
        quote_responses=[
            make_quote_response(0, locale="fr"),
            make_quote_response(received_at=minutes_after_request(2)),
            make_quote_response(5, trip_id=9),
        ],
    )
    assert sorted_values(result) == [(1, 2, 1, 3, 2, 1, 120), (2, 0, 0, 0, 0, 0, None)]


def test_request_yield_counts_only_successful_calls(run):
    responses = [
        departure_response("STN", 6, schedule_body([FLIGHT] * 3), response_id=1)
    ] * 2
    responses += [
        departure_response("STN", 6, schedule_body([])),
        departure_response("STN", 7, None),
    ]
    result = run("departure_request_yield", departure_responses=responses)
    assert sorted_values(result) == [("STN", 5, 6, 2, 3, 0.5)]


def test_repeated_quote_calls_reports_fare_drift(run):
    responses = [
        *[make_quote_response(20, response_id=1)] * 2,
        make_quote_response(30),
        make_quote_response(),
        make_quote_response(7, dest="VIE"),
    ]
    responses += [make_quote_response(0, trip_id=2), make_quote_response(0, trip_id=2)]
    result = run("repeated_quote_calls", quote_responses=responses)
    assert sorted_values(result) == [(1, 2, 2, 1, 0.5), (2, 1, 1, 0, None)]


def test_fare_is_first_quote_of_latest_response(run):
    responses = [
        make_quote_response(10),
        *[make_quote_response(44.55, 3, response_id=2)] * 2,
        make_quote_response(0, currency="EUR"),
    ]
    responses += [
        make_quote_response(10, dest="BRU"),
        make_quote_response(None, 3, dest="BRU"),
        make_quote_response(dest="OSL"),
    ]
    responses += [
        quote_response("STN", dest, FRIDAY, body)
        for dest, body in (("VIE", "{}"), ("ZRH", None))
    ]
    result = run("first_quote_fares", quote_responses=responses)
    assert sorted_values(
        result, "dest", "currency", "response_id", "calls", "status", "minFare"
    ) == [
        ("AMS", "EUR", 4, 1, "priced", 0),
        ("AMS", "GBP", 2, 2, "priced", 44.55),
        ("BRU", "GBP", 6, 2, "failed", None),
        ("OSL", "GBP", 7, 1, "no_quote", None),
        ("VIE", "GBP", 8, 1, "no_quote", None),
        ("ZRH", "GBP", 9, 1, "failed", None),
    ]


def test_overcharge_is_measured_against_lowest_priced_quote(run):
    responses = [
        *[make_quote_response(30, None, 21, 40, response_id=1)] * 2,
        make_quote_response(10, 20),
        make_quote_response(10),
    ]
    responses += [
        make_quote_response(None, 1),
        make_quote_response(99, 1, currency="EUR"),
    ]
    assert sorted_values(run("first_quote_overcharge", quote_responses=responses)) == [
        ("STN", "AMS", 3, 1, 3, 9)
    ]


def test_lead_curve_requires_two_distinct_weeks_per_route_and_day(run):
    def make_observation(days_before, fare, dest="AMS"):
        return make_quote_response(
            fare, dest=dest, received_at=at(FRIDAY, "23:59") - timedelta(days_before)
        )

    responses = [
        make_observation(0, 50),
        make_observation(6, 30),
        make_observation(7, 10),
        make_observation(-1, 500),
        make_observation(21, 0),
    ]
    responses += [make_observation(7, 10, "VIE"), make_observation(13, 90, "VIE")]
    assert sorted_values(run("booking_lead_curve", quote_responses=responses)) == [
        ("STN", 0, 2, 1, approx(4 / 3)),
        ("STN", 1, 1, 1, approx(1 / 3)),
    ]


def test_alert_requires_drop_of_at_least_20_percent_from_previous_fare(run):
    responses = [
        make_quote_response(0, received_at=minutes_after_request(3)),
        make_quote_response(100, trip_id=2),
        make_quote_response(),
        *[make_quote_response(80, response_id=4)] * 2,
        make_quote_response(64.01, received_at=minutes_after_request(1)),
        make_quote_response(1, received_at=minutes_after_request(2), locale="fr"),
        make_quote_response(0, received_at=minutes_after_request(4)),
        make_quote_response(1, dest="VIE"),
    ]
    assert sorted_values(run("stream_fare_drop_alerts", quote_responses=responses)) == [
        (1, "STN", "AMS", FRIDAY, minutes_after_request(3), 64.01, 0),
        (4, "STN", "AMS", FRIDAY, REQUESTED_AT, 100, 80),
    ]


def test_each_call_falls_in_three_end_exclusive_sliding_windows(run):
    error_response = quote_response(
        "STN", "AMS", FRIDAY, '{"error":"busy"}', response_id=1
    )
    responses = [
        error_response,
        error_response,
        make_quote_response(received_at=minutes_after_request(5)),
        make_quote_response(9, received_at=minutes_after_request(9)),
    ]
    assert sorted_values(run("stream_failure_rates", quote_responses=responses)) == [
        (minutes_after_request(-10), 1, 1, 0, 1),
        (minutes_after_request(-5), 3, 1, 1, approx(1 / 3)),
        (minutes_after_request(0), 3, 1, 1, approx(1 / 3)),
        (minutes_after_request(5), 2, 0, 1, 0),
    ]
