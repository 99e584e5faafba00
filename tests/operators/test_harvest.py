"""Tests for harvesting a single trip, with hand-computed expected results."""

import json

import pytest

from tests.support.compare import sorted_values, values
from tests.support.rows import (
    FRIDAY,
    SUNDAY,
    airport,
    at,
    departure_response,
    flight,
    make_landed_responses,
    quote_body,
    quote_response,
    route_response,
    schedule_body,
    table,
    trip,
)
from tripframe.config import HarvestSettings, Span
from tripframe.operators.harvest import harvest, schedule_calls, find_stopping_calls
from tripframe.operators.requests import open_requests
from tripframe.schemas import AIRPORT, LONG, RecordSchemas, build_schema
from tripframe.sources.responses import read_landed_responses
from tripframe.sources.tables import read_table

SETTINGS = HarvestSettings(homes=("STN", "LTN"), hours=Span(17, 18))


def to(dest, origin="STN", **fields):
    return flight(origin, dest, at(FRIDAY, "18:00"), **fields)


def inbound_response(origin):
    body = schedule_body([flight(origin, "STN", at(SUNDAY, "18:00"))])
    return route_response(origin, "STN", body)


def run(spark, responses, settings=SETTINGS, **options):
    return harvest(table(spark, "trips", [trip()]), responses, settings, **options)


def test_harvest_uses_latest_responses_and_first_airport_records(spark):
    def make_body(name, flights):
        return schedule_body(flights, [airport("STN"), airport("AMS", name=name)])

    appendix_only_body = json.dumps(
        {"appendix": {"airports": [airport("AMS", name="First")]}}
    )
    responses = make_landed_responses(
        spark,
        departures=[
            departure_response("STN", 18, schedule_body([to("OLD")])),
            departure_response("STN", 18, make_body("Second", [to("AMS"), to("AMS")])),
            departure_response("STN", 17, appendix_only_body),
            departure_response("STN", 16, make_body("Stray", [to("AMS")])),
            departure_response("LTN", 17, None),
        ],
        routes=[
            inbound_response("AMS"),
            inbound_response("OLD"),
            route_response("AMS", "LTN", ""),
        ],
        quotes=[quote_response("STN", "AMS", FRIDAY, quote_body(90, 30))],
    )
    routes, reports = run(spark, responses)
    assert sorted_values(
        routes, "direction", "pos", "departure_name", "arrival_name", "minFare"
    ) == [
        ("inbound", 0, "First", "STN Airport", None),
        ("outbound", 0, "STN Airport", "First", 90),
        ("outbound", 1, "STN Airport", "First", 90),
    ]
    assert sorted_values(reports["destinations"]) == [(1, "AMS")]
    assert reports["stops"].isEmpty()
    failed = values(reports["failed_requests"], "url", "reason", "error_text")
    assert {url.partition(".invalid")[2]: details for url, *details in failed} == {
        "/v1/json/from/STN/departing/2025/6/13/17": ["no_flights", None],
        "/v1/json/from/LTN/departing/2025/6/13/17": ["no_body", "timeout"],
        "/v1/json/from/LTN/departing/2025/6/13/18": ["missing", None],
        "/v1/json/from/AMS/to/LTN/departing/2025/6/15": ["bad_json", None],
        "/apiservices/browsequotes/v1.0/UK/GBP/en-UK/AMS-sky/STN-sky/2025-06-15": [
            "missing",
            None,
        ],
    }


def responses_with_late_airport(spark):
    departures = [
        departure_response("STN", 17, schedule_body([to("AMS")])),
        departure_response(
            "STN", 18, schedule_body([to("AMS"), to("VIE")], airports=[])
        ),
        departure_response("LTN", 17, schedule_body([to("VIE", "LTN")])),
    ]
    return make_landed_responses(spark, departures, [inbound_response("AMS")])


def test_invalid_flight_stops_trip_and_keeps_earlier_responses(spark):
    routes, reports = run(spark, responses_with_late_airport(spark))
    assert sorted_values(routes, "direction", "response_id") == [("outbound", 1)]
    stops = values(
        reports["stops"], "response_id", "pos", "problems.problem", "problems.bad_value"
    )
    assert stops == [(2, 1, ["unknown_arrival"], ["VIE"])]


def test_invalid_flight_is_quarantined_when_stopping_is_disabled(spark):
    responses = responses_with_late_airport(spark)
    routes, reports = run(spark, responses, stop_at_bad_flight=False)
    assert sorted_values(routes, "direction", "response_id", "pos") == [
        ("inbound", 1, 0),
        ("outbound", 1, 0),
        ("outbound", 2, 0),
        ("outbound", 3, 0),
    ]
    assert values(reports["quarantine"], "response_id", "arrivalAirportFsCode") == [
        (2, "VIE")
    ]


def test_extra_schema_fields_are_passed_through(spark):
    settings = HarvestSettings(
        records=RecordSchemas(airport=build_schema(AIRPORT, elevationFeet=LONG))
    )
    body = schedule_body(
        [to("AMS")], [airport("STN"), airport("AMS", elevationFeet=-11)]
    )
    routes, _ = run(
        spark,
        make_landed_responses(spark, [departure_response("STN", 18, body)]),
        settings,
    )
    assert values(routes, "departure_elevationFeet", "arrival_elevationFeet") == [
        (None, -11)
    ]


def test_open_requests_lists_missing_and_failed_calls(spark):
    settings = HarvestSettings(homes=("STN",), hours=Span(17, 19))
    responses = make_landed_responses(
        spark,
        departures=[
            departure_response("STN", 17, schedule_body([to("AMS"), to("VIE")])),
            departure_response("STN", 18, "{}"),
        ],
        routes=[inbound_response("AMS")],
        quotes=[
            quote_response("STN", "AMS", FRIDAY, quote_body(None)),
            quote_response("STN", "VIE", FRIDAY, None),
        ],
    )
    trips = table(spark, "trips", [trip(), trip("2025-02-30")])
    assert sorted_values(
        open_requests(trips, responses, settings), "kind", "origin", "target", "reason"
    ) == [
        ("departures", "STN", "18", "failed"),
        ("departures", "STN", "19", "missing"),
        ("quote", "AMS", "STN", "missing"),
        ("quote", "STN", "VIE", "failed"),
        ("route", "VIE", "STN", "missing"),
    ]


def test_inbound_only_harvest_reports_failed_departures_and_quote_errors(spark):
    responses = make_landed_responses(
        spark,
        departures=[
            departure_response("STN", 17, schedule_body([to("AMS")])),
            departure_response("STN", 18, None, error_text="reset"),
            departure_response("STN", 18, None, trip_id=2),
        ],
        routes=[inbound_response("AMS")],
        quotes=[
            quote_response("AMS", "STN", SUNDAY, None, error_text="an earlier error"),
            *[
                quote_response(
                    "AMS", "STN", SUNDAY, None, error_text="refused", response_id=2
                )
            ]
            * 2,
        ],
    )
    trips = table(spark, "trips", [trip(), trip(inbound="never")])
    settings = HarvestSettings(homes=("STN",), hours=Span(17, 18))
    _, reports = harvest(
        trips, responses, settings, directions=["inbound"], stop_at_bad_flight=False
    )
    assert sorted_values(
        reports["failed_requests"], "trip_id", "reason", "error_text"
    ) == [
        (1, "no_body", "refused"),
        (1, "no_body", "reset"),
    ]


def test_extra_flight_field_is_kept_unless_it_collides_with_airport_column(spark):
    extra_schemas = {
        "flight": build_schema(gate=LONG, arrival_gate=LONG),
        "airport": build_schema(gate=LONG),
    }
    settings = HarvestSettings(
        records=RecordSchemas().with_further_keys(**extra_schemas)
    )
    airports = [airport("STN", Gate=4), airport("AMS", gate=3), airport("STN", gate=5)]
    body = schedule_body([to("AMS", gate=1, arrival_gate=2)], airports)
    routes, _ = run(
        spark,
        make_landed_responses(spark, [departure_response("STN", 18, body)]),
        settings,
    )
    assert values(routes, "gate", "departure_gate", "arrival_gate") == [(1, None, 3)]


@pytest.mark.parametrize("name", ["pos", "Stops", "a.b"])
def test_rejects_ambiguous_extra_field_name(name):
    with pytest.raises(ValueError, match="cannot be a column"):
        RecordSchemas().with_further_keys(flight=build_schema(**{name: LONG}))


def test_find_stopping_calls_matches_harvest_stops_report(spark, data_dir):
    trips = read_table(spark, data_dir, "trips")
    responses = read_landed_responses(spark, data_dir)
    calls = schedule_calls(trips, responses, HarvestSettings())
    actual = calls.join(find_stopping_calls(calls), ["trip_id", "call"])
    key_columns = ("trip_id", "direction", "response_id")
    expected = sorted_values(harvest(trips, responses).reports["stops"], *key_columns)
    assert expected and sorted_values(actual, *key_columns) == expected
