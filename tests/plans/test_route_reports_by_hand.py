"""Tests for reports on routes and flight records, with hand-computed expected results."""

from datetime import datetime, timedelta
from math import nan, radians
from zoneinfo import ZoneInfo

from pytest import approx

from tests.support.compare import sorted_values
from tests.support.rows import (
    REQUESTED_AT,
    FRIDAY,
    SUNDAY,
    airport,
    at,
    flight,
    route,
    trip,
)
from tripframe.operators.flights import AIRPORT_CODE_COLUMNS

EVENING = at(FRIDAY, "18:00")
KM_PER_DEGREE = 6371 * radians(1)


def out(dest, fare=30.0, leaves=EVENING, **fields):
    return route("STN", dest, leaves, fare, **fields)


def test_outliers_require_five_fares_and_over_threefold_deviation_from_median(run):
    routes = [
        out("AMS", fare) for fare in (9.0, 10.0, 20.0, 40.0, 90.0, 91.0, None, nan)
    ]
    routes += [out("VIE", fare) for fare in (10.0, 10.0, 10.0, 900.0, None)]
    assert sorted_values(run("fare_outliers", routes=routes)) == [
        (1, "STN", "AMS", 9, 30, 6, "low"),
        (6, "STN", "AMS", 91, 30, 6, "high"),
    ]


def test_fare_per_km_is_ratio_of_sums_per_distance_band(run):
    routes = [
        out("AAA", 10.0, arrival_latitude=51.0),
        out("BBB", 50.0, arrival_latitude=53.0),
        out("CCC", 70.0, arrival_latitude=55.0, carrier_name=None),
        out("DDD", nan, arrival_latitude=51.0),
        out("EEE", arrival_latitude=None),
        out("FFF"),
        route("AAA", "STN", EVENING, departure_latitude=51.0),
    ]
    assert sorted_values(run("fare_per_km", routes=routes)) == [
        ("STN", 0, "Y", 2, approx(2 * KM_PER_DEGREE), approx(15 / KM_PER_DEGREE)),
        ("STN", 500, "N", 1, approx(5 * KM_PER_DEGREE), approx(14 / KM_PER_DEGREE)),
    ]


def test_rollup_distinguishes_null_country_from_subtotal(run):
    routes = [
        out("AMS", 10.0),
        out("AMS", 20.0, EVENING.replace(month=7), carrier_name=None),
        out("VIE", nan, arrival_countryName=None),
        route("AMS", "STN", EVENING),
    ]
    assert sorted_values(run("lowcost_share_rollup", routes=routes)) == [
        (0, "(all)", "(all)", "(all)", 3, 2, approx(2 / 3), 15),
        (1, "STN", "(all)", "(all)", 3, 2, approx(2 / 3), 15),
        (2, "STN", "(unknown)", "(all)", 1, 1, 1, None),
        (2, "STN", "Somewhere", "(all)", 2, 1, 0.5, 15),
        (3, "STN", "(unknown)", "2025-06", 1, 1, 1, None),
        (3, "STN", "Somewhere", "2025-06", 1, 1, 1, 10),
        (3, "STN", "Somewhere", "2025-07", 1, 1, 0, 20),
    ]


def test_flight_id_collisions_are_detected_across_carriers_but_not_reruns(run):
    routes = [
        out("AMS", carrierFsCode="Z9", flightNumber="1"),
        out("AMS", carrierFsCode="Z", flightNumber="91", harvest_id=2),
        out("AMS", carrierFsCode="Z", flightNumber="91", harvest_id=2),
        out("VIE"),
        out("VIE", leaves=at(FRIDAY, "19:00")),
        *[out(dest, flightNumber=None) for dest in ("OSL", "BRU")],
    ]
    assert sorted_values(run("flight_id_collisions", routes=routes)) == [
        ("Z91 2025-06-13", 2, 2, 3, 2)
    ]


def test_name_gaps_reports_unlisted_spellings_of_lowcost_carriers(run):
    names = ["Zephyrhop", "Zephyrhop", "ZEPHYRHOP", "Zephyrhop ", None]
    routes = [out("AMS", carrier_name=name) for name in names]
    routes.append(out("AMS", carrierFsCode="QW", carrier_name="Quillwing"))
    assert sorted_values(run("lowcost_name_gaps", routes=routes)) == [
        ("Z9", "Zephyrhop ", "Zephyrhop", 1, 0.2)
    ]


def test_busiest_routes_keeps_frequent_routes_and_drops_rare_ones(run):
    routes = [out("AMS")] * 1995 + [out("ams")] * 4 + [out("VIE")]
    assert sorted_values(run("approx_busiest_routes", routes=routes)) == [
        ("Z9", "STN", "AMS", 1995, 2000),
        ("Z9", "STN", "ams", 4, 2000),
    ]


def test_rerun_starts_after_gap_over_thirty_minutes_and_multiplies_pairs(run):
    def fetched_after(seconds):
        return {
            "fetchedAt": REQUESTED_AT + timedelta(seconds=seconds),
            "flightNumber": None,
        }

    routes = [
        out("AMS", **fetched_after(0)),
        out("AMS", 99.0, **fetched_after(1800)),
        out("VIE", harvest_id=2),
    ]
    routes += [route("AMS", "STN", at(SUNDAY, "18:00"), **fetched_after(3601))] * 3
    assert sorted_values(run("rerun_duplicate_report", routes=routes)) == [
        (1, 2, 5, 2, 6, 1),
        (2, 1, 1, 1, 0, 0),
    ]


def test_key_census_groups_by_json_type_and_skips_malformed_lines(run):
    # The last four lines are intentionally malformed.
    texts = [
        '{"a":1,"b":null}',
        ' {"a":2.5,"A":[]}\r',
        '{"a":"NaN","c":{"d":true}}',
        "{}",
    ]
    texts += ['{"a":1', '{"a":1}{"a":1}', '{"a":NaN}', None]
    lines = [{"file_id": i % 2, "line_text": text} for i, text in enumerate(texts)]
    assert sorted_values(run("route_line_key_census", route_lines=lines)) == [
        ("A", "array", 1, 1, 2, 0.25),
        ("a", "number", 2, 2, 1, 0.5),
        ("a", "string", 1, 1, 3, 0.25),
        ("b", "null", 1, 1, 1, 0.25),
        ("c", "object", 1, 1, 3, 0.25),
    ]


def test_nearby_airport_must_be_strictly_cheaper_and_within_150_km(run):
    latitudes = [
        ("AAA", 50.0),
        ("BBB", 51.0),
        ("CCC", 49.5),
        ("DDD", 48.0),
        ("EEE", None),
    ]
    records = [
        airport(code, latitude=lat)
        for code, lat in [*latitudes, ("DDD", 50.0), ("EEE", 50.0)]
    ]
    fares = [
        ("AAA", 40.0),
        ("AAA", 30.0),
        ("BBB", 20.0),
        ("CCC", 20.0),
        ("DDD", 1.0),
        ("EEE", 1.0),
    ]
    routes = [out(*fare) for fare in fares] + [out("CCC", 2.0, at(SUNDAY, "06:00"))]
    assert sorted_values(
        run("nearby_cheaper_airports", routes=routes, airport_records=records)
    ) == [(FRIDAY, "AAA", 30, "BBB", 20, approx(KM_PER_DEGREE))]


def test_areas_are_connected_components_of_airports_within_60_km(run):
    routes = [
        out("CCC", 5.0, arrival_latitude=None),
        out("CCC", None, arrival_latitude=50.0),
        out("BBB", 30.0, arrival_latitude=50.5),
        out("AAA", nan, arrival_latitude=51.0),
        out(
            "DDD",
            9.0,
            arrival_latitude=51.0,
            fetchedAt=REQUESTED_AT + timedelta(seconds=1),
        ),
        out("DDD", 8.0, arrival_latitude=51.6),
        out("EEE", None, arrival_longitude=None),
    ]
    assert sorted_values(run("airport_areas", routes=routes)) == [
        *[(code, "AAA", 3, 4, 5) for code in ("AAA", "BBB", "CCC")],
        ("DDD", "DDD", 1, 2, 8),
        ("EEE", "EEE", 1, 1, None),
    ]


def test_reachable_returns_require_matching_departure_in_same_trip(run):
    def make_return_flight(origin, dest="LHR", day=SUNDAY, **fields):
        return flight(origin, dest, at(day, "03:00"), **fields)

    flights = [
        flight("STN", "AMS", at(FRIDAY, "06:00")),
        flight("LTN", "AMS", at(FRIDAY, "23:59")),
        flight("STN", "LGW", EVENING),
        flight("STN", "VIE", at(FRIDAY, "05:59")),
        flight("STN", None, EVENING),
        *[make_return_flight("AMS", record_id=6)] * 2,
        make_return_flight("LGW"),
        *[make_return_flight(origin) for origin in ("VIE", "ams", None)],
        make_return_flight("AMS", "OSL"),
        make_return_flight("AMS", day=FRIDAY),
        make_return_flight("AMS", trip_id=2),
        make_return_flight("AMS", departureTime="2025-06-15T03:00:00"),
    ]
    result = run("reachable_returns", trips=[trip(), trip()], flights=flights)
    assert sorted_values(
        result,
        "record_id",
        "trip_id",
        *AIRPORT_CODE_COLUMNS,
        "departureTime",
        "direction"
    ) == [
        (6, 1, "AMS", "LHR", at(SUNDAY, "03:00"), "inbound"),
        (8, 1, "LGW", "LHR", at(SUNDAY, "03:00"), "inbound"),
    ]


def test_codeshares_collapse_to_first_operating_carrier_record(run):
    def make_listing(dest, carrier, is_codeshare, **fields):
        return flight(
            "STN",
            dest,
            EVENING,
            carrierFsCode=carrier,
            isCodeshare=is_codeshare,
            **fields
        )

    flights = [
        make_listing("AMS", "aa", True),
        make_listing("AMS", "Z9", None, departureTime="2025-06-13T18:00:00.0"),
        make_listing("AMS", "Z9", False),
        make_listing("AMS", None, False),
        make_listing("VIE", "QW", True),
        make_listing("VIE", "BB", True),
        make_listing("OSL", "Z9", False, arrivalTime=None),
    ]
    result = run("collapse_codeshares", flights=flights)
    assert sorted_values(
        result, "record_id", "carrierFsCode", "operator_known", "listings", "sold_as"
    ) == [
        (2, "Z9", True, 2, "Z9 100,aa 100"),
        (5, "QW", False, 2, "BB 100,QW 100"),
    ]


def test_fare_requests_group_distinct_records_by_trip_route_and_day(run):
    flights = [flight("STN", "ams ", EVENING, record_id=1)] * 2
    flights += [
        flight("STN", "ams ", at(FRIDAY, "00:00")),
        flight("STN", "ams ", EVENING, trip_id=2),
    ]
    flights += [
        flight("STN", None, EVENING),
        flight("STN", "VIE", EVENING, departureTime=None),
    ]
    url = (
        "https://quotes.example.invalid/apiservices/browsequotes/v1.0/UK/GBP/en-UK"
        "/STN-sky/ams -sky/2025-06-13"
    )
    result = run("fare_request_list", flights=flights)
    assert sorted_values(
        result, "trip_id", "origin", "dest", "flight_date", "flights", "url"
    ) == [
        (1, "STN", "ams ", FRIDAY, 2, url),
        (2, "STN", "ams ", FRIDAY, 1, url),
    ]


def test_fetched_at_is_one_timestamp_in_session_timezone_truncated_to_seconds(
    spark, run
):
    def now():
        session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
        return datetime.now(session_tz).replace(tzinfo=None, microsecond=0)

    flights = [
        flight("STN", "AMS", EVENING, record_id=record_id) for record_id in (1, 1, 2)
    ]
    started_at = now()
    first, second = sorted_values(run("stamp_fetched_at", flights=flights), "fetchedAt")
    assert started_at <= first == second <= now() and first.microsecond == 0
