"""Test the search queries on small synthetic route sets against hand-computed results."""

from datetime import timedelta
from math import nan, radians

import pytest

from tests.support.compare import sorted_values
from tests.support.rows import (
    REQUESTED_AT,
    FRIDAY,
    SUNDAY,
    at,
    quote_body,
    quote_response,
    route,
)

WEEK = timedelta(days=7)
LATER = REQUESTED_AT + timedelta(days=1)


def out(dest, fare=30.0, clock="18:00", day=FRIDAY, home="STN", **fields):
    return route(home, dest, at(day, clock), fare, **fields)


def back(origin, fare=30.0, clock="18:00", day=SUNDAY, home="STN", **fields):
    return route(origin, home, at(day, clock), fare, **fields)


def test_cheapest_trip_rounds_each_leg_and_breaks_ties_by_id(run):
    routes = [
        out("AMS", 20.4, home="LTN"),
        out("AMS", 19.5),
        out("AMS", nan),
        back("AMS", 10.5),
        back("AMS", 10.5),
        back("AMS", 1.0, day=FRIDAY),
        back("AMS", 1.0, day=FRIDAY + timedelta(days=5)),
        out("VIE", 0.0),
        back("VIE", 0.0),
        out("OSL"),
        back("OSL", None),
        back("OSL", harvest_id=2),
    ]
    assert sorted_values(run("cheapest_trip_per_destination", routes=routes)) == [
        (1, FRIDAY, "AMS", 1, 4, "LTN", "STN", 31, 4),
        (1, FRIDAY, "VIE", 8, 9, "STN", "STN", 0, 1),
    ]


def test_hidden_bargain_must_be_cheaper_than_every_priced_trip(run):
    routes = [
        leg for to in ("AMS", "VIE") for leg in (out(to, None), out(to, 20.0), back(to))
    ]
    routes += [out("OSL", None), back("OSL"), out("BRU", None), back("BRU")]
    quote_fields = {"received_at": REQUESTED_AT - timedelta(hours=1)}
    quotes = [
        quote_response("STN", dest, FRIDAY, quote_body(fare), **quote_fields)
        for dest, fare in (("AMS", 19), ("VIE", 20), ("OSL", 99))
    ]
    result_df = run("hidden_bargains", routes=routes, quote_responses=quotes)
    assert sorted_values(
        result_df, "destination", "route_id", "likely_total", "priced_total"
    ) == [
        ("AMS", 1, 49, 50),
        ("OSL", 7, 129, None),
    ]


def test_top_deals_returns_five_per_home_airport_and_breaks_ties_by_code(run):
    fares = {
        "FFF": 10.0,
        "EEE": 20.0,
        "DDD": 20.0,
        "CCC": 20.0,
        "BBB": 20.0,
        "AAA": 20.0,
    }
    routes = [
        leg
        for dest, fare in fares.items()
        for leg in (out(dest, fare), back(dest, 5.0))
    ]
    routes += [out("AAA", 90.0, harvest_id=2), back("AAA", harvest_id=2)]
    routes += [out("GGG", 1.0), back("GGG", 1.0, home="LTN")]
    assert sorted_values(run("top_deals_per_home", routes=routes)) == [
        ("STN", FRIDAY, 1, "FFF", 15, 1),
        ("STN", FRIDAY, 2, "AAA", 25, 2),
        ("STN", FRIDAY, 3, "BBB", 25, 1),
        ("STN", FRIDAY, 4, "CCC", 25, 1),
        ("STN", FRIDAY, 5, "DDD", 25, 1),
    ]


def test_cheapest_pairs_returns_top_ten_across_harvests(run):
    routes = [out("AMS", fare) for fare in (20.0, 10.0, 10.0, 40.0, None)]
    routes += [back("AMS", fare, harvest_id=2) for fare in (11.0, 1.0, 5.0)]
    result_df = run("cheapest_pairs_all_harvests", routes=routes)
    assert sorted_values(
        result_df, "deal_rank", "route_id", "inbound_route_id", "total_fare"
    ) == [
        (1, 2, 7, 11),
        (2, 3, 7, 11),
        (3, 2, 8, 15),
        (4, 3, 8, 15),
        (5, 1, 7, 21),
        (6, 2, 6, 21),
        (7, 3, 6, 21),
        (8, 1, 8, 25),
        (9, 1, 6, 31),
        (10, 4, 7, 41),
    ]


def test_pair_counts_group_by_day_of_month_across_months(run):
    routes = [
        out("AMS"),
        out("AMS", day=FRIDAY.replace(month=3), harvest_id=2),
        out("VIE"),
    ]
    routes += [
        back("AMS"),
        back("AMS", clock="22:59"),
        back("AMS", day=FRIDAY, home="LTN"),
    ]
    routes += [back("AMS", clock="15:59"), out("AMS", clock="22:00")]
    assert sorted_values(run("pair_counts_all_harvests", routes=routes)) == [
        ("first", 13, "STN", "AMS", 2, 6),
        ("second", 13, "AMS", "LTN", 1, 2),
        ("second", 15, "AMS", "STN", 2, 4),
    ]


def test_fare_calendar_uses_latest_priced_harvest_per_date(run):
    def make_weekend_routes(week_offset, fare, **fields):
        days = {"out": FRIDAY + week_offset * WEEK, "back": SUNDAY + week_offset * WEEK}
        return [
            out("AMS", fare, day=days["out"], **fields),
            back("AMS", day=days["back"], **fields),
        ]

    routes = [
        *make_weekend_routes(0, 20.0, fetchedAt=LATER),
        *make_weekend_routes(0, 1.0, harvest_id=2),
        *make_weekend_routes(0, None, harvest_id=3, fetchedAt=LATER + WEEK),
        *make_weekend_routes(1, 1.0),
        *make_weekend_routes(1, 40.0, harvest_id=2),
        *make_weekend_routes(3, 20.0),
    ]
    assert sorted_values(run("weekend_fare_calendar", routes=routes)) == [
        ("AMS", FRIDAY, 1, 50, None, 1),
        ("AMS", FRIDAY + WEEK, 2, 70, 20, 3),
        ("AMS", FRIDAY + 3 * WEEK, 1, 50, -20, 1),
    ]


def test_map_summary_counts_unpriced_trips_and_uses_latest_location(run):
    routes = [
        out("AMS", 10.0, fetchedAt=LATER),
        out("AMS", 15.0, fetchedAt=LATER, arrival_city=None, carrier_name="ZEPHYRHOP"),
        out("AMS", None, carrier_name="Zephyrhop "),
        back("AMS"),
        back("AMS", carrier_name=None),
        out("VIE", nan),
        back("VIE"),
        out("OSL"),
    ]
    assert sorted_values(run("destination_map_summary", routes=routes)) == [
        ("AMS", None, "Somewhere", 50, 5, 6, 4, 40, 42.5, pytest.approx(2 / 6)),
        ("VIE", "VIE City", "Somewhere", 50, 5, 1, 0, None, None, 1),
    ]


def test_hour_tradeoff_includes_all_hours_and_averages_priced_candidates(run):
    routes = [out("AMS", fare, "06:10") for fare in (10.0, 10.0, None)]
    routes += [back("AMS", 5.0, "23:00"), back("AMS", None, "07:00")]
    routes += [out("VIE", 40.0, "06:59"), back("VIE", 20.0, "23:59")]
    assert sorted_values(run("departure_hour_tradeoff", routes=routes)) == [
        ("STN", 6, 7, 3, 1, None, None),
        ("STN", 6, 23, 4, 2, 15, 30),
    ]


def test_flights_without_return_reports_unmatched_reason(run):
    routes = [
        out("AMS"),
        out("AMS"),
        out("BRU"),
        out("OSL"),
        out("VIE"),
        out("ZRH", clock="16:59"),
    ]
    routes += [
        back("AMS", harvest_id=2),
        back("BRU", day=FRIDAY),
        back("VIE", None, "22:59"),
    ]
    routes += [
        back("OSL", clock="15:59"),
        back("OSL", clock="23:00"),
        back("OSL", day=SUNDAY + WEEK),
    ]
    assert sorted_values(run("flights_without_return", routes=routes)) == [
        (1, 1, "AMS", FRIDAY, "no_inbound", None),
        (2, 1, "AMS", FRIDAY, "no_inbound", None),
        (3, 1, "BRU", FRIDAY, "wrong_days", None),
        (4, 1, "OSL", FRIDAY, "wrong_hours", at(SUNDAY, "23:00")),
    ]


def test_open_jaw_requires_different_airport_in_same_city_and_country(run):
    routes = [
        out("CDG", 10.5, arrival_city="Paris"),
        back("ORY", departure_city="Paris", departure_latitude=51.0),
        back("BVA", None, departure_city="Paris", departure_longitude=None),
        back("CDG", departure_city="Paris"),
        back("PRX", departure_city="Paris", departure_countryName="Elsewhere"),
        out("AAA", arrival_city=None),
        back("BBB", departure_city=None),
    ]
    assert sorted_values(run("open_jaw_itineraries", routes=routes)) == [
        (
            1,
            2,
            1,
            "Paris",
            "Somewhere",
            "CDG",
            "ORY",
            41,
            pytest.approx(6371 * radians(1)),
        ),
        (1, 3, 1, "Paris", "Somewhere", "CDG", "BVA", None, None),
    ]


def test_stream_round_trips_ignores_dates_and_uses_later_fetch_time(run):
    routes = [
        back("AMS", 0.5, day=FRIDAY - WEEK, fetchedAt=LATER),
        out("AMS", 44.5),
        back("AMS", nan),
    ]
    routes += [back("AMS", harvest_id=2), back("AMS", clock="23:00")]
    assert sorted_values(run("stream_round_trips", routes=routes)) == [
        (2, 1, 1, "AMS", 46, LATER),
        (2, 3, 1, "AMS", 0, REQUESTED_AT),
    ]
