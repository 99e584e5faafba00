"""Tests for the itinerary search, with hand-computed expected results."""

from datetime import date

import pytest

from tests.support.compare import sorted_values, explain_plan, values
from tests.support.rows import FRIDAY, SUNDAY, at, route, table
from tripframe.config import SearchSettings, Span
from tripframe.operators.itineraries import find_strict_itineraries, weekend_itineraries
from tripframe.plans import harvest, search
from tripframe.schemas import ITINERARY

COUNT_COLUMNS = (
    "outbound_flights_per_day",
    "inbound_flights_per_day",
    "is_true_total_price",
)
OUTBOUND = route("STN", "AMS", at(FRIDAY, "18:00"))
INBOUND = route("AMS", "STN", at(SUNDAY, "18:00"))


def search_routes(spark, *routes, **options):
    return weekend_itineraries(table(spark, "routes", routes), **options)


def test_weekend_itineraries_returns_expected_schema_and_rows(spark, any_limits):
    legs = {
        "earliest": route("STN", "AMS", at(FRIDAY, "17:00"), 30),
        "latest": route("STN", "AMS", at(FRIDAY, "21:59"), 30),
        "too late": route("STN", "AMS", at(FRIDAY, "22:00"), 30),
        "rounded": route("LTN", "VIE", at(FRIDAY, "19:00"), 44.5),
        "unpriced": route("LGW", "OSL", at(FRIDAY, "18:00"), None),
        "one way": route("STN", "NCE", at(FRIDAY, "19:00"), 25),
        "first back": route("AMS", "STN", at(SUNDAY, "16:00"), 40),
        "other home": route("AMS", "LGW", at(SUNDAY, "22:59"), 55),
        "too early": route("AMS", "STN", at(SUNDAY, "15:59"), 40),
        "from VIE": route("VIE", "LTN", at(SUNDAY, "20:00"), 20),
        "from OSL": route("OSL", "LGW", at(SUNDAY, "17:30"), 60),
    }
    result = search_routes(
        spark, *[leg | {"flightNumber": name} for name, leg in legs.items()]
    )
    assert result.schema.simpleString() == ITINERARY.simpleString()
    assert values(
        result, "flightNumber", "inbound_flightNumber", "min_total_fare", *COUNT_COLUMNS
    ) == [
        ("unpriced", "from OSL", 0, 1, 1, "Y"),
        ("rounded", "from VIE", 65, 1, 1, "Y"),
        ("earliest", "first back", 70, 4, 2, "N"),
        ("latest", "first back", 70, 4, 2, "N"),
        ("earliest", "other home", 85, 4, 2, "N"),
        ("latest", "other home", 85, 4, 2, "N"),
    ]


def test_duplicate_routes_from_rerun_quadruple_pairs(spark):
    assert (
        values(
            search_routes(spark, OUTBOUND, INBOUND, OUTBOUND, INBOUND), *COUNT_COLUMNS
        )
        == [(4, 4, "N")] * 4
    )


def test_legs_from_different_harvests_are_not_joined(spark):
    assert search_routes(spark, OUTBOUND, INBOUND | {"harvest_id": 2}).isEmpty()


def test_second_leg_can_be_outbound_and_depart_before_first_leg(spark):
    home_to_home_route = route("LTN", "STN", at(SUNDAY, "18:00"))
    result = search_routes(spark, home_to_home_route, OUTBOUND)
    assert values(
        result, "departureDate", "inbound_departureDate", "inbound_direction"
    ) == [(SUNDAY, FRIDAY, "outbound")]


def test_alternatives_are_counted_by_day_of_month(spark):
    days = [date(2025, 7, 13), date(2025, 7, 14)]
    result = search_routes(
        spark,
        OUTBOUND,
        INBOUND,
        *[route("STN", "AMS", at(day, "18:00")) for day in days]
    )
    assert sorted_values(result, "departureDate", *COUNT_COLUMNS[:2]) == [
        (FRIDAY, 2, 3),
        (days[0], 2, 3),
        (days[1], 1, 3),
    ]


def test_alternatives_are_counted_after_carrier_and_hour_filters(spark):
    other_carrier_routes = [
        OUTBOUND | {"carrier_name": name} for name in ("zephyrhop", "Zephyrhop ", None)
    ]
    late_route = route("STN", "AMS", at(FRIDAY, "19:00"))
    settings = SearchSettings(outbound_hours=Span(6, 18), carriers=("Zephyrhop",))
    result = search_routes(
        spark, OUTBOUND, INBOUND, late_route, *other_carrier_routes, search=settings
    )
    assert values(result, *COUNT_COLUMNS) == [(1, 1, "Y")]


def test_strict_search_keeps_latest_record_and_excludes_same_day_returns(spark):
    repriced = OUTBOUND | {"minFare": 50.0, "fetchedAt": at(FRIDAY, "08:00")}
    same_day = route("AMS", "STN", at(FRIDAY, "22:00"))
    unpriced = route("AMS", "LTN", at(SUNDAY, "18:00"), None)
    result = find_strict_itineraries(
        table(spark, "routes", [repriced, OUTBOUND, unpriced, INBOUND, same_day])
    )
    rows = values(
        result, "total_fare", "same_home", "outbound_choices", "inbound_choices"
    )
    assert rows == [(80, True, 1, 2), (None, False, 1, 2)]


def test_strict_search_filters_by_carrier(spark):
    other_carrier_route = INBOUND | {"carrierFsCode": "QW", "carrier_name": "Quillwing"}
    routes = table(spark, "routes", [OUTBOUND, other_carrier_route, INBOUND])
    result = find_strict_itineraries(routes, SearchSettings(carriers=("Zephyrhop",)))
    assert values(result, "inbound_route_id", "inbound_choices") == [(3, 1)]


@pytest.mark.parametrize(
    "query",
    [
        search.weekend_itineraries,
        search.carrier_filtered_itineraries,
        harvest.harvest_to_itineraries,
    ],
)
def test_results_are_sorted_by_total_fare_ascending(spark, samples, query):
    totals = values(query(spark, str(samples / "sf0.01")), "min_total_fare")
    assert totals == sorted(totals) and totals[0] < totals[-1]


def test_weekend_itineraries_scans_and_shuffles_each_leg_once(spark, odd_dir):
    plan = explain_plan(search.weekend_itineraries(spark, odd_dir), "formatted")
    assert plan.count("ReadSchema") == 2 and "referenceCode" not in plan
    assert "EqualTo(direction,outbound)" in plan
    assert (plan.count("hashpartitioning"), plan.count("rangepartitioning")) == (2, 1)
