from datetime import datetime, timedelta

from pyspark.sql.functions import lit, localtimestamp

from tests.support.compare import sorted_values, values
from tests.support.rows import (
    FRIDAY,
    SUNDAY,
    at,
    flight,
    quote_body,
    quote_response,
    table,
)
from tripframe.operators import enrich
from tripframe.operators.flights import parse_times
from tripframe.operators.quotes import trip_fares
from tripframe.plans import harvest_steps


def flights(spark, *rows):
    return parse_times(table(spark, "flights", [{"trip_id": 1} | row for row in rows]))


def test_attach_airports_adds_all_attributes_and_overwrites_conflicting_columns(spark):
    airports = spark.createDataFrame(
        [("STN", 348), ("AMS", -11)], "fs string, elevationFeet int"
    )
    flights_df = flights(
        spark,
        *[flight("STN", dest, at(FRIDAY, "18:00")) for dest in ("AMS", "ams", None)],
    )
    result = enrich.attach_airports(
        flights_df.withColumn("arrival_elevationFeet", lit(0)), airports
    )
    actual = sorted_values(
        result, "arrival_fs", "departure_elevationFeet", "arrival_elevationFeet"
    )
    assert actual == [(None, 348, None), (None, 348, None), ("AMS", 348, -11)]


def test_attach_fare_uses_latest_response_per_trip_market_route_and_day(spark):
    quotes = [
        quote_response("STN", "AMS", FRIDAY, quote_body(10)),
        quote_response("STN", "AMS", FRIDAY, quote_body(20, 5)),
        quote_response("STN", "AMS", FRIDAY, quote_body(30), currency="EUR"),
        quote_response("STN", "AMS", FRIDAY, quote_body(40), trip_id=2),
        quote_response("STN", "AMS", SUNDAY, quote_body(50)),
        quote_response("STN", "AMS", SUNDAY, None),
    ]
    departures = [at(FRIDAY, "06:00"), at(FRIDAY, "23:59"), at(SUNDAY, "06:00")]
    flights_df = flights(
        spark, *[flight("STN", "AMS", departure) for departure in departures]
    )
    result = enrich.attach_fare(
        flights_df, trip_fares(table(spark, "quote_responses", quotes))
    )
    assert sorted_values(result, "record_id", "minFare") == [
        (1, 20),
        (2, 20),
        (3, None),
    ]


def test_flag_low_cost_matches_full_names_case_insensitively(spark, any_limits):
    expected = {
        "WIZZ AIR UK": "Y",
        "Ryanair": "Y",
        "Ryanair Sun": "N",
        "Ryanair ": "N",
        None: "N",
    }
    carriers_df = spark.createDataFrame(
        [(name,) for name in expected], "carrier_name string"
    )
    lookup_rows = [
        {"lowcost_name": name} for name in ("ryanair", "ryanair", "wizz air uk")
    ]
    lookup_df = table(spark, "lowcost_names", lookup_rows)
    for result in (
        enrich.flag_low_cost(carriers_df),
        enrich.flag_low_cost(carriers_df, lookup_df),
    ):
        assert sorted(values(result), key=str) == sorted(expected.items(), key=str)


def test_union_directions_keeps_duplicates_and_allows_missing_columns(spark):
    outbound = enrich.tag_direction(
        spark.createDataFrame([(1,), (1,)], "id int"), "outbound"
    )
    inbound = enrich.tag_direction(
        spark.createDataFrame([("T2", 1)], "gate string, id int"), "in"
    )
    assert sorted_values(enrich.union_directions(outbound, inbound)) == [
        (1, "in", "T2"),
        (1, "outbound", None),
        (1, "outbound", None),
    ]


def test_fetched_at_is_truncated_to_seconds(spark, odd_dir):
    fetched_at = datetime(2025, 3, 30, 1, 30, 5, 999_999)
    result = harvest_steps.stamp_fetched_at(spark, odd_dir, fetched_at)
    assert set(values(result, "fetchedAt")) == {fetched_at.replace(microsecond=0)}

    (default_ts,) = set(
        values(harvest_steps.stamp_fetched_at(spark, odd_dir), "fetchedAt")
    )
    (now,) = values(spark.range(1), localtimestamp())
    assert default_ts.microsecond == 0 and timedelta(0) <= now - default_ts < timedelta(
        minutes=5
    )
