from datetime import date, datetime

from tests.support.compare import evaluate
from tripframe.functions.labels import flight_id, geo_label
from tripframe.functions.urls import DEPARTURES_PATH, request_url


def test_flight_id_concatenates_carrier_number_and_date(spark):
    departure_time = datetime(2025, 6, 3, 23, 59)
    rows = [
        ("Z9", "1", departure_time),
        ("Z", "91", departure_time),
        ("Z9", None, departure_time),
    ]
    schema = "carrier string, number string, leaves timestamp_ntz"
    actual = evaluate(spark, flight_id("carrier", "number", "leaves"), schema, rows)
    assert actual == ["Z91 2025-06-03", "Z91 2025-06-03", None]


def test_geo_label_has_up_to_six_decimals_and_no_exponent(spark):
    expected = {
        (52.0, 0.0004, "Åre"): "52.0,0.0004 (Åre)",
        (-16.12345678, -179.9, "Atoll"): "-16.123457,-179.9 (Atoll)",
        (None, 4.0, "Nowhere"): None,
        (52.0, 4.0, None): None,
    }
    schema = "north double, east double, city string"
    actual = evaluate(spark, geo_label("north", "east", "city"), schema, list(expected))
    assert actual == list(expected.values())


def test_request_url_uses_unpadded_numbers_and_verbatim_codes(spark):
    url = request_url("https://example.invalid/100%", DEPARTURES_PATH + "/{date}")
    schema = "origin string, flight_date date, hour_of_day int"
    assert evaluate(spark, url, schema, [("stn ", date(2025, 6, 3), 6)]) == [
        "https://example.invalid/100%/v1/json/from/stn /departing/2025/6/3/6/2025-06-03"
    ]
