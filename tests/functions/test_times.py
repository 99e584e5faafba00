from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from tests.support.compare import evaluate
from tests.support.settings import session_settings
from tripframe.functions import times

# Falls in the Europe/London DST gap, when clocks jump from 01:00 to 02:00.
DST_GAP_TIME = datetime(2025, 3, 30, 1, 30, 5, 250_000)


def parse_texts(spark, parser, texts):
    return dict(zip(texts, evaluate(spark, parser("text"), "text string", list(texts))))


def test_parse_trip_date_accepts_unpadded_dates_and_rejects_invalid_input(spark):
    valid = {"2025-06-13": date(2025, 6, 13), "2025-6-3": date(2025, 6, 3)}
    invalid = [
        "2025-02-29",
        "25-06-13",
        "2025-06",
        " 2025-06-13",
        "2025-06-13\n",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "2025-06-13T10:00", "0000-01-01", "13/06/2025"]
    )
    assert parse_texts(spark, times.parse_trip_date, expected) == expected


def test_parse_flight_time_requires_one_to_six_fractional_digits(spark):
    expected = {
        "2025-03-30T01:30:05.25": DST_GAP_TIME,
        "2025-03-30T01:30:05.250000": DST_GAP_TIME,
        "2025-03-30T01:30:05.2500000": None,
        "2025-03-30T01:30:05": None,
        "2025-03-30 01:30:05.250": None,
        "2025-03-30T01:30:05.250Z": None,
        "2025-03-30T24:00:00.000": None,
        "2025-03-30T23:59:60.000": None,
        "2025-04-31T10:00:00.000": None,
        None: None,
    }
    assert parse_texts(spark, times.parse_flight_time, expected) == expected


def test_parse_fetch_time_requires_whole_seconds(spark):
    expected = {
        "2025-03-30 01:30:05": DST_GAP_TIME.replace(microsecond=0),
        "2025-03-30 01:30:05.0": None,
        "2025-03-30T01:30:05": None,
    }
    assert parse_texts(spark, times.parse_fetch_time, expected) == expected


@pytest.mark.parametrize("zone", ["Europe/London", "UTC", "Pacific/Chatham"])
def test_timestamp_ntz_functions_ignore_session_time_zone(spark, zone):
    midnight = times.timestamp_ntz_lit(datetime(2025, 3, 30))
    time_fields = struct(
        times.time_of_day("time"),
        times.format_timestamp("time"),
        times.month_of("time"),
        times.minutes_between(midnight, col("time") + times.minutes(60)),
        times.time_slot("time", 30) - times.time_slot(midnight, 30),
        times.from_micros(times.to_micros("time")),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        (actual,) = evaluate(spark, time_fields, "time timestamp_ntz", [DST_GAP_TIME])
    assert tuple(actual) == (
        "01:30:05",
        "2025-03-30 01:30:05",
        "2025-03",
        150,
        3,
        DST_GAP_TIME,
    )
