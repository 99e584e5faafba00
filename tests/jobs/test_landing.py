import uuid
from functools import partial

import pytest

from tests.support.compare import assert_same_rows, sorted_values
from tests.support.recording import recorded_plans
from tests.support.rows import (
    FRIDAY,
    SUNDAY,
    at,
    flight,
    quote_body,
    route,
    schedule_body,
    table,
    trip,
)
from tripframe.config import HarvestSettings, Service, Span
from tripframe.jobs.landing import LandingZone
from tripframe.jobs.repricing import reprice
from tripframe.operators.ledger import build_call_ledger
from tripframe.operators.requests import build_outbound_requests
from tripframe.sources.batch_tables import BatchTable
from tripframe.sources.responses import DEPARTURES

# These are dummy credentials for testing.
SETTINGS = HarvestSettings(
    homes=("STN",),
    hours=Span(17, 18),
    schedules=Service("schedules:", params={"appKey": "made-up-secret"}),
    quotes=Service("quotes:", headers={"X-Key": "made-up-secret"}),
)
SCHEDULES = "schedules:/v1/json/from"
QUOTES = "quotes:/apiservices/browsequotes/v1.0/UK/GBP/en-UK"
OUT = flight("STN", "AMS", at(FRIDAY, "17:30"))
BACK = flight("AMS", "STN", at(SUNDAY, "18:00"))
API_RESPONSES = {
    f"{SCHEDULES}/STN/departing/2025/6/13/17": schedule_body([OUT, OUT]),
    f"{SCHEDULES}/STN/departing/2025/6/13/18": schedule_body([]),
    f"{QUOTES}/STN-sky/AMS-sky/2025-06-13": quote_body(30),
    f"{SCHEDULES}/AMS/to/STN/departing/2025/6/15": schedule_body([BACK]),
    f"{QUOTES}/AMS-sky/STN-sky/2025-06-15": quote_body(40),
}


def answer_and_log(answers, log, broken, url, params, headers):
    (log / uuid.uuid4().hex).write_text(url)
    if url == broken:
        raise OSError(f"refused {params} {headers}")
    return answers[url]


def test_batched_landing_stores_each_request_exactly_once(spark, tmp_path):
    settings = HarvestSettings(schedules=Service("schedules:", calls_per_save=72))
    requests_df = build_outbound_requests(
        table(spark, "trips", [trip(), trip()]), settings
    )
    landing = LandingZone(
        spark, str(tmp_path), settings, lambda url, params, headers: url
    )
    stored_df = landing.land(DEPARTURES, requests_df)
    assert sorted_values(stored_df, "trip_id", "body") == sorted_values(
        requests_df, "trip_id", "url"
    )
    assert len(set(sorted_values(stored_df, "response_id"))) == 2 * 108
    assert len(list(tmp_path.glob("*/batch=*"))) == 3


@pytest.mark.parametrize("tasks", [1, 2])
def test_each_batch_runs_in_one_stage_with_configured_task_count(
    spark, tmp_path, tasks
):
    settings = HarvestSettings(
        schedules=Service("schedules:", tasks=tasks, calls_per_save=36)
    )
    with recorded_plans(spark) as recorder:
        session = recorder.new_session()
        requests_df = build_outbound_requests(
            table(session, "trips", [trip()]), settings
        )
        landing = LandingZone(
            session, str(tmp_path), settings, lambda url, params, headers: url
        )
        for _ in range(2):
            landing.land(DEPARTURES, requests_df)
    fetch_plans = [plan for plan in recorder.of(session) if "MapInArrow" in plan]
    assert len(fetch_plans) == 6 and not any("Exchange" in plan for plan in fetch_plans)

    batch_dirs = sorted(tmp_path.glob("*/batch=*"))
    assert [len(list(batch_dir.glob("part-*"))) for batch_dir in batch_dirs] == [
        tasks
    ] * 6
    ordered_df = spark.read.parquet(str(batch_dirs[0].parent)).orderBy(
        "batch", "response_id"
    )
    ids = [row.response_id for row in ordered_df.collect()]
    assert len(ids) == 2 * 108 and ids == sorted(set(ids))


def test_add_trip_assigns_sequential_ids(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path), SETTINGS)
    for outbound_date in ("2025-06-13", "2025-06-20"):
        landing.add_trip(outbound_date, "2025-06-22")
    actual = sorted_values(landing.trips.read(), "trip_id", "outbound_date")
    assert actual == [(1, "2025-06-13"), (2, "2025-06-20")]


def test_interrupted_landing_loses_only_current_batch(spark, tmp_path, monkeypatch):
    settings = HarvestSettings(schedules=Service("schedules:", calls_per_save=30))
    requests_df = build_outbound_requests(table(spark, "trips", [trip()]), settings)
    log = tmp_path / "log"
    landing = LandingZone(
        spark, f"{tmp_path}/data", settings, partial(answer_and_log, {}, log, None)
    )
    log.mkdir()
    original_write = BatchTable._write

    def write_then_interrupt(self, df, batch, name):
        original_write(self, df, batch, name)
        if batch == 3:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "_write", write_then_interrupt)
        landing.land_open(DEPARTURES, requests_df, lambda landed: landed)
    assert (
        landing.land_open(DEPARTURES, requests_df, lambda landed: landed).count() == 108
    )
    assert 108 < len(list(log.iterdir())) <= 108 + 35


def test_no_new_api_calls_after_trip_aborts(spark, tmp_path):
    def make_outbound_flight(dest, day, **fields):
        return flight("STN", dest, at(FRIDAY.replace(day=day), "18:00"), **fields)

    def make_return_body(origin, **fields):
        return schedule_body([flight(origin, "STN", at(SUNDAY, "18:00"), **fields)])

    # Trip 1 aborts on its second departure request, trip 2 on the second of three return requests.
    answers = {
        f"{SCHEDULES}/STN/departing/2025/6/12/17": schedule_body(
            [make_outbound_flight("AMS", 12)]
        ),
        f"{SCHEDULES}/STN/departing/2025/6/12/18": schedule_body(
            [
                make_outbound_flight("BRU", 12),
                make_outbound_flight("VIE", 12, carrierFsCode="??"),
            ]
        ),
        f"{SCHEDULES}/STN/departing/2025/6/13/18": schedule_body(
            [make_outbound_flight(dest, 13) for dest in ("VIE", "AMS", "BRU", "AMS")]
        ),
        f"{SCHEDULES}/AMS/to/STN/departing/2025/6/15": make_return_body("AMS"),
        f"{SCHEDULES}/BRU/to/STN/departing/2025/6/15": make_return_body(
            "BRU", departureTime="soon"
        ),
        f"{SCHEDULES}/VIE/to/STN/departing/2025/6/15": make_return_body("VIE"),
        f"{QUOTES}/STN-sky/AMS-sky/2025-06-13": "no JSON",
    }
    log = tmp_path / "log"
    trips_df = table(spark, "trips", [trip("2025-6-12"), trip(), trip("soon")])
    log.mkdir()
    landing = LandingZone(
        spark, f"{tmp_path}/data", SETTINGS, partial(answer_and_log, answers, log, None)
    )
    ledger = sorted_values(
        build_call_ledger(trips_df, landing.land_trips(trips_df), SETTINGS)
    )
    assert ledger == [
        (1, f"{QUOTES}/STN-sky/AMS-sky/2025-06-12", "quote", "broke"),
        (1, f"{SCHEDULES}/STN/departing/2025/6/12/17", "departures", "replied"),
        (1, f"{SCHEDULES}/STN/departing/2025/6/12/18", "departures", "stopped"),
        (2, f"{QUOTES}/AMS-sky/STN-sky/2025-06-15", "quote", "broke"),
        (2, f"{QUOTES}/STN-sky/AMS-sky/2025-06-13", "quote", "replied"),
        (2, f"{QUOTES}/STN-sky/BRU-sky/2025-06-13", "quote", "broke"),
        (2, f"{QUOTES}/STN-sky/VIE-sky/2025-06-13", "quote", "broke"),
        (2, f"{SCHEDULES}/AMS/to/STN/departing/2025/6/15", "route", "replied"),
        (2, f"{SCHEDULES}/BRU/to/STN/departing/2025/6/15", "route", "stopped"),
        (2, f"{SCHEDULES}/STN/departing/2025/6/13/17", "departures", "broke"),
        (2, f"{SCHEDULES}/STN/departing/2025/6/13/18", "departures", "replied"),
    ]
    in_flight_url = f"{SCHEDULES}/VIE/to/STN/departing/2025/6/15"
    requested_urls = sorted(log_file.read_text() for log_file in log.iterdir())
    assert requested_urls == sorted([in_flight_url, *(url for _, url, _, _ in ledger)])


def test_landing_and_ledger_decode_only_codes_and_departure_times(spark, tmp_path):
    answers = dict(API_RESPONSES)
    with recorded_plans(spark) as recorder:
        session = recorder.new_session()
        trips_df = table(session, "trips", [trip()])
        landing = LandingZone(
            session, str(tmp_path), SETTINGS, lambda url, *_: answers[url]
        )
        ledger_df = build_call_ledger(trips_df, landing.land_trips(trips_df), SETTINGS)
    plans = "".join(recorder.of(session))
    assert (
        "carrierFsCode" in plans
        and "latitude" not in plans
        and "flightNumber" not in plans
    )
    assert sorted_values(ledger_df, "url", "outcome") == [
        (url, "replied") for url in sorted(answers)
    ]


def test_ledger_reuses_decoded_calls_to_detect_abort(spark, tmp_path):
    invalid_body = schedule_body([OUT], airlines=[])
    with recorded_plans(spark) as recorder:
        session = recorder.new_session()
        trips_df = table(session, "trips", [trip()])
        landing = LandingZone(session, str(tmp_path), SETTINGS, lambda *_: invalid_body)
        landed, decoded_calls = landing.land_and_decode(trips_df)
        ledger_df = build_call_ledger(trips_df, landed, SETTINGS, decoded=decoded_calls)
    # The trip makes no return requests, so only its departure responses are decoded.
    assert sum("scheduledFlights" in plan for plan in recorder.of(session)) == 1
    assert sorted_values(ledger_df, "url", "outcome") == [
        (f"{SCHEDULES}/STN/departing/2025/6/13/17", "stopped")
    ]


def test_reprice_requests_once_per_route_and_day_and_keeps_old_fare_on_failure(
    spark, tmp_path
):
    fares = [
        ("AMS", 50.0),
        ("AMS", None),
        ("BRU", 20.0),
        ("VIE", float("nan")),
        ("OSL", 9.0),
    ]
    rows = [
        route("STN", dest, at(FRIDAY, "18:00"), fare, harvest_id=i % 2)
        for i, (dest, fare) in enumerate(fares)
    ]
    answers = {
        f"{QUOTES}/STN-sky/AMS-sky/2025-06-13": quote_body(0, -1),
        f"{QUOTES}/STN-sky/BRU-sky/2025-06-13": quote_body(None, 5),
        f"{QUOTES}/STN-sky/OSL-sky/2025-06-13": quote_body(),
    }
    routes_df = table(spark, "routes", rows)
    log = tmp_path / "log"
    transport = partial(
        answer_and_log, answers, log, f"{QUOTES}/STN-sky/VIE-sky/2025-06-13"
    )
    log.mkdir()

    repriced_df, failed_df = reprice(routes_df, f"{tmp_path}/out", SETTINGS, transport)
    assert sorted_values(
        repriced_df, "route_id", "old_fare", "minFare", "repriced"
    ) == [
        (1, 50, 0, True),
        (2, None, 0, True),
        (3, 20, 20, False),
        (4, None, None, False),
        (5, 9, 9, False),
    ]
    assert len(list(log.iterdir())) == 4
    assert_same_rows(
        repriced_df.drop("old_fare", "minFare", "repriced"), routes_df.drop("minFare")
    )
    failures = sorted_values(failed_df, "reason", "error_text")
    assert failures == [("no_body", "refused {} {'X-Key': '***'}"), ("no_price", None)]

    rerun_df, _ = reprice(repriced_df, f"{tmp_path}/out", SETTINGS, transport)
    assert sorted_values(rerun_df, "route_id", "minFare") == sorted_values(
        repriced_df, "route_id", "minFare"
    )
    assert len(list(log.iterdir())) == 8
