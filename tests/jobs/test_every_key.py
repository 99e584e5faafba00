"""Check that keys not declared in the schema are preserved, as in a plain dict merge of records."""

import json

import pytest

from tests.support.compare import values
from tests.support.rows import (
    FRIDAY,
    airline,
    airport,
    at,
    departure_response,
    flight,
    schedule_body,
    table,
    write_tables,
)
from tripframe.config import HarvestSettings
from tripframe.schemas import RecordSchemas
from tripframe.sources.responses import (
    DEPARTURES,
    ROUTE_SCHEDULE,
    union_schedule_responses,
)
from tripframe.sources.tables import stream_table
from tripframe.streaming.harvest import RouteIngest

SETTINGS = HarvestSettings(records=RecordSchemas().with_every_key())
NESTED = {"a": [1, 2.5, None, {"'b": 'it\'s "é"\n😀', "c:": "'"}], "": [], "big": 2**70}
AIRPORTS = [airport("STN", gate="of STN"), airport("AMS", gate=None, zone=NESTED)]
AIRLINE = airline() | {"active": False, "Name": 7}
FLIGHTS = [
    flight(
        "STN",
        "AMS",
        at(FRIDAY, "18:00"),
        operator=NESTED,
        departure_gate=1,
        arrival_gate=2,
    ),
    flight(
        "STN",
        "AMS",
        at(FRIDAY, "18:30"),
        operator="[7]",
        direction="up",
        carrier_seats=180,
    ),
]


@pytest.fixture
def responses():
    # The first body is multiline JSON. The second has another record for the same airport.
    first_body = json.dumps(
        json.loads(schedule_body(FLIGHTS[:1], AIRPORTS, [AIRLINE])), indent=1
    )
    second_body = schedule_body(FLIGHTS[1:], [airport("AMS", later=1)], [])
    return [
        departure_response("STN", 17, first_body, response_id=1),
        departure_response("STN", 18, second_body, response_id=2),
    ]


def read_json_lines(directory):
    lines = [
        line
        for file in directory.glob("part-*")
        for line in file.read_text().split("\n")[:-1]
    ]
    return sorted(map(json.loads, lines), key=lambda record: record["departureTime"])


def test_stream_preserves_undeclared_keys_across_batches(spark, tmp_path, responses):
    job = RouteIngest(
        spark, f"{tmp_path}/out", table(spark, "quote_responses"), SETTINGS
    )
    for response in responses:
        input_dir = write_tables(
            tmp_path, {DEPARTURES.table: [response], ROUTE_SCHEDULE.table: []}
        )
        streams = [
            stream_table(spark, input_dir, kind.table)
            for kind in (DEPARTURES, ROUTE_SCHEDULE)
        ]
        routes_df = job.catch_up(union_schedule_responses(*streams))
    extra_entries = values(routes_df, "arrival_further_keys")
    actual = [
        {key: json.loads(value) for key, value in entries} for entries in extra_entries
    ]
    assert actual == [{"gate": None, "zone": NESTED}] * 2
