"""Generate small test tables with a high rate of edge cases.

All data is synthetic, and the malformed response bodies and lines are intentional. Codes, dates
and fares have low cardinality to produce duplicate keys and ties. The data is skewed, with a third
of all rows in one trip, harvest or file, and the main weekend spans London's spring DST transition.
"""

import json
import random
import zlib
from datetime import date, datetime, timedelta
from itertools import chain

from tests.support.rows import (
    airline,
    airport,
    at,
    departure_response,
    flight,
    quote_body,
    quote_response,
    route,
    route_line,
    route_response,
    schedule_body,
    trip,
    with_prefix,
)

# Airport code -> (city, country, latitude, longitude). AMS, RTM and BRE form a chain of nearby
# airports, and FJA and FJB lie on either side of the antimeridian.
_AIRPORT_LOCATIONS = {
    "STN": ("London", "Albion", 51.885, 0.0004),
    "LTN": ("London", "Albion", 51.875, -0.368),
    "AMS": ("Randstad", "Lowland", 52.31, 4.76),
    "RTM": ("Randstad", "Lowland", 51.957, 4.44),
    "BRE": ("Randstad", "Elsewhere", 51.55, 4.55),
    "ÅRE": ("Åre", "Northland", 63.194412, 14.5),
    "FJA": ("Atoll", "Islands", -16.69, 179.9),
    "FJB": ("Atoll", "Islands", -16.69, -179.877),
    "NOWH": (None, None, None, None),
}
_HOME_CODES = ["STN", "STN", "LTN"]
_DESTINATION_CODES = [
    "AMS",
    "AMS",
    "AMS",
    "RTM",
    "BRE",
    "ÅRE",
    "FJA",
    "FJB",
    "NOWH",
    "LTN",
]
_INVALID_CODES = [None, "ams", "AMS ", "XXX", ""]
_CARRIERS = {
    "Z9": "Zephyrhop",
    "Z": "Quillwing",
    "RR*": "ÉTOILE AIR",
    "NN": None,
    "PD": "Jet ",
}
_FRIDAYS = [date(2025, 3, 28), date(2025, 3, 28), date(2025, 3, 29), date(2025, 2, 28)]
_CLOCK_TIMES = [
    "01:30",
    "06:00",
    "15:59",
    "16:00",
    "17:00",
    "17:45",
    "19:45",
    "21:59",
    "22:00",
    "23:00",
]
_FARES = [0.0, 0.49, 8.0, 24.0, 30.0, 30.0, 30.0, 37.5, 44.5, 45.49, 270.0]
_INVALID_TIMES = [
    None,
    "2025-03-28T19:05:00",
    "2025-02-30T10:00:00.000",
    "2025-03-28T24:00:00.000",
    "2025-03-28 19:05:00.000",
    "2025-03-28T19:05:00.0000000",
    "2025-03-28T19:05:00.000Z",
]
# Keys that no schema declares, covering every JSON type and every kind of name collision.
_EXTRA_KEYS = [
    {},
    {"gate": 'B"7 é\n', "Name": "", "a.b `c`": -0.5},
    {"gate": 7, "arrival_gate": "of the flight", "Stops": [1, {"x": None}]},
    {"gate": None, "carrier_gate": True, "further_keys": {"key": "'"}},
    {
        "gate": "[7]",
        "pos": 99,
        "minFare": 1,
        "route_id": 5,
        "departure_name": "lost",
        "": False,
    },
]
_TRIP_DATES = [
    ("2025-03-28", "2025-03-30"),
    ("2025-3-28", "2025-3-30"),
    ("2025-02-28", "2025-03-02"),
    ("2025-03-29", "2025-03-31"),
    ("2025-03-28", "2025-02-30"),
    ("2025-03-28 ", "2025-03-30"),
    (None, "30/03/2025"),
    ("2025-03-28", "2025-03-30"),
]
# Outbound date of each trip's responses. Trip 8 has no responses, and trip 9 does not exist.
_TRIP_DAYS = dict.fromkeys([1, 2, 5, 6, 7, 9], _FRIDAYS[0]) | {
    3: _FRIDAYS[3],
    4: _FRIDAYS[2],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    trips = [trip(*dates, started_at=datetime(2025, 2, 1)) for dates in _TRIP_DATES]
    lowcost_names = ["zephyrhop", "zephyrhop", "étoile air", "jet", "Quillwing"]
    return {
        "trips": trips,
        "departure_responses": generator.delivered(
            generator.departure_response, 120, "response_id"
        ),
        "route_responses": generator.delivered(
            generator.route_response, 160, "response_id"
        ),
        "quote_responses": generator.delivered(
            generator.quote_response, 500, "response_id"
        ),
        "flights": generator.delivered(generator.flight_record, 500, "record_id"),
        "route_lines": [generator.line() for _ in range(150)],
        "routes": [
            generator.route() | {"route_id": route_id} for route_id in range(500)
        ],
        "airport_records": [
            generator.airport(code) for code in [*_AIRPORT_LOCATIONS, None] * 3
        ],
        "airline_records": [generator.airline(code) for code in [*_CARRIERS, None] * 2],
        "lowcost_names": [{"lowcost_name": name} for name in lowcost_names],
    }


class _RowGenerator(random.Random):
    def mostly(self, default, *alternatives, share: float = 0.12):
        return self.choice(alternatives) if self.random() < share else default

    def delivered(self, make_row, count: int, id_column: str) -> list[dict]:
        """Generate shuffled rows with non-contiguous IDs and duplicates to simulate redelivery."""
        rows = [make_row() | {id_column: 3 * index} for index in range(count)]
        rows += self.choices(rows, k=count // 10) + [rows[count // 2]] * 10
        self.shuffle(rows)
        return rows

    def group(self) -> int:
        return self.mostly(1, *_TRIP_DAYS, share=0.75)

    def moment(self) -> datetime:
        start = self.choice(
            [datetime(2025, 2, 14), datetime(2025, 3, 7), datetime(2025, 3, 30)]
        )
        return start + timedelta(
            seconds=self.choice([0, 0, 299, 300, 2100, 3901, 9000])
        )

    def airport(self, code: str | None) -> dict:
        details = zip(
            ("city", "countryName", "latitude", "longitude"),
            _AIRPORT_LOCATIONS[code or "AMS"],
        )
        overrides = self.mostly(
            {}, {"name": 'Ünter "Field"'}, {"city": None}, {"latitude": None}
        )
        return airport(code, **dict(details)) | overrides

    def airline(self, code: str | None) -> dict:
        return airline(code, self.mostly(_CARRIERS.get(code), "ZEPHYRHOP", None))

    def flight(self, origin: str, dest: str, day: date, defect_rate: float) -> dict:
        departure_time = at(day, self.choice(_CLOCK_TIMES))
        arrival_time = departure_time + timedelta(
            minutes=self.mostly(120, -15, 0, 45, 419)
        )
        base_flight = flight(
            origin,
            dest,
            departure_time,
            carrierFsCode=self.choice(list(_CARRIERS)),
            flightNumber=self.mostly(self.choice(["1", "91"]), None),
            arrivalTime=self.mostly(
                f"{arrival_time.isoformat()}.{'0' * self.randint(1, 6)}",
                *_INVALID_TIMES,
            ),
            stops=self.mostly(0, 1, None),
            arrivalTerminal=self.mostly(None, "2"),
            isCodeshare=self.choice([False, True, None]),
            serviceClasses=self.choice([["Y"], ["J", "Y"], [], None]),
        )
        defects = [
            {"departureTime": self.choice(_INVALID_TIMES)},
            {"departureAirportFsCode": self.choice(_INVALID_CODES)},
            {"arrivalAirportFsCode": self.choice(_INVALID_CODES)},
            {"carrierFsCode": self.choice(_INVALID_CODES), "departureTime": None},
        ]
        return base_flight | self.mostly({}, *defects, share=defect_rate)

    def damaged(self, text: str, share: float) -> str | None:
        malformed = [
            None,
            "",
            text[:-1],
            text[:40],
            text + text,
            f"{text} x",
            f"[{text}]",
            "null",
        ]
        other_variants = [
            "<html>Busy</html>",
            text.replace('"', "'"),
            '{"error":"Busy"}',
            f" {text}\r",
        ]
        return self.mostly(text, *malformed, *other_variants, share=share)

    def schedule(self, flights: list[dict]) -> str | None:
        codes = [
            record[f"{side}AirportFsCode"]
            for record in flights
            for side in ("departure", "arrival")
        ]
        codes = [code for code in codes if code in _AIRPORT_LOCATIONS] + [
            self.choice([*_AIRPORT_LOCATIONS, None])
        ]
        airports = self.mostly([self.airport(code) for code in codes], [], share=0.05)
        airlines = [self.airline(code) for code in _CARRIERS]
        document = json.loads(
            schedule_body(flights, airports, self.mostly(airlines, []))
        )
        for entry in chain(
            document["scheduledFlights"], *document["appendix"].values()
        ):
            entry |= _EXTRA_KEYS[zlib.crc32(str(entry).encode()) % len(_EXTRA_KEYS)]
        overrides = [
            {"scheduledFlights": None},
            {"scheduledFlights": {}},
            {"appendix": {}},
            {"more": 1},
        ]
        return self.damaged(
            json.dumps(document | self.mostly({}, *overrides)), share=0.2
        )

    def call(self, day_offset: int) -> tuple[date, dict]:
        trip_id = self.group()
        day = _TRIP_DAYS[trip_id] + timedelta(days=self.mostly(day_offset, 1))
        return day, {
            "trip_id": trip_id,
            "flight_date": day,
            "received_at": self.moment(),
        }

    def departure_response(self) -> dict:
        (day, request), origin = self.call(0), self.mostly(
            self.choice(_HOME_CODES), "AMS"
        )
        count = self.randint(0, 4)
        flights = [
            self.flight(origin, self.choice(_DESTINATION_CODES), day, 0.02)
            for _ in range(count)
        ]
        hour = self.choice([5, 6, 17, 18, 21, 23])
        return departure_response(
            origin, hour, self.schedule(flights + flights[:1]), **request
        )

    def route_response(self) -> dict:
        (day, request), origin, dest = (
            self.call(2),
            self.choice(_DESTINATION_CODES),
            self.choice(_HOME_CODES),
        )
        flights = [
            self.flight(origin, dest, day, 0.06) for _ in range(self.randint(0, 3))
        ]
        return route_response(origin, dest, self.schedule(flights), **request)

    def leg(self) -> tuple[str, str, int]:
        """Return a random origin, destination and typical day offset from the outbound date."""
        home = self.choice(_HOME_CODES)
        destination = self.choice(_DESTINATION_CODES)
        return self.choice(
            [
                (home, destination, 0),
                (destination, home, 2),
                (destination, self.choice(_DESTINATION_CODES), 0),
            ]
        )

    def quote_response(self) -> dict:
        origin, dest, day_offset = self.leg()
        day, request = self.call(day_offset)
        prices = [
            self.mostly(self.choice(_FARES), None, "30", True, -5, 12) for _ in range(3)
        ]
        body = self.mostly(
            quote_body(*prices[: self.randint(1, 3)]), quote_body(), '{"Quotes":{}}'
        )
        market = self.mostly(
            {}, {"currency": "EUR"}, {"locale": "en-GB"}, {"country": "uk"}
        )
        return quote_response(
            origin, dest, day, self.damaged(body, share=0.3), **request, **market
        )

    def flight_record(self) -> dict:
        origin, dest, day_offset = self.leg()
        day, request = self.call(day_offset)
        return self.flight(origin, dest, day, 0.12) | {"trip_id": request["trip_id"]}

    def route(self) -> dict:
        home = self.choice(_HOME_CODES)
        destination = self.choice(_DESTINATION_CODES)
        day = self.choice(_FRIDAYS)
        direction, origin, dest = self.choice(
            [("outbound", home, destination), ("inbound", destination, home)]
        )
        if direction == "inbound":
            day += timedelta(days=self.mostly(2, 0, 1, 4, 5, share=0.4))
        departure_time = at(day, self.choice(_CLOCK_TIMES)) + timedelta(
            seconds=self.mostly(0, 20, 59)
        )
        carrier = self.choice(list(_CARRIERS))
        harvest_id = self.group()
        return route(
            origin,
            dest,
            departure_time,
            self.mostly(self.choice(_FARES), None, float("nan"), -2.5, share=0.2),
            harvest_id=harvest_id,
            direction=direction,
            carrierFsCode=carrier,
            flightNumber=self.mostly(self.choice(["1", "91"]), None),
            arrivalTime=self.mostly(
                departure_time + timedelta(hours=2),
                None,
                departure_time + timedelta(days=3),
            ),
            stops=self.mostly(0, 1, None),
            isCodeshare=self.mostly(False, True, None),
            serviceClasses=self.choice([["Y"], ["J", "Y"], [], None]),
            fetchedAt=self.moment() + timedelta(days=20 * (harvest_id % 2 == 0)),
            **with_prefix("departure_", self.airport(origin)),
            **with_prefix("arrival_", self.airport(dest)),
            **with_prefix("carrier_", self.airline(carrier)),
        )

    def line(self) -> dict:
        overrides = self.mostly(
            {},
            {"flightNumber": 91},
            {"minFare": "30"},
            {"direction": None},
            {"carrierFsCode": None},
            {"departureTime": self.choice(_INVALID_TIMES)},
            {"arrivalTime": self.choice(_INVALID_TIMES)},
            {"fetchedAt": "2025-03-07T10:00:00"},
            {"operator": {"fs": "Z9"}, "note": [None]},
            share=0.3,
        )
        text = self.damaged(route_line(self.route(), **overrides), share=0.2)
        return {"file_id": self.group(), "line_text": text}
