"""Settings and defaults for harvests and searches."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from tripframe.schemas import RecordSchemas

OUTBOUND = "outbound"
INBOUND = "inbound"

# The London airports, in the order a harvest requests them.
HOME_AIRPORTS = ("STN", "LTN", "LGW", "LCY", "LHR", "SEN")

# Lower-case names of European low-cost airlines, used when the caller does not provide a list.
LOWCOST_NAMES = (
    "aegean airlines",
    "aer lingus",
    "air europa",
    "air italy",
    "airbaltic",
    "anadolujet",
    "atlasjet",
    "blu-express",
    "blue air",
    "brussels airlines",
    "condor",
    "corendon",
    "easyjet",
    "eurowings",
    "flybaboo",
    "flybe",
    "helvetic",
    "jet2",
    "jetairfly",
    "laudamotion",
    "loganair",
    "norwegian",
    "norwegian air shuttle",
    "onur air",
    "pegasus",
    "ryanair",
    "smartwings",
    "thomas cook airlines",
    "tui airways",
    "tuifly",
    "vueling",
    "wind-jet",
    "wizz air",
    "wizz air uk",
    "wizzair",
    "wow air",
)


class Span(NamedTuple):
    """An inclusive range of hours, days or minutes."""

    first: int
    last: int

    def values(self) -> list[int]:
        """Return all integers in the range."""
        return list(range(self.first, self.last + 1))


class Market(NamedTuple):
    """The country, currency and locale for fare quotes."""

    country: str = "UK"
    currency: str = "GBP"
    locale: str = "en-UK"


@dataclass(frozen=True)
class Service:
    """The host, credentials and concurrency limits of a web service.

    `params` and `headers` hold the credentials. They are passed to the transport with every call
    and are never stored in a column. At most `tasks * threads` calls are in flight; `tasks`
    defaults to one per core. Responses are saved roughly every `calls_per_save` calls, which
    bounds the work lost when a run is interrupted.
    """

    host: str
    params: Mapping[str, str] = field(default_factory=dict, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    tasks: int | None = None
    threads: int = 1
    calls_per_save: int = 50_000


@dataclass(frozen=True)
class HarvestSettings:
    """The airports, hours and market that a harvest covers, and the services it calls."""

    homes: tuple[str, ...] = HOME_AIRPORTS
    hours: Span = Span(6, 23)
    market: Market = Market()
    records: RecordSchemas = RecordSchemas()
    schedules: Service = Service("https://schedules.example.invalid")
    quotes: Service = Service("https://quotes.example.invalid")


@dataclass(frozen=True)
class SearchSettings:
    """Departure windows for both legs of a trip, and an optional carrier filter.

    `stay_days` counts calendar days between the two departures. The main search ignores it and
    pairs legs regardless of date.
    """

    outbound_hours: Span = Span(17, 21)
    inbound_hours: Span = Span(16, 22)
    stay_days: Span = Span(1, 4)
    carriers: tuple[str, ...] | None = None


DEFAULT_MARKET = Market()
DEFAULT_HARVEST = HarvestSettings()
DEFAULT_SEARCH = SearchSettings()
