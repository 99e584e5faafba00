"""Harvest flight schedules and fares and search them for weekend trips with Spark."""

from tripframe.config import HarvestSettings, Market, SearchSettings, Service, Span
from tripframe.schemas import RecordSchemas
from tripframe.session import build_session

__all__ = [
    "HarvestSettings",
    "Market",
    "RecordSchemas",
    "SearchSettings",
    "Service",
    "Span",
    "build_session",
]
