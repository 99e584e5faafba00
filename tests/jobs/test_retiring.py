from datetime import date, datetime

import pytest

from tests.support.compare import assert_same_rows, sorted_values
from tests.support.rows import route, table
from tripframe.jobs.retiring import RouteStore
from tripframe.sources.batch_tables import BatchTable

# SPRING is the day DST starts in Europe/London.
SPRING = date(2025, 3, 30)
SUMMER = date(2025, 6, 1)
DEPARTURES = [
    (1, datetime(2025, 3, 28, 18)),
    (1, datetime(2025, 3, 29, 23, 59, 59, 999_999)),
    (1, datetime(2025, 3, 28, 18)),
    (2, datetime(2025, 3, 28, 18)),
    (2, datetime(2025, 3, 30)),
    (3, datetime(2025, 6, 1, 0, 30)),
]


@pytest.fixture
def routes(spark):
    rows = [
        route("STN", "AMS", departure, harvest_id=harvest_id)
        for harvest_id, departure in DEPARTURES
    ]
    return table(spark, "routes", rows)


def places(store):
    return [
        retired_on
        for _, retired_on in sorted_values(store.everything(), "route_id", "retired_on")
    ]


def test_retire_archives_entire_harvest_after_last_departure(spark, tmp_path, routes):
    store = RouteStore(spark, str(tmp_path))
    store.add(routes)
    assert [store.retire(day) for day in (SPRING, SUMMER, SUMMER, SPRING)] == [
        1,
        1,
        0,
        0,
    ]
    assert places(store) == [SPRING] * 3 + [SUMMER] * 2 + [None]
    assert_same_rows(store.everything().drop("place", "retired_on"), routes)
    assert sorted_values(spark.read.parquet(f"{tmp_path}/live"), "route_id") == [6]


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_interrupted_retire_does_not_lose_or_duplicate_rows(
    spark, tmp_path, routes, monkeypatch, writes_before_the_stop
):
    original_append = BatchTable.append
    completed_writes = []

    def append_then_interrupt(*args):
        completed_writes.append(original_append(*args))
        if len(completed_writes) == writes_before_the_stop:
            raise InterruptedError("stopped by the test")

    RouteStore(spark, str(tmp_path)).add(routes)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "append", append_then_interrupt)
        RouteStore(spark, str(tmp_path)).retire(SPRING)

    store = RouteStore(spark, str(tmp_path))
    assert sorted_values(store.everything(), "route_id") == [1, 2, 3, 4, 5, 6]
    store.add(routes)
    store.retire(SPRING)
    assert places(store) == [SPRING] * 3 + [None] * 3
    assert store.outdated_folders() == [f"{tmp_path}/live/batch=1"]


def test_routes_with_null_departure_time_or_harvest_id_stay_live(spark, tmp_path):
    past_route = route("STN", "AMS", datetime(2025, 1, 1))
    store = RouteStore(spark, str(tmp_path))
    assert store.retire(SPRING) == 0
    rows = [
        past_route,
        past_route | {"departureTime": None},
        past_route | {"harvest_id": None},
    ]
    store.add(table(spark, "routes", rows))
    assert store.retire(SPRING) == 0 and places(store) == [None] * 3
