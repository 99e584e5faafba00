"""Tests that compare catalog queries with their DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from tests.support.compare import assert_same_rows, explain_plan, run_sql
from tests.support.recording import recorded_plans
from tests.support.settings import TIGHT_LIMITS, session_settings
from tripframe.plans import streams
from tripframe.plans.catalog import discover_plans

PLANS = discover_plans()
STATEMENTS = {
    name: getattr(importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None)
    for name, plan in PLANS.items()
}
EXACT_QUERIES = [name for name, statement in STATEMENTS.items() if statement]
END_TO_END_QUERIES = [
    name for name, plan in PLANS.items() if not plan.__module__.endswith("_steps")
]

# Queries that switch strategy when a key is skewed or a table is too large to broadcast.
ADAPTIVE_QUERIES = [
    "airport_areas",
    "append_itineraries",
    "cheapest_multi_leg_fares",
    "destination_map_summary",
    "earliest_arrivals",
    "enrich_flights",
    "fare_history",
    "fare_outliers",
    "fewest_legs_from_home",
    "fill_fares_as_of",
    "flight_id_collisions",
    "flights_without_return",
    "harvest_every_key",
    "harvest_routes",
    "incremental_ingest",
    "nearby_cheaper_airports",
    "one_stop_connections",
    "open_jaw_itineraries",
    "outage_streaks",
    "reachable_returns",
    "retire_flown_harvests",
    "schedule_changes",
    "stream_fare_drop_alerts",
    "stream_round_trips",
    "strict_weekend_itineraries",
    "validate_flights",
    "weekend_itineraries",
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@dataclass(frozen=True)
class QueryCase:
    query: str
    tables: str
    hot_keys: bool = False

    def __str__(self) -> str:
        return f"{self.query}-{self.tables}{'-hot_keys' if self.hot_keys else ''}"


@pytest.fixture(scope="module")
def folders(samples, odd_dir, empty_dir):
    return {"sample": str(samples / "sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected case to a future of its rows and physical plans, including intermediate ones.

    A single small query leaves most cores idle, so cases run concurrently in separate sessions.
    Streaming queries run serially because PySpark cannot start its first two streams concurrently.
    """

    def run_case(case):
        session = recorder.new_session()
        with session_settings(session, TIGHT_LIMITS if case.hot_keys else {}):
            result = PLANS[case.query](session, folders[case.tables])
            return result.toArrow(), [*recorder.of(session), explain_plan(result)]

    selected_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    batch_pool = ThreadPoolExecutor(4)
    streaming_pool = ThreadPoolExecutor(1)
    with recorded_plans(spark) as recorder:
        yield {
            case: (
                streaming_pool if hasattr(streams, case.query) else batch_pool
            ).submit(run_case, case)
            for case in (item.callspec.params["case"] for item in selected_items)
        }
        batch_pool.shutdown(cancel_futures=True)
        streaming_pool.shutdown(cancel_futures=True)


def test_only_estimates_and_time_dependent_queries_lack_reference_sql():
    assert set(PLANS) - set(EXACT_QUERIES) == {
        "airport_hub_rank",
        "approx_distinct_flights",
        "approx_fare_quantiles",
        "approx_trip_price_quantiles",
        "cluster_destinations",
        "estimate_missing_fares",
        "predict_fare_rise",
        "spot_lowcost_carriers",
        "stamp_fetched_at",
    }


@pytest.mark.parametrize(
    "case",
    [QueryCase(name, "odd") for name in EXACT_QUERIES]
    + [QueryCase(name, "odd", hot_keys=True) for name in ADAPTIVE_QUERIES]
    + [
        QueryCase(name, "sample")
        for name in EXACT_QUERIES
        if name in END_TO_END_QUERIES
    ],
    ids=str,
)
def test_query_matches_reference_sql(results, folders, case):
    rows, plans = results[case].result()
    expected = run_sql(folders[case.tables], STATEMENTS[case.query])
    assert expected.num_rows > 0
    assert_same_rows(rows, expected)
    assert all(plan.startswith("== Physical Plan ==") for plan in plans)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize(
    "case", [QueryCase(name, "empty") for name in END_TO_END_QUERIES], ids=str
)
def test_empty_input_returns_no_rows(results, case):
    rows, _ = results[case].result()
    expected_row_count = 4 if case.query == "publish_itinerary_view" else 0
    assert rows.num_rows == expected_row_count
