"""Tests that compare approximate and iterative queries with exact reference values."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.brute_force import exact_pagerank
from tests.support.compare import run_sql, values
from tripframe.operators.deals import pair_price_quantiles
from tripframe.operators.quotes import QUANTILES
from tripframe.plans import (
    fares,
    fares_sql,
    network,
    network_sql,
    routes,
    routes_sql,
    search,
)
from tripframe.plans.search_sql import PAIR_TOTAL_HISTOGRAM
from tripframe.sources.tables import read_table


def sql_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def test_hub_rank_converges_to_exact_pagerank(spark, data_dir):
    edges = sql_rows(data_dir, network_sql.MONTHLY_LINKS)
    ranked = values(network.airport_hub_rank(spark, data_dir))
    scores = {(month, airport): score for month, airport, _, score in ranked}
    assert scores == pytest.approx(exact_pagerank(edges, damping=0.85), rel=1e-9)
    for month, airport, departures, _ in ranked:
        assert departures == sum(
            edge[3] for edge in edges if edge[:2] == (month, airport)
        )


def test_approx_distinct_flights_is_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in sql_rows(data_dir, routes_sql.DISTINCT_FLIGHTS)
    }
    estimates = {
        row[:2]: row[2:]
        for row in values(routes.approx_distinct_flights(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    accurate_count = 0
    for key, (row_count, flight_count) in exact.items():
        assert estimates[key] == (
            row_count,
            pytest.approx(flight_count, rel=0.15, abs=3),
        )
        accurate_count += estimates[key][1] == pytest.approx(
            flight_count, rel=0.05, abs=2
        )
    assert accurate_count >= 0.95 * len(exact)


def test_fare_quantiles_are_observed_fares_within_rank_error(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in sql_rows(data_dir, fares_sql.SORTED_ROUTE_FARES)
    }
    rows = fares.approx_fare_quantiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        observed = exact[row.origin, row.dest]
        assert row.observations == len(observed)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(observed, row[name]) + 1,
                bisect_right(observed, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(observed)) <= 0.01 * len(observed) + 1
                for rank in ranks
            )


def assert_ranks_within(estimates, data_dir, error):
    histogram = sql_rows(data_dir, PAIR_TOTAL_HISTOGRAM)
    rows = estimates.collect()
    assert sorted(row.destination for row in rows) == sorted(
        {row[0] for row in histogram}
    )
    for row in rows:
        totals = [entry[1:] for entry in histogram if entry[0] == row.destination]
        assert row.pairs == sum(pairs for _, pairs in totals)
        for name, quantile in QUANTILES.items():
            count_below = sum(pairs for total, pairs in totals if total < row[name])
            count_at_or_below = sum(
                pairs for total, pairs in totals if total <= row[name]
            )
            assert (
                count_below <= (quantile + error) * row.pairs
                and count_at_or_below >= (quantile - error) * row.pairs
            )


def test_trip_price_quantiles_are_within_rank_error(spark, data_dir):
    assert_ranks_within(
        search.approx_trip_price_quantiles(spark, data_dir), data_dir, 0.01
    )


def test_pair_price_quantiles_meet_error_bound_with_few_bands(spark, data_dir):
    estimates = pair_price_quantiles(read_table(spark, data_dir, "routes"), bands=10)
    assert_ranks_within(estimates, data_dir, 2 / 10)
