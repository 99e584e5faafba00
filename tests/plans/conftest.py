import pytest

from tests.support.rows import write_tables
from tripframe.plans.catalog import discover_plans


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a catalog query by name on the given rows.

    By default, Zephyrhop is the only low-cost airline and flights belong to trip 1.
    """

    def run_query(query, flights=(), **tables):
        default_tables = dict.fromkeys(
            ["departure_responses", "route_responses", "quote_responses"], []
        )
        default_tables["lowcost_names"] = [{"lowcost_name": "zephyrhop"}] * 2
        default_tables["flights"] = [{"trip_id": 1} | row for row in flights]
        return discover_plans()[query](
            spark, write_tables(tmp_path, default_tables | tables)
        )

    return run_query
