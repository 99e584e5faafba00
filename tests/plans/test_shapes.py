"""Check scans and shuffles in the query plans of expensive jobs, including intermediate writes."""

import re

import pytest

from tests.support.compare import assert_same_rows, explain_plan
from tests.support.recording import recorded_plans
from tests.support.settings import session_settings
from tripframe.plans import harvest, harvest_steps, search, storage, streams


def get_plan_operators(spark, query, data_dir):
    """Return a list of (operator name, details) tuples for each plan the query produces."""
    with recorded_plans(spark, "formatted") as recorder:
        session = recorder.new_session()
        final_plan = explain_plan(query(session, data_dir), "formatted")
    operator_pattern = re.compile(r"^\(\d+\) (\w+)(.*(?:\n.+)*)", re.MULTILINE)
    return [
        operator_pattern.findall(plan) for plan in [*recorder.of(session), final_plan]
    ]


@pytest.mark.parametrize(
    "query",
    [harvest.harvest_routes, harvest.harvest_inbound, streams.incremental_ingest],
)
def test_raw_body_is_never_sorted_or_shuffled(spark, odd_dir, query):
    operators = [
        op for plan in get_plan_operators(spark, query, odd_dir) for op in plan
    ]
    body_operators = {
        name for name, details in operators if re.search(r"\bbody#", details)
    }
    assert "Exchange" in dict(operators)
    assert "Scan" in body_operators and body_operators <= {
        "Scan",
        "Filter",
        "Project",
        "Generate",
    }


def test_archive_load_does_not_shuffle(spark, odd_dir):
    plans = get_plan_operators(spark, storage.search_reloaded_archive, odd_dir)
    (load_plan,) = [
        dict(plan) for plan in plans if dict(plan).get("Scan", "").startswith(" text")
    ]
    assert "Sort" in load_plan and "Exchange" not in load_plan


def test_large_archive_is_compressed_and_returns_same_itineraries(
    spark, odd_dir, tmp_path
):
    with session_settings(spark, {"spark.tripframe.plainTextRows": "5"}):
        result_df = storage.search_reloaded_archive(spark, odd_dir, str(tmp_path))
    assert {file.suffix for file in tmp_path.glob("archives/*/files/part-*")} == {".gz"}
    assert_same_rows(
        result_df, search.weekend_itineraries(spark, odd_dir).select(*result_df.columns)
    )


def test_explode_appendix_extracts_both_lists_in_one_pass(spark, odd_dir):
    (plan,) = get_plan_operators(spark, harvest_steps.explode_appendix, odd_dir)
    assert [name for name, _ in plan].count("Scan") == 2
