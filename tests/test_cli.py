import shlex

import pytest

from tests.support.compare import sorted_values
from tests.support.rows import (
    FRIDAY,
    SUNDAY,
    airport,
    at,
    flight,
    quote_body,
    schedule_body,
)
from tripframe.cli import main, service_from_environment
from tripframe.plans.catalog import discover_plans


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def services_on_disk(tmp_path, monkeypatch):
    """Stub both services with synthetic response files that the default transport reads by URL."""
    quotes_path = "apiservices/browsequotes/v1.0/UK/GBP/en-UK"
    outbound = flight("STN", "AMS", at(FRIDAY, "18:00"))
    inbound = flight("AMS", "STN", at(SUNDAY, "19:00"))
    airports = [airport("STN"), airport("AMS", elevationFeet=-11)]
    responses = {
        "v1/json/from/STN/departing/2025/6/13/18": schedule_body([outbound], airports),
        "v1/json/from/AMS/to/STN/departing/2025/6/15": schedule_body([inbound]),
        f"{quotes_path}/STN-sky/AMS-sky/2025-06-13": quote_body(44.5),
        f"{quotes_path}/AMS-sky/STN-sky/2025-06-15": quote_body(20),
    }
    for path, body in responses.items():
        file = tmp_path / "service" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body)
    for name in ("SCHEDULES", "QUOTES"):
        monkeypatch.setenv(f"TRIPFRAME_{name}_HOST", (tmp_path / "service").as_uri())


def test_harvest_load_and_search_end_to_end(spark, run, tmp_path, services_on_disk):
    dir_args = f"--data {tmp_path}/data --out {tmp_path}/out"
    output = run(f"harvest {dir_args} --live --dates 2025-06-13 2025-06-15")
    assert "2 routes appended" in output
    assert f"{107 + 5} rows reported in {tmp_path}/out/failed_requests" in output
    assert "2 routes and 0 rejected" in run(
        f"load {tmp_path}/out/routes {tmp_path}/table"
    )
    assert "AMS City" in run(f"search {tmp_path}/table")
    assert "AMS City" not in run(f"search {tmp_path}/table --carriers Quillwing")
    for _ in range(2):
        run(
            f"search {tmp_path}/table --priced --append-to {tmp_path}/found --new --view weekend"
        )
    actual = sorted_values(
        spark.table("weekend"), "flight_id", "inbound_flight_id", "min_total_fare"
    )
    assert actual == [("Z9100 2025-06-13", "Z9100 2025-06-15", 65)]


def test_extra_keys_are_preserved_through_harvest_load_and_reprice(
    spark, run, tmp_path, services_on_disk
):
    key_args = "--airport-keys 'elevationFeet bigint'"
    scope_args = "--homes STN --hours 18 18"
    dir_args = f"--data {tmp_path}/data --out {tmp_path}/out"
    run(
        f"harvest {dir_args} --live --dates 2025-06-13 2025-06-15 {scope_args} {key_args}"
    )
    run(f"load {tmp_path}/out/routes {tmp_path}/table {key_args}")
    next(tmp_path.glob("service/**/2025-06-13")).write_text(quote_body(12))
    assert "2 of 2 routes repriced" in run(
        f"reprice {tmp_path}/table {tmp_path}/new {key_args}"
    )
    repriced_df = spark.read.parquet(f"{tmp_path}/new/routes")
    assert sorted_values(
        repriced_df, "minFare", "old_fare", "arrival_elevationFeet"
    ) == [
        (12, 44.5, -11),
        (20, 20, None),
    ]
    with pytest.raises(SystemExit, match="cannot be a column"):
        run(f"load {tmp_path}/out/routes {tmp_path}/table --flight-keys 'pos int'")


def test_undeclared_keys_are_preserved_in_archive(
    spark, run, tmp_path, services_on_disk
):
    dir_args = f"--data {tmp_path}/data --out {tmp_path}/out"
    scope_args = "--homes STN --hours 18 18"
    run(
        f"harvest {dir_args} --live --dates 2025-06-13 2025-06-15 {scope_args} --every-key"
    )
    run(f"load {tmp_path}/out/routes {tmp_path}/table --every-key")
    retire_command = (
        f"retire {tmp_path}/store --add {tmp_path}/table --every-key --before"
    )
    assert "2 routes are live and 0 archived" in run(f"{retire_command} 2025-06-15")
    assert "AMS City" in run(f"search {tmp_path}/store --store")
    assert "0 routes are live and 2 archived" in run(f"{retire_command} 2025-06-16")
    archived_df = spark.read.parquet(f"{tmp_path}/store/archive").where(
        "direction = 'outbound'"
    )
    assert dict(archived_df.first().further_keys)["arrival_elevationFeet"] == "-11"


def test_harvest_filters_trips_by_date_ignoring_zero_padding(
    spark, run, odd_dir, tmp_path
):
    run(f"harvest --data {odd_dir} --out {tmp_path} --dates 2025-3-28 2025-03-30")
    assert set(
        sorted_values(spark.read.parquet(f"{tmp_path}/destinations"), "trip_id")
    ) == {1, 2}


def test_harvest_filters_trips_by_id(spark, run, odd_dir, tmp_path):
    output = run(
        f"harvest --data {odd_dir} --out {tmp_path} --trips 3 --skip-bad-flights"
    )
    assert f"{tmp_path}/quarantine" in output
    assert set(sorted_values(spark.read.json(f"{tmp_path}/routes"), "trip_id")) == {3}


def test_harvest_exits_on_invalid_date(run, tmp_path):
    with pytest.raises(SystemExit, match="2025-02-30"):
        run(f"harvest --data {tmp_path} --out {tmp_path} --dates 2025-02-28 2025-02-30")


def test_queries_are_listed_shown_and_saved(spark, run, odd_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_plans()
    )
    assert "deal_rank" in run(f"query top_deals_per_home --data {odd_dir}")
    run(
        f"query fare_history --data {odd_dir} --out {tmp_path}/out --save {tmp_path}/saved"
    )
    history_df = spark.read.parquet(f"{tmp_path}/out/fare_history").drop("batch")
    assert (
        sorted_values(spark.read.parquet(f"{tmp_path}/saved"))
        == sorted_values(history_df)
        != []
    )


def test_service_config_is_read_from_environment():
    # The API key is a dummy value.
    environment = {
        "TRIPFRAME_QUOTES_HOST": "host",
        "TRIPFRAME_QUOTES_HEADERS": '{"Key": "fake"}',
    }
    service = service_from_environment("QUOTES", environment, tasks=2)
    assert (service.host, service.params, service.headers) == (
        "host",
        {},
        {"Key": "fake"},
    )
    with pytest.raises(SystemExit, match="TRIPFRAME_SCHEDULES_HOST"):
        service_from_environment("SCHEDULES", environment, tasks=2)
