"""Check that streaming queries match their batch results across micro-batches and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, sorted_values, run_sql
from tests.support.rows import (
    FRIDAY,
    SUNDAY,
    at,
    departure_response,
    flight,
    quote_body,
    quote_response,
    route,
    schedule_body,
    table,
    write_tables,
)
from tests.support.settings import session_settings
from tripframe.operators import quotes
from tripframe.plans import streams, streams_sql
from tripframe.scaling.limits import STEP_ROWS
from tripframe.schemas import TABLE_SCHEMAS
from tripframe.sources.batch_tables import BatchTable
from tripframe.sources.responses import (
    DEPARTURES,
    QUOTE,
    ROUTE_SCHEDULE,
    union_schedule_responses,
)
from tripframe.sources.tables import read_table, stream_table, table_path
from tripframe.streaming import routes as route_streams
from tripframe.streaming.harvest import DestinationAnnouncer, RouteIngest
from tripframe.streaming.quotes import FareDropAlerts, LatestFares
from tripframe.streaming.routes import PairEmitter


def portions(table_name, rows, count=3):
    """Split the rows into consecutive batches, each keyed by the table name."""
    size = -(-len(rows) // count)
    return [
        {table_name: rows[start : start + size]} for start in range(0, len(rows), size)
    ]


def with_redelivered_rows(batches):
    """Add duplicates of some rows from the previous batch to each batch after the first."""
    result = [batches[0]]
    for previous, batch in zip(batches, batches[1:]):
        with_duplicates = {
            name: batch.get(name, []) + rows[::5] for name, rows in previous.items()
        }
        result.append(batch | with_duplicates)
    return result


def deliveries_for(query, tables):
    def sort_rows(name, *columns):
        return sorted(tables[name], key=lambda row: [row[column] for column in columns])

    if query == "incremental_ingest":
        departure_batches, route_batches = (
            portions(name, sort_rows(name, "response_id"), count)
            for name, count in (("departure_responses", 2), ("route_responses", 1))
        )
        first, *rest = with_redelivered_rows(departure_batches + route_batches)
        initial_tables = {
            "quote_responses": tables["quote_responses"],
            "route_responses": [],
        }
        return [initial_tables | first, *rest]
    if query == "stream_fare_drop_alerts":
        sorted_quotes = sort_rows("quote_responses", "received_at", "response_id")
        return with_redelivered_rows(portions("quote_responses", sorted_quotes))
    if query == "stream_round_trips":
        return portions("routes", tables["routes"])
    name = (
        "departure_responses"
        if query == "incremental_destinations"
        else "quote_responses"
    )
    return with_redelivered_rows(portions(name, tables[name]))


def run_until_crash(monkeypatch, run):
    """Crash the job right after its first append, before Spark commits the micro-batch."""
    original_append = BatchTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "append", append_and_crash)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run()


@pytest.mark.parametrize(
    "query",
    [
        "incremental_destinations",
        "incremental_ingest",
        "stream_failure_rates",
        "stream_fare_drop_alerts",
        "stream_latest_fares",
        "stream_round_trips",
    ],
)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, odd_tables, odd_dir, tmp_path, monkeypatch, query
):
    def run():
        return getattr(streams, query)(spark, f"{tmp_path}/landing", f"{tmp_path}/out")

    for index, batch in enumerate(deliveries_for(query, odd_tables)):
        write_tables(tmp_path / "landing", batch)
        if index == 1:
            run_until_crash(monkeypatch, run)
        run()
    assert_same_rows(run(), run_sql(odd_dir, getattr(streams_sql, query.upper())))


def test_stream_continues_through_table_compaction(
    spark, odd_tables, odd_dir, tmp_path
):
    for batch in portions("quote_responses", odd_tables["quote_responses"], count=18):
        landing_dir = write_tables(tmp_path / "landing", batch)
    job = LatestFares(spark, f"{tmp_path}/out")
    result = job.catch_up(
        stream_table(spark, landing_dir, "quote_responses", batch_bytes=1)
    )
    assert {path.split("/")[-2] for path in result.inputFiles()} == {
        "batch=16",
        "batch=17",
    }
    assert_same_rows(result, run_sql(odd_dir, streams_sql.STREAM_LATEST_FARES))


@pytest.mark.parametrize("query", ["incremental_ingest", "stream_round_trips"])
def test_stream_replaces_history_snapshots_and_recovers_from_crash(
    spark, odd_tables, odd_dir, tmp_path, monkeypatch, query
):
    landing_dir = f"{tmp_path}/landing"
    out_dir = f"{tmp_path}/out"

    def make_runner():
        if query == "stream_round_trips":
            job = PairEmitter(spark, out_dir, compact_every=1)
            return lambda: job.catch_up(stream_table(spark, landing_dir, "routes"))
        job = RouteIngest(
            spark, out_dir, read_table(spark, odd_dir, QUOTE.table), compact_every=1
        )
        sources = [
            stream_table(spark, landing_dir, kind.table)
            for kind in (DEPARTURES, ROUTE_SCHEDULE)
        ]
        return lambda: job.catch_up(union_schedule_responses(*sources))

    first, second, third = deliveries_for(query, odd_tables)
    write_tables(tmp_path / "landing", first)
    make_runner()()
    write_tables(tmp_path / "landing", second)
    run_until_crash(monkeypatch, make_runner())
    (run := make_runner())()
    write_tables(tmp_path / "landing", third)
    expected = run_sql(odd_dir, getattr(streams_sql, query.upper()))
    assert_same_rows(run().select(expected.column_names), expected)
    history = "legs" if query == "stream_round_trips" else "calls"
    assert [
        path.name for path in tmp_path.glob(f"out/{history}-compacted/batch=*")
    ] == ["batch=1"]


@pytest.mark.slow
@pytest.mark.parametrize("query", ["incremental_ingest", "stream_round_trips"])
def test_history_grows_linearly_over_64_batches_and_a_restart(
    spark, odd_tables, odd_dir, tmp_path, monkeypatch, query
):
    def run():
        if query == "incremental_ingest":
            with session_settings(spark, {STEP_ROWS.setting: "4"}):
                return streams.incremental_ingest(spark, odd_dir, f"{tmp_path}/out")
        routes = stream_table(spark, f"{tmp_path}/landing", "routes", batch_bytes=1)
        return PairEmitter(spark, f"{tmp_path}/out/round_trips").catch_up(routes)

    def count_rows(directory):
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(directory).rglob("*.parquet")
        )

    def record_size_and_crash_once(snapshots, superseded):
        latest = snapshots.batches()[-1]
        snapshot_sizes.setdefault(snapshots.path, []).append(
            count_rows(f"{snapshots.path}/batch={latest}")
        )
        if len(snapshot_sizes[snapshots.path]) == 2 and snapshots.path.endswith(
            f"{history}-compacted"
        ):
            raise InterruptedError("stopped by the test")
        original_discard(snapshots, superseded)

    for batch in portions("routes", odd_tables["routes"], count=72):
        write_tables(tmp_path / "landing", batch)
    history = "ingest/calls" if query == "incremental_ingest" else "round_trips/legs"
    original_discard = BatchTable.discard_own
    snapshot_sizes = {}
    monkeypatch.setattr(BatchTable, "discard_own", record_size_and_crash_once)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run()
    assert_same_rows(run(), run_sql(odd_dir, getattr(streams_sql, query.upper())))

    assert len(list(tmp_path.glob(f"out/{history}/batch=*"))) >= 64
    # The crashed run left two compacted snapshots, and the second run kept only its latest.
    assert len(list(tmp_path.glob(f"out/{history}-compacted/batch=*"))) == 3
    assert len(snapshot_sizes[f"{tmp_path}/out/{history}-compacted"]) > 3
    for compacted_dir, sizes in snapshot_sizes.items():
        live_rows = count_rows(compacted_dir.removesuffix("-compacted"))
        assert (
            count_rows(compacted_dir) <= 2 * live_rows and sum(sizes) <= 3 * live_rows
        )


def test_destination_is_emitted_in_first_batch_that_contains_it(spark, tmp_path):
    def write_departures(*codes):
        body = schedule_body(
            [flight("STN", code, at(FRIDAY, "18:00")) for code in codes]
        )
        response = departure_response("STN", 18, body, response_id=len(codes))
        return write_tables(tmp_path, {"departure_responses": [response]})

    job = DestinationAnnouncer(spark, f"{tmp_path}/out")
    query = job.start(
        stream_table(spark, write_departures("AMS"), "departure_responses"), "0 seconds"
    )
    try:
        query.processAllAvailable()
        write_departures("AMS", "VIE", "VIE")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_values(job.table.read_numbered(), "batch", "destination") == [
        (0, "AMS"),
        (1, "VIE"),
    ]


def test_stream_reads_appends_to_batch_table(spark, tmp_path):
    name = "quote_responses"
    landing_table = BatchTable(
        spark, table_path(str(tmp_path), name), TABLE_SCHEMAS[name]
    )
    for response_id, fare in enumerate([30, 40]):
        response = quote_response(
            "STN", "AMS", FRIDAY, quote_body(fare), response_id=response_id
        )
        landing_table.append(table(spark, name, [response]))
        latest_fares = streams.stream_latest_fares(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert sorted_values(latest_fares, "fare", "lowest_fare") == [(fare, 30)]


def test_ingest_accounts_for_every_response_and_flight(spark, odd_dir, tmp_path):
    job = RouteIngest(
        spark, str(tmp_path), read_table(spark, odd_dir, "quote_responses")
    )
    sources = [
        stream_table(spark, odd_dir, f"{kind}_responses")
        for kind in ("departure", "route")
    ]
    routes = job.catch_up(union_schedule_responses(*sources))
    counts_sql = """SELECT (SELECT count(*) FROM listed_flights) AS flights, count(failure) AS failed
        FROM schedules"""
    (expected,) = run_sql(
        odd_dir, f"WITH {streams_sql.SCHEDULES} {counts_sql}"
    ).to_pylist()
    assert 0 < job.quarantine().count() == expected["flights"] - routes.count()
    assert 0 < job.failed_responses().count() == expected["failed"]


@pytest.mark.parametrize(
    ("query", "stored"),
    [("incremental_ingest", "routes"), ("stream_fare_drop_alerts", "alerts")],
)
def test_out_of_order_backlog_is_processed_in_bounded_ordered_steps(
    spark, odd_tables, odd_dir, tmp_path, monkeypatch, query, stored
):
    for name in ("departure_responses", "route_responses", "quote_responses"):
        shuffled = random.Random(0).sample(odd_tables[name], len(odd_tables[name]))
        for batch in portions(name, shuffled, count=8):
            landing_dir = write_tables(tmp_path / "landing", batch)
    job_class = RouteIngest if query == "incremental_ingest" else FareDropAlerts
    original_store_step = job_class.store_step
    step_sizes = []

    def count_and_crash_once(self, df, step):
        step_sizes.append((step, df.count()))
        if len(step_sizes) == 2:
            raise InterruptedError("stopped by the test")
        original_store_step(self, df, step)

    monkeypatch.setattr(job_class, "store_step", count_and_crash_once)
    with session_settings(spark, {STEP_ROWS.setting: "150"}):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            getattr(streams, query)(spark, landing_dir, f"{tmp_path}/out")
        result = getattr(streams, query)(spark, landing_dir, f"{tmp_path}/out")
    num_steps = len(list(tmp_path.glob(f"out/*/{stored}/batch=*")))
    assert num_steps > 1 and [step for step, _ in step_sizes] == [
        0,
        1,
        *range(1, num_steps),
    ]
    assert max(row_count for _, row_count in step_sizes) <= 180
    assert_same_rows(result, run_sql(odd_dir, getattr(streams_sql, query.upper())))


def random_ids(count):
    rng = random.Random(0)
    return [rng.getrandbits(62) for _ in range(count)]


def test_ingest_decodes_only_quotes_matching_sparse_trip_ids(
    spark, tmp_path, monkeypatch
):
    trip_ids = random_ids(1000)
    body = schedule_body([flight("STN", "AMS", at(FRIDAY, "18:00"))])
    tables = {
        "departure_responses": [
            departure_response("STN", 18, body, trip_id=i) for i in trip_ids[:150]
        ],
        "route_responses": [],
        "quote_responses": [
            quote_response("STN", "AMS", FRIDAY, quote_body(30), trip_id=i)
            for i in trip_ids
        ],
    }
    original_decode, inputs = quotes.decode_quotes, []
    monkeypatch.setattr(
        quotes, "decode_quotes", lambda df: inputs.append(df) or original_decode(df)
    )
    routes = streams.incremental_ingest(spark, write_tables(tmp_path, tables))
    assert sorted_values(routes, "minFare") == [30] * 150
    assert [df.count() for df in inputs] == [150]


def test_new_legs_join_only_history_matching_sparse_harvest_ids(
    spark, tmp_path, monkeypatch
):
    def ingest_legs(origin, dest, day, harvest_ids):
        legs = [
            route(
                origin,
                dest,
                at(day, "18:00"),
                harvest_id=harvest_id,
                route_id=harvest_id + day.day,
            )
            for harvest_id in harvest_ids
        ]
        landing_dir = write_tables(tmp_path, {"routes": legs})
        return streams.stream_round_trips(spark, landing_dir, f"{tmp_path}/out")

    ingest_legs("STN", "AMS", FRIDAY, random_ids(1000))
    pair_legs = route_streams.pair_legs
    join_inputs = []
    monkeypatch.setattr(
        route_streams,
        "pair_legs",
        lambda *dfs: join_inputs.extend(dfs) or pair_legs(*dfs),
    )
    assert ingest_legs("AMS", "STN", SUNDAY, random_ids(150)).count() == 150
    assert max(df.count() for df in join_inputs) == 150
