"""Test the results and file pruning of key lookups on a streaming history table."""

import pytest

from tests.support.compare import sorted_values
from tripframe.streaming.history import HistoryTable, KeyFilter

# A large first batch to avoid triggering a second compaction, then one small batch per ID.
BATCHES = [list(range(100)), [], *([100 + batch_id] * 2 for batch_id in range(2, 20))]
BATCHES[6], BATCHES[7], BATCHES[9] = [], [None], [3, None, 109]


def ids(spark, values):
    sql_literals = ", ".join(
        "null" if value is None else str(value) for value in values
    )
    return spark.sql(
        f"SELECT explode(cast(array({sql_literals}) AS array<bigint>)) AS id"
    )


def open_history_table(spark, path):
    return HistoryTable(spark, path, "id bigint", "id", compact_every=2)


def opened(df):
    return {"/".join(path.split("/")[-3:-1]) for path in df.inputFiles()}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    table = open_history_table(spark, f"{tmp_path_factory.mktemp('history')}/seen")
    for batch_id, values in enumerate(BATCHES):
        table.append(ids(spark, values), batch_id)
    return table


@pytest.mark.parametrize(
    "keys", [[], [None], [3, 3, None, 119], [100], list(range(90, 112))]
)
def test_lookup_matches_full_scan(spark, history, keys, any_limits):
    key_filter = KeyFilter(ids(spark, keys), "id")
    for table, before in [
        (history, 0),
        (history, 20),
        (open_history_table(spark, history.path), 10),
    ]:
        stored_ids = [
            value
            for values in BATCHES[:before]
            for value in values
            if value is not None
        ]
        assert sorted_values(table.look_up(key_filter, before)) == sorted(
            filter(keys.__contains__, stored_ids)
        )


def test_lookup_reads_only_latest_batches_and_overlapping_key_ranges(spark, history):
    latest_batch_dirs = {"seen/batch=18", "seen/batch=19"}
    result_df = history.look_up(KeyFilter(ids(spark, [112]), "id"), 20)
    assert opened(result_df) == {"seen/batch=12", *latest_batch_dirs}
    # An outlier key must not force a scan of the batches between it and the other keys.
    result_df = history.look_up(KeyFilter(ids(spark, [1, 115]), "id"), 20)
    assert opened(result_df) == {
        "seen-compacted/batch=1",
        "seen/batch=15",
        *latest_batch_dirs,
    }


def test_lookup_after_restart_prunes_batches_without_listing_them(
    spark, history, monkeypatch
):
    table = open_history_table(spark, history.path)
    monkeypatch.setattr(
        table, "batches", lambda: pytest.fail("the batches were listed")
    )
    result_df = table.look_up(KeyFilter(ids(spark, [112]), "id"), 20)
    assert opened(result_df) == {"seen-compacted/batch=1", "seen/batch=12"}
