import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support.compare import sorted_values
from tripframe.sources.batch_tables import BatchTable, KeyedTable, write_version
from tripframe.streaming.history import HistoryTable

SCHEMA = "key string, version int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def test_append_accumulates_batches_and_is_idempotent_per_batch_id(
    spark, tmp_path, rows
):
    table = BatchTable(spark, f"{tmp_path}/table", SCHEMA)
    assert sorted_values(table.read()) == []
    assert [table.append(rows(("a", 1))), table.append(rows(("a", 1), ("b", 1)))] == [
        1,
        2,
    ]
    table.append(rows(("ignored", 1)), batch=2)
    assert sorted_values(table.read_numbered()) == [
        ("a", 1, 1),
        ("a", 1, 2),
        ("b", 1, 2),
    ]
    assert sorted_values(table.read(before=2)) == [("a", 1)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    ids_df = spark.range(4, numPartitions=4)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(ids_df.where(assert_true(col("id") < 3).isNull()))
    assert sorted_values(table.read()) == []
    assert table.append(ids_df) == 1
    assert sorted_values(table.read()) == [0, 1, 2, 3]


def test_append_rejects_directory_with_non_batch_files(spark, tmp_path, rows):
    rows(("a", 1)).write.parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="not written as batches"):
        BatchTable(spark, f"{tmp_path}/table", SCHEMA).append(rows(("b", 1)))


def test_next_ids_are_unique_and_increasing_after_empty_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for num_rows in (5, 0, 5):
        table.append(
            spark.range(num_rows, numPartitions=2).select(
                table.next_ids("id").alias("id")
            )
        )
    ids = [row_id for _, row_id in sorted_values(table.read_numbered(), "batch", "id")]
    assert ids == sorted(set(ids)) and len(ids) == 10


def test_write_version_creates_new_version_per_call(tmp_path, rows):
    first_df = write_version(rows(("a", 1)), str(tmp_path))
    second_df = write_version(rows(("a", 2)), str(tmp_path))
    assert (sorted_values(first_df), sorted_values(second_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_merge_upserts_and_ignores_stale_rows(spark, tmp_path, rows, any_limits):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(rows(("a", 1), ("a", 2), ("b", 5), ("d", 1)), ["version"], "key")
    batch_id = table.merge(rows(("a", 3), ("b", 4), ("c", 1)), ["version"], "key")
    assert sorted_values(table.read()) == [("a", 3), ("b", 5), ("c", 1), ("d", 1)]
    assert sorted_values(table.read_batch(batch_id)) == [("a", 3), ("c", 1)]


def test_compaction_preserves_rows_and_limits_batches_read(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    expected = {}
    for batch_id, key in enumerate("abacadab"):
        assert dict(sorted_values(table.read())) == expected
        table.append(rows((key, batch_id)), batch_id)
        assert dict(sorted_values(table.read(before=batch_id))) == expected
        expected[key] = batch_id

    reader = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert dict(sorted_values(reader.read())) == expected
    assert {path.split("/")[-2] for path in reader.read().inputFiles()} == {
        "batch=6",
        "batch=7",
    }


def test_large_keyed_table_is_not_compacted_for_small_updates(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    table.append(rows(*[(str(key), 0) for key in range(100)]), 0)
    for batch_id in range(1, 5):
        table.append(rows(("7", batch_id)), batch_id)
    assert table.read_numbered().count() == 104
    assert sorted_values(table.read(), "version") == [0] * 99 + [4]


def test_history_table_reads_from_latest_compaction(spark, tmp_path, rows):
    table = HistoryTable(spark, f"{tmp_path}/seen", SCHEMA, "key", compact_every=2)
    for batch_id, key in enumerate("gfedcba"):
        table.append(rows((key, batch_id)), batch_id)
    table.append(rows(("repeated", 5)), 5)
    for before in (0, 3, 4, 7):
        assert sorted_values(table.read(before=before), "version") == list(
            range(before)
        )
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {"seen-compacted/batch=5", "seen/batch=6"}
    assert {path.name for path in tmp_path.iterdir()} == {"seen", "seen-compacted"}
    files = sorted(tmp_path.glob("seen-compacted/batch=5/*.parquet"))
    keys = [
        row.key for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert keys == list("bcdefg")


def test_discard_own_only_deletes_batches_written_by_same_instance(
    spark, tmp_path, rows
):
    BatchTable(spark, str(tmp_path), SCHEMA).append(rows(("earlier run", 1)))
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.discard_own(
        [table.append(rows(("repeat", 1)), 1), table.append(rows(("own", 2)))]
    )
    assert sorted_values(table.read()) == [("earlier run", 1)]


def test_history_table_bounds_space_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    def open_history_table():
        return HistoryTable(
            spark, f"{tmp_path}/seen", "id bigint", "id", compact_every=2
        )

    def count_parquet_rows(directory):
        return sum(
            pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
        )

    def simulate_crash(*_):
        raise InterruptedError("stopped by the test")

    table = open_history_table()
    rewritten_counts = {}
    orphaned_rows = 0
    for batch_id in range(64):
        live_rows = 100 * (batch_id + 1)
        ids_df = spark.range(live_rows - 100, live_rows, numPartitions=1)
        if batch_id == 24:
            # Crash after writing a compacted snapshot but before deleting the previous one.
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(BatchTable, "discard_own", simulate_crash)
                table.append(ids_df, batch_id)
            table = open_history_table()
            orphaned_rows = count_parquet_rows(tmp_path / "seen-compacted")
        table.append(ids_df, batch_id)
        snapshot_counts = {
            path.name: count_parquet_rows(path)
            for path in tmp_path.glob("seen-compacted/batch=*")
        }
        rewritten_counts |= snapshot_counts
        assert sum(rewritten_counts.values()) <= 3 * live_rows
        assert (
            count_parquet_rows(tmp_path)
            <= 2 * live_rows + orphaned_rows
            <= 4 * live_rows
        )

    assert sorted_values(table.read()) == list(range(6400))
    assert sorted_values(table.read(before=30)) == list(range(3000))
    assert snapshot_counts == {"batch=15": 1600, "batch=23": 2400, "batch=53": 5400}
