import random
import statistics

from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support.compare import sorted_values, explain_plan
from tripframe.scaling.picks import (
    first_per_key,
    last_per_key,
    median_per_key,
    top_n_per_key,
)


def records(spark):
    rows = [("a", 2, "late"), ("a", 1, None), ("b", 5, "only"), (None, 1, "keyless")]
    return spark.createDataFrame(rows, "key string, turn int, name string")


def test_first_and_last_per_key_select_whole_rows_and_preserve_nulls(spark):
    first_df = first_per_key(records(spark), ["key"], ["turn"], rows=F.count("*"))
    assert sorted_values(first_df) == [
        (None, 1, "keyless", 1),
        ("a", 1, None, 2),
        ("b", 5, "only", 1),
    ]
    last_df = last_per_key(records(spark), ["key"], ["turn"])
    assert sorted_values(last_df, "name") == ["keyless", "late", "only"]


def test_top_n_limit_is_applied_before_shuffle(spark):
    top_df = top_n_per_key(records(spark), ["key"], [desc("turn")], 1, "place")
    assert sorted_values(top_df, "name", "place") == [
        ("keyless", 1),
        ("late", 1),
        ("only", 1),
    ]
    assert "WindowGroupLimit" in explain_plan(top_df).partition("Exchange")[2]


def test_histogram_median_matches_median_of_raw_values(spark, any_limits):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(6) * 1.5 for _ in range(size)] for size in range(1, 30)
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = spark.createDataFrame([*rows, (0, None)], "key int, value double")
    medians_df = median_per_key(
        df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    expected = {key: statistics.median(group) for key, group in groups.items()}
    assert dict(sorted_values(medians_df)) == {0: None} | expected


def test_median_sorts_hot_keys_in_slices_including_null_key(spark, tight_limits):
    rng = random.Random(1)
    sizes = {"hot": 600, None: 401, "light": 2}
    groups = {
        key: [rng.expovariate(1) for _ in range(size)] for key, size in sizes.items()
    }
    groups["hot"] += groups["hot"][:3] * 50
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    grouped = spark.createDataFrame(rows, "key string, value double").groupBy(
        "key", "value"
    )
    medians_df = median_per_key(
        grouped.count(), ["key"], "value", "count", rows=F.sum("count")
    )
    assert {key: (median, count) for key, median, count in medians_df.collect()} == {
        key: (statistics.median(group), len(group) + 1) for key, group in groups.items()
    }
    assert "hot_slice" in explain_plan(medians_df)


def test_empty_histogram_returns_no_medians(spark, any_limits):
    empty_df = spark.createDataFrame([], "key string, value double, count long")
    assert median_per_key(empty_df, ["key"], "value", "count").collect() == []
