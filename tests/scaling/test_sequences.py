import random

from pyspark.sql.functions import col, lit, when

from tests.support.compare import sorted_values, largest_partition_share, explain_plan
from tests.support.settings import session_settings
from tripframe.scaling import limits
from tripframe.scaling.sequences import (
    aggregate_preceding,
    aggregate_following,
    highest,
    prepare_ordered_rows,
    lowest,
    total,
)


def apply_fold_later(df):
    keys = ["key"]
    order_by = ["second", "turn"]
    value = col("value")
    ordered_df = prepare_ordered_rows(df, keys, order_by, sized_by=df)
    ordered_df = aggregate_preceding(
        ordered_df, keys, order_by, so_far=total(value), peak=highest(value)
    )
    return aggregate_following(ordered_df, keys, order_by, low_ahead=lowest(value))


def test_running_aggregates_match_python_reference(spark, any_limits):
    rng = random.Random(0)
    rows = sorted(
        (rng.choice("aaaabbc"), rng.randrange(3), turn, rng.choice([None, *range(50)]))
        for turn in range(120)
    ) + [("single", 0, 0, 7)]

    def get_non_null_values(key, window_rows):
        return [
            value
            for row_key, _, _, value in window_rows
            if row_key == key and value is not None
        ]

    expected = []
    for i, (key, second, turn, _) in enumerate(rows):
        preceding = get_non_null_values(key, rows[:i])
        following = get_non_null_values(key, rows[i + 1 :])
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((key, second, turn, *aggregates))

    rows_with_duplicates = rng.sample(rows + rows[:30], len(rows) + 30)
    df = spark.createDataFrame(
        rows_with_duplicates, "key string, second int, turn int, value int"
    )
    assert (
        sorted_values(
            apply_fold_later(df), "key", "second", "turn", "so_far", "peak", "low_ahead"
        )
        == expected
    )


def make_burst_df(spark):
    """Build a DataFrame where all rows fall in the same second and a third share one hot key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).otherwise(row_id % 1000)
    columns = {"key": key, "second": lit(0), "turn": row_id, "value": row_id % 7}
    return spark.range(30_000).withColumns(columns)


def test_running_aggregates_share_one_shuffle_without_hot_keys(spark):
    assert explain_plan(apply_fold_later(make_burst_df(spark))).count("Exchange") == 1


def test_hot_key_burst_is_spread_across_partitions(spark):
    settings = {
        limits.HOT_KEY_ROWS.setting: "500",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert (
            largest_partition_share(
                apply_fold_later(make_burst_df(spark)).where("low_ahead >= 0")
            )
            < 0.15
        )
