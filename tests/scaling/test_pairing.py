from pyspark.sql import Window
from pyspark.sql.functions import col, count, lit, nullif, when

from tests.support.compare import (
    assert_same_rows,
    largest_partition_share,
    explain_plan,
)
from tests.support.settings import session_settings
from tripframe.scaling import limits
from tripframe.scaling.pairing import JoinSide, pair_join


def make_join_sides(spark, num_rows):
    """Build two DataFrames with key 0 in a third of the rows, plus null and unmatched keys."""

    def make_side(id_column, num_keys):
        row_id = col(id_column)
        key = when(row_id % 3 == 0, 0).when(row_id > 1, row_id % num_keys + 1)
        return spark.range(num_rows).toDF(id_column).withColumn("key", key)

    left_df = make_side("a", num_rows // 2).withColumn(
        "colour", nullif(col("a") % 4, lit(0))
    )
    return left_df, make_side("b", num_rows // 4).withColumn(
        "key", col("key").cast("int")
    )


def pair_join_with_counts(left_df, right_df):
    left_side = JoinSide(left_df, "a", {"lefts": [], "same_colour": ["colour"]})
    return pair_join(left_side, JoinSide(right_df, "b", {"rights": []}), ["key"])


def test_pair_join_matches_plain_join_with_window_counts(spark, any_limits):
    def count_by(*columns):
        return count("*").over(Window.partitionBy(*columns))

    left_df, right_df = make_join_sides(spark, 100)
    left_counts_df = left_df.withColumns(
        {"lefts": count_by("key"), "same_colour": count_by("key", "colour")}
    )
    expected_df = left_counts_df.join(
        right_df.withColumn("rights", count_by("key")), "key"
    )
    assert_same_rows(pair_join_with_counts(left_df, right_df), expected_df)


def test_counts_add_no_extra_shuffle_or_sort(spark):
    plan = explain_plan(pair_join_with_counts(*make_join_sides(spark, 100)))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)


def test_hot_key_pairs_are_spread_across_partitions(spark):
    left_df, right_df = make_join_sides(spark, 1500)
    settings = {limits.TILE_ROWS.setting: "50", "spark.sql.shuffle.partitions": "16"}
    with session_settings(spark, settings):
        assert (
            largest_partition_share(left_df.join(right_df.hint("merge"), "key")) > 0.9
        )
        assert largest_partition_share(pair_join_with_counts(left_df, right_df)) < 0.15
