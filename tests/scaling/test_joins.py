import pytest
from pyspark.sql.functions import col, concat, count, expr, lit, when, xxhash64

from tests.support.compare import (
    assert_same_rows,
    largest_partition_share,
    explain_plan,
    values,
)
from tests.support.settings import session_settings
from tripframe.scaling import limits
from tripframe.scaling.hot_keys import find_hot_keys, join_key_stats
from tripframe.scaling.joins import (
    Lookup,
    build_semi_join_filter,
    join_lookups,
    drop_existing_keys,
    fits_broadcast,
    build_aggregate_lookup,
)
from tripframe.sources.batch_tables import write_version


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with key 0 in a third of the rows and one of 1,000 keys or null elsewhere."""
    key = when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id") % 1000 + 1)
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


def names(spark):
    keys_df = spark.range(0, 900).select(col("id").cast("int").alias("key"))
    return keys_df.withColumn("name", concat(lit("key "), "key"))


def test_detects_hot_key_and_estimates_row_count_from_sample(spark):
    df = make_skewed_df(spark, 900_000)
    stats_df = join_key_stats(
        df.select("key").distinct(), ["key"], find_hot_keys(df, ["key"])
    )
    assert values(stats_df.dropna()) == [(0, pytest.approx(300_000, rel=0.25))]


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert find_hot_keys(make_skewed_df(spark, 900_000), ["id"], ["id", "key"]) is None


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookups_matches_plain_join(spark, any_limits, how):
    df = make_skewed_df(spark, 3000)
    result_df = join_lookups(df, build_aggregate_lookup(names(spark), ["key"]), how=how)
    assert_same_rows(result_df, df.join(names(spark), "key", how))


def lookups_within_keys(spark):
    """Return a skewed DataFrame and two lookups whose join keys share a prefix."""
    df = make_skewed_df(spark, 12_000).withColumns(
        {"a": col("id") % 7, "b": col("id") % 11}
    )
    a_counts_df = df.where("a > 0").groupBy("key", "a").agg(count("*").alias("like_a"))
    b_counts_df = df.where("b > 0").groupBy("key", "b").agg(count("*").alias("like_b"))
    b_counts_df = b_counts_df.withColumn("key", col("key").cast("int"))
    return df, Lookup(a_counts_df, ["key", "a"]), Lookup(b_counts_df, ["key", "b"])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_multiple_lookups_match_chained_joins(spark, any_limits, how):
    df, lookup_a, lookup_b = lookups_within_keys(spark)
    expected_df = df.join(lookup_a.table, lookup_a.keys, how).join(
        lookup_b.table, lookup_b.keys, how
    )
    assert_same_rows(join_lookups(df, lookup_a, lookup_b, how=how), expected_df)


def test_lookups_with_shared_key_prefix_shuffle_input_once(spark):
    plan_above_scan = explain_plan(join_lookups(*lookups_within_keys(spark))).partition(
        "Range ("
    )[0]
    assert (plan_above_scan.count("Join"), plan_above_scan.count("Exchange")) == (2, 1)


def test_skew_in_lookup_only_disables_shared_shuffle(spark):
    df = spark.range(10).select(*[col("id").alias(name) for name in ("key", "a", "b")])
    skewed_df = spark.range(1000).select(
        lit(0).alias("key"), col("id").alias("a"), "id"
    )
    with session_settings(spark, {limits.HOT_KEY_ROWS.setting: "100"}):
        joined_df = join_lookups(
            df, Lookup(skewed_df, ["key", "a"]), Lookup(df.drop("a"), ["key", "b"])
        )
    assert explain_plan(joined_df).partition("Range (")[0].count("Exchange") == 2


def test_drop_existing_keys_matches_anti_join(spark, any_limits):
    df = make_skewed_df(spark, 3000)
    existing_df = make_skewed_df(spark, 500)
    assert_same_rows(
        drop_existing_keys(df, existing_df, ["key"]),
        df.join(existing_df, "key", "left_anti"),
    )


def test_hot_key_is_spread_across_partitions(spark):
    settings = {
        limits.HOT_KEY_ROWS.setting: "500",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookups(
            make_skewed_df(spark, 30_000), Lookup(names(spark), ["key"]), how="inner"
        )
        assert largest_partition_share(joined_df) < 0.15


def test_lookup_is_broadcast_only_when_measured_below_threshold(spark):
    def explain_join():
        lookup = Lookup(names(spark), ["key"], fits_broadcast(names(spark)))
        return explain_plan(join_lookups(make_skewed_df(spark, 100), lookup))

    assert "BroadcastHashJoin" in explain_join()
    with session_settings(spark, {limits.BROADCAST_BYTES.setting: "1000"}):
        assert "Broadcast" not in explain_join()


def test_semi_join_filter_keeps_only_matches_and_is_pushed_down(
    spark, tmp_path, any_limits
):
    columns = {
        "number": col("id") + 2**62,
        "day": expr("date_add(DATE '2025-03-30', int(id))"),
        "time": expr("TIMESTAMP_NTZ '2025-03-30' + id * INTERVAL 30 MINUTES"),
        "text": concat(lit("no. "), "id"),
    }
    history_df = write_version(spark.range(10).withColumns(columns), str(tmp_path))
    for name in columns:
        filtered_df = history_df.transform(
            build_semi_join_filter(history_df.where("id IN (3, 5)"), name)
        )
        assert filtered_df.columns == history_df.columns and sorted(
            values(filtered_df, "id")
        ) == [3, 5]
        assert (
            f"({name},"
            in explain_plan(filtered_df, "formatted").partition("PushedFilters")[2]
        )
    assert history_df.transform(
        build_semi_join_filter(history_df.limit(0), "id")
    ).isEmpty()


def test_semi_join_filter_is_exact_for_many_sparse_values(spark):
    history_df = spark.range(100_000).withColumn("key", xxhash64("id"))
    filtered_df = history_df.transform(
        build_semi_join_filter(history_df.where("id < 500"), "key")
    )
    assert sorted(values(filtered_df, "id")) == list(range(500))


def test_large_hot_key_set_is_not_truncated_or_broadcast(spark, tight_limits):
    df = spark.range(12_000 * 7).select((col("id") % 12_000).alias("key"))
    stats_df = join_key_stats(df, ["key"], find_hot_keys(df, ["key"]))
    assert stats_df.where("key_rows IS NULL").isEmpty()
    assert "Broadcast" not in explain_plan(stats_df)
