"""A skew-resistant many-to-many join for jobs that output every matching pair.

A key's output is the Cartesian product of its two sides, so it can overload a task while its input
is still too small for adaptive execution to detect skew. Rows are therefore counted per key first.
Skewed keys are salted on both sides, splitting their output into tiles computed by different tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from tripframe.scaling.hot_keys import (
    explode_salts,
    fingerprint,
    materialize_key_stats,
    salt_bucket_count,
    join_key_stats,
    hash_salt,
    cast_keys_like,
)
from tripframe.scaling.joins import join_lookups, merge_join, build_aggregate_lookup
from tripframe.scaling.limits import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, TILE_ROWS

_AXES = ("left", "right")
_SALT_COLUMNS = tuple(f"{axis}_lane" for axis in _AXES)


@dataclass(frozen=True)
class JoinSide:
    """One input of `pair_join` and the column that uniquely identifies its rows.

    `counts` maps output column names to grouping columns. Each output column holds the number of
    rows on this side with the same join key and the same values in those grouping columns.
    """

    rows: DataFrame
    row_id: str
    counts: Mapping[str, Sequence[str]] = field(default_factory=dict)


def pair_join(left: JoinSide, right: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Join every left row to every right row with the same key, shuffling each side once."""
    right = replace(right, rows=cast_keys_like(right.rows, left.rows, keys))
    skewed = _crowded_keys(left.rows, right.rows, keys)
    if skewed is None:
        return merge_join(
            _partition_by_key(left, keys), _partition_by_key(right, keys), keys
        )
    tiled = [
        _partition_by_tile(side, axis, keys, skewed)
        for side, axis in zip((left, right), _AXES)
    ]
    return merge_join(*tiled, [*keys, *_SALT_COLUMNS]).drop(*_SALT_COLUMNS)


def _crowded_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return `left_rows` and `right_rows` for keys with too many rows or matches for one task."""
    key_hash = fingerprint(keys).alias("fingerprint")
    key_counts = (
        left.select(key_hash, lit(True).alias("is_left"))
        .union(right.select(key_hash, lit(False)))
        .groupBy("fingerprint")
        .agg(
            count_if("is_left").alias("left_rows"),
            count_if(~col("is_left")).alias("right_rows"),
        )
    )
    input_rows = col("left_rows") + col("right_rows")
    output_rows = col("left_rows").cast("double") * col("right_rows")
    is_skewed = (output_rows > TILE_ROWS.of(left) ** 2) | (
        input_rows > HOT_KEY_ROWS.of(left)
    )
    return materialize_key_stats(key_counts.where(is_skewed))


def _partition_by_key(side: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Repartition an unskewed side by join key and compute its counts without another shuffle."""
    nulls = dict.fromkeys(side.counts, lit(None))
    return _fill_missing_counts(
        side.rows.repartition(*keys).withColumns(nulls), keys, side.counts
    )


def _partition_by_tile(
    side: JoinSide, own_axis: str, keys: Sequence[str], skewed: DataFrame
) -> DataFrame:
    """Repartition a side by tile, salting rows on its own axis and replicating them on the other.

    An unskewed key is counted within its single tile. Counts for skewed keys are pre-aggregated.
    """
    df = join_key_stats(side.rows, keys, skewed)
    if side.counts:
        df = _add_skewed_key_counts(df, keys, side.counts)
    for axis, salt_col in zip(_AXES, _SALT_COLUMNS):
        buckets = salt_bucket_count(df, f"{axis}_rows", TILE_ROWS.of(df))
        salt = (
            hash_salt(buckets, side.row_id)
            if axis == own_axis
            else explode_salts(buckets)
        )
        df = df.withColumn(salt_col, salt).drop(f"{axis}_rows")
    tile = [*keys, *_SALT_COLUMNS]
    # An explicit partition count stops Spark from coalescing tiles based on their small input size.
    return _fill_missing_counts(
        df.repartition(SHUFFLE_PARTITIONS.of(df), *tile), tile, side.counts
    )


def _add_skewed_key_counts(
    df: DataFrame, keys: Sequence[str], counts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add counts for skewed keys from a single aggregation, leaving them null for other keys."""
    group_cols = list(dict.fromkeys(chain(keys, *counts.values())))
    group_counts = df.where(col("left_rows").isNotNull()).groupBy(*group_cols).count()
    count_exprs = [
        F.sum("count").over(Window.partitionBy(*keys, *columns)).alias(name)
        for name, columns in counts.items()
    ]
    # Wrap the grouping columns in a struct to make the join null-safe.
    group_key = struct(*group_cols).alias("group")
    lookup = build_aggregate_lookup(
        group_counts.select(group_key, *count_exprs), ["group"]
    )
    return join_lookups(df.select("*", group_key), lookup).drop("group")


def _fill_missing_counts(
    df: DataFrame, partition_cols: Sequence[str], counts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fill null counts using a window partitioned by `partition_cols`.

    The most granular count is computed first so that the others and the join can reuse its sort.
    """
    partition_window = Window.partitionBy(*partition_cols)
    for name, columns in sorted(counts.items(), key=lambda entry: -len(entry[1])):
        peers = partition_window.orderBy(*columns).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        count = F.count("*").over(peers if columns else partition_window)
        df = df.withColumn(name, coalesce(name, count))
    return df
