"""Per-key running aggregates that avoid processing a hot key in a single task.

A window sorts all rows of a key in one task, so hot keys are first range-partitioned into slices.
The window runs within each slice, and its result is merged with per-slice partial aggregates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tripframe.scaling.hot_keys import (
    SALT_BUCKETS_PER_PARTITION,
    find_hot_keys,
    join_key_stats,
)
from tripframe.scaling.limits import SHUFFLE_PARTITIONS
from tripframe.scaling.workspace import materialize

_SLICE_COLUMN = "hot_slice"


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function to merge partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: zeroifnull(acc) + zeroifnull(x)
    )


def highest(value: Column) -> RunningAggregate:
    """Define a running max (null if empty). A struct with sort keys first gives the last row."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column) -> RunningAggregate:
    """Define a running min (null if empty). A struct with sort keys first gives the first row."""
    return RunningAggregate(value, F.min, least)


def prepare_ordered_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], sized_by: DataFrame
) -> DataFrame:
    """Deduplicate and partition rows for running aggregates by `keys` or any finer grouping.

    Hot keys are detected in `sized_by`: the input from which the rows were decoded, which has the
    same keys and is cheaper to read. They are range-partitioned on `order_by` into slices with
    similar row counts, so even a burst within one second is split.
    """
    hot_keys = find_hot_keys(sized_by, keys)
    if hot_keys is None:
        return rows.repartition(*keys).distinct()
    with_stats = join_key_stats(rows.distinct(), keys, hot_keys)
    is_hot = col("key_rows").isNotNull()
    sliced = (
        with_stats.where(is_hot)
        .repartitionByRange(
            SALT_BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.of(rows), *keys, *order_by
        )
        .withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    # Range boundaries can differ between executions of the plan, so materialize the result once.
    combined = sliced.unionByName(with_stats.where(~is_hot), allowMissingColumns=True)
    return materialize(combined.drop("key_rows"))


def aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the key's rows before the current row."""
    return _add_running_aggregates(rows, keys, order_by, asc, aggs)


def aggregate_following(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the key's rows after the current row."""
    return _add_running_aggregates(rows, keys, order_by, desc, aggs)


def _add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    def over_preceding(
        expr: Column, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*map(direction, sort_cols))
        return expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    partition_cols = list(keys)
    initial_values = dict.fromkeys(aggs, lit(None))
    if _SLICE_COLUMN in rows.columns:
        partition_cols.append(_SLICE_COLUMN)
        across_slices = [
            over_preceding(
                agg.aggregate(agg.aggregate(agg.value)), keys, [_SLICE_COLUMN]
            ).alias(name)
            for name, agg in aggs.items()
        ]
        # A struct key makes the join null-safe, matching how window partitions treat nulls.
        slice_key = struct(*partition_cols).alias("slice_key")
        prefix_aggs = (
            rows.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*partition_cols)
            .agg(struct(*across_slices).alias("carried"))
            .select(slice_key, "carried")
        )
        rows = (
            rows.select("*", slice_key)
            .join(prefix_aggs, "slice_key", "left")
            .drop("slice_key")
        )
        initial_values = {name: col("carried")[name] for name in aggs}

    running_cols = {}
    for name, agg in aggs.items():
        within_slice = over_preceding(
            agg.aggregate(agg.value), partition_cols, order_by
        )
        running_cols[name] = agg.merge(initial_values[name], within_slice)
    return rows.withColumns(running_cols).drop("carried")
